"""Row-level game-log predicates and metrics, as column expressions and, where views need them, as SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract

from hoopstats.functions.seasons import PLAYOFFS, REGULAR_SEASON

IN_REGULAR_SEASON = f"season_type = '{REGULAR_SEASON}'"
IN_PLAYOFFS = f"season_type = '{PLAYOFFS}'"
PLAYED = "min > 0"

_CLOCK_PATTERN = r"^([0-9]{1,3})(?:\.0+)?:([0-9]{2})\z"


def in_regular_season() -> Column:
    """Return whether the row is from a regular-season game."""
    return expr(IN_REGULAR_SEASON)


def in_playoffs() -> Column:
    """Return whether the row is from a playoff game."""
    return expr(IN_PLAYOFFS)


def played() -> Column:
    """Return whether the player had playing time. Logs also list players with zero, negative or null minutes."""
    return expr(PLAYED)


def triple_double_sql(min_pts: int = 10) -> str:
    """Return a SQL predicate for at least ``min_pts`` points, 10 rebounds and 10 assists. Ignores steals and blocks."""
    return f"pts >= {min_pts:d} AND reb >= 10 AND ast >= 10"


def consistency_violations() -> dict[str, Column]:
    """Return predicates that flag inconsistent stats in a row, keyed by rule name. Null means unknown."""
    return {
        "points": expr("pts != 2 * fgm + coalesce(fg3m, 0) + ftm"),
        "rebounds": expr("reb != oreb + dreb"),
        "shots": expr("fgm > fga OR fg3m > fg3a OR ftm > fta OR fg3m > fgm"),
        "minutes": expr("min < 0"),
    }


def clock_seconds(clock_col: str) -> Column:
    """Box-score minutes, written ``33:27`` or ``33.000000:27``, in seconds. Null for any other text."""
    minutes, seconds = (
        regexp_extract(clock_col, _CLOCK_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return minutes * 60 + seconds


def per_game_sql(total: str, games: str) -> str:
    """Return SQL for ``total / games`` rounded half away from zero to two decimals, or null if ``games`` is zero.

    Rounding uses integer arithmetic because ties such as 41 / 40 have no exact floating-point representation.
    """
    return f"IF({total} < 0, -1, 1) * ((abs({total}) * 200 + {games}) DIV nullif({games} * 2, 0)) / 100"
