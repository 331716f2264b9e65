"""Look up box-score dates in the team game log, since the records have no date and their paths are unreliable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# The feed has no ratings for earlier games.
FIRST_BOX_SCORE_DAY = date(1996, 10, 1)


def game_calendar(team_games: DataFrame) -> DataFrame:
    """Return each game's earliest ``game_date`` in the log, keyed by the ``file_id`` of its box score."""
    return team_games.groupBy(col("game_id").alias("file_id")).agg(
        F.min("game_date").alias("game_date")
    )


def with_game_dates(
    df: DataFrame, calendar: DataFrame, since: date = FIRST_BOX_SCORE_DAY
) -> DataFrame:
    """Set ``game_date`` by joining the calendar on ``file_id``, dropping unknown games and those before ``since``."""
    return df.drop("game_date").join(
        calendar.filter(col("game_date") >= since), "file_id"
    )
