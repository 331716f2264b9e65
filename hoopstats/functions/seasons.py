"""Season calendar helpers. A season starts in October and is identified by its start year."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    expr,
    lit,
    lpad,
    month,
    substr,
    substring_index,
    try_element_at,
    when,
)

FIRST_SEASON = 1946
START_MONTH = 10

REGULAR_SEASON = "Regular Season"
PLAYOFFS = "Playoffs"
# Maps the season type in a landing path to the value stored in the tables.
SEASON_TYPES = {"regular": REGULAR_SEASON, "playoffs": PLAYOFFS}

# Fact tables are partitioned into two eras: before the pivot year, and from the pivot year onward.
ERA_PIVOT = 2000
ERAS = (f"B{ERA_PIVOT}", f"A{ERA_PIVOT}")

# SQL that formats ``season_id`` 42023 as 2023-24. Null unless the id is a type digit followed by a four-digit year.
SEASON_ID_LABEL = (
    r"IF(season_id RLIKE r'^[0-9]{5}\z', "
    "printf('%s-%02d', substr(season_id, 2), (int(substr(season_id, 2)) + 1) % 100), NULL)"
)


def season_start(day: Column | str, start_month: int = START_MONTH) -> Column:
    """Return the start year of the season that contains ``day``."""
    return (F.year(day) - (month(day) < start_month).cast("int")).cast("bigint")


def season_label(start_year: Column) -> Column:
    """Format a start year as a season label, e.g. ``2023`` as ``2023-24`` and ``1999`` as ``1999-00``."""
    end_year = (start_year.cast("bigint") + 1) % 100
    return concat(
        start_year.cast("string"), lit("-"), lpad(end_year.cast("string"), 2, "0")
    )


def season_start_from_label(label: Column | str) -> Column:
    """Parse the start year from a season label, e.g. ``2023`` from ``2023-24``."""
    return substring_index(label, "-", 1).try_cast("bigint")


def season_ids(label: Column | str) -> Column:
    """Return the regular-season and playoff ids for a label, e.g. ``22023`` and ``42023`` for ``2023-24``."""
    return array(
        *(
            concat(lit(prefix), season_start_from_label(label).cast("string"))
            for prefix in "24"
        )
    )


def game_log_season_start() -> Column:
    """Return a game-log row's season start year from ``season_id``, falling back to ``game_date``."""
    return coalesce(
        substr("season_id", lit(2)).try_cast("bigint"), season_start("game_date")
    )


def season_type_name(path_value: Column) -> Column:
    """Map ``regular`` or ``playoffs`` from a landing path to the season type stored in the tables."""
    type_map = create_map(
        *(lit(text) for pair in SEASON_TYPES.items() for text in pair)
    )
    return try_element_at(type_map, path_value)


def era_of_year(year: Column, pivot: int = ERA_PIVOT) -> Column:
    """Return the era partition for a season start year or calendar year."""
    return when(year < pivot, f"B{pivot}").otherwise(f"A{pivot}")


def era_of_day(
    day: Column | str, by: Literal["season", "year"], pivot: int = ERA_PIVOT
) -> Column:
    """Return the era partition for a date. The two ``by`` modes differ from January to September of the pivot year."""
    return era_of_year(season_start(day) if by == "season" else F.year(day), pivot)


def in_seasons(years: Iterable[int] | None) -> Column:
    """Return a ``game_date`` filter for the seasons that start in ``years``. None matches all seasons."""
    return lit(True) if years is None else season_start("game_date").isin(list(years))


def on_days(days: Iterable[date]) -> Column:
    """Return a ``game_date`` filter that uses date literals, so partitions are pruned before any file is opened."""
    return expr(on_days_sql(days))


def on_days_sql(days: Iterable[date]) -> str:
    """Return the :func:`on_days` filter as SQL."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days))
    return f"game_date IN ({literals})" if literals else "false"


def season_of(day: date) -> int:
    """Return the season start year for a Python date. See :func:`season_start` for the column version."""
    return day.year - (day.month < START_MONTH)


def label_of(start_year: int) -> str:
    """Format an integer start year as a season label. See :func:`season_label` for the column version."""
    return f"{start_year}-{(start_year + 1) % 100:02d}"


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
