"""Build and parse matchup strings: ``AAA vs. BBB`` (home) and ``AAA @ BBB`` (away), with the row's team first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, nullif, regexp_extract

HOME = " vs. "
AWAY = " @ "

_MATCHUP_PATTERN = r"^[A-Za-z0-9]+ (?:vs\.|@) ([A-Za-z0-9]+)\z"


def matchup_text(team: Column, venue: str, opposing_team: Column) -> Column:
    """Build the matchup string for ``team`` at venue ``HOME`` or ``AWAY``. Return null if either team is null."""
    return concat(team, lit(venue), opposing_team)


def matchup_variants_sql(team_a: str, team_b: str) -> str:
    """Return SQL for an array of the distinct matchup strings either team could log for a game between them."""
    variants = (
        f"{a} || '{venue}' || {b}"
        for a, b in ((team_a, team_b), (team_b, team_a))
        for venue in (HOME, AWAY)
    )
    return f"array_distinct(array({', '.join(variants)}))"


def is_home() -> Column:
    """Return whether the row's team is the home team."""
    return col("matchup").contains(HOME)


def is_away() -> Column:
    """Return whether the row's team is the away team."""
    return col("matchup").contains(AWAY)


def opponent() -> Column:
    """Return the opponent's abbreviation, or null if the matchup string is malformed."""
    return nullif(regexp_extract("matchup", _MATCHUP_PATTERN, 1), lit(""))
