"""The standard data quality suite: applies checks to each table and reports pass or fail results."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from hoopstats.operators.joins import union_all
from hoopstats.quality.checks import check_complete, check_not_null, check_unique
from hoopstats.runtime import checkpointed
from hoopstats.schemas import PLAYER_GAMES, TABLES, TEAM_GAMES
from hoopstats.sources.datasets import TableSource

log = logging.getLogger(__name__)

# Columns that models use as grouping or join keys.
_TEAM_COLUMNS = ("season_id", "team_id", "team_abbreviation", "matchup")
NOT_NULL_COLUMNS = {
    PLAYER_GAMES: (*_TEAM_COLUMNS, "player_id", "player_name"),
    TEAM_GAMES: _TEAM_COLUMNS,
}


class CheckFailed(Exception):
    """Raised when a check that blocks downstream steps finds violations."""


@dataclass(frozen=True)
class CheckResult:
    """The result of one check on one table."""

    test: str
    table_name: str
    column_name: str
    failures: int
    note: str = ""

    @property
    def passed(self) -> bool:
        return not self.failures

    def __str__(self) -> str:
        outcome = (
            "passed" if self.passed else f"failed, {self.failures} found{self.note}"
        )
        return f"{self.test} {self.table_name}({self.column_name}): {outcome}"


@dataclass(frozen=True)
class CheckReport:
    """A check's violating rows and its pass or fail results."""

    offenders: DataFrame
    verdicts: tuple[CheckResult, ...]


def require_passed(results: Iterable[CheckResult]) -> None:
    """Raise :class:`CheckFailed` listing the failed checks, if there are any."""
    if failed := [str(result) for result in results if not result.passed]:
        raise CheckFailed("; ".join(failed))


def _build_report(
    violations_df: DataFrame, results: Iterable[CheckResult]
) -> CheckReport:
    report = CheckReport(violations_df, tuple(results))
    for result in report.verdicts:
        log.info("%s", result)
    return report


def _count_violations(
    violations_df: DataFrame, *group_columns: str
) -> dict[tuple, int]:
    return {
        row[:-1]: row[-1]
        for row in violations_df.groupBy(*group_columns).count().collect()
    }


def check_duplicate_keys(source: TableSource) -> CheckReport:
    """Check every table for duplicate keys.

    ``member_id`` is the player, team or person id. ``game_id`` is null for the player register.
    """
    duplicates_df = union_all(
        check_unique(source.read(table), table.key)
        .withColumnRenamed(table.key[-1], "member_id")
        .withColumn("table_name", lit(table.name))
        for table in TABLES
    )
    violations_df = checkpointed(
        duplicates_df.select("table_name", "game_id", "member_id", "row_count")
    )
    counts = _count_violations(violations_df, "table_name")
    results = (
        CheckResult(
            "unique", table.name, ", ".join(table.key), counts.get((table.name,), 0)
        )
        for table in TABLES
    )
    return _build_report(violations_df, results)


def check_missing_values(source: TableSource) -> CheckReport:
    """Check the ``NOT_NULL_COLUMNS`` of both game logs for nulls."""
    null_rows_df = union_all(
        check_not_null(source.read(table), columns).withColumn(
            "table_name", lit(table.name)
        )
        for table, columns in NOT_NULL_COLUMNS.items()
    )
    violations_df = checkpointed(
        null_rows_df.select("table_name", "column_name", "game_id", "game_date")
    )
    counts = _count_violations(violations_df, "table_name", "column_name")
    checks = [
        (table.name, column)
        for table, columns in NOT_NULL_COLUMNS.items()
        for column in columns
    ]
    return _build_report(
        violations_df,
        (CheckResult("not_null", *check, counts.get(check, 0)) for check in checks),
    )


def check_missing_box_scores(
    team_games: DataFrame, box_score_landings: DataFrame
) -> CheckReport:
    """Check that every game has a landed box-score file. A failure reports the earliest game without one."""
    missing_df = checkpointed(check_complete(team_games, box_score_landings))
    count, earliest = missing_df.agg(
        F.count("*"), F.min(struct("game_date", "game_id"))
    ).first()
    note = (
        f", the earliest being {earliest.game_id} on {earliest.game_date}"
        if count
        else ""
    )
    result = CheckResult("has_box_score", TEAM_GAMES.name, "game_id", count, note)
    return _build_report(missing_df.orderBy("game_date", "game_id"), [result])


def run_table_checks(source: TableSource) -> list[CheckResult]:
    """Run all uniqueness and not-null checks and return their results."""
    return [
        *check_duplicate_keys(source).verdicts,
        *check_missing_values(source).verdicts,
    ]
