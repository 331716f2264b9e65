"""Stage newly landed files and validate them against the load rules. This is the first step of every batch load."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hoopstats.functions.seasons import on_days
from hoopstats.runtime import cached
from hoopstats.sources.feeds import Feed, Target
from hoopstats.sources.game_dates import with_game_dates
from hoopstats.sources.landings import VERSION, file_id
from hoopstats.sources.quarantine import (
    LoadRejected,
    raise_on_invalid_records,
    raise_on_lost_files,
)
from hoopstats.sources.staging import Staging
from hoopstats.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadRules:
    """Options that control when a load raises ``LoadRejected`` before modifying a table.

    Attributes:
        strict: Reject the load if any record is invalid, instead of quarantining it and loading the rest.
        allow_lost_files: Continue even if a file has no readable version or a snapshot has not landed. Existing
            rows that could only have been reloaded from that file are then deleted.
    """

    strict: bool = False
    allow_lost_files: bool = False


@dataclass(frozen=True)
class StagedBatch:
    """The staged input files for a load, identified by their ``entries`` in the staging manifest."""

    staging: Staging
    entries: DataFrame

    def counts(self, target: Target) -> DataFrame:
        """Return the target's count of valid ``records`` per file and ``game_date``, without reading the records."""
        return self.entries.filter(
            (col("entity") == target.entity) & (col("records") > 0)
        )

    def rows(self, target: Target, days: Collection[date] | None = None) -> DataFrame:
        """Return the target's valid, typed rows, optionally filtered to ``days``."""
        return self.staging.rows(
            self.entries if days is None else self.entries.filter(on_days(days)), target
        )


@contextmanager
def intake(
    warehouse: Warehouse,
    landings: DataFrame,
    feed: Feed,
    rules: LoadRules,
    calendar: DataFrame | None = None,
) -> Iterator[StagedBatch]:
    """Stage new ``landings``, enforce the load rules, and yield a batch with the current version of each file.

    Invalid records and unreadable landings are quarantined. Box scores require ``calendar`` to look up game dates.
    """
    staging = Staging(warehouse, feed)
    staging.update(landings)
    if not rules.allow_lost_files:
        raise_on_lost_files(staging.lost_files(landings))
    current_df = staging.current(among=landings.withColumn("file_id", file_id(feed)))
    with cached(
        current_df if calendar is None else with_game_dates(current_df, calendar)
    ) as entries:
        if rules.strict:
            raise_on_invalid_records(
                staging.quarantine().join(
                    entries.filter("invalid > 0"), list(VERSION), "left_semi"
                )
            )
        yield StagedBatch(staging, entries)


def check_snapshot_present(
    landings: DataFrame, existing_df: DataFrame, snapshot_name: str
) -> None:
    """Raise ``LoadRejected`` if existing rows would be overwritten from a snapshot with no landed files."""
    if landings.isEmpty() and not existing_df.isEmpty():
        raise LoadRejected(f"no file has landed for {snapshot_name}")
