"""Jobs that stage landed files without loading them."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from hoopstats.quality.landed import Landings
from hoopstats.runtime import run_in_parallel
from hoopstats.sources.feeds import Feed
from hoopstats.sources.json_lines import read_jsonl, season_scope, write_jsonl
from hoopstats.sources.landings import read_responses, select_landings
from hoopstats.sources.staging import Staging
from hoopstats.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StagingReport:
    """File and record counts from a staging run over one feed's current files."""

    new_files: int
    replaced_files: int
    kept_files: int
    records_written: int


def stage_new_landings(
    landings: Landings, warehouse: Warehouse, cutoff: datetime | None = None
) -> dict[Feed, StagingReport]:
    """Stage the landings that no earlier run or load has processed, optionally only those before ``cutoff``.

    Every load also stages its own landings. Running this job frequently reduces the work done at load time.
    """

    def stage_feed(feed: Feed) -> StagingReport:
        staging = Staging(warehouse, feed)
        last_run = staging.last_run()
        staging.update(
            landings[feed]
            if cutoff is None
            else landings[feed].filter(col("landed_at") < cutoff)
        )

        prior_files = (
            staging.current(after_run=last_run)
            .filter("entity IS NULL")
            .selectExpr("file_id", "true AS had_file")
        )
        is_file = col("entity").isNull()
        is_newly_staged = col("run") > last_run
        entries = staging.current().join(prior_files, "file_id", "left")
        counts = entries.agg(
            count_if(is_file & col("had_file").isNull()),
            count_if(is_file & is_newly_staged & col("had_file")),
            count_if(is_file & ~is_newly_staged),
            zeroifnull(F.sum(when(is_newly_staged, col("records")))),
        )
        return StagingReport(*counts.first())

    return dict(zip(landings, run_in_parallel(warehouse.spark, stage_feed, landings)))


def flatten_seasons(
    landings: DataFrame, feed: Feed, path: str, years: Collection[int] | None = None
) -> DataFrame:
    """Write all records from the current files, valid or not, to ``path`` as JSON Lines, then read it back.

    Only the directories for seasons starting in ``years`` are overwritten, or all seasons if ``years`` is None.
    """
    write_jsonl(
        read_responses(select_landings(landings, feed, years), feed),
        path,
        season_scope(years),
    )
    return read_jsonl(landings.sparkSession, path)
