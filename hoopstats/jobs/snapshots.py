"""Full snapshot loads that validate every snapshot before loading any.

A snapshot is the player register, or one season of the player or team log. It is ``broken`` if any of its paths
has no readable landing, and otherwise ``empty`` if it has no valid records. Broken and empty snapshots are never
loaded, so a failed response cannot delete existing rows. All others are marked ``loaded``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from hoopstats.functions.seasons import on_days, season_ids
from hoopstats.jobs.intake import StagedBatch, LoadRules, intake
from hoopstats.operators.joins import lookup_join, union_all
from hoopstats.quality.landed import Landings
from hoopstats.runtime import checkpointed, run_in_parallel
from hoopstats.schemas import PLAYERS
from hoopstats.sources.eras import with_era, with_snapshot_era
from hoopstats.sources.feeds import (
    ENTITY_KEY,
    GAME_LOG_FEED,
    REGISTER,
    REGISTER_FEED,
    Target,
)
from hoopstats.sources.json_lines import season_folder
from hoopstats.sources.landings import path_key
from hoopstats.sources.quarantine import LoadRejected
from hoopstats.sources.storage import materialize
from hoopstats.sources.warehouse import Warehouse, distinct_days

log = logging.getLogger(__name__)

SNAPSHOT_FEEDS = (GAME_LOG_FEED, REGISTER_FEED)


def load_validated_snapshots(
    landings: Landings, warehouse: Warehouse, go_on: bool = False
) -> DataFrame:
    """Load each valid snapshot, replacing the existing rows it covers.

    A register snapshot covers the whole register. A season snapshot covers the rows for its games, regardless of
    date, and rows with any of its season ids. Validation results and broken paths go to the warehouse's ``reports``.

    Returns:
        ``table_name, season, verdict, broken_paths``, and the covered row counts ``rows_before`` and ``rows_after``.

    Raises:
        LoadRejected: A snapshot is broken or empty and ``go_on`` is not set. No table is modified.
    """
    lenient_rules = LoadRules(allow_lost_files=True)
    with (
        intake(
            warehouse, landings[GAME_LOG_FEED], GAME_LOG_FEED, lenient_rules
        ) as game_log_batch,
        intake(
            warehouse, landings[REGISTER_FEED], REGISTER_FEED, lenient_rules
        ) as register_batch,
    ):
        statuses = _validate_snapshots(
            warehouse, landings, [game_log_batch, register_batch]
        )
        rejected = (
            statuses.filter("verdict != 'loaded'")
            .orderBy("table_name", "season")
            .collect()
        )
        errors = [
            f"{row.table_name} {row.season} is {row.verdict} {row.first_path or ''}".strip()
            for row in rejected
        ]
        for error in errors:
            log.warning("%s", error)
        if errors and not go_on:
            raise LoadRejected("; ".join(errors))

        def load_target(target: Target) -> DataFrame:
            target_statuses = statuses.filter(
                col("table_name") == target.table.name
            ).drop("first_path")
            if target is REGISTER:
                return _load_register(warehouse, register_batch, target_statuses)
            return _load_seasons(warehouse, game_log_batch, target, target_statuses)

        return union_all(
            run_in_parallel(
                warehouse.spark, load_target, [*GAME_LOG_FEED.targets, REGISTER]
            )
        )


def _validate_snapshots(
    warehouse: Warehouse, landings: Landings, batches: list[StagedBatch]
) -> DataFrame:
    """Return one status row per snapshot. The result is small: there are at most two log snapshots per year."""
    log_tables = (
        when(path_key(ENTITY_KEY) == target.path_code, target.table.name)
        for target in GAME_LOG_FEED.targets
    )
    snapshot_key = [
        coalesce(*log_tables, lit(PLAYERS.name)).alias("table_name"),
        season_folder().alias("season"),
    ]
    lost_files = union_all(
        batch.staging.lost_files(landings[batch.staging.feed]) for batch in batches
    )
    broken_paths = materialize(
        lost_files.select(*snapshot_key, "path"),
        warehouse.folder("reports", "broken_paths"),
    )
    statuses = (
        union_all(
            [
                broken_paths,
                *(batch.entries.select(*snapshot_key, "records") for batch in batches),
            ]
        )
        .groupBy("table_name", "season")
        .agg(
            expr(
                "IF(count(path) > 0, 'broken', IF(sum(records) > 0, 'loaded', 'empty')) AS verdict"
            ),
            F.count("path").alias("broken_paths"),
            F.min("path").alias("first_path"),
        )
    )
    return materialize(statuses, warehouse.folder("reports", "snapshots"))


def _load_register(
    warehouse: Warehouse, batch: StagedBatch, status: DataFrame
) -> DataFrame:
    rows_before = warehouse.read(PLAYERS).count()
    if not status.filter("verdict = 'loaded'").isEmpty():
        warehouse.replace(PLAYERS, batch.rows(REGISTER))
    row_counts = {
        "rows_before": rows_before,
        "rows_after": warehouse.read(PLAYERS).count(),
    }
    return status.withColumns(
        {name: lit(count).cast("bigint") for name, count in row_counts.items()}
    )


def _load_seasons(
    warehouse: Warehouse, batch: StagedBatch, target: Target, statuses: DataFrame
) -> DataFrame:
    table, records = target.table, batch.rows(target)
    games = checkpointed(records.select("season", "game_id").distinct())
    ids = statuses.select("season", explode(season_ids("season")).alias("season_id"))
    valid_seasons = [
        row.season for row in statuses.filter("verdict = 'loaded'").collect()
    ]

    def count_covered_rows() -> DataFrame:
        """Count the existing rows per game, season id and day, once for each ``season`` that covers them."""
        counts = (
            warehouse.read(table).groupBy("game_id", "season_id", "game_date").count()
        )
        return checkpointed(
            counts.join(games, "game_id")
            .unionByName(counts.join(ids, "season_id"))
            .distinct()
        )

    warehouse.recover(table)
    counts_before = count_covered_rows()
    stale = counts_before.filter(col("season").isin(valid_seasons))
    days = {
        *distinct_days(stale),
        *distinct_days(
            batch.counts(target).filter(season_folder().isin(valid_seasons))
        ),
    }
    retained = lookup_join(
        warehouse.read_with_era(table).filter(on_days(days)),
        stale,
        ["game_id", "season_id"],
        "left_anti",
    )
    incoming = with_era(
        with_snapshot_era(records.filter(col("season").isin(valid_seasons))), table
    )
    warehouse.rewrite_days(table, retained.unionByName(incoming), days)

    for name, covered in {
        "rows_before": counts_before,
        "rows_after": count_covered_rows(),
    }.items():
        statuses = lookup_join(
            statuses,
            covered.groupBy("season").agg(F.sum("count").alias(name)),
            ["season"],
        )
    return statuses.fillna(0)
