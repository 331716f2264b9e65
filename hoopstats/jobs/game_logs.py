"""Load the player and team game logs from landed season snapshots.

``years`` limits a job to the seasons that start in those years. ``rules`` controls when the whole load is rejected.
By default, a file with no readable version fails the load, while invalid records are quarantined and the rest loaded.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, to_json

from hoopstats.functions.seasons import (
    days_between,
    label_of,
    season_start_from_label,
    game_log_season_start,
    on_days,
    season_of,
)
from hoopstats.jobs.intake import StagedBatch, LoadRules, intake, check_snapshot_present
from hoopstats.operators.ranking import greatest_per_key
from hoopstats.runtime import cached, run_in_parallel
from hoopstats.schemas import PLAYER_GAMES
from hoopstats.sources.eras import with_era, with_snapshot_era
from hoopstats.sources.feeds import GAME_LOG_FEED, PLAYER_LOG, Feed, Target
from hoopstats.sources.landings import VERSION, path_key, select_landings
from hoopstats.sources.quarantine import invalid_records, raise_on_invalid_records
from hoopstats.sources.storage import materialize
from hoopstats.sources.warehouse import DayLog, Warehouse, distinct_days

log = logging.getLogger(__name__)

# Start date of the daily schedule. Earlier days are loaded by a backfill.
FIRST_SCHEDULED_DAY = date(2024, 10, 28)


@dataclass(frozen=True)
class UpsertReport:
    """Counts of the keys inserted and replaced by an upsert."""

    inserted: int
    replaced: int


def backfill_game_logs(
    landings: DataFrame,
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    rules: LoadRules = LoadRules(),
) -> None:
    """Backfill full seasons, overwriting their rows in every date partition for which they have records.

    A late finals game can share a date with the next season. The other season's games on that date are preserved:
    they are read from staging if an earlier run staged them, and from the existing table otherwise.
    """
    year = season_start_from_label(path_key("season"))
    with intake(
        warehouse, select_landings(landings, GAME_LOG_FEED, years), GAME_LOG_FEED, rules
    ) as batch:
        all_staged = batch
        if years is not None:
            all_staged = StagedBatch(
                batch.staging,
                batch.entries.unionByName(
                    batch.staging.current().filter(~year.isin(*years))
                ),
            )

        def load_target(target: Target) -> None:
            table = target.table
            days = distinct_days(batch.counts(target))
            df = with_era(with_snapshot_era(all_staged.rows(target, days)), table)
            seasons_df = (
                all_staged.counts(target)
                .filter(on_days(days))
                .select(year.alias("year"))
                .distinct()
            )
            warehouse.recover(table)
            existing_df = warehouse.read_with_era(table).filter(on_days(days))
            # Safe to broadcast: ``seasons_df`` has at most one row per calendar year.
            preserved_df = existing_df.join(
                broadcast(seasons_df),
                game_log_season_start() == col("year"),
                "left_anti",
            )
            if preserved_df.isEmpty():
                warehouse.replace_days(table, df, days)
            else:
                warehouse.rewrite_days(
                    table,
                    df.unionByName(preserved_df.join(df, "game_id", "left_anti")),
                    days,
                )

        run_in_parallel(warehouse.spark, load_target, GAME_LOG_FEED.targets)


def append_game_logs(
    landings: DataFrame,
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    rules: LoadRules = LoadRules(),
) -> None:
    """Append landed seasons to the game logs, using the path's raw ``season_type``: ``regular`` or ``playoffs``.

    This is the legacy backfill for tables that use those values. It is not idempotent: a rerun appends duplicates.
    """
    with intake(
        warehouse, select_landings(landings, GAME_LOG_FEED, years), GAME_LOG_FEED, rules
    ) as batch:

        def load_target(target: Target) -> None:
            df = batch.rows(target).withColumn("season_type", path_key("season_type"))
            warehouse.append(target.table, with_snapshot_era(df))

        run_in_parallel(warehouse.spark, load_target, GAME_LOG_FEED.targets)


def load_game_days(
    landings: DataFrame,
    warehouse: Warehouse,
    days: Iterable[date],
    rules: LoadRules = LoadRules(),
    feed: Feed = GAME_LOG_FEED,
    progress: DayLog | None = None,
) -> None:
    """Overwrite the partitions for ``days`` from their season snapshots. Days with no records are cleared.

    Each season is read once, regardless of how many days are requested. Its days are then recorded in ``progress``.
    """
    for year, group in itertools.groupby(sorted(days), season_of):
        season_days = list(group)
        for target in () if rules.allow_lost_files else feed.targets:
            existing_df = warehouse.read(target.table).filter(on_days(season_days))
            snapshot_df = select_landings(landings, feed.only(target), [year])
            check_snapshot_present(
                snapshot_df, existing_df, f"{target.table.name} {label_of(year)}"
            )
        _replace_days(
            select_landings(landings, feed, [year]), warehouse, season_days, rules, feed
        )
        if progress:
            progress.add(season_days)


def _replace_days(
    landings: DataFrame,
    warehouse: Warehouse,
    days: list[date],
    rules: LoadRules,
    feed: Feed,
) -> None:
    with intake(warehouse, landings, feed, rules) as batch:

        def load_target(target: Target) -> None:
            warehouse.replace_days(target.table, batch.rows(target, days), days)

        run_in_parallel(warehouse.spark, load_target, feed.targets)


def load_game_day(
    landings: DataFrame, warehouse: Warehouse, day: date, rules: LoadRules = LoadRules()
) -> None:
    """Run the daily load, overwriting one day of both game logs."""
    load_game_days(landings, warehouse, [day], rules)


def catch_up_game_days(
    landings: DataFrame,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    rules: LoadRules = LoadRules(),
) -> list[date]:
    """Run the daily load for each day in the range not completed by an earlier catch-up, and return those days."""
    progress = DayLog(warehouse.spark, warehouse.folder("progress", "game_days"))
    pending_days = sorted(
        set(days_between(first_day, last_day)) - set(distinct_days(progress.read()))
    )
    log.info(
        "%d days from %s through %s are unfinished",
        len(pending_days),
        first_day,
        last_day,
    )
    load_game_days(landings, warehouse, pending_days, rules, progress=progress)
    return pending_days


def upsert_player_games(
    landings: DataFrame,
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    rules: LoadRules = LoadRules(),
) -> UpsertReport:
    """Upsert the latest landed record for each game and player into the player log.

    Unlike a partition overwrite, this keeps existing rows missing from the snapshots and moves a game whose date was
    corrected. Records without a player id cannot be matched and go to the ``player_games_upsert`` quarantine.
    """
    feed = GAME_LOG_FEED.only(PLAYER_LOG)
    with intake(
        warehouse, select_landings(landings, feed, years), feed, rules
    ) as batch:
        df = batch.rows(PLAYER_LOG)
        record = struct(
            *(col(name).alias(field) for name, field in PLAYER_LOG.fields.items())
        )
        quarantine_cols = {
            "entity": lit(PLAYER_LOG.entity),
            "errors": lit(["missing:PLAYER_ID"]),
        }
        null_id_df = df.filter("player_id IS NULL").withColumns(
            {**quarantine_cols, "record": to_json(record)}
        )
        invalid_df = materialize(
            invalid_records(null_id_df, feed),
            warehouse.folder("quarantine", "player_games_upsert"),
        )
        if rules.strict:
            raise_on_invalid_records(invalid_df)

        latest_df = greatest_per_key(
            df.filter("player_id IS NOT NULL"), PLAYER_GAMES.key, [*VERSION, "position"]
        )
        with cached(latest_df) as updates_df:
            key_count = updates_df.count()
            replaced_count = warehouse.merge(
                PLAYER_GAMES, with_snapshot_era(updates_df)
            )
    log.info(
        "%d keys inserted, %d replaced", key_count - replaced_count, replaced_count
    )
    return UpsertReport(inserted=key_count - replaced_count, replaced=replaced_count)
