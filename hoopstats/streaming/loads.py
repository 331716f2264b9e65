"""Load warehouse tables from a stream of landings.

The result matches a batch load of the latest files, regardless of arrival order. A stream rebuilds entire date
partitions from the files it has processed, so it should be the only loader for its feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit

from hoopstats.functions.seasons import on_days
from hoopstats.operators.joins import union_all
from hoopstats.runtime import cached, run_in_parallel
from hoopstats.schemas import TEAM_GAMES
from hoopstats.sources.batch_log import BatchLog
from hoopstats.sources.datasets import TableSource
from hoopstats.sources.eras import with_snapshot_era
from hoopstats.sources.feeds import BOX_SCORE_FEED, GAME_LOG_FEED, Feed, Target
from hoopstats.sources.game_dates import game_calendar, with_game_dates
from hoopstats.sources.landings import VERSION, file_id
from hoopstats.sources.quarantine import QUARANTINE_DDL, rejected_files
from hoopstats.sources.staging import Staging
from hoopstats.sources.warehouse import Warehouse
from hoopstats.streaming.runner import run_stream

# For each file, the staging run of the loaded version and the partitions that contain its rows.
_LOADED_DDL = (
    "file_id string, run bigint, days array<struct<entity: string, game_date: date>>"
)


def stream_game_days(
    landings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> None:
    """Load both game logs. A newer landing replaces all rows from its path; dates left with no rows are cleared."""
    writer = landings.writeStream.foreachBatch(
        lambda batch, _: _load_batch(batch, warehouse, GAME_LOG_FEED)
    )
    run_stream(writer, warehouse, GAME_LOG_FEED.folder, interval)


def stream_box_scores(
    landings: DataFrame,
    warehouse: Warehouse,
    games: TableSource,
    interval: str | None = None,
) -> None:
    """Load both box-score tables, replacing all of a game's rows when a newer file lands.

    Game dates are looked up in the team log from ``games``, which is reread for every micro-batch. A file for an
    unknown game is quarantined, and is loaded if it lands again after the game appears in the log.
    """
    feed = BOX_SCORE_FEED

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(game_calendar(games.read(TEAM_GAMES))) as calendar:
            _load_batch(
                batch,
                warehouse,
                feed,
                lambda entries: with_game_dates(entries, calendar),
            )
            unmatched = batch.withColumn("file_id", file_id(feed)).join(
                calendar, "file_id", "left_anti"
            )
            _unknown_games(warehouse, feed).add(
                rejected_files(unmatched, feed, lit("unknown_game"))
            )

    run_stream(
        landings.writeStream.foreachBatch(process_batch),
        warehouse,
        feed.folder,
        interval,
    )


def read_stream_quarantine(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return all quarantine records for a feed, including files its stream rejected for an unknown game."""
    quarantined = Staging(warehouse, feed).quarantine().drop("run")
    return quarantined.unionByName(_unknown_games(warehouse, feed).read().drop("batch"))


def _unknown_games(warehouse: Warehouse, feed: Feed) -> BatchLog:
    return BatchLog(
        warehouse.spark,
        warehouse.folder("streams", feed.folder, "unknown_games"),
        QUARANTINE_DDL,
        VERSION,
    )


def _load_batch(
    landings: DataFrame,
    warehouse: Warehouse,
    feed: Feed,
    add_dates: Callable[[DataFrame], DataFrame] = lambda entries: entries,
) -> None:
    """Stage a micro-batch and rebuild the date partitions covered by its files' new or previously loaded versions.

    Only staging directories that contain a current file for those dates are read. Files are marked as loaded in the
    final step, so retrying an interrupted batch rebuilds the same partitions.
    """
    staging = Staging(warehouse, feed)
    load_log = BatchLog(
        warehouse.spark,
        warehouse.folder("streams", feed.folder, "loaded"),
        _LOADED_DDL,
        ["file_id"],
    )
    staging.update(landings)

    file_ids = landings.select(file_id(feed).alias("file_id")).distinct()
    days_expr = expr(
        "sort_array(collect_set(struct(entity, game_date)) FILTER (WHERE records > 0)) AS days"
    )
    current = (
        add_dates(staging.current(among=file_ids))
        .groupBy("file_id", "run")
        .agg(days_expr)
    )
    previous = load_log.read(among=file_ids).selectExpr(
        "file_id", "run AS old_run", "days AS old_days"
    )
    with cached(
        current.join(previous, "file_id", "left").filter(
            "NOT (run, days) <=> (old_run, old_days)"
        )
    ) as changed:
        partitions = changed.selectExpr(
            "inline(concat(days, coalesce(old_days, days)))"
        )
        affected = dict(
            partitions.groupBy("entity").agg(collect_set("game_date")).collect()
        )
        overlapping = (
            load_log.history()
            .selectExpr("file_id", "inline(days)")
            .filter(on_days(set().union(*affected.values())))
        )

        with cached(
            add_dates(staging.current(among=union_all([changed, overlapping])))
        ) as entries:

            def rebuild(target: Target) -> None:
                df = staging.rows(
                    entries.filter(on_days(affected[target.entity])), target
                )
                df = with_snapshot_era(df) if target.table.era_by == "season" else df
                warehouse.replace_days(target.table, df, affected[target.entity])

            run_in_parallel(
                warehouse.spark,
                rebuild,
                [target for target in feed.targets if target.entity in affected],
            )
        load_log.add(changed.select("file_id", "run", "days"))
