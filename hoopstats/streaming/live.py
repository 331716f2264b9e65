"""Live tables built from streams of game-log rows and landings.

Results are independent of row order, duplicates and micro-batch boundaries. Each streaming function resumes from
its checkpoint, runs as described in ``run_stream``, and returns its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from hoopstats.functions.matchups import is_home, is_away
from hoopstats.functions.stat_lines import in_regular_season, played, triple_double_sql
from hoopstats.models.streaks import (
    RESULT_ORDER,
    TEAM_SEASON,
    current_streaks,
    regular_season_results,
)
from hoopstats.operators.joins import lookup_join, union_all
from hoopstats.quality.landed import Landings
from hoopstats.runtime import checkpointed
from hoopstats.sources.batch_log import BatchLog
from hoopstats.sources.landings import record_count
from hoopstats.sources.warehouse import Warehouse
from hoopstats.streaming.runner import append_to_table, deduplicate_stream, run_stream
from hoopstats.streaming.tables import LiveTable

_SEASON_BUCKETS = 1024
_HOUR = 3600

_TOTALS_DDL = "player_id bigint, name string, games bigint, pts bigint, reb bigint, ast bigint, last_date date"
_RESULTS_DDL = "season_id string, team_id bigint, game_date date, game_id string, wl string, bucket bigint"
_STREAKS_DDL = (
    "season_id string, team_id bigint, wins bigint, losses bigint, streak_type string, streak_length bigint, "
    "last_date date"
)
_HEALTH_DDL = "feed string, hour_start timestamp, landings bigint, unreadable bigint, records bigint, body_bytes bigint"
_UPDATED_TABLES = {
    "career_totals": (_TOTALS_DDL, ["player_id"]),
    "current_streaks": (_STREAKS_DDL, TEAM_SEASON),
    "landing_health": (_HEALTH_DDL, ["feed", "hour_start"]),
}


def live_table(warehouse: Warehouse, name: str) -> LiveTable:
    """Return the ``career_totals``, ``current_streaks`` or ``landing_health`` table for reading or writing."""
    return LiveTable(warehouse, name, *_UPDATED_TABLES[name])


def _fingerprint(df: DataFrame) -> list[str]:
    """Return SQL expressions for two 64-bit row hashes, which replace the full row in the state store.

    Spark's hash functions skip nulls, so each column's null flag is hashed as well.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in df.columns)
    return [f"xxhash64({seed}, {hash_args}) AS fingerprint_{seed}" for seed in (1, 2)]


def stream_career_totals(
    player_games: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Maintain regular-season totals per player in ``career_totals``, ignoring duplicates and null player IDs."""
    regular_season = player_games.filter(
        in_regular_season() & col("player_id").isNotNull()
    )
    input_cols = ["player_id", "player_name", "game_date", "min", "pts", "reb", "ast"]
    totals = (
        deduplicate_stream(
            regular_season.selectExpr(*_fingerprint(regular_season), *input_cols)
        )
        .groupBy("player_id")
        .agg(
            F.max("player_name").alias("name"),
            count_if(played()).alias("games"),
            *(F.sum(stat).alias(stat) for stat in ("pts", "reb", "ast")),
            F.max("game_date").alias("last_date"),
        )
    )
    return live_table(warehouse, "career_totals").follow(totals, interval)


def stream_game_results(
    team_games: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Append a row to ``game_results`` as soon as both the home and the away row of a game have arrived."""
    scored = team_games.filter("team_id IS NOT NULL AND pts IS NOT NULL")
    keys = ["game_id", "game_date"]
    home = deduplicate_stream(
        scored.filter(is_home()).selectExpr(
            *keys, "team_id AS home_team_id", "pts AS home_pts"
        )
    )
    away = deduplicate_stream(
        scored.filter(is_away()).selectExpr(
            *keys, "team_id AS away_team_id", "pts AS away_pts"
        )
    )
    winner_sql = "CASE WHEN home_pts > away_pts THEN home_team_id WHEN away_pts > home_pts THEN away_team_id END"
    results = (
        home.join(away, keys)
        .filter("home_team_id != away_team_id")
        .selectExpr(
            *keys,
            "home_team_id",
            "away_team_id",
            "home_pts",
            "away_pts",
            f"{winner_sql} AS winner_id",
        )
    )
    return append_to_table(results, warehouse, "game_results", interval)


def stream_triple_double_alerts(
    player_games: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    min_points: int = 20,
) -> DataFrame:
    """Append to ``triple_double_alerts`` when two teammates have triple-doubles of ``min_points``+ points in a game."""
    keys = ["game_id", "game_date", "team_id"]
    valid_df = player_games.filter("player_id IS NOT NULL AND team_id IS NOT NULL")
    players = deduplicate_stream(
        valid_df.filter(triple_double_sql(min_points)).select(*keys, "player_id")
    )
    alerts = (
        players.toDF(*keys, "player_a")
        .join(players.toDF(*keys, "player_b"), keys)
        .filter("player_a < player_b")
    )
    return append_to_table(alerts, warehouse, "triple_double_alerts", interval)


def stream_current_streaks(
    team_games: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Maintain each team's win-loss record and current streak per season in ``current_streaks``.

    A late-arriving result can fall anywhere in a season, so all results are stored in a table rather than in one
    state value per team. Each micro-batch recomputes the affected team-seasons, reading only those seasons.
    """
    name = "current_streaks"
    results = BatchLog(
        warehouse.spark,
        warehouse.folder("streams", name, "results"),
        _RESULTS_DDL,
        (),
        ["bucket"],
    )
    standings = live_table(warehouse, name)

    def process_batch(batch: DataFrame, _: int) -> None:
        # Use the warehouse's session, because a stateful stream's session does not split skewed keys.
        bucketed = checkpointed(
            batch.withColumn("bucket", xxhash64("season_id") % _SEASON_BUCKETS),
            warehouse.spark,
        )
        results.add(bucketed)
        season_results = results.read().filter(
            col("bucket").isin(bucketed.agg(collect_set("bucket")).first()[0])
        )
        affected = lookup_join(
            season_results,
            bucketed.select(*TEAM_SEASON).distinct(),
            TEAM_SEASON,
            "left_semi",
        )
        # Deduplicate, since a retried batch may have appended its results twice.
        standings.update(current_streaks(affected.select(*batch.columns).distinct()))

    incoming = (
        regular_season_results(team_games)
        .filter("season_id IS NOT NULL")
        .select(*TEAM_SEASON, *RESULT_ORDER)
    )
    run_stream(
        deduplicate_stream(incoming).writeStream.foreachBatch(process_batch),
        warehouse,
        name,
        interval,
    )
    return standings.read()


def stream_landing_health(
    landings: Landings, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Maintain landing, failure, record and byte counts per feed and UTC hour in ``landing_health``."""
    landing_metrics = union_all(
        df.select(
            lit(feed.name).alias("feed"),
            "path",
            "landed_at",
            record_count(feed).alias("records"),
            octet_length("body").alias("bytes"),
        )
        for feed, df in landings.items()
    )
    hourly_metrics = (
        deduplicate_stream(landing_metrics)
        .groupBy(
            "feed",
            expr(
                f"timestamp_seconds(floor(unix_seconds(landed_at) / {_HOUR}) * {_HOUR}) AS hour_start"
            ),
        )
        .agg(
            count("*").alias("landings"),
            expr("count_if(records IS NULL) AS unreadable"),
            expr("coalesce(sum(records), 0) AS records"),
            F.sum("bytes").alias("body_bytes"),
        )
    )
    return live_table(warehouse, "landing_health").follow(hourly_metrics, interval)
