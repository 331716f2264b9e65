"""Data marts for analysts, at player-game or player-season grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide, when

from hoopstats.functions.matchups import is_home, opponent
from hoopstats.functions.seasons import START_MONTH, season_label, season_start
from hoopstats.functions.stat_lines import clock_seconds
from hoopstats.models.base import dict_encoded_played_lines, player_lines
from hoopstats.operators.joins import lookup_join, union_all
from hoopstats.operators.ranking import greatest_per_key


def with_season(
    df: DataFrame, date_column: str = "game_date", start_month: int = START_MONTH
) -> DataFrame:
    """Add the ``season_start`` year and ``season`` label derived from ``date_column``."""
    start_year = season_start(date_column, start_month)
    return df.withColumns(
        {"season_start": start_year, "season": season_label(start_year)}
    )


def player_game_mart(
    player_games: DataFrame,
    player_detail: DataFrame,
    player_advanced: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Build one row per player and game in the log, enriched from the detail feed, box scores and player registry.

    Duplicate keys are resolved by taking the maximum of each column. The three fact tables are unioned and
    aggregated together, which deduplicates and joins them in a single shuffle.
    """
    keys = ["game_id", "player_id"]
    unioned_df = union_all(
        [
            player_games.select(
                *keys, "game_date", "season_id", "team_id", "min", "pts"
            ),
            player_detail.select(*keys, "pfd", "blka", col("min").alias("detail_min")),
            player_advanced.select(
                *keys,
                "usg_pct",
                "net_rating",
                "poss",
                clock_seconds("min").alias("box_seconds"),
            ),
        ]
    )
    value_cols = [name for name in unioned_df.columns if name not in keys]
    stat_lines = player_lines(unioned_df, *value_cols).filter(
        col("game_date").isNotNull()
    )
    player_names = players.groupBy(col("person_id").alias("player_id")).agg(
        F.max("display_first_last").alias("register_name")
    )
    return lookup_join(stat_lines, player_names, ["player_id"]).select(
        *keys, *value_cols, "register_name"
    )


def player_season_stats(player_games: DataFrame) -> DataFrame:
    """Compute per-game averages and shooting efficiency for each player and season id.

    Each metric uses only the games played in which all of its inputs are non-null. ``ts_pct`` is true shooting
    percentage: ``pts / (2 * (fga + 0.44 * fta))``.
    """
    stat_lines = dict_encoded_played_lines(
        player_games, ["season_id"], "pts", "reb", "ast", "fgm", "fga", "fta"
    )
    has_fg_inputs = expr("fgm IS NOT NULL AND fga IS NOT NULL")
    has_ts_inputs = expr("pts IS NOT NULL AND fga IS NOT NULL AND fta IS NOT NULL")
    return (
        stat_lines.filter(col("season_id").isNotNull())
        .groupBy("player_id", "season_id")
        .agg(
            count("*").alias("games"),
            F.sum("min").alias("total_min"),
            avg("pts").alias("ppg"),
            avg("reb").alias("rpg"),
            avg("ast").alias("apg"),
            try_divide(
                F.sum(when(has_fg_inputs, col("fgm"))),
                F.sum(when(has_fg_inputs, col("fga"))),
            ).alias("fg_pct"),
            try_divide(
                F.sum(when(has_ts_inputs, expr("100 * pts"))),
                F.sum(when(has_ts_inputs, expr("200 * fga + 88 * fta"))),
            ).alias("ts_pct"),
        )
    )


def player_opponent_splits(player_games: DataFrame) -> DataFrame:
    """Aggregate each player's games, wins and scoring by opponent and venue (home or away)."""
    return (
        dict_encoded_played_lines(player_games, ["matchup", "wl"], "pts")
        .withColumns(
            {"opponent": opponent(), "venue": when(is_home(), "home").otherwise("away")}
        )
        .filter(col("opponent").isNotNull())
        .groupBy("player_id", "opponent", "venue")
        .agg(
            count("*").alias("games"),
            count_if(col("wl") == "W").alias("wins"),
            avg("pts").alias("ppg"),
            F.max("pts").alias("best_pts"),
        )
    )


def _possession_margins(box_scores: DataFrame, keys: list[str]) -> DataFrame:
    valid_df = box_scores.filter(
        "team_id IS NOT NULL AND net_rating IS NOT NULL AND poss > 0"
    )
    deduplicated_df = greatest_per_key(
        valid_df, keys, ["poss", "net_rating", "game_date"]
    )
    return deduplicated_df.selectExpr(
        *keys, "game_date", "poss", "net_rating * poss AS margin"
    )


def on_off_ratings(player_advanced: DataFrame, team_advanced: DataFrame) -> DataFrame:
    """Compute each team's possession-weighted net rating per season with each player on and off the court."""
    join_keys = ["game_id", "team_id"]
    team_margins = _possession_margins(team_advanced, join_keys).selectExpr(
        *join_keys, "poss AS team_poss", "margin AS team_margin"
    )
    return (
        lookup_join(
            _possession_margins(player_advanced, ["player_id", *join_keys]),
            team_margins,
            join_keys,
            "inner",
        )
        .groupBy(
            season_start("game_date").alias("season_start"), "team_id", "player_id"
        )
        .agg(
            count("*").alias("games"),
            F.sum("poss").alias("on_poss"),
            expr("sum(team_poss - poss) AS off_poss"),
            expr("sum(margin) / sum(poss) AS on_net"),
            expr("sum(team_margin - margin) AS off_margin"),
        )
        .withColumn("off_net", expr("IF(off_poss > 0, off_margin / off_poss, NULL)"))
        .drop("off_margin")
    )
