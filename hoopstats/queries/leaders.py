"""Leaderboard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopstats.models import leaders
from hoopstats.operators.joins import union_all
from hoopstats.queries.inputs import empty_warehouse, read_player_games
from hoopstats.runtime import checkpointed, run_in_parallel
from hoopstats.sources.catalog import publish_table


def _publish_ranking(name: str, df: DataFrame) -> DataFrame:
    return publish_table(empty_warehouse(df.sparkSession), name, df).orderBy(
        "rank", "id"
    )


def total_pts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all players by career regular-season points."""
    return _publish_ranking(
        "total_pts", leaders.career_leaderboard(read_player_games(spark, folder), "pts")
    )


def total_ast(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all players by career regular-season assists."""
    return _publish_ranking(
        "total_ast", leaders.career_leaderboard(read_player_games(spark, folder), "ast")
    )


def total_reb(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all players by career regular-season rebounds."""
    return _publish_ranking(
        "total_reb", leaders.career_leaderboard(read_player_games(spark, folder), "reb")
    )


def total_stl(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all players by career regular-season steals."""
    return _publish_ranking(
        "total_stl", leaders.career_leaderboard(read_player_games(spark, folder), "stl")
    )


def total_blk(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all players by career regular-season blocks."""
    return _publish_ranking(
        "total_blk", leaders.career_leaderboard(read_player_games(spark, folder), "blk")
    )


def total_fg3m(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all players by career regular-season three-pointers."""
    return _publish_ranking(
        "total_fg3m",
        leaders.career_leaderboard(read_player_games(spark, folder), "fg3m"),
    )


def total_min(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all players by career regular-season minutes."""
    return _publish_ranking(
        "total_min", leaders.career_leaderboard(read_player_games(spark, folder), "min")
    )


def career_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven career leaderboards as separate tables and return their union."""
    warehouse = empty_warehouse(spark)
    leaderboards_df = checkpointed(
        leaders.career_leaderboards(read_player_games(spark, folder))
    )

    def publish_leaderboard(stat: str) -> DataFrame:
        published_df = publish_table(
            warehouse, f"total_{stat}", leaders.one_leaderboard(leaderboards_df, stat)
        )
        return published_df.selectExpr(f"'{stat}' AS stat", "*")

    return union_all(
        run_in_parallel(spark, publish_leaderboard, leaders.LEADERBOARD_STATS)
    )


def total_triple_doubles(spark: SparkSession, folder: str) -> DataFrame:
    """Rank players by career regular-season triple-doubles."""
    return _publish_ranking(
        "total_triple_doubles",
        leaders.total_triple_doubles(read_player_games(spark, folder)),
    )


def career_threes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 players by regular-season three-pointers."""
    return leaders.career_threes(read_player_games(spark, folder))


def big_three_games(spark: SparkSession, folder: str) -> DataFrame:
    """Count each player's games with five or more three-pointers."""
    return leaders.big_three_games(read_player_games(spark, folder))


def efficient_playoff_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 player names by number of 25-point playoff games on at least 50 percent shooting."""
    return leaders.efficient_playoff_games(read_player_games(spark, folder))


def playoff_triple_doubles(spark: SparkSession, folder: str) -> DataFrame:
    """Return player names with at least ten playoff triple-doubles."""
    return leaders.playoff_triple_doubles(read_player_games(spark, folder))


def period_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three in five statistics from 20 January 2021 through 20 January 2025."""
    return leaders.period_leaders(read_player_games(spark, folder))


def high_scoring_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 player names by number of 2,000-point regular seasons."""
    return leaders.high_scoring_seasons(read_player_games(spark, folder))


def season_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return every season's top ten in each leaderboard statistic."""
    return leaders.season_leaders(read_player_games(spark, folder))


def franchise_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's top ten regular-season scorers."""
    return leaders.franchise_leaders(read_player_games(spark, folder))
