"""Player identity resolution: name conflicts and missing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lower, trim

from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import checkpointed


def find_name_conflicts(player_games: DataFrame) -> DataFrame:
    """Return pairs of id and exact name where the name maps to multiple ids or the id has multiple spellings.

    Models that group by name incorrectly merge or split these players.
    """
    pairs_df = checkpointed(
        player_games.filter("player_id IS NOT NULL AND player_name IS NOT NULL")
        .groupBy("player_id", "player_name")
        .agg(
            count_distinct("game_id").alias("games"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    id_counts_df = pairs_df.groupBy("player_name").agg(
        count("*").alias("ids_with_name")
    )
    name_counts_df = pairs_df.groupBy("player_id").agg(count("*").alias("names_of_id"))
    return (
        lookup_join(
            lookup_join(pairs_df, id_counts_df, ["player_name"]),
            name_counts_df,
            ["player_id"],
        )
        .filter("ids_with_name > 1 OR names_of_id > 1")
        .select(
            "player_id",
            "player_name",
            "ids_with_name",
            "names_of_id",
            "games",
            "first_date",
            "last_date",
        )
    )


def recover_player_ids(player_games: DataFrame) -> DataFrame:
    """Find candidate ids for rows with a null player id, matching on season, team and trimmed, lowercased name.

    ``proposed_id`` is set only when there is exactly one candidate.
    """
    join_keys = ["team_id", "season_id", "plain_name"]
    normalized_df = player_games.withColumn("plain_name", lower(trim("player_name")))
    ids_df = normalized_df.select(*join_keys, "player_id").dropna()
    candidates_df = ids_df.groupBy(*join_keys).agg(
        count_distinct("player_id").alias("ids"), F.min("player_id").alias("id")
    )
    return lookup_join(
        normalized_df.filter("player_id IS NULL"), candidates_df, join_keys
    ).selectExpr(
        "game_id",
        "team_id",
        "player_name",
        "coalesce(ids, 0) AS candidates",
        "IF(ids = 1, id, NULL) AS proposed_id",
    )
