"""Jobs that refresh the player register and build its change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from hoopstats.jobs.intake import LoadRules, intake, check_snapshot_present
from hoopstats.operators.ranking import greatest_per_key
from hoopstats.schemas import PLAYERS
from hoopstats.sources.catalog import publish_table
from hoopstats.sources.conform import conform
from hoopstats.sources.feeds import REGISTER, REGISTER_FEED
from hoopstats.sources.landings import file_records, readable_landings
from hoopstats.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("display_first_last", "team_id", "rosterstatus")


def refresh_players(
    landings: DataFrame, warehouse: Warehouse, rules: LoadRules = LoadRules()
) -> None:
    """Overwrite the register with the valid records from the current snapshot files, including duplicates."""
    if not rules.allow_lost_files:
        check_snapshot_present(landings, warehouse.read(PLAYERS), PLAYERS.name)
    with intake(warehouse, landings, REGISTER_FEED, rules) as batch:
        warehouse.replace(PLAYERS, batch.rows(REGISTER))


def player_history(landings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's name, team and roster status from all snapshots.

    Each numbered version is valid from the landing where it first appears until the next version. Absence from a
    snapshot is not a change. Records are deduplicated by player and landing time before the window sort.
    """
    records = conform(
        file_records(readable_landings(landings, REGISTER_FEED), REGISTER_FEED),
        REGISTER,
    )
    player_window = Window.partitionBy("person_id").orderBy("landed_at")
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        greatest_per_key(records, ["person_id", "landed_at"], ["path", "position"])
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(player_window)),
        )
        .filter("changed")
        .select(
            "person_id",
            row_number().over(player_window).cast("bigint").alias("version"),
            *TRACKED_COLUMNS,
            col("landed_at").alias("valid_from"),
            lead("landed_at").over(player_window).alias("valid_to"),
        )
    )


def publish_player_history(
    landings: DataFrame, warehouse: Warehouse, database: str | None = None
) -> DataFrame:
    """Rebuild the ``player_history`` table and return it."""
    return publish_table(
        warehouse, "player_history", player_history(landings), database
    )
