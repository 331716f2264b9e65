"""Input readers and temporary warehouses used by the queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopstats.jobs.intake import LoadRules
from hoopstats.operators.joins import union_all
from hoopstats.quality.landed import Landings
from hoopstats.runtime import scratch_folder
from hoopstats.schemas import PLAYER_GAMES, TEAM_GAMES, Table
from hoopstats.sources.datasets import Dataset, TableSource
from hoopstats.sources.feeds import FEEDS, Feed, Target
from hoopstats.sources.warehouse import LayeredWarehouse, Warehouse

# Default as-of date for queries, which never read the system clock.
AS_OF = date(2025, 3, 1)
# Data loss is harmless in a temporary warehouse, so its loads continue regardless of which files have landed.
LENIENT_RULES = LoadRules(allow_lost_files=True)


def source(spark: SparkSession, folder: str) -> TableSource:
    """Open the folder as a warehouse if it is a warehouse root, otherwise as a dataset of exported tables."""
    return (
        Warehouse.open(spark, folder)
        if Warehouse.exists(spark, folder)
        else Dataset(spark, folder)
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from the folder."""
    return [source(spark, folder).read(table) for table in tables]


def read_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``player_games`` from the folder."""
    return source(spark, folder).read(PLAYER_GAMES)


def read_team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``team_games`` from the folder."""
    return source(spark, folder).read(TEAM_GAMES)


def read_landings(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read one feed's landings from the folder."""
    return Dataset(spark, folder).landings(feed)


def read_all_landings(
    spark: SparkSession, folder: str, feeds: Iterable[Feed] = FEEDS
) -> Landings:
    """Read the folder's landings, keyed by feed."""
    return {feed: read_landings(spark, folder, feed) for feed in feeds}


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse in shared scratch space, seeded with the folder's tables."""
    return LayeredWarehouse(
        spark, scratch_folder(spark, "warehouse"), Dataset(spark, folder)
    )


def new_database_name() -> str:
    """Generate a unique catalog database name for a temporary warehouse."""
    return f"hoopstats_{uuid.uuid4().hex}"


def union_by_entity(
    feed: Feed, read_target: Callable[[Target], DataFrame]
) -> DataFrame:
    """Union the rows of a feed's targets, adding an ``entity`` column that identifies the target."""
    return union_all(
        read_target(target).select(lit(target.entity).alias("entity"), "*")
        for target in feed.targets
    )
