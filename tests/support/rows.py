"""Helpers for building small test tables and landings and asserting on their rows."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoopstats.schemas import PLAYER_GAMES, TEAM_GAMES, Table
from hoopstats.sources.feeds import Feed

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}
_LANDING = pa.schema(
    {"path": pa.string(), "landed_at": pa.timestamp("us", "UTC"), "body": pa.string()}
)


def day(number: int) -> date:
    """Return a date in the 2024-25 season, where day 1 is 1 November."""
    return date(2024, 10, 31) + timedelta(number)


def timestamp_at(hour: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def to_arrow(source: Table | Feed, rows: Iterable[dict]) -> pa.Table:
    """Convert landings or table rows to Arrow. Table rows default to regular-season games with distinct IDs and dates."""
    if isinstance(source, Feed):
        return pa.Table.from_pylist(list(rows), _LANDING)
    defaults = {"season_id": "22024", "season_type": "Regular Season"}
    filled_rows = [
        {"game_id": f"{n:04d}", "game_date": day(n), **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        filled_rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in source.types.items()}),
    )


def make_dataframe(
    spark: SparkSession, source: Table | Feed, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(source, rows))


def player_rows(spark: SparkSession, rows: Iterable[dict], **shared) -> DataFrame:
    return make_dataframe(
        spark,
        PLAYER_GAMES,
        ({"player_id": 1, "min": 30, **shared, **row} for row in rows),
    )


def team_rows(spark: SparkSession, rows: Iterable[dict], **shared) -> DataFrame:
    return make_dataframe(
        spark, TEAM_GAMES, ({"team_id": 1, **shared, **row} for row in rows)
    )


def append_parquet_file(
    folder: Path, source: Table | Feed, rows: Iterable[dict] | pa.Table
) -> None:
    """Append one Parquet file to a table or feed in a dataset folder."""
    output_dir = folder / f"{source.name}.parquet"
    output_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else to_arrow(source, rows)
    pq.write_table(table, output_dir / f"{len(list(output_dir.iterdir()))}.parquet")


def landing(path: str, body: dict | str, hour: float = 0) -> dict:
    return {
        "path": path,
        "landed_at": timestamp_at(hour),
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def log_record(game_date: date, pts: object = 10, game: str = "001", **fields) -> dict:
    return {"GAME_ID": game, "GAME_DATE": game_date.isoformat(), "PTS": pts, **fields}


def log_file(
    records: list | str,
    season="2024-25",
    entity="P",
    kind="regular",
    part=0,
    hour: float = 0,
) -> dict:
    path = f"game_logs/season={season}/player_or_team_abbreviation={entity}/season_type={kind}/data-{part}.json"
    return landing(
        path, records if isinstance(records, str) else {"LeagueGameLog": records}, hour
    )


def box_file(
    game: str, player_ids: Iterable[int], hour: float = 0, path_date: str = "2024-01-01"
) -> dict:
    player_stats = [
        {"GAME_ID": game, "PLAYER_ID": player_id} for player_id in player_ids
    ]
    body = {
        "PlayerStats": player_stats,
        "TeamStats": [{"GAME_ID": game, "TEAM_ID": 1}] if player_stats else [],
    }
    return landing(
        f"box_scores/season=2024-25/game_date={path_date}/game_id={game}/data.json",
        body,
        hour,
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(df: DataFrame, columns: str, *expected: tuple) -> None:
    """Assert that the space-separated columns hold exactly the expected rows, in any order."""
    actual = collect_tuples(df, *columns.split())
    assert Counter(actual) == Counter(
        expected
    ), f"{sorted(actual, key=repr)} != {sorted(expected, key=repr)}"


def data_files(folder: str) -> set[Path]:
    """Return all data files under a folder. Spark names each new file uniquely, so a rewrite changes the set."""
    return set(Path(folder).rglob("part-*"))
