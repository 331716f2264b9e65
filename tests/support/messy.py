"""Generate a small random dataset with far more data quality issues than real feeds.

IDs, names and dates come from small ranges to produce many ties, duplicate names and duplicate keys. Any optional
value may be null, and counts may be negative. All names, error messages and malformed bodies are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

from hoopstats.functions.seasons import label_of, season_of
from hoopstats.schemas import (
    PLAYER_ADVANCED,
    PLAYER_DETAIL,
    PLAYER_GAMES,
    PLAYERS,
    TEAM_ADVANCED,
    TEAM_GAMES,
    Table,
)
from hoopstats.sources import feeds
from hoopstats.sources.feeds import Feed, Target
from support.rows import append_parquet_file, landing

_TEAMS = {7_000_000_000: "BOS", 7_000_000_001: "AAA", 7_000_000_002: "zz9"}
_PLAYER_IDS = [-5, 0, *range(2**60, 2**60 + 6)]
_NAMES = [
    "Ann Lee",
    "Ann Lee",
    "ANN LEE ",
    "Zoë Ü",
    "Zoë Ü",
    "\U0001d400 Bold",
    "Ａ Wide",
    "",
    "O'Hara",
]
# Each period spans a date boundary that affects a job or model.
_PERIOD_STARTS = [
    date(1996, 9, 26),
    date(1999, 12, 27),
    date(2000, 9, 26),
    date(2021, 1, 15),
    date(2024, 10, 23),
]
_BROKEN_BODIES = [
    "",
    " ",
    "null",
    "[]",
    "17",
    "{}",
    '{"error": "try later"}',
    "<html>closed</html>",
    "{'a': 1}",
]
_INVALID_VALUES = ["", "n/a", 12.5, [1], {"a": 1}, "2024-02-30", 2**63]


class _Generator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def row(self, table: Table, **overrides) -> dict:
        generators = {
            "bigint": lambda: self.random.choice([-1, 0, 1, 5, 10, 10, 12, 40]),
            "double": lambda: self.random.choice([0.0, -0.0, 0.25, 0.5, -3.5]),
            "string": lambda: self.random.choice(
                ["", "33:27", "33.000000:27", "1234:00", "5:7", "5:07\n"]
            ),
            "boolean": lambda: self.chance(0.5),
        }
        row = {
            name: overrides[name] if name in overrides else generators[dtype]()
            for name, dtype in table.types.items()
        }
        return {
            name: (
                None if name not in table.required and self.chance(0.04) else row[name]
            )
            for name in row
        }

    def sides(self, game_number: int) -> list[dict]:
        game_date = self.random.choice(_PERIOD_STARTS) + timedelta(
            self.random.choice([*range(10), 70, 129])
        )
        is_playoffs = self.chance(0.5)
        game = {
            "game_id": f"{game_number:06d}",
            "season_id": (
                f"{4 if is_playoffs else 2}{season_of(game_date)}"
                if self.chance(0.96)
                else "4x"
            ),
            "season_type": (
                "Pre Season"
                if self.chance(0.03)
                else "Playoffs" if is_playoffs else "Regular Season"
            ),
            "season_year": label_of(season_of(game_date)),
            "game_ts": f"{game_date}T00:00:00",
        }
        home, away = self.random.sample(list(_TEAMS), 2)
        results = self.random.choice(["WL", "LW"] * 8 + ["WW", "wl"])
        return [
            {
                **game,
                "game_date": game_date + timedelta(self.chance(0.04)),
                "team_id": team,
                "team_abbreviation": _TEAMS[team],
                "team_name": self.random.choice(["Club", "Club", "CLUB"]),
                "matchup": _TEAMS[team]
                + (separator if self.chance(0.95) else separator.strip())
                + _TEAMS[opponent],
                "wl": result,
            }
            for (team, separator, opponent), result in zip(
                [(home, " vs. ", away), (away, " @ ", home)], results
            )
        ]

    def lines(self, team_game: dict) -> list[dict]:
        player_indices = self.random.choices(
            range(len(_PLAYER_IDS)),
            [6, 6, 6, 2, 1, 1, 1, 1],
            k=self.random.randrange(6),
        )
        return [
            {
                **team_game,
                "player_id": _PLAYER_IDS[index]
                + (season_of(team_game["game_date"]) * 10 if index > 5 else 0),
                "player_name": (
                    _NAMES[index] if self.chance(0.97) else self.random.choice(_NAMES)
                ),
                "pts": self.random.choice(
                    [-300, 0, 19, 20, 20, 25, 25, 30, 30, 45, 45, 300, 1100]
                ),
                "fga": self.random.choice([0, 10, 25, 75]),
                # Random counts are rarely consistent. Nulling these columns lets a row pass the arithmetic checks.
                **dict.fromkeys(
                    ("fgm", "fg3m", "ftm", "oreb") if self.chance(0.4) else ()
                ),
            }
            for index in player_indices
        ]

    def table(
        self, table: Table, base_rows: list[dict], sample_fraction: float = 0.97
    ) -> list[dict]:
        rows = [
            self.row(table, **base_row)
            for base_row in base_rows
            if self.chance(sample_fraction)
        ]
        rows += self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def record(self, target: Target, row: dict) -> dict:
        record = {}
        for column, field in target.fields.items():
            value = (
                row[column].isoformat()
                if isinstance(row[column], date)
                else row[column]
            )
            if type(value) is int and abs(value) < 2**50:
                value = self.random.choice([value, value, float(value), str(value)])
            if target.table.types[column] != "string" and self.chance(0.003):
                value = self.random.choice(_INVALID_VALUES)
            if not self.chance(0.005):
                record[field.lower() if self.chance(0.002) else field] = value
        return record

    def landings(
        self, path: str, rows_by_target: dict[Target, list[dict]]
    ) -> list[dict]:
        """Generate one to three versions of a file, randomly corrupting or duplicating some of them."""
        versions = []
        for hour in self.random.sample([0, 0.5, 1, 800], self.random.randint(1, 3)):
            body = {
                target.array: [
                    self.record(target, row) for row in rows if self.chance(0.9)
                ]
                for target, rows in rows_by_target.items()
            }
            text = json.dumps(
                body,
                indent=self.random.choice([None, 1]),
                ensure_ascii=self.chance(0.5),
            )
            corrupt_bodies = [
                text[:-1],
                text + "}",
                f"[{text}]",
                json.dumps({name: [None] for name in body}),
            ]
            if self.chance(0.25):
                text = self.random.choice(
                    [
                        *corrupt_bodies,
                        *_BROKEN_BODIES,
                        json.dumps({name: [] for name in body}),
                    ]
                )
            versions += [landing(path, text, hour)] * self.random.choice([1, 1, 2])
        return versions

    def season_files(self, folder: str, target: Target, rows: list[dict]) -> list[dict]:
        rows_by_path: dict[str, list[dict]] = {}
        for row in rows:
            season = label_of(
                season_of(
                    row["game_date"] - timedelta(self.random.choice([0, 0, 0, 40]))
                )
            )
            entity_partition = (
                f"/{feeds.ENTITY_KEY}={target.path_code}" if target.path_code else ""
            )
            season_type = "playoffs" if row["season_type"] == "Playoffs" else "regular"
            path = f"{folder}/season={season}{entity_partition}/season_type={season_type}/data-{self.random.randrange(2)}.json"
            rows_by_path.setdefault(path, []).append(row)
        return [
            version
            for path, file_rows in rows_by_path.items()
            for version in self.landings(path, {target: file_rows})
        ]

    def box_files(self, team_games: list[dict], player_games: list[dict]) -> list[dict]:
        files = []
        for game_id in sorted({row["game_id"] for row in team_games}):
            rows_by_target = {
                feeds.PLAYER_BOX: [
                    self.row(PLAYER_ADVANCED, **row)
                    for row in player_games
                    if row["game_id"] == game_id
                ],
                feeds.TEAM_BOX: [
                    self.row(TEAM_ADVANCED, **row)
                    for row in team_games
                    if row["game_id"] == game_id
                ],
            }
            path_id = game_id if self.chance(0.95) else game_id.lstrip("0")
            for path_day in range(1, self.random.choice([1, 2, 2, 2, 3])):
                path = f"box_scores/season=2024-25/game_date=2024-01-0{path_day}/game_id={path_id}/data.json"
                files += self.landings(path, rows_by_target)
        return files


def messy_rows(seed: int, games: int = 220) -> dict[Table | Feed, list[dict]]:
    """Generate rows for all six tables and landings for all four feeds."""
    generator = _Generator(seed)
    team_games = [
        row
        for game_number in range(1, games + 1)
        for row in generator.sides(game_number)
    ]
    player_games = [
        row for team_game in team_games for row in generator.lines(team_game)
    ]
    players = [
        {
            "person_id": person_id,
            "display_first_last": name,
            "to_year": year,
            "team_id": 0,
            "rosterstatus": 1,
        }
        for person_id, name in zip(_PLAYER_IDS[1:], _NAMES)
        for year in generator.random.sample(["2024", "1999", " 2024"], 2)
    ]
    tables = {
        PLAYER_GAMES: generator.table(PLAYER_GAMES, player_games),
        TEAM_GAMES: generator.table(TEAM_GAMES, team_games),
        PLAYER_DETAIL: generator.table(PLAYER_DETAIL, player_games, 0.7),
        PLAYER_ADVANCED: generator.table(PLAYER_ADVANCED, player_games, 0.5),
        TEAM_ADVANCED: generator.table(TEAM_ADVANCED, team_games, 0.5),
        PLAYERS: generator.table(PLAYERS, players),
    }
    return tables | {
        feeds.GAME_LOG_FEED: [
            version
            for target in feeds.GAME_LOG_FEED.targets
            for version in generator.season_files(
                "game_logs", target, tables[target.table]
            )
        ],
        feeds.DETAIL_FEED: generator.season_files(
            "detail", feeds.DETAIL, generator.table(PLAYER_DETAIL, player_games)
        ),
        feeds.BOX_SCORE_FEED: generator.box_files(team_games, player_games),
        feeds.REGISTER_FEED: [
            version
            for part in (9, 10, 11)
            for version in generator.landings(
                f"players/init-{part}.json",
                {feeds.REGISTER: generator.table(PLAYERS, players)},
            )
        ],
    }


def write_messy_dataset(folder: Path, seed: int) -> Path:
    for source, rows in messy_rows(seed).items():
        append_parquet_file(folder, source, rows)
    return folder
