"""Table schemas, used to read, create, validate and load each table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Attributes:
        types: SQL type of each column, in column order.
        required: Non-nullable columns, enforced on load.
        key: Primary key columns. Uniqueness is not enforced on load; the data tests report violations.
        era_by: Whether a fact table is sharded into eras by season or calendar year. None for an unpartitioned table.
    """

    name: str
    description: str
    types: dict[str, str]
    required: tuple[str, ...]
    key: tuple[str, ...]
    era_by: Literal["season", "year"] | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.types.items()
        )

    @property
    def is_fact(self) -> bool:
        """Whether this is a fact table, which is sharded by era and partitioned by ``game_date``."""
        return self.era_by is not None


def _columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


_GAME = {"game_id": "string", "game_date": "date"}
_SEASON = _columns_of_type("string", "season_id season_type")
_PLAYER = {"player_id": "bigint", "player_name": "string"}
_TEAM = {"team_id": "bigint"} | _columns_of_type(
    "string", "team_abbreviation team_name matchup wl"
)
_BOX_TEAM = {"team_id": "bigint"} | _columns_of_type(
    "string", "team_abbreviation team_city"
)

# Counting stats and shooting percentages.
_STAT_LINE = (
    {"fgm": "bigint", "fga": "bigint", "fg_pct": "double"}
    | {"fg3m": "bigint", "fg3a": "bigint", "fg3_pct": "double"}
    | {"ftm": "bigint", "fta": "bigint", "ft_pct": "double"}
    | _columns_of_type("bigint", "oreb dreb reb ast stl blk tov pf pts plus_minus")
)

# Precomputed ratings from the box-score feed.
_RATINGS = _columns_of_type(
    "double",
    """e_off_rating off_rating e_def_rating def_rating e_net_rating net_rating ast_pct ast_tov ast_ratio
    oreb_pct dreb_pct reb_pct tm_tov_pct efg_pct ts_pct usg_pct e_usg_pct e_pace pace pace_per40 pie""",
)

# Measures that have a ``<measure>_rank`` column in the detail feed.
_RANKED = """gp w l w_pct min fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct oreb dreb reb ast tov stl blk blka
    pf pfd pts plus_minus league_fantasy_pts dd2 td3 alt_fantasy_pts""".split()

PLAYER_GAMES = Table(
    name="player_games",
    description="Game log: one player in one game",
    types=(
        (_GAME | _SEASON | _PLAYER | _TEAM | {"min": "bigint"} | _STAT_LINE)
        | {"fantasy_pts": "double", "video_available": "boolean"}
    ),
    required=("game_id", "game_date", "season_type"),
    key=("game_id", "player_id"),
    era_by="season",
)

TEAM_GAMES = Table(
    name="team_games",
    description="Game log: one team in one game",
    types=_GAME
    | _SEASON
    | _TEAM
    | {"min": "bigint"}
    | _STAT_LINE
    | {"video_available": "boolean"},
    required=("game_id", "game_date", "season_type"),
    key=("game_id", "team_id"),
    era_by="season",
)

PLAYER_DETAIL = Table(
    name="player_detail",
    description="Detail feed: one player in one game, with fouls drawn, fantasy scores and ranks",
    types=(
        (
            _GAME
            | _columns_of_type("string", "game_ts season_year")
            | _SEASON
            | _PLAYER
            | _TEAM
            | {"min": "double"}
            | _STAT_LINE
        )
        | _columns_of_type("string", "nickname min_sec")
        | _columns_of_type("bigint", "blka pfd")
        | _columns_of_type("double", "league_fantasy_pts alt_fantasy_pts")
        | _columns_of_type("bigint", "dd2 td3 available_flag video_available")
        | {f"{measure}_rank": "bigint" for measure in _RANKED}
    ),
    required=(
        "game_id",
        "game_date",
        "game_ts",
        "season_type",
        "player_id",
        "player_name",
        "team_id",
        "team_abbreviation",
    ),
    key=("game_id", "player_id"),
    era_by="year",
)

PLAYER_ADVANCED = Table(
    name="player_advanced",
    description="Box score: the ratings of one player in one game",
    types=(
        (
            _GAME
            | _BOX_TEAM
            | _PLAYER
            | _columns_of_type("string", "nickname start_position comment min")
            | _RATINGS
        )
        | {"poss": "bigint"}
    ),
    required=("game_id", "game_date", "player_id"),
    key=("game_id", "player_id"),
    era_by="year",
)

TEAM_ADVANCED = Table(
    name="team_advanced",
    description="Box score: the ratings of one team in one game",
    types=(
        (_GAME | _BOX_TEAM | _columns_of_type("string", "team_name min") | _RATINGS)
        | {"e_tm_tov_pct": "double", "poss": "bigint"}
    ),
    required=("game_id", "game_date", "team_id"),
    key=("game_id", "team_id"),
    era_by="year",
)

PLAYERS = Table(
    name="players",
    description="The register of all players, as of its newest snapshot",
    types=(
        {"person_id": "bigint"}
        | _columns_of_type(
            "string", "display_first_last display_last_comma_first from_year to_year"
        )
        | {"rosterstatus": "bigint"}
        | _columns_of_type(
            "string",
            "games_played_flag otherleague_experience_ch playercode player_slug",
        )
        | {"team_id": "bigint"}
        | _columns_of_type(
            "string", "team_abbreviation team_city team_name team_code team_slug"
        )
    ),
    required=("person_id",),
    key=("person_id",),
)

GAME_LOGS = (PLAYER_GAMES, TEAM_GAMES)
FACTS = (*GAME_LOGS, PLAYER_DETAIL, PLAYER_ADVANCED, TEAM_ADVANCED)
TABLES = (*FACTS, PLAYERS)
