"""Definitions of the four feeds: landing paths, the JSON arrays in each file, and each array's target table."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from hoopstats.schemas import (
    PLAYER_ADVANCED,
    PLAYER_DETAIL,
    PLAYER_GAMES,
    PLAYERS,
    TEAM_ADVANCED,
    TEAM_GAMES,
    Table,
)

# The partition key in a game-log path that distinguishes player files from team files.
ENTITY_KEY = "player_or_team_abbreviation"


@dataclass(frozen=True, eq=False)
class Target:
    """Mapping from one record type in a feed to its target table.

    Attributes:
        entity: ``player`` or ``team``.
        array: Name of the JSON array that holds these records.
        path_code: The ``ENTITY_KEY`` value in the path, if the feed stores each entity in separate files.
        stamped: Columns added during staging because the source records do not include them.
        renamed: Column-to-field mapping for source fields that are not just the upper-cased column name.
        date_has_time: Whether the date field is followed by ``T`` and a time of day.
    """

    entity: str
    array: str
    table: Table
    path_code: str | None = None
    stamped: tuple[str, ...] = ()
    renamed: dict[str, str] = field(default_factory=dict)
    date_has_time: bool = False

    @property
    def fields(self) -> dict[str, str]:
        """Mapping from column name to source field name."""
        return {
            name: self.renamed.get(name, name.upper())
            for name in self.table.columns
            if name not in self.stamped
        }

    @property
    def declared_fields(self) -> list[str]:
        return list(dict.fromkeys(self.fields.values()))


@dataclass(frozen=True, eq=False)
class Feed:
    """A source of landed JSON files.

    Attributes:
        name: Name of the feed's landing table.
        folder: Top-level folder of the feed's paths.
        versioned_by: The path key whose value is shared by all versions of a file. If None, the full path is used.
    """

    name: str
    folder: str
    targets: tuple[Target, ...]
    versioned_by: str | None = None

    @property
    def arrays(self) -> list[str]:
        """The arrays that every readable file must have."""
        return list(dict.fromkeys(target.array for target in self.targets))

    def only(self, *targets: Target) -> Feed:
        """Return a copy of this feed restricted to the given targets."""
        return replace(self, targets=targets)


PLAYER_LOG = Target(
    "player", "LeagueGameLog", PLAYER_GAMES, path_code="P", stamped=("season_type",)
)
TEAM_LOG = Target(
    "team", "LeagueGameLog", TEAM_GAMES, path_code="T", stamped=("season_type",)
)
DETAIL = Target(
    "player",
    "PlayerGameLogs",
    PLAYER_DETAIL,
    stamped=("season_type",),
    renamed={"game_ts": "GAME_DATE"},
    date_has_time=True,
)
PLAYER_BOX = Target("player", "PlayerStats", PLAYER_ADVANCED, stamped=("game_date",))
TEAM_BOX = Target("team", "TeamStats", TEAM_ADVANCED, stamped=("game_date",))
REGISTER = Target("player", "CommonAllPlayers", PLAYERS)

GAME_LOG_FEED = Feed("game_log_files", "game_logs", (PLAYER_LOG, TEAM_LOG))
DETAIL_FEED = Feed("detail_files", "detail", (DETAIL,))
# A game may land under several paths, because the season and date in a box-score path are not reliable.
BOX_SCORE_FEED = Feed(
    "box_score_files", "box_scores", (PLAYER_BOX, TEAM_BOX), versioned_by="game_id"
)
REGISTER_FEED = Feed("player_files", "players", (REGISTER,))

FEEDS = (GAME_LOG_FEED, DETAIL_FEED, BOX_SCORE_FEED, REGISTER_FEED)
