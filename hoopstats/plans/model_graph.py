"""Model registry and dependency graph: each model's inputs, description and materialisation type."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from hoopstats.functions.sql import Select
from hoopstats.models import finals, leaders, records, streaks


@dataclass(frozen=True)
class Model:
    """A model definition. ``build`` takes one argument per name in ``inputs``, each a game log or another model.

    For a view, ``build`` is a ``Select`` that reads only published inputs. An ``intermediate`` model is computed once
    for its downstream tables but is not published.
    """

    kind: Literal["table", "view", "intermediate"]
    build: Callable[..., DataFrame] | Select
    inputs: tuple[str, ...]
    description: str


_PLAYERS = ("player_games",)
_TEAMS = ("team_games",)
_FINALS = ("final_player_games",)
_STAT_NAMES = {
    "pts": "points",
    "ast": "assists",
    "reb": "rebounds",
    "stl": "steals",
    "blk": "blocks",
    "fg3m": "threes made",
    "min": "minutes",
}

MODELS: Mapping[str, Model] = {
    "career_leaderboards": Model(
        "intermediate",
        leaders.career_leaderboards,
        _PLAYERS,
        "all career totals, ranked",
    ),
    **{
        f"total_{stat}": Model(
            "table",
            partial(leaders.one_leaderboard, stat=stat),
            ("career_leaderboards",),
            f"total {name}",
        )
        for stat, name in _STAT_NAMES.items()
    },
    "total_triple_doubles": Model(
        "table", leaders.total_triple_doubles, _PLAYERS, "total triple-doubles"
    ),
    "dominant_playoff_runs": Model(
        "table", records.dominant_playoff_runs, _PLAYERS, "great all-round playoff runs"
    ),
    "final_game_dates": Model(
        "view", finals.final_game_dates, _TEAMS, "each season's last playoff date"
    ),
    "final_matchups": Model(
        "view",
        finals.final_matchups,
        (*_TEAMS, "final_game_dates"),
        "champions and runners-up",
    ),
    "final_player_games": Model(
        "view",
        finals.final_games,
        (*_PLAYERS, "final_matchups"),
        "player rows of all finals",
    ),
    "final_team_games": Model(
        "view",
        finals.final_games,
        (*_TEAMS, "final_matchups"),
        "team rows of all finals",
    ),
    "active_finals_veterans": Model(
        "view",
        finals.active_finals_veterans,
        (*_FINALS, *_PLAYERS),
        "active players with ten finals games",
    ),
    "finals_shot_volume": Model(
        "view",
        finals.finals_shot_volume,
        _FINALS,
        "150 shots or more in one final series",
    ),
    "finals_leaders": Model(
        "view",
        finals.finals_leaders,
        _FINALS,
        "all-time finals top three in eight statistics",
    ),
    "team_finals_ppg": Model(
        "view",
        finals.team_finals_ppg,
        _FINALS,
        "one team's best scorers per finals game",
    ),
    "team_finals_threes": Model(
        "view",
        finals.team_finals_threes,
        _FINALS,
        "one team's players by finals threes",
    ),
    "career_threes": Model(
        "view", leaders.career_threes, _PLAYERS, "top 20 by regular-season threes"
    ),
    "big_three_games": Model(
        "view",
        leaders.big_three_games,
        _PLAYERS,
        "games with five threes or more, per player",
    ),
    "efficient_playoff_games": Model(
        "view",
        leaders.efficient_playoff_games,
        _PLAYERS,
        "top 20 by 25-point playoff games on half their shots",
    ),
    "playoff_triple_doubles": Model(
        "view", leaders.playoff_triple_doubles, _PLAYERS, "ten playoff triple-doubles"
    ),
    "period_leaders": Model(
        "view",
        leaders.period_leaders,
        _PLAYERS,
        "top three in five statistics over four years",
    ),
    "high_scoring_seasons": Model(
        "view", leaders.high_scoring_seasons, _PLAYERS, "top 20 by 2,000-point seasons"
    ),
    "teammate_triple_doubles": Model(
        "view",
        records.teammate_triple_doubles,
        _PLAYERS,
        "teammates with 20-point triple-doubles in one game",
    ),
    "rookie_playoff_points": Model(
        "view",
        records.rookie_playoff_points,
        _PLAYERS,
        "rookies with 85 playoff points",
    ),
    "opening_win_streaks": Model(
        "view", streaks.opening_win_streaks, _TEAMS, "unbeaten starts to a season"
    ),
}


def resolve_model_dependencies(
    selected: Iterable[str], models: Mapping[str, Model] = MODELS
) -> dict[str, list[str]]:
    """Map each selected model and each of its transitive dependencies to its direct upstream models."""
    dependencies: dict[str, list[str]] = {}
    pending = list(selected)
    while pending:
        name = pending.pop()
        if name not in models:
            raise ValueError(f"there is no model named {name}")
        if name not in dependencies:
            dependencies[name] = [
                source for source in models[name].inputs if source in models
            ]
            pending += dependencies[name]
    return dependencies
