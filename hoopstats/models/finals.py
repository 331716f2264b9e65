"""Finals matchups, games and records.

The logs do not flag finals games. The finalists are inferred from the winner and loser on each season's last
playoff date, and all playoff games between those teams in that season are treated as the finals.

These models are published as views, so each is defined as a ``Select``: pass DataFrames to get a DataFrame.
"""

from __future__ import annotations

from hoopstats.functions.matchups import matchup_variants_sql
from hoopstats.functions.seasons import SEASON_ID_LABEL
from hoopstats.functions.sql import Select, literal
from hoopstats.functions.stat_lines import IN_PLAYOFFS, PLAYED, per_game_sql
from hoopstats.models.base import TOP_RANKS, player_totals, podiums

FINALS_STATS = ("pts", "ast", "reb", "blk", "stl", "fgm", "fg3m", "ftm")

_MATCHUP_VARIANTS = matchup_variants_sql("winner", "loser")
_GAMES_PLAYED_SQL = f"count_if({PLAYED})"


@Select
def final_game_dates(team_games: str) -> str:
    """Return the last playoff date for each season id."""
    return f"""
        SELECT season_id, max(game_date) AS final_game_date
        FROM {team_games} WHERE {IN_PLAYOFFS}
        GROUP BY season_id ORDER BY season_id"""


@Select
def final_matchups(team_games: str, final_dates: str) -> str:
    """Return the ``winner`` and ``loser`` on each of the :func:`final_game_dates`.

    Each is the maximum team abbreviation with that result if several games share the date, or ``''`` if no team has
    that result. The dates are safe to broadcast because there is at most one row per calendar day.
    """
    return f"""
        SELECT /*+ BROADCAST(dates) */
               max(season_id) AS season_id,
               max(IF(wl = 'W', team_abbreviation, '')) AS winner,
               max(IF(wl = 'L', team_abbreviation, '')) AS loser
        FROM {team_games}
        LEFT SEMI JOIN (SELECT DISTINCT final_game_date FROM {final_dates}) dates ON game_date = final_game_date
        GROUP BY game_date ORDER BY season_id, game_date"""


@Select
def series_rows(game_log: str, matchups: str) -> str:
    """Filter a player or team log to the rows that belong to one of the :func:`final_matchups`.

    There is at most one matchup per calendar day, so the matchups are broadcast to avoid shuffling the log.
    """
    return f"""
        SELECT /*+ BROADCAST(wanted) */ log.*
        FROM {game_log} log
        JOIN (SELECT season_id, explode_outer({_MATCHUP_VARIANTS}) AS matchup FROM {matchups}) wanted
            ON log.season_id = wanted.season_id AND log.matchup = wanted.matchup
        WHERE {IN_PLAYOFFS}"""


@Select
def final_games(game_log: str, matchups: str, newest_first: bool = False) -> str:
    """Return :func:`series_rows` plus an all-null row for each unmatched matchup, optionally sorted by season."""
    matched_sql = series_rows.sql(game_log, matchups)
    # The matched variants are a subset of those already broadcast, so they are also safe to broadcast.
    union_sql = f"""
        SELECT *, season_id AS series FROM ({matched_sql})
        UNION ALL
        SELECT /*+ BROADCAST(seen) */ blank.*, finals.season_id
        FROM {matchups} finals
        LEFT ANTI JOIN (SELECT DISTINCT season_id, matchup FROM ({matched_sql})) seen
            ON finals.season_id = seen.season_id AND array_contains({_MATCHUP_VARIANTS}, seen.matchup)
        LEFT JOIN (SELECT * FROM {game_log} LIMIT 0) blank ON false"""
    if not newest_first:
        return f"SELECT * EXCEPT (series) FROM ({union_sql})"
    # A global sort samples its input first; shuffling the few matched rows avoids a second scan of the log. Using
    # the partition id as a tiebreaker spreads duplicate rows across partitions.
    return f"""
        SELECT * EXCEPT (series) FROM (SELECT /*+ REBALANCE */ * FROM ({union_sql}))
        ORDER BY series DESC, game_id, spark_partition_id()"""


@Select
def active_finals_veterans(
    finals: str, player_games: str, min_games: int = 10, season_id: str = "22024"
) -> str:
    """Return players with at least ``min_games`` finals games whose name appears in the given season.

    The join key is the player name, so a retired player who shares a name with an active player is also included.
    """
    return f"""
        SELECT DISTINCT name, games
        FROM ({player_totals.sql(finals, games=_GAMES_PLAYED_SQL)})
        LEFT SEMI JOIN (
            SELECT DISTINCT player_name FROM {player_games}
            WHERE season_id = {literal(season_id)} AND player_id IS NOT NULL
        ) ON name = player_name
        WHERE games >= {min_games:d} ORDER BY games DESC, name"""


@Select
def finals_shot_volume(finals: str, min_fga: int = 150) -> str:
    """Return players with at least ``min_fga`` field goal attempts in a single finals series."""
    return f"""
        SELECT {SEASON_ID_LABEL} AS season, name, total_fga, games
        FROM ({player_totals.sql(finals, ["player_id", "season_id"], total_fga="sum(fga)", games=_GAMES_PLAYED_SQL)})
        WHERE total_fga >= {min_fga:d} ORDER BY total_fga DESC, season_id, player_id"""


@Select
def finals_leaders(finals: str) -> str:
    """Return one row with the all-time top three player names for each of the ``FINALS_STATS``.

    Unfilled ranks default to ``''`` and 0. If the input is empty, every column is null.
    """
    select_exprs = []
    for stat in FINALS_STATS:
        for rank in TOP_RANKS:
            condition = f"stat = '{stat}' AND place = {rank}"
            select_exprs.append(
                f"max(IF({condition}, player_name, '')) AS top{rank}_{stat}"
            )
            select_exprs.append(f"max(IF({condition}, total, 0)) AS {stat}{rank}")
    return (
        f"SELECT {', '.join(select_exprs)} FROM ({podiums.sql(finals, FINALS_STATS)})"
    )


@Select
def team_finals_ppg(finals: str, team: str = "BOS", k: int = 15) -> str:
    """Return a team's top ``k`` players by points per finals game. Those who never played get null and sort last."""
    totals_sql = player_totals.sql(
        finals,
        where=f"team_abbreviation = {literal(team)}",
        pts="sum(pts)",
        games=_GAMES_PLAYED_SQL,
    )
    return f"""
        SELECT name, {per_game_sql("pts", "games")} AS ppg FROM ({totals_sql})
        ORDER BY ppg DESC, player_id NULLS LAST LIMIT {k:d}"""


@Select
def team_finals_threes(finals: str, team: str = "BOS") -> str:
    """Return all of a team's finals players, ordered by three-pointers made."""
    totals_sql = player_totals.sql(
        finals, where=f"team_abbreviation = {literal(team)}", total_fg3m="sum(fg3m)"
    )
    return f"SELECT player_id, name AS player_name, total_fg3m FROM ({totals_sql}) ORDER BY total_fg3m DESC, player_id"
