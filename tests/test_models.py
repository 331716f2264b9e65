"""Hand-computed test cases for each model's business rules, plus checks on result ordering."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from hoopstats.functions.seasons import SEASON_ID_LABEL, era_of_day, label_of, season_of
from hoopstats.models import finals, leaders, marts, records, standings, streaks
from hoopstats.queries.index import all_queries
from hoopstats.schemas import PLAYER_ADVANCED, PLAYER_DETAIL, PLAYERS, TEAM_ADVANCED
from support.rows import (
    assert_rows,
    day,
    make_dataframe,
    collect_tuples,
    player_rows,
    team_rows,
)

PLAYOFF_SEASON_FIELDS = {"season_type": "Playoffs", "season_id": "42024"}
TRIPLE_DOUBLE_STATS = {"pts": 20, "reb": 10, "ast": 10}


def make_playoff_game_rows(day_number: int, winner: str, loser: str) -> list[dict]:
    game = {
        **PLAYOFF_SEASON_FIELDS,
        "game_id": f"{day_number}{winner}",
        "game_date": day(day_number),
    }
    return [
        {
            **game,
            "team_abbreviation": winner,
            "matchup": f"{winner} vs. {loser}",
            "wl": "W",
        },
        {
            **game,
            "team_abbreviation": loser,
            "matchup": f"{loser} @ {winner}",
            "wl": "L",
        },
    ]


def make_team_game_log(spark, *games: tuple[int, int], **shared):
    """Build a team game log from (winner, loser) pairs, with one 90-80 game per consecutive day."""
    team_scores = [
        (n, team, pts)
        for n, game in enumerate(games, 1)
        for team, pts in zip(game, (90, 80))
    ]
    rows = [
        {"game_id": str(n), "game_date": day(n), "team_id": team, "pts": pts}
        for n, team, pts in team_scores
    ]
    return team_rows(spark, rows, **shared)


def get_final_matchups(team_games_df):
    return finals.final_matchups(team_games_df, finals.final_game_dates(team_games_df))


def test_seasons_start_in_october_and_era_definitions_differ_in_early_2000(spark):
    dates = [date(2000, 2, 1), date(2000, 9, 30), date(2000, 10, 1), date(2010, 1, 15)]
    df = marts.with_season(
        team_rows(spark, [{"game_date": game_date} for game_date in dates])
    )
    assert collect_tuples(
        df.select(
            "season", era_of_day("game_date", "season"), era_of_day("game_date", "year")
        )
    ) == [
        ("1999-00", "B2000", "A2000"),
        ("1999-00", "B2000", "A2000"),
        ("2000-01", "A2000", "A2000"),
        ("2009-10", "A2000", "A2000"),
    ]
    assert [label_of(season_of(game_date)) for game_date in dates] == [
        "1999-00",
        "1999-00",
        "2000-01",
        "2009-10",
    ]


def test_season_label_requires_five_digit_season_id(spark):
    df = team_rows(
        spark,
        [
            {"season_id": season_id}
            for season_id in ("41999", "4199", "4199x", "41999\n", None)
        ],
    )
    assert collect_tuples(df.selectExpr(SEASON_ID_LABEL)) == [
        ("1999-00",),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


def test_leaderboard_ranks_ties_equally_and_nulls_last(spark):
    df = player_rows(
        spark,
        [{"player_id": n, "pts": pts} for n, pts in enumerate([30, 30, 10, None])],
    )
    assert_rows(
        leaders.career_leaderboard(df, "pts"),
        "rank total",
        (1, 30),
        (1, 30),
        (3, 10),
        (4, None),
    )


def test_leaderboard_accepts_column_expression(spark):
    df = player_rows(
        spark,
        [
            {"stl": 1, "blk": 2},
            {"stl": 3, "blk": 4},
            {**PLAYOFF_SEASON_FIELDS, "stl": 9, "blk": 9},
        ],
    )
    assert_rows(
        leaders.career_leaderboard(df, col("stl") + col("blk")),
        "rank id total",
        (1, 1, 10),
    )


def test_same_name_players_are_merged_only_when_grouping_by_name(spark):
    df = player_rows(
        spark,
        [{"player_id": 1}, {"player_id": 2}],
        player_name="A",
        pts=25,
        fg_pct=0.5,
        **PLAYOFF_SEASON_FIELDS,
    )
    assert collect_tuples(leaders.efficient_playoff_games(df)) == [("A", 2)]
    assert collect_tuples(leaders.big_three_games(df)) == [(1, "A", 0), (2, "A", 0)]


def test_negative_minutes_count_as_game_played_only_in_career_threes(spark):
    rows = [{"min": minutes} for minutes in (30, 0, None, -1)]
    assert_rows(
        leaders.career_threes(player_rows(spark, rows)), "total_games_played", (2,)
    )
    playoff_df = player_rows(
        spark, rows, **TRIPLE_DOUBLE_STATS, **PLAYOFF_SEASON_FIELDS
    )
    assert_rows(
        leaders.playoff_triple_doubles(playoff_df, min_count=4),
        "triple_double games",
        (4, 1),
    )


def test_steals_and_null_stats_do_not_count_toward_triple_doubles(spark):
    df = player_rows(
        spark, [{}, {"ast": 9, "stl": 10}, {"reb": None}], pts=10, reb=10, ast=10
    )
    assert_rows(leaders.total_triple_doubles(df), "triple_double_count", (1,))


def test_period_leaders_use_inclusive_dates_and_leave_unfilled_ranks_null(spark):
    df = player_rows(spark, [{"pts": 10**n} for n in range(4)], player_name="A")
    result_df = leaders.period_leaders(df, day(2), day(3))
    assert_rows(
        result_df, "top_scorer total_pts top_scorer2 total_pts2", ("A", 110, None, None)
    )


def test_final_games_are_games_between_last_two_teams(spark):
    games = [(1, "A", "C"), (2, "B", "D"), (3, "B", "A"), (4, "A", "B")]
    df = team_rows(
        spark, [row for game in games for row in make_playoff_game_rows(*game)]
    )
    assert collect_tuples(get_final_matchups(df)) == [("42024", "A", "B")]
    assert_rows(
        finals.final_games(df, get_final_matchups(df)),
        "game_id",
        ("3B",),
        ("3B",),
        ("4A",),
        ("4A",),
    )


def test_two_games_on_last_date_can_produce_nonexistent_final_matchup(spark):
    df = team_rows(
        spark, make_playoff_game_rows(1, "A", "D") + make_playoff_game_rows(1, "C", "B")
    )
    assert collect_tuples(get_final_matchups(df)) == [("42024", "C", "D")]
    assert collect_tuples(finals.final_games(df, get_final_matchups(df))) == [
        (None,) * len(df.columns)
    ]


def test_finals_leaders_use_defaults_for_unfilled_ranks(spark):
    df = player_rows(
        spark, [{"player_name": "B", "pts": 5}, {"player_name": "A", "pts": 5}]
    )
    assert_rows(
        finals.finals_leaders(df),
        "top1_pts top2_pts top3_pts pts3 ast1",
        ("A", "B", "", 0, 0),
    )


def test_finals_veterans_are_deduplicated_by_name_and_game_count(spark):
    df = player_rows(spark, [{"player_id": 1}, {"player_id": 2}] * 10, player_name="A")
    assert collect_tuples(finals.active_finals_veterans(df, df)) == [("A", 10)]


def test_points_per_game_rounds_half_away_from_zero(spark):
    def make_career_rows(name: str, pts: int) -> list[dict]:
        return [
            {"player_id": ord(name), "player_name": name, "pts": pts if n == 0 else 0}
            for n in range(40)
        ]

    rows = [
        *make_career_rows("A", 41),
        *make_career_rows("B", -41),
        {"player_name": "C", "pts": 2, "min": 0},
    ]
    result_df = finals.team_finals_ppg(
        player_rows(spark, rows, team_abbreviation="BOS")
    )
    assert collect_tuples(result_df) == [("A", 1.03), ("B", -1.03), ("C", None)]


def test_teammate_triple_doubles_exclude_opponents(spark):
    game_teams = [("1", 1), ("1", 1), ("2", 1), ("2", 2)]
    rows = [
        {"game_id": game, "game_date": day(int(game)), "team_id": team}
        for game, team in game_teams
    ]
    assert_rows(
        records.teammate_triple_doubles(
            player_rows(spark, rows, **TRIPLE_DOUBLE_STATS)
        ),
        "game_date",
        (day(1),),
        (day(1),),
    )


def test_rookie_playoff_points_include_only_first_season(spark):
    rows = [
        {"season_id": "22003"},
        {"season_id": "22004"},
        {**PLAYOFF_SEASON_FIELDS, "season_id": "42003", "pts": 85},
        {**PLAYOFF_SEASON_FIELDS, "season_id": "42004", "pts": 300},
    ]
    assert_rows(
        records.rookie_playoff_points(player_rows(spark, rows)),
        "season total game",
        ("2003-04", 85, 1),
    )


def test_milestone_is_recorded_when_first_reached(spark):
    df = player_rows(spark, [{"pts": pts} for pts in (499, 1, -100, None, 1200)])
    expected = [(500, 2, 500), (1000, 5, 1600), (1500, 5, 1600)]
    assert_rows(
        records.career_milestones(df), "milestone game_number career_pts", *expected
    )


def test_only_a_loss_ends_an_opening_streak(spark):
    team_results = {1: ["W", "W", "L", "W"], 2: ["L", "W"], 3: ["W", None, "W"]}
    df = team_rows(
        spark,
        [
            {"team_id": team, "wl": wl}
            for team, results in team_results.items()
            for wl in results
        ],
    )
    assert collect_tuples(
        streaks.opening_win_streaks(df), "team_id", "opening_win_streak"
    ) == [(3, 3), (1, 2)]


def test_teammate_triple_doubles_are_dropped_when_team_game_has_later_dated_row(spark):
    rows = [{**TRIPLE_DOUBLE_STATS, "game_date": day(1)}] * 2 + [{"game_date": day(2)}]
    assert records.teammate_triple_doubles(
        player_rows(spark, rows, game_id="1", team_id=1)
    ).isEmpty()


def test_high_scoring_seasons_group_by_name_and_include_zero_counts(spark):
    stat_lines = [
        (1, "B", "22001", 1000),
        (2, "B", "22001", 1000),
        (1, "B", "22002", 1999),
        (3, None, None, 0),
    ]
    rows = [
        dict(zip(("player_id", "player_name", "season_id", "pts"), values))
        for values in stat_lines
    ]
    rows += [
        {"player_name": "A"},
        {**PLAYOFF_SEASON_FIELDS, "player_name": "C", "pts": 5000},
    ]
    assert collect_tuples(leaders.high_scoring_seasons(player_rows(spark, rows))) == [
        ("B", 1),
        ("A", 0),
        (None, 0),
    ]


def test_season_leaders_keep_ties_at_cutoff_and_exclude_zero_or_null_totals(spark):
    rows = [
        {"player_id": player, "pts": pts}
        for player, pts in [(1, 5), (1, 4), (2, 7), (3, 7), (4, 6), (None, 99)]
    ]
    result_df = leaders.season_leaders(
        player_rows(
            spark, [*rows, {**PLAYOFF_SEASON_FIELDS, "pts": 0, "ast": 1}], min=0
        ),
        k=2,
    )
    expected_regular = [
        ("22024", "pts", *leader) for leader in [(1, 9, 1), (2, 7, 2), (3, 7, 2)]
    ]
    assert_rows(
        result_df,
        "season_id stat player_id total rank",
        *expected_regular,
        ("42024", "ast", 1, 1, 1),
    )


def test_franchise_leaders_compute_share_over_all_players_and_count_distinct_games(
    spark,
):
    rows = [{"game_id": "1", "pts": 30}] * 2 + [
        {"pts": 15, "min": 0},
        {"player_id": 2, "pts": 25},
    ]
    result_df = leaders.franchise_leaders(
        player_rows(spark, [*rows, {"team_id": 2, "pts": 0}], team_id=1), k=1
    )
    assert_rows(
        result_df,
        "team_id player_id total games share",
        (1, 1, 75, 1, 0.75),
        (2, 1, 0, 1, None),
    )


def test_finals_shot_volume_requires_150_attempts_in_one_series(spark):
    rows = [("41999", 100, 30), ("41999", 50, 0), ("42000", 149, 30), ("4200", 151, 30)]
    df = player_rows(
        spark,
        [dict(zip(("season_id", "fga", "min"), row)) for row in rows],
        player_name="A",
    )
    assert collect_tuples(finals.finals_shot_volume(df)) == [
        (None, "A", 151, 1),
        ("1999-00", "A", 150, 1),
    ]


def test_team_finals_threes_include_players_with_zero_or_null_totals(spark):
    rows = [
        {"player_id": player, "fg3m": fg3m}
        for player, fg3m in [(1, None), (2, 0), (None, 1), (None, 2)]
    ]
    rows.append({"fg3m": 9, "team_abbreviation": "bos"})
    result_df = finals.team_finals_threes(
        player_rows(spark, rows, team_abbreviation="BOS")
    )
    assert collect_tuples(result_df, "player_id", "total_fg3m") == [
        (None, 3),
        (2, 0),
        (1, None),
    ]


def test_dominant_playoff_run_must_meet_all_four_thresholds(spark):
    base_fields = {
        **PLAYOFF_SEASON_FIELDS,
        "pts": 300,
        "reb": 100,
        "ast": 88,
        "stl": 20,
    }
    overrides = {
        1: {"ast": 87},
        2: {"ast": 86},
        3: {"stl": None},
        4: {"season_type": "Regular Season"},
    }
    rows = [
        {"player_id": player, **fields}
        for player, override in overrides.items()
        for fields in ({}, override)
    ]
    assert collect_tuples(
        records.dominant_playoff_runs(player_rows(spark, rows, **base_fields))
    ) == [("42024", 1, None, 600, 200, 175, 40)]


def test_new_record_must_exceed_previous_and_same_day_ties_go_to_lowest_player_id(
    spark,
):
    scores = [(1, 5, 10), (1, 4, 10), (1, 3, 9), (2, 1, 10), (3, None, 99), (8, 7, 11)]
    rows = [
        {"game_date": day(day_number), "player_id": player, "pts": pts}
        for day_number, player, pts in scores
    ]
    result_df = records.record_progression(
        player_rows(
            spark, [*rows, {**PLAYOFF_SEASON_FIELDS, "game_date": day(8), "pts": 2}]
        )
    )
    expected = [
        (10, 4, "0002", None, 7),
        (11, 7, "0006", 10, None),
        (2, 1, "0007", None, None),
    ]
    assert_rows(
        result_df, "record player_id game_id previous_record days_held", *expected
    )


def test_standings_rank_ties_equally_and_ignore_games_with_conflicting_scores(spark):
    games_df = make_team_game_log(spark, (1, 2), (2, 3), (4, 3), (3, 1))
    conflicting_df = team_rows(
        spark, [{"game_id": "4", "game_date": day(4), "pts": 70}]
    )
    assert_rows(
        standings.season_standings(games_df.union(games_df).union(conflicting_df)),
        "team_id wins losses win_pct points_for points_against rank",
        (1, 1, 0, 1.0, 90, 80, 1),
        (4, 1, 0, 1.0, 90, 80, 1),
        (2, 1, 1, 0.5, 170, 170, 3),
        (3, 0, 2, 0.0, 160, 180, 4),
    )


def test_playoff_round_is_derived_from_team_with_fewer_series(spark):
    df = make_team_game_log(
        spark, (2, 1), (2, 1), (3, 4), (2, 3), (3, 2), (5, 2), **PLAYOFF_SEASON_FIELDS
    )
    expected = [
        (1, 2, 0, 2, 2, 1),
        (3, 4, 1, 0, 3, 1),
        (2, 3, 1, 1, None, 2),
        (2, 5, 0, 1, 5, 1),
    ]
    assert_rows(
        standings.playoff_series(df),
        "team_a team_b wins_a wins_b winner_id playoff_round",
        *expected,
    )


def test_player_game_mart_takes_max_values_and_keeps_one_row_per_player_game(spark):
    def make_source_df(table, *rows):
        return make_dataframe(
            spark,
            table,
            [{"game_id": "1", "player_id": 1, "person_id": 1, **row} for row in rows],
        )

    mart_df = marts.player_game_mart(
        player_rows(
            spark,
            [{"pts": 5}, {"pts": 7}, {"player_id": 2}, {"player_id": None}],
            game_id="1",
        ),
        make_source_df(
            PLAYER_DETAIL, {"pfd": 1}, {"pfd": 3}, {"player_id": 9, "pfd": 9}
        ),
        make_source_df(
            PLAYER_ADVANCED,
            {"min": "33.000000:27"},
            {"min": "1000:00"},
            {"player_id": 2, "min": "DNP"},
        ),
        make_source_df(
            PLAYERS, {"display_first_last": "Al"}, {"display_first_last": "al"}
        ),
    )
    assert_rows(
        mart_df,
        "player_id pts pfd box_seconds register_name",
        (1, 7, 3, 2007, "al"),
        (2, None, None, None, None),
    )


def test_each_season_stat_uses_only_rows_with_non_null_inputs(spark):
    rows = [
        {"game_id": "1", "pts": 20, "fgm": 4, "fga": 10, "fta": 25},
        {"game_id": "1", "pts": 21, "season_id": "22023"},
        {"pts": 9, "fga": 10},
        {"pts": 50, "min": 0},
        {"pts": 50, "season_id": None},
    ]
    assert collect_tuples(marts.player_season_stats(player_rows(spark, rows))) == [
        (1, "22024", 2, 60, 15.0, None, None, 0.4, 0.5)
    ]


def test_opponent_splits_require_valid_matchup_and_take_max_of_duplicates(spark):
    games = [
        ("1", "A vs. B", "W", 10),
        ("1", "A @ C", "L", 5),
        ("2", "A vs. B", None, None),
        ("3", "A @ b", "L", 7),
    ]
    rows = [
        dict(zip(("game_id", "matchup", "wl", "pts"), game))
        for game in [*games, ("4", "A@B", "W", 1)]
    ]
    result_df = marts.player_opponent_splits(player_rows(spark, rows))
    assert_rows(
        result_df,
        "opponent venue games wins ppg best_pts",
        ("B", "home", 2, 1, 10, 10),
        ("b", "away", 1, 0, 7, 7),
    )


def test_off_court_rating_subtracts_player_contribution_from_team_total(spark):
    def make_box_scores(table, *rows):
        columns = ("game_id", "player_id", "poss", "net_rating")
        return make_dataframe(
            spark, table, [{"team_id": 1, **dict(zip(columns, row))} for row in rows]
        )

    players = [
        ("1", 1, 60, 20.0),
        ("1", 1, 10, 99.0),
        ("2", 1, 20, -20.0),
        ("3", 1, 50, 0.0),
        ("1", 2, 100, 10.0),
    ]
    teams = [("1", None, 100, 10.0), ("2", None, 100, 4.0)]
    result_df = marts.on_off_ratings(
        make_box_scores(PLAYER_ADVANCED, *players),
        make_box_scores(TEAM_ADVANCED, *teams),
    )
    assert_rows(
        result_df,
        "player_id on_poss off_poss on_net off_net",
        (1, 80, 120, 10.0, 5.0),
        (2, 100, 0, 10.0, None),
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("total_pts", "rank", False),
        ("total_triple_doubles", "rank", False),
        ("big_three_games", "total_fg3m_over_5_time_games", True),
        ("playoff_triple_doubles", "triple_double", True),
        ("final_game_dates", "season_id", False),
        ("final_matchups", "season_id", False),
        ("final_team_games", "season_id", True),
        ("active_finals_veterans", "games", True),
        ("finals_shot_volume", "total_fga", True),
        ("team_finals_threes", "total_fg3m", True),
        ("teammate_triple_doubles", "game_date", False),
        ("rookie_playoff_points", "season", False),
        ("game_worklist", "game_date", False),
        ("check_complete", "game_date", False),
        ("season_counts", "season_year", False),
    ],
)
def test_sorted_results(spark, samples, name, column, descending):
    rows = all_queries()[name](spark, str(samples / "sf0.01")).collect()
    values = [row[column] for row in rows if row[column] is not None]
    assert len(set(values)) > 1
    assert values == sorted(values, reverse=descending)
