"""Hand-computed test cases for the data quality checks and reconciliation rules."""

from __future__ import annotations

from datetime import date

from hoopstats.jobs.register import player_history
from hoopstats.plans.reconcile import reconcile_anchored, reconcile_staged
from hoopstats.plans.worklists import pending_inputs, season_grid
from hoopstats.quality.checks import (
    check_game_pairs,
    check_not_null,
    check_stat_lines,
    check_team_totals,
    check_unique,
)
from hoopstats.quality.coverage import correction_diff, feed_coverage
from hoopstats.quality.identity import find_name_conflicts, recover_player_ids
from hoopstats.quality.landed import feed_field_profile
from hoopstats.quality.suite import check_missing_box_scores
from hoopstats.schemas import PLAYER_ADVANCED, PLAYER_DETAIL, PLAYER_GAMES, PLAYERS
from hoopstats.sources.feeds import (
    BOX_SCORE_FEED,
    DETAIL_FEED,
    GAME_LOG_FEED,
    REGISTER_FEED,
)
from support.rows import (
    assert_rows,
    box_file,
    day,
    make_dataframe,
    landing,
    collect_tuples,
    log_file,
    player_rows,
    team_rows,
)


def make_daily_team_rows(spark, counts):
    return team_rows(
        spark,
        [{"game_date": day(n)} for n, count in enumerate(counts) for _ in range(count)],
    )


def test_nulls_fail_not_null_check_but_pass_unique_check(spark):
    df = player_rows(
        spark, [{"player_id": 1}, {"player_id": None}, {"player_id": None}]
    )
    assert check_unique(df, ["player_id"]).isEmpty()
    assert_rows(
        check_not_null(df, ["player_id", "min"]),
        "column_name",
        ("player_id",),
        ("player_id",),
    )
    assert_rows(
        check_unique(df.union(df), ["player_id"]), "player_id row_count", (1, 2)
    )


def test_missing_box_score_is_reported_once_per_game_and_leading_zeros_matter(spark):
    games_df = team_rows(
        spark, [{"game_id": game} for game in ("01", "02", "03") * 2], game_date=day(1)
    )
    report = check_missing_box_scores(
        games_df,
        make_dataframe(
            spark, BOX_SCORE_FEED, [box_file(game, []) for game in ("01", "02", "3")]
        ),
    )
    assert_rows(report.offenders, "game_id", ("03",))
    assert [result.passed for result in report.verdicts] == [False]


def test_game_pair_check_reports_each_mismatch_type(spark):
    home = {
        "team_id": 1,
        "team_abbreviation": "A",
        "matchup": "A vs. B",
        "wl": "W",
        "pts": 90,
    }
    away = {
        "team_id": 2,
        "team_abbreviation": "B",
        "matchup": "B @ A",
        "wl": "L",
        "pts": 80,
    }
    mismatches = {
        "not_two_teams": {"team_id": None, "wl": "W"},
        "dates": {"game_date": day(2)},
        "result": {"wl": None},
        "score": {"pts": 90},
        "matchup": {"matchup": "B vs. A"},
    }
    rows = [
        {**team_row, "game_id": game}
        for game, overrides in {"sound": {}, **mismatches}.items()
        for team_row in (home, home, away | overrides)
    ]
    assert_rows(
        check_game_pairs(team_rows(spark, rows, game_date=day(1))),
        "game_id problem",
        *zip(mismatches, mismatches),
    )


def test_player_id_is_proposed_only_for_a_single_candidate(spark):
    players = [
        (1, "Al Bo"),
        (2, "Cy Do"),
        (3, "Cy Do"),
        (4, None),
        (None, " AL BO "),
        (None, "Cy Do"),
        (None, None),
    ]
    df = player_rows(
        spark,
        [{"player_id": player_id, "player_name": name} for player_id, name in players],
        team_id=1,
    )
    assert_rows(
        recover_player_ids(df), "candidates proposed_id", (1, 1), (2, None), (0, None)
    )


def test_stat_line_check_reports_each_violation_and_ignores_nulls(spark):
    stats_by_game = {
        "sound": {
            "pts": 7,
            "fgm": 3,
            "ftm": 1,
            "reb": 5,
            "oreb": 1,
            "fg3a": 0,
            "min": 0,
        },
        "twice": {"pts": 8, "fgm": 3, "ftm": 1, "min": -1},
        "boards": {"reb": 5, "oreb": 1, "dreb": 3},
        "threes": {"fgm": 1, "fg3m": 2},
    }
    result_df = check_stat_lines(
        player_rows(
            spark,
            [{"game_id": game, **stats} for game, stats in stats_by_game.items()] * 2,
        )
    )
    expected = [
        ("twice", "points"),
        ("twice", "minutes"),
        ("boards", "rebounds"),
        ("threes", "shots"),
    ]
    assert_rows(result_df, "game_id rule", *expected * 2)


def test_team_totals_check_fails_on_duplicate_player_rows_but_not_duplicate_team_rows(
    spark,
):
    def make_score_rows(**pts_by_game: list) -> list[dict]:
        return [
            {"game_id": game, "team_id": 1, "pts": pts}
            for game, points in pts_by_game.items()
            for pts in points
        ]

    players_df = player_rows(
        spark,
        make_score_rows(
            sound=[4, 5, None], doubled=[9, 9], blank=[None], zero=[0], alone=[1]
        ),
    )
    teams_df = team_rows(
        spark,
        make_score_rows(
            sound=[9, 9, 8], doubled=[9], blank=[None], zero=[None], empty=[9]
        ),
    )
    assert_rows(
        check_team_totals(players_df, teams_df),
        "game_id problem team_pts player_pts player_rows",
        ("doubled", "differs", 9, 18, 2),
        ("zero", "differs", None, 0, 1),
        ("alone", "no_team", None, 1, 1),
        ("empty", "no_players", 9, None, 0),
    )


def test_shared_names_and_alternate_spellings_are_reported(spark):
    players = [
        (1, "Al"),
        (1, "Al"),
        (1, "Al "),
        (2, "Al"),
        (3, "Bo"),
        (3, None),
        (None, "Bo"),
    ]
    df = player_rows(
        spark,
        [{"player_id": player_id, "player_name": name} for player_id, name in players],
    )
    assert_rows(
        find_name_conflicts(df.union(df)),
        "player_id player_name ids_with_name names_of_id games first_date last_date",
        (1, "Al", 2, 2, 2, day(1), day(2)),
        (1, "Al ", 1, 2, 1, day(3), day(3)),
        (2, "Al", 2, 1, 1, day(4), day(4)),
    )


def test_feed_coverage_matches_on_both_game_and_player_id(spark):
    def make_rows(*keys: tuple) -> list[dict]:
        return [{"game_id": game, "player_id": player} for game, player in keys] * 2

    result_df = feed_coverage(
        player_rows(
            spark,
            [
                *make_rows(("1", 1), ("1", 2), ("2", 1), ("2", None)),
                {"season_id": None, "player_id": 5},
            ],
        ),
        make_dataframe(spark, PLAYER_DETAIL, make_rows(("1", 1), ("2", 2))),
        make_dataframe(spark, PLAYER_ADVANCED, []),
        make_dataframe(spark, PLAYERS, [{"person_id": 1}] * 2),
    )
    columns = "season_id appearances with_detail with_advanced with_register"
    assert_rows(result_df, columns, ("22024", 3, 1, 0, 2), (None, 1, 0, 0, 0))


def test_correction_diff_compares_only_landed_dates_and_ignores_duplicates(spark):
    def make_rows(*scores: tuple, **overrides) -> list[dict]:
        return [
            {"game_date": day(1), "player_id": player, "pts": pts, **overrides}
            for player, pts in scores
        ]

    landed_df = player_rows(
        spark, make_rows((1, 5), (1, 5), (2, None), (3, 1), (None, 1)), game_id="1"
    )
    loaded_df = player_rows(
        spark,
        make_rows((1, 5), (2, None), (2, 0), (4, 1))
        + make_rows((5, 1), game_date=day(2)),
        game_id="1",
    )
    expected = [(2, "changed", 1, 2), (3, "added", 1, 0), (4, "removed", 0, 1)]
    assert_rows(
        correction_diff(landed_df, loaded_df, PLAYER_GAMES),
        "player_id change landed_rows loaded_rows",
        *expected,
    )


def test_field_profile_distinguishes_null_from_absent_and_uses_only_latest_files(spark):
    files = [
        log_file([{"OLD": 1}], entity="T"),
        log_file([{"PTS": 1}, {"PTS": None}, {"pts": 1}], entity="T", hour=1),
    ]
    result_df = feed_field_profile(
        {GAME_LOG_FEED: make_dataframe(spark, GAME_LOG_FEED, files * 2)}
    )
    expected = [
        ("team_games", "2024-25", *field)
        for field in [("PTS", 2, 1, 1, True), ("pts", 1, 0, 2, False)]
    ]
    assert_rows(
        result_df, "target season field present nulls absent declared", *expected
    )


def test_player_history_adds_version_only_when_tracked_field_changes(spark):
    snapshots = [
        [{"TEAM_ID": 7}],
        [{"TEAM_ID": 7, "TO_YEAR": "2025"}],
        [],
        [{"TEAM_ID": 8}, {}],
        [{"TEAM_ID": 7}],
    ]
    files = [
        landing(
            "players/init-0.json",
            {"CommonAllPlayers": [{"PERSON_ID": 1, **record} for record in snapshot]},
            hour,
        )
        for hour, snapshot in enumerate(snapshots)
    ]
    history_df = player_history(make_dataframe(spark, REGISTER_FEED, files * 2))
    result_df = history_df.selectExpr(
        "*", "hour(valid_from) AS since", "hour(valid_to) AS until"
    )
    assert_rows(
        result_df,
        "version team_id since until",
        (1, 7, 0, 3),
        (2, None, 3, 4),
        (3, 7, 4, None),
    )


def test_reconcile_staged_creates_or_replaces_partitions_but_never_empties_them(spark):
    cases = [
        (5, 0, "create"),
        (5, 5, "skip"),
        (5, 3, "replace"),
        (0, 3, "skip"),
        (0, 0, "skip"),
    ]
    staged, loaded, expected_actions = zip(*cases)
    plan_df = reconcile_staged(
        *(
            make_daily_team_rows(spark, counts)
            for counts in ([1] * len(cases), staged, loaded)
        )
    )
    assert collect_tuples(plan_df.orderBy("game_date"), "action") == list(
        zip(expected_actions)
    )


def test_reconcile_anchored_chooses_reload_or_skip_from_daily_row_counts(spark):
    cases = [
        (5, 4, 5, "skip"),
        (5, 4, 4, "skip"),
        (5, 5, 4, "reload"),
        (5, 5, 0, "reload"),
        (5, 0, 4, "reload"),
        (5, 0, 0, "reload"),
    ]
    *counts_by_input, expected_actions = zip(*cases)
    plan_df = reconcile_anchored(
        *(make_daily_team_rows(spark, counts) for counts in counts_by_input)
    )
    assert collect_tuples(plan_df.orderBy("game_date"), "action") == list(
        zip(expected_actions)
    )


def test_current_season_is_still_refetched_in_january(spark):
    assert season_grid(spark, GAME_LOG_FEED, 2024).count() == 79 * 2 * 2
    partitions = [
        ("1946-47", "regular"),
        ("1946-47", "playoffs"),
        ("1947-48", "regular"),
    ]
    files = [
        landing(f"detail/season={season}/season_type={kind}/data-0.json", "")
        for season, kind in partitions
    ]
    pending_df = pending_inputs(
        make_dataframe(spark, DETAIL_FEED, files),
        DETAIL_FEED,
        date(1948, 1, 15),
        refetch_current=True,
    )
    assert_rows(
        pending_df,
        "season season_type reason",
        ("1947-48", "regular", "current"),
        ("1947-48", "playoffs", "missing"),
    )
