"""Full warehouse rebuild from the landed files alone."""

from __future__ import annotations

import logging

from hoopstats.jobs import build, game_logs, register, sync
from hoopstats.jobs.intake import LoadRules
from hoopstats.jobs.steps import StepReport, run_steps
from hoopstats.operators.joins import union_all
from hoopstats.quality.landed import Landings
from hoopstats.quality.suite import check_missing_box_scores, require_passed
from hoopstats.runtime import run_in_parallel
from hoopstats.schemas import TEAM_GAMES
from hoopstats.sources.feeds import (
    BOX_SCORE_FEED,
    DETAIL_FEED,
    GAME_LOG_FEED,
    REGISTER_FEED,
)
from hoopstats.sources.quarantine import raise_on_lost_files
from hoopstats.sources.staging import Staging
from hoopstats.sources.storage import materialize
from hoopstats.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_warehouse(
    landings: Landings, warehouse: Warehouse, database: str, allow_gaps: bool = False
) -> StepReport:
    """Load all six tables and publish all models to a catalog database, running the jobs in dependency order.

    Files without a readable landing and games without a box-score file are listed in the warehouse's ``reports``,
    and stop the run unless ``allow_gaps`` is set. Failed jobs are reported and their downstream jobs are skipped.
    An interrupted run is safe to retry: nothing is staged twice, and every load overwrites its previous output.

    Returns:
        The outcome of each job. The ``models`` result holds the row count of each model.
    """
    rules = LoadRules(allow_lost_files=allow_gaps)

    def stage_feeds() -> None:
        run_in_parallel(
            warehouse.spark,
            lambda feed: Staging(warehouse, feed).update(landings[feed]),
            landings,
        )
        lost_files = union_all(
            Staging(warehouse, feed).lost_files(df) for feed, df in landings.items()
        )
        lost_files = materialize(lost_files, warehouse.folder("reports", "lost_files"))
        log.info("%d files have no readable landing", lost_files.count())
        if not allow_gaps:
            raise_on_lost_files(lost_files)

    def check_completeness() -> None:
        check_result = check_missing_box_scores(
            warehouse.read(TEAM_GAMES), landings[BOX_SCORE_FEED]
        )
        materialize(
            check_result.offenders, warehouse.folder("reports", "games_without_file")
        )
        if not allow_gaps:
            require_passed(check_result.verdicts)

    jobs = {
        "staging": ([], stage_feeds),
        "catalog": ([], lambda: warehouse.register(database)),
        "players": (
            ["staging", "catalog"],
            lambda: register.refresh_players(landings[REGISTER_FEED], warehouse, rules),
        ),
        "game_logs": (
            ["staging", "catalog"],
            lambda: game_logs.backfill_game_logs(
                landings[GAME_LOG_FEED], warehouse, rules=rules
            ),
        ),
        "completeness": (["game_logs"], check_completeness),
        "box_scores": (
            ["completeness"],
            lambda: sync.load_changed_box_scores(
                landings[BOX_SCORE_FEED], warehouse, rules=rules
            ),
        ),
        "player_detail": (
            ["completeness"],
            lambda: sync.sync_player_detail(
                landings[DETAIL_FEED], warehouse, rules=rules
            ),
        ),
        "models": (
            ["completeness"],
            lambda: build.build_models(warehouse, database).require_success(),
        ),
    }
    return run_steps(
        warehouse.spark,
        {name: deps for name, (deps, _) in jobs.items()},
        lambda name: jobs[name][1](),
    )
