"""Incrementally sync the box-score and detail tables by loading only the days with mismatched row counts.

Each day is overwritten in full and counts are recomputed on every run, so a retry resumes an interrupted run.
Staged counts come from the staging manifest, so a run without new landings parses no files and writes no partitions.
``years`` limits a run to the days of the seasons starting in those years; a routine run needs only the current
season. Each run writes its plan to the warehouse's ``reports`` folder.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hoopstats.functions.seasons import in_seasons
from hoopstats.jobs.intake import LoadRules, intake
from hoopstats.operators.joins import lookup_join, union_all
from hoopstats.plans.reconcile import reconcile_anchored, reconcile_staged
from hoopstats.quality.suite import check_missing_box_scores, require_passed
from hoopstats.runtime import run_in_parallel
from hoopstats.schemas import PLAYER_DETAIL, PLAYER_GAMES, TEAM_GAMES
from hoopstats.sources.feeds import BOX_SCORE_FEED, DETAIL, DETAIL_FEED, Target
from hoopstats.sources.game_dates import game_calendar
from hoopstats.sources.landings import file_id, select_landings
from hoopstats.sources.storage import materialize
from hoopstats.sources.warehouse import Warehouse, distinct_days


@dataclass(frozen=True)
class BoxScoreReport:
    """Result of a box-score sync.

    Attributes:
        gaps: The games without a landed file.
        actions: ``create``, ``replace`` or ``skip`` for each entity and day, with the underlying row counts.
    """

    gaps: DataFrame
    actions: DataFrame


def sync_box_scores(
    landings: DataFrame,
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    rules: LoadRules = LoadRules(),
    allow_gaps: bool = False,
) -> BoxScoreReport:
    """Check that every game has a file, then run :func:`load_changed_box_scores`.

    Raises:
        CheckFailed: A game in the team log has no file and ``allow_gaps`` is not set. The warehouse is not modified.
    """
    check_result = check_missing_box_scores(
        warehouse.read(TEAM_GAMES).filter(in_seasons(years)), landings
    )
    if not allow_gaps:
        require_passed(check_result.verdicts)
    return BoxScoreReport(
        check_result.offenders,
        load_changed_box_scores(landings, warehouse, years, rules),
    )


def load_changed_box_scores(
    landings: DataFrame,
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    rules: LoadRules = LoadRules(),
) -> DataFrame:
    """Load the new and changed days of both box-score tables, and return the action for each entity and day."""
    feed = BOX_SCORE_FEED
    team_games = warehouse.read(TEAM_GAMES)
    games, calendar = (
        df.filter(in_seasons(years)) for df in (team_games, game_calendar(team_games))
    )
    if years is not None:
        landings = lookup_join(
            landings.withColumn("file_id", file_id(feed)),
            calendar,
            ["file_id"],
            "left_semi",
        )

    with intake(warehouse, landings.drop("file_id"), feed, rules, calendar) as batch:

        def load_target(target: Target) -> DataFrame:
            table = target.table
            plan = reconcile_staged(
                games,
                batch.counts(target),
                warehouse.read(table).filter(in_seasons(years)),
            )
            plan = materialize(plan, warehouse.folder("reports", table.name))
            days = distinct_days(plan.filter("action != 'skip'"))
            warehouse.replace_days(table, batch.rows(target, days), days)
            return plan.select(lit(target.entity).alias("entity"), "*")

        return union_all(run_in_parallel(warehouse.spark, load_target, feed.targets))


def sync_player_detail(
    landings: DataFrame,
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    rules: LoadRules = LoadRules(),
    allow_empty: bool = False,
) -> DataFrame:
    """Reload the days where the detail table's row count differs from the player log's, and return the plan.

    A day with no staged records keeps its existing rows unless ``allow_empty`` is set. The previous season's files
    are also read, because late finals can extend into the first days of the next season.
    """
    source_years = None if years is None else {*years, *(year - 1 for year in years)}
    reference, loaded = (
        warehouse.read(table).filter(in_seasons(years))
        for table in (PLAYER_GAMES, PLAYER_DETAIL)
    )
    with intake(
        warehouse,
        select_landings(landings, DETAIL_FEED, source_years),
        DETAIL_FEED,
        rules,
    ) as batch:
        plan = reconcile_anchored(reference, batch.counts(DETAIL), loaded)
        plan = materialize(plan, warehouse.folder("reports", PLAYER_DETAIL.name))
        changes = plan.filter("action = 'reload'").filter(
            "staged > 0 OR loaded > 0" if allow_empty else "staged > 0"
        )
        days = distinct_days(changes)
        warehouse.replace_days(PLAYER_DETAIL, batch.rows(DETAIL, days), days)
    return plan
