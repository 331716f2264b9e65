"""Load, validate and analyse basketball game logs. Exits with 1 if a check or build fails or a load is rejected."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hoopstats.jobs import (
    build,
    game_logs,
    maintenance,
    nightly,
    rebuild,
    register,
    snapshots,
    staging,
    sync,
)
from hoopstats.jobs.intake import LoadRules
from hoopstats.jobs.steps import StepsFailed
from hoopstats.learning import archetypes, points, winners
from hoopstats.operators.joins import union_all
from hoopstats.plans.model_graph import MODELS
from hoopstats.quality import suite
from hoopstats.quality.landed import Landings
from hoopstats.queries.index import all_queries
from hoopstats.runtime import build_session
from hoopstats.schemas import GAME_LOGS, PLAYER_GAMES, TEAM_GAMES
from hoopstats.sources import catalog
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.feeds import (
    BOX_SCORE_FEED,
    DETAIL_FEED,
    FEEDS,
    GAME_LOG_FEED,
    REGISTER_FEED,
    Feed,
)
from hoopstats.sources.quarantine import LoadRejected
from hoopstats.sources.warehouse import Warehouse
from hoopstats.streaming import live, loads


@dataclass(frozen=True)
class CommandContext:
    """A command's parsed arguments and the resources built from them."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(dict(setting.split("=", 1) for setting in self.args.conf))

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.open(self.spark, self.args.warehouse, self.args.history)

    @property
    def loaded_warehouse(self) -> Warehouse:
        """The warehouse, which must already exist so that a mistyped root fails instead of reading as empty."""
        if not Warehouse.exists(self.spark, self.warehouse.root):
            raise FileNotFoundError(f"there is no warehouse at {self.warehouse.root}")
        return self.warehouse

    @property
    def database(self) -> str:
        """The catalog database name, with a default for commands that require one."""
        return self.args.database or "hoopstats"

    @property
    def rules(self) -> LoadRules:
        return LoadRules(self.args.strict, self.args.allow_lost_files)

    @property
    def source(self) -> Dataset:
        return Dataset(self.spark, self.args.source)

    def landings(self, feed: Feed) -> DataFrame:
        return self.source.landings(feed)

    def landings_of(self, feeds: Sequence[Feed] = FEEDS) -> Landings:
        return {feed: self.landings(feed) for feed in feeds}


def _parse_years(text: str) -> range:
    first, _, last = text.partition(":")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise argparse.ArgumentTypeError(
            "the first season must not come after the last"
        )
    return years


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _show_actions(plan_df: DataFrame, *keys: str) -> None:
    plan_df.groupBy(*keys, "action").count().withColumnRenamed("count", "days").orderBy(
        *keys, "action"
    ).show()


def _create_tables(run: CommandContext) -> None:
    """Register the warehouse tables in a catalog database. Later loads keep it up to date."""
    run.warehouse.register(run.database)


def _rebuild(run: CommandContext) -> None:
    """Load every table and publish every model using only the landed files."""
    rebuild.rebuild_warehouse(
        run.landings_of(), run.warehouse, run.database, run.args.allow_gaps
    ).require_success()


def _stage(run: CommandContext) -> None:
    """Stage unprocessed landings from all feeds."""
    for feed, report in staging.stage_new_landings(
        run.landings_of(), run.warehouse, run.args.before
    ).items():
        print(f"{feed.name}: {report}")


def _load_snapshots(run: CommandContext) -> None:
    """Validate all game-log and player register snapshots, then load the valid ones."""
    landings = run.landings_of(snapshots.SNAPSHOT_FEEDS)
    validation_df = snapshots.load_validated_snapshots(
        landings, run.warehouse, run.args.go_on
    )
    validation_df.orderBy("table_name", "season").show(1000)


def _import_tables(run: CommandContext) -> None:
    """Copy exported tables into the warehouse, partitioned by era and day."""
    maintenance.import_tables(run.source, run.warehouse)


def _refresh_players(run: CommandContext) -> None:
    """Overwrite the player register with the landed snapshot."""
    register.refresh_players(run.landings(REGISTER_FEED), run.warehouse, run.rules)


def _player_history(run: CommandContext) -> None:
    """Rebuild the history of each player's name, team and roster status."""
    register.publish_player_history(
        run.landings(REGISTER_FEED), run.warehouse, run.args.database
    )


def _backfill(run: CommandContext) -> None:
    """Backfill full seasons of both game logs."""
    game_logs.backfill_game_logs(
        run.landings(GAME_LOG_FEED), run.warehouse, run.args.seasons, run.rules
    )


def _append(run: CommandContext) -> None:
    """Append full seasons to both game logs without deduplicating."""
    game_logs.append_game_logs(
        run.landings(GAME_LOG_FEED), run.warehouse, run.args.seasons, run.rules
    )


def _upsert(run: CommandContext) -> None:
    """Upsert landed player records into the game log, keyed by game and player."""
    game_logs.upsert_player_games(
        run.landings(GAME_LOG_FEED), run.warehouse, run.args.seasons, run.rules
    )


def _load_day(run: CommandContext) -> None:
    """Overwrite one day of both game logs."""
    game_logs.load_game_day(
        run.landings(GAME_LOG_FEED), run.warehouse, run.args.day, run.rules
    )


def _catch_up(run: CommandContext) -> None:
    """Load every pending day from --first-day through --day."""
    args = run.args
    game_logs.catch_up_game_days(
        run.landings(GAME_LOG_FEED), run.warehouse, args.first_day, args.day, run.rules
    )


def _nightly(run: CommandContext) -> None:
    """Reload the player log from --first-day through --day, and rebuild the career points table."""
    args = run.args
    landings = run.landings(GAME_LOG_FEED)
    points_df = nightly.nightly_refresh(
        landings, run.warehouse, args.day, args.first_day, run.rules, args.database
    )
    points_df.orderBy("rank", "id").show(truncate=False)


def _sync_box_scores(run: CommandContext) -> None:
    """Load the new and changed days of both box-score tables."""
    args = run.args
    landings = run.landings(BOX_SCORE_FEED)
    report = sync.sync_box_scores(
        landings, run.loaded_warehouse, args.seasons, run.rules, args.allow_gaps
    )
    _show_actions(report.actions, "entity")


def _sync_detail(run: CommandContext) -> None:
    """Reload the days on which the detail table does not match the player log."""
    args = run.args
    landings = run.landings(DETAIL_FEED)
    _show_actions(
        sync.sync_player_detail(
            landings, run.loaded_warehouse, args.seasons, run.rules, args.allow_empty
        )
    )


def _validate_records(run: CommandContext) -> None:
    """Validate all landed records without loading them, and quarantine the invalid ones."""
    invalid_df = maintenance.quarantine_records(
        run.landings_of(), run.warehouse, run.args.strict
    )
    print(f"{invalid_df.count()} records are invalid")


def _dedupe(run: CommandContext) -> None:
    """Publish a deduplicated copy of the player log with one row per player and game."""
    maintenance.dedupe_player_games(
        run.loaded_warehouse.read(PLAYER_GAMES), run.warehouse, run.args.database
    )


def _build_models(run: CommandContext) -> None:
    """Build and publish the analytic models."""
    report = build.build_models(run.loaded_warehouse, run.database, run.args.models)
    print(f"published: {', '.join(sorted(report.done))}")
    report.require_success()


def _describe_models(run: CommandContext) -> None:
    """List the models in a catalog database with their descriptions, row counts and staleness."""
    build.model_catalog(run.spark, run.database).drop("column_names").show(
        len(MODELS), truncate=False
    )


def _test(run: CommandContext) -> None:
    """Run the uniqueness and not-null tests on the warehouse tables."""
    suite.require_passed(suite.run_table_checks(run.loaded_warehouse))


def _check_complete(run: CommandContext) -> None:
    """Check that every game in the team log has a landed box-score file."""
    result = suite.check_missing_box_scores(
        run.loaded_warehouse.read(TEAM_GAMES), run.landings(BOX_SCORE_FEED)
    )
    suite.require_passed(result.verdicts)


def _train(run: CommandContext) -> None:
    """Fit and save the win, points and archetype models, holding out games on or after --day."""
    warehouse = run.loaded_warehouse
    cutoff = run.args.day
    player_games = warehouse.read(PLAYER_GAMES)
    results = {
        "game_predictions": winners.predict_game_winner(
            warehouse.read(TEAM_GAMES), cutoff, warehouse
        ),
        "points_forecasts": points.forecast_player_points(
            player_games, cutoff, warehouse
        ),
        "player_archetypes": archetypes.player_archetypes(player_games, warehouse),
    }
    for name, df in results.items():
        catalog.publish_table(warehouse, name, df, run.args.database)


def _predict(run: CommandContext) -> None:
    """Score played and upcoming games on or after --day with the saved win and points models."""
    warehouse = run.loaded_warehouse
    start_date = run.args.day
    sources = (
        [warehouse, Dataset(run.spark, run.args.fixtures)]
        if run.args.fixtures
        else [warehouse]
    )
    player_games, team_games = (
        union_all(source.read(table) for source in sources) for table in GAME_LOGS
    )
    results = {
        "game_predictions": winners.predict_with_saved_model(
            team_games, start_date, warehouse
        ),
        "points_forecasts": points.forecast_with_saved_model(
            player_games, start_date, warehouse
        ),
    }
    for name, df in results.items():
        catalog.publish_table(warehouse, name, df, run.args.database)


_STREAMS: dict[str, Callable[[Dataset, Warehouse, str | None], object]] = {
    "game-days": lambda source, *args: loads.stream_game_days(
        source.stream_landings(GAME_LOG_FEED), *args
    ),
    "box-scores": lambda source, warehouse, trigger_interval: loads.stream_box_scores(
        source.stream_landings(BOX_SCORE_FEED), warehouse, warehouse, trigger_interval
    ),
    "career-totals": lambda source, *args: live.stream_career_totals(
        source.stream(PLAYER_GAMES), *args
    ),
    "game-results": lambda source, *args: live.stream_game_results(
        source.stream(TEAM_GAMES), *args
    ),
    "current-streaks": lambda source, *args: live.stream_current_streaks(
        source.stream(TEAM_GAMES), *args
    ),
    "alerts": lambda source, *args: live.stream_triple_double_alerts(
        source.stream(PLAYER_GAMES), *args
    ),
    "landing-health": lambda source, *args: live.stream_landing_health(
        {feed: source.stream_landings(feed) for feed in FEEDS}, *args
    ),
}


def _stream(run: CommandContext) -> None:
    """Run a streaming query, resuming from its checkpoint."""
    _STREAMS[run.args.stream](run.source, run.warehouse, run.args.every)


def _list_queries(_: CommandContext) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:28} {query.__doc__}")


def _run_query(run: CommandContext) -> None:
    """Run a built-in query on a dataset directory or, if it only reads tables, on a warehouse."""
    result_df = all_queries()[run.args.query](
        run.spark, run.args.source or run.loaded_warehouse.root
    )
    if run.args.output:
        result_df.write.parquet(run.args.output)
    else:
        result_df.show(truncate=False)


_ARGUMENTS = {
    "--source": {
        "required": True,
        "help": "folder of landed files or exported tables; it is only read",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--history": {
        "help": "folder of exported tables that the warehouse starts from; it is remembered"
    },
    "--database": {"help": "catalog database in which to register tables"},
    "--strict": {
        "action": "store_true",
        "help": "load nothing rather than leave out an invalid record",
    },
    "--allow-lost-files": {
        "action": "store_true",
        "help": "go on although a file has no readable version",
    },
    "--go-on": {
        "action": "store_true",
        "help": "load the sound snapshots although others are refused",
    },
    "--before": {
        "type": _parse_timestamp,
        "metavar": "TIME",
        "help": "only what landed before this ISO time (default zone: UTC)",
    },
    "--fixtures": {
        "help": "folder with player_games and team_games rows of games still to be played, without points"
    },
    "--seasons": {
        "type": _parse_years,
        "metavar": "FIRST[:LAST]",
        "help": "start years of the seasons (default: all)",
    },
    "--day": {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"},
    "--first-day": {
        "type": date.fromisoformat,
        "default": game_logs.FIRST_SCHEDULED_DAY,
        "metavar": "YYYY-MM-DD",
    },
    "--allow-gaps": {
        "action": "store_true",
        "help": "go on although some games have no file",
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "empty a day to reload for which nothing is staged",
    },
    "--models": {
        "nargs": "+",
        "choices": list(MODELS),
        "metavar": "MODEL",
        "help": "only these and their inputs",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running and look for new files this often, e.g. "1 minute"',
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default: show the first rows)"
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting",
    },
    "stream": {"choices": list(_STREAMS)},
    "query": {"choices": list(all_queries()), "metavar": "NAME"},
}

_TARGET_ARGS = ("--warehouse", "--history")
_LOAD_ARGS = ("--source", *_TARGET_ARGS, "--strict", "--allow-lost-files")

_COMMANDS: dict[str, tuple[Callable[[CommandContext], None], tuple[str, ...]]] = {
    "create-tables": (_create_tables, (*_TARGET_ARGS, "--database")),
    "rebuild": (_rebuild, ("--source", "--warehouse", "--database", "--allow-gaps")),
    "stage": (_stage, ("--source", *_TARGET_ARGS, "--before")),
    "load-snapshots": (_load_snapshots, ("--source", *_TARGET_ARGS, "--go-on")),
    "import-tables": (_import_tables, ("--source", "--warehouse")),
    "refresh-players": (_refresh_players, _LOAD_ARGS),
    "player-history": (_player_history, ("--source", *_TARGET_ARGS, "--database")),
    "backfill": (_backfill, (*_LOAD_ARGS, "--seasons")),
    "append": (_append, (*_LOAD_ARGS, "--seasons")),
    "upsert": (_upsert, (*_LOAD_ARGS, "--seasons")),
    "load-day": (_load_day, (*_LOAD_ARGS, "--day")),
    "catch-up": (_catch_up, (*_LOAD_ARGS, "--first-day", "--day")),
    "nightly": (_nightly, (*_LOAD_ARGS, "--first-day", "--day", "--database")),
    "sync-box-scores": (_sync_box_scores, (*_LOAD_ARGS, "--seasons", "--allow-gaps")),
    "sync-detail": (_sync_detail, (*_LOAD_ARGS, "--seasons", "--allow-empty")),
    "screen": (_validate_records, ("--source", *_TARGET_ARGS, "--strict")),
    "dedupe": (_dedupe, (*_TARGET_ARGS, "--database")),
    "build-models": (_build_models, (*_TARGET_ARGS, "--models", "--database")),
    "describe-models": (_describe_models, ("--database",)),
    "test": (_test, _TARGET_ARGS),
    "check-complete": (_check_complete, ("--source", *_TARGET_ARGS)),
    "train": (_train, (*_TARGET_ARGS, "--day", "--database")),
    "predict": (_predict, (*_TARGET_ARGS, "--day", "--fixtures", "--database")),
    "stream": (_stream, ("stream", "--source", *_TARGET_ARGS, "--every")),
    "queries": (_list_queries, ()),
    "query": (_run_query, ("query", "--source|--warehouse", "--output")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoopstats", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler, history=None)
        for argument in (*arguments, "--conf"):
            if "|" not in argument:
                subparser.add_argument(argument, **_ARGUMENTS[argument])
                continue
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for option in argument.split("|"):
                exclusive_group.add_argument(option, help=_ARGUMENTS[option]["help"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("hoopstats").setLevel(logging.INFO)
    try:
        args.action(CommandContext(args))
    except (
        LoadRejected,
        suite.CheckFailed,
        StepsFailed,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(f"hoopstats: {error}", file=sys.stderr)
        return 1
    return 0
