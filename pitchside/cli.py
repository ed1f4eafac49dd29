"""Command-line interface. Run `python -m pitchside --help` for usage."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchside.files import scratch_scope
from pitchside.jobs import (
    backfill,
    deliveries,
    exports,
    feed,
    imports,
    monthly,
    restate,
)
from pitchside.plans import QUERIES
from pitchside.season import Season
from pitchside.session import build_session
from pitchside.sources import text
from pitchside.sources.store import Store
from pitchside.streaming import JOBS
from pitchside.streaming.inputs import LiveInput
from pitchside.streaming.job import LIVE_TRIGGER_INTERVAL

# Load jobs that read a single season table: job name -> (load function, source table name).
_TABLE_LOADS: dict[str, tuple[Callable[[Store, DataFrame], None], str]] = {
    "register": (exports.load_register, "players"),
    "players": (exports.load_players, "player_csv"),
    "merge-players": (exports.merge_players, "player_csv"),
    "teams": (exports.load_teams, "team_csv"),
    "route": (feed.route_lines, "feed_lines"),
    "events": (feed.ingest_events, "feed_lines"),
    "headers": (feed.ingest_headers, "feed_lines"),
}
_SEASON_LOADS = {
    "backfill": backfill.rebuild_season,
    "rate": restate.rate_provisionally,
    "restate": restate.restate_ratings,
}
_MONTHLY_LOADS = {
    "careers": monthly.load_career_months,
    "chemistry": monthly.load_chemistry_months,
}


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.save(options.output, format=options.format, header=True)
    else:
        df.show(truncate=40)


def _run_list() -> None:
    loaders = {
        name: loader for name, (loader, _) in _TABLE_LOADS.items()
    } | _SEASON_LOADS
    for command, registry in {
        "query": QUERIES,
        "load": loaders,
        "monthly": _MONTHLY_LOADS,
        "live": JOBS,
    }.items():
        for name, handler in registry.items():
            print(
                f"{command + ' ' + name:38} {inspect.getdoc(handler).splitlines()[0]}"
            )


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    imports.import_files(spark, options.table, options.source, options.season)


def _run_import_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    deliveries.import_feed(
        Store(spark, options.season), text.read_lines(spark, options.source)
    )


def _run_backfill_files(spark: SparkSession, options: argparse.Namespace) -> None:
    archives = (
        text.read_archive(spark, *options.json)
        if options.json
        else text.read_archives(spark, options.archives)
    )
    csv_exports = [
        text.read_lines(spark, path) for path in (options.players, options.teams)
    ]
    deliveries.backfill_deliveries(Store(spark, options.season), *csv_exports, archives)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(QUERIES[options.name](spark, options.season), options)


def _run_feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    feed.write_feeds(
        Season(spark, options.season).table("feed_archives"), options.output
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.store)
    season = Season(spark, options.season)
    if options.name in _SEASON_LOADS:
        _SEASON_LOADS[options.name](store, season)
    else:
        loader, table_name = _TABLE_LOADS[options.name]
        loader(store, season.table(table_name))


def _run_monthly(spark: SparkSession, options: argparse.Namespace) -> None:
    _MONTHLY_LOADS[options.name](
        Store(spark, options.store), Season(spark, options.season), options.until
    )


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = LiveInput(
        spark,
        options.season,
        options.files_per_batch,
        options.horizon,
        options.feed_folder,
    )
    job = JOBS[options.name](inputs, options.store)
    if options.run == "to-end":
        job.complete()
    elif options.run == "catch-up":
        job.catch_up()
    else:
        stop_event = threading.Event()
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, lambda *_: stop_event.set())
        job.run_until(stop_event, options.interval)


def _run_show(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.store)
    tables = store.tables()
    if options.table is None:
        print("tables:", *tables)
        print("progress:", store.progress)
        print("unused parts:", *store.unused_parts(), sep="\n  ")
    elif options.table in tables:
        _write_or_show(store.read(tables[options.table]), options)
    else:
        raise SystemExit(f"{options.store} has no table {options.table}.")


def _build_parser() -> argparse.ArgumentParser:
    season_args, store_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    season_args.add_argument(
        "--season", required=True, help="the folder of the input tables"
    )
    store_args.add_argument(
        "--store", required=True, help="the folder of the job's own tables"
    )
    output_args.add_argument(
        "--output", help="a new folder for all rows (default: print the first rows)"
    )
    output_args.add_argument(
        "--format", default="parquet", choices=("parquet", "json", "csv")
    )

    parser = argparse.ArgumentParser(
        prog="pitchside", description="Football match analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master (default: that of spark-submit, or all local cores)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _run_list, "describe all queries and jobs")

    import_parser = add_command(
        "import",
        _run_import,
        "add delivered CSV or JSON files to a season as a new table",
        season_args,
    )
    import_parser.add_argument("table", choices=imports.READERS)
    import_parser.add_argument("source", help="the file or folder to read")

    import_feed_parser = add_command(
        "import-feed",
        _run_import_feed,
        "make a season's events and headers from a raw feed",
        season_args,
    )
    import_feed_parser.add_argument(
        "source", help="a file or folder of JSON lines, read in the order of file names"
    )

    backfill_parser = add_command(
        "backfill-files",
        _run_backfill_files,
        "make a season and its results from delivered files",
        season_args,
    )
    backfill_parser.add_argument(
        "--players",
        required=True,
        help="the player export: a CSV file or a folder of them",
    )
    backfill_parser.add_argument("--teams", required=True, help="the club export")
    source_group = backfill_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--json",
        nargs=2,
        metavar=("EVENTS", "HEADERS"),
        help="two files that are JSON arrays",
    )
    source_group.add_argument(
        "--archives",
        help="a folder of such pairs: <number>/events.json and headers.json",
    )

    query_parser = add_command(
        "query", _query, "run a ready-made query", season_args, output_args
    )
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the queries that 'list' describes",
    )

    feeds_parser = add_command(
        "feeds",
        _run_feeds,
        "turn the season's archives into JSON-lines feeds",
        season_args,
    )
    feeds_parser.add_argument(
        "--output", required=True, help="a new folder for the feeds"
    )

    load_parser = add_command(
        "load",
        _run_load,
        "load or update stored tables in one commit",
        season_args,
        store_args,
    )
    load_parser.add_argument("name", choices=[*_TABLE_LOADS, *_SEASON_LOADS])

    monthly_parser = add_command(
        "monthly",
        _run_monthly,
        "apply the months that a store does not have yet",
        season_args,
        store_args,
    )
    monthly_parser.add_argument("name", choices=_MONTHLY_LOADS)
    monthly_parser.add_argument(
        "--until", type=date.fromisoformat, help="stop before the month of this date"
    )

    live_parser = add_command(
        "live",
        _run_live,
        "keep stored tables current from a stream",
        season_args,
        store_args,
    )
    live_parser.add_argument("name", choices=JOBS)
    live_parser.add_argument(
        "--run",
        default="until-stopped",
        choices=("until-stopped", "catch-up", "to-end"),
        help="go on until SIGINT or SIGTERM (default), stop when caught up, or then also close the last match",
    )
    live_parser.add_argument(
        "--interval",
        default=LIVE_TRIGGER_INTERVAL,
        help="the time between batches (default: %(default)s)",
    )
    live_parser.add_argument(
        "--files-per-batch", type=int, help="the most input files in one batch"
    )
    live_parser.add_argument(
        "--horizon",
        help="how far received_at may be out of order, such as '1 hour'; bounds state",
    )
    live_parser.add_argument(
        "--feed-folder",
        help="numbered JSON-lines files to follow instead of the table feed_lines",
    )

    show_parser = add_command(
        "show",
        _run_show,
        "describe a store, or print or export one of its tables",
        store_args,
        output_args,
    )
    show_parser.add_argument("table", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its scratch tables on exit."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _run_list()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pitchside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    with scratch_scope(spark):
        options.action(spark, options)
