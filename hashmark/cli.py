"""Command-line interface: ``hashmark load | restore | cluster | list | run | stream | export | update-dimensions``."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from hashmark.plans import (
    feeds,
    lines,
    loads,
    maintenance,
    models,
    performance,
    props,
    quality,
    streams,
)
from hashmark.schemas import FACTS, LINES, PROPS, STAR_SCHEMA, ddl
from hashmark.session import build_session
from hashmark.settings import DEFAULT_BOOKS, DEFAULT_MARKETS, LoadMode, LoadSettings
from hashmark.sources.feeds import Feeds
from hashmark.sources.parquet_layouts import LayoutWatch
from hashmark.sources.snapshot import WAREHOUSE_FOLDER, Snapshot
from hashmark.storage import Location
from hashmark.streaming.alerts import PropMoveAlerts
from hashmark.streaming.job import read_file_stream
from hashmark.streaming.odds import LiveLines, LiveProps
from hashmark.streaming.quotes import HourlyBars, LineBoard, QuoteSessions
from hashmark.streaming.statistics import LiveFacts, LivePlayers
from hashmark.transforms.batches import Batches
from hashmark.warehouse.catalog import Warehouse
from hashmark.warehouse.csv_export import export_csv
from hashmark.warehouse.database import Database
from hashmark.warehouse.database_export import (
    export_new_rows,
    replace_rows,
    upsert_rows,
)
from hashmark.warehouse.database_load import run_database_load, update_dimensions
from hashmark.warehouse.load import run_load
from hashmark.warehouse.table import KeyedTable

FIRST_SEASON = 2015
ALL_TABLES = "all"
CREDENTIAL_ENV_VARS = {"user": "PGUSER", "password": "PGPASSWORD"}

# Streaming jobs that consume raw feeds: name -> (job class, feed names).
FEED_STREAMS = {
    "lines": (LiveLines, ["betting_lines"]),
    "props": (LiveProps, ["event_listings", "event_odds"]),
    "facts": (LiveFacts, ["weekly_stats"]),
    "players": (LivePlayers, ["weekly_stats"]),
}
# Streaming jobs that consume a directory of typed quotes: name -> (job class, input table spec).
QUOTE_STREAMS = {
    "board": (LineBoard, LINES),
    "bars": (HourlyBars, LINES),
    "sessions": (QuoteSessions, LINES),
    "alerts": (PropMoveAlerts, PROPS),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hashmark").setLevel(logging.INFO)
    options.action(options)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in (
            loads,
            feeds,
            maintenance,
            quality,
            performance,
            lines,
            props,
            streams,
            models,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def seasons(text: str) -> tuple[int, ...]:
    """Parse seasons given as a range (``2015-2017``), a list (``2015,2019``) or a mix of both."""
    year_ranges = [
        sorted(int(year) for year in part.split("-")) for part in text.split(",")
    ]
    return tuple(
        sorted(
            {
                season
                for bounds in year_ranges
                for season in range(bounds[0], bounds[-1] + 1)
            }
        )
    )


def names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _load(options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(options)
    load_args = Feeds(warehouse.spark, options.data), warehouse, _settings(options)
    print(
        json.dumps(
            (
                run_database_load(*load_args, _build_database(options))
                if options.jdbc
                else run_load(*load_args)
            ),
            indent=2,
        )
    )


def _restore(options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(options)
    warehouse.restore(Snapshot(warehouse.spark, options.data))
    warehouse.migrate()


def _cluster(options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(options)
    warehouse.migrate()
    for spec in (FACTS, LINES, PROPS):
        table = warehouse.table(spec)
        table.rewrite(table.read())
        warehouse.refresh(spec)


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    available_args = {**vars(options), "settings": _settings(options)}
    job_kwargs = {
        name: available_args[name]
        for name in inspect.signature(job).parameters
        if available_args.get(name)
    }
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _stream(options: argparse.Namespace) -> None:
    spark = build_session()
    data_dir = Location(spark, options.data)
    output_dir = Location(spark, options.output)
    if options.job in FEED_STREAMS:
        job_class, feed_names = FEED_STREAMS[options.job]
        raw_feeds = Feeds(spark, options.data)
        job = job_class(output_dir, Batches(raw_feeds, _settings(options)))
        monitors = [
            LayoutWatch(data_dir / f"{name}.parquet", raw_feeds.sole_schema(name))
            for name in feed_names
        ]
        inputs = [
            read_file_stream(monitor.folder, monitor.schema) for monitor in monitors
        ]
    else:
        job_class, spec = QUOTE_STREAMS[options.job]
        job, monitors, inputs = (
            job_class(output_dir),
            [],
            [read_file_stream(data_dir, ddl(spec.columns))],
        )
    if options.every:
        job.writer(*inputs, watches=monitors).trigger(
            processingTime=options.every
        ).start().awaitTermination()
    else:
        job.catch_up(*inputs, watches=monitors)


def _export(options: argparse.Namespace) -> None:
    root = Location(build_session(), options.warehouse)
    for spec in (
        spec for spec in STAR_SCHEMA if options.table in (spec.name, ALL_TABLES)
    ):
        table = KeyedTable(root, spec)
        if not table.location.exists():
            raise SystemExit(f"there is no table at {table.location.path}")
        if options.csv:
            csv_dir = Location(root.spark, options.csv)
            export_csv(
                table.read(),
                csv_dir / spec.name if options.table == ALL_TABLES else csv_dir,
            )
        elif not spec.partition_by:
            upsert_rows(table.read(), spec, _build_database(options))
        elif options.replace:
            replace_rows(table.read(), spec, _build_database(options), options.seasons)
        else:
            export_new_rows(table.read(), spec, _build_database(options))


def _update_dimensions(options: argparse.Namespace) -> None:
    print(
        json.dumps(
            update_dimensions(
                Feeds(build_session(), options.data),
                options.season,
                _build_database(options),
            )
        )
    )


def _build_database(options: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(options.jdbc, credentials, schema=options.schema)


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(),
        options.warehouse or f"{options.data}/{WAREHOUSE_FOLDER}",
        options.namespace,
    )


def _settings(options: argparse.Namespace) -> LoadSettings:
    run_time = options.run_time or datetime.now(timezone.utc)
    return LoadSettings(
        seasons=options.seasons or tuple(range(FIRST_SEASON, run_time.year + 1)),
        run_time=run_time,
        mode=LoadMode(getattr(options, "mode", LoadMode.APPEND)),
        recent_weeks=options.recent_weeks,
        current_roster_only=options.current_roster_only,
        current_season=options.current_season,
        line_books=options.line_books,
        prop_books=options.prop_books,
        prop_markets=options.prop_markets,
    )


def _build_parser() -> argparse.ArgumentParser:
    scope = argparse.ArgumentParser(add_help=False)
    scope.add_argument(
        "--seasons",
        type=seasons,
        help=f"such as 2015-2017 (default: {FIRST_SEASON} to the run's year)",
    )
    scope.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="stamped on new rows (default: now)",
    )
    scope.add_argument(
        "--recent-weeks",
        type=int,
        default=4,
        help="weeks that a daily run reloads (default: 4)",
    )
    scope.add_argument(
        "--current-roster-only",
        action="store_true",
        help="load only players on a current roster",
    )
    scope.add_argument(
        "--current-season",
        type=int,
        help="the season of that roster (default: the run's year)",
    )
    scope.add_argument(
        "--line-books",
        type=names,
        default=DEFAULT_BOOKS,
        help="comma-separated; empty keeps all",
    )
    scope.add_argument(
        "--prop-books",
        type=names,
        default=DEFAULT_BOOKS,
        help="comma-separated; empty keeps all",
    )
    scope.add_argument(
        "--prop-markets",
        type=names,
        default=DEFAULT_MARKETS,
        help="comma-separated; empty keeps all",
    )

    catalog = argparse.ArgumentParser(add_help=False)
    catalog.add_argument(
        "--namespace", default="nfl", help="the tables' database in Spark's catalog"
    )

    schema = argparse.ArgumentParser(add_help=False)
    schema.add_argument(
        "--schema",
        help="with --jdbc, the database schema of the tables (default: the login's own)",
    )
    jdbc_kwargs = {
        "metavar": "URL",
        "help": "a database to publish to, logging in as PGUSER with PGPASSWORD",
    }

    parser = argparse.ArgumentParser(
        prog="hashmark", description="Football statistics and odds on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    load = commands.add_parser(
        "load",
        parents=[scope, catalog, schema],
        help="load the feeds into the warehouse",
    )
    load.add_argument("data", help="the folder of landed feeds")
    load.add_argument(
        "--mode", required=True, choices=[mode.value for mode in LoadMode]
    )
    load.add_argument(
        "--warehouse",
        help=f"where the tables are stored (default: DATA/{WAREHOUSE_FOLDER})",
    )
    load.add_argument("--jdbc", **jdbc_kwargs)
    load.set_defaults(action=_load)

    restore = commands.add_parser(
        "restore",
        parents=[catalog],
        help="start a warehouse from copies of older tables",
    )
    restore.add_argument("data", help="the folder of stored_*.parquet")
    restore.add_argument(
        "--warehouse",
        help=f"a new folder for the tables (default: DATA/{WAREHOUSE_FOLDER})",
    )
    restore.set_defaults(action=_restore)

    cluster = commands.add_parser(
        "cluster", parents=[catalog], help="compact and cluster the large tables"
    )
    cluster.add_argument("warehouse", help="where the tables are stored")
    cluster.set_defaults(action=_cluster)

    commands.add_parser("list", help="list the named jobs").set_defaults(action=_list)

    run = commands.add_parser(
        "run", parents=[scope], help="run a named job; the data folder is only read"
    )
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the list command"
    )
    run.add_argument("data", help="the folder of feeds and stored tables")
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show some rows)",
    )
    run.add_argument(
        "--folder", help="where to keep the files that a job writes besides its result"
    )
    run.add_argument(
        "--first-held-out-season",
        type=int,
        help="models train on the seasons before this one",
    )
    run.set_defaults(action=_run)

    stream = commands.add_parser(
        "stream", parents=[scope], help="keep a table current as files land"
    )
    stream.add_argument("job", choices=[*FEED_STREAMS, *QUOTE_STREAMS])
    stream.add_argument(
        "data",
        help=f"the folder of feeds, or of typed quotes for {', '.join(QUOTE_STREAMS)}",
    )
    stream.add_argument("output", help="the folder for the job's tables and checkpoint")
    stream.add_argument(
        "--every",
        help='keep running at an interval such as "1 minute" (default: catch up and stop)',
    )
    stream.set_defaults(action=_stream)

    export = commands.add_parser(
        "export", parents=[schema], help="export one warehouse table or all"
    )
    export.add_argument(
        "table", choices=[ALL_TABLES, *(spec.name for spec in STAR_SCHEMA)]
    )
    export.add_argument("warehouse", help="where the tables are stored")
    target_group = export.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--csv", metavar="FOLDER", help="write bulk-load files")
    target_group.add_argument("--jdbc", **jdbc_kwargs)
    export.add_argument(
        "--replace",
        action="store_true",
        help="replace facts, lines and props, so corrections show",
    )
    export.add_argument(
        "--seasons", type=seasons, help="with --replace, only these seasons"
    )
    export.set_defaults(action=_export)

    update = commands.add_parser(
        "update-dimensions",
        parents=[schema],
        help="show trades and new names in a database",
    )
    update.add_argument("data", help="the folder of landed feeds")
    update.add_argument(
        "--season", type=int, required=True, help="the season whose rosters are current"
    )
    update.add_argument("--jdbc", required=True, **jdbc_kwargs)
    update.set_defaults(action=_update_dimensions)
    return parser
