"""Command-line interface. Run with ``python -m reliefledger COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from reliefledger.catalog import QUERIES
from reliefledger.functions.dates import utc_now
from reliefledger.plans import lookups
from reliefledger.plans.bootstrap import bootstrap, describe_tables
from reliefledger.plans.control import COMPLETED
from reliefledger.plans.etl import fetch_and_run_etl, run_etl
from reliefledger.plans.facts import refresh_facts
from reliefledger.plans.loads import load_landed, load_updates, overwrite_projects
from reliefledger.schemas import PROJECTS
from reliefledger.session import build_session
from reliefledger.sources import landed
from reliefledger.sources.remote_feed import RemoteFeed
from reliefledger.sources.us_locations import us_location_list
from reliefledger.storage.warehouse import Warehouse
from reliefledger.streaming.jobs import STREAMS
from reliefledger.streaming.projects import promote_live_projects


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a run failed or a refresh was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reliefledger").setLevel(logging.INFO)
    return options.command(options) or 0


def _bootstrap(options: argparse.Namespace) -> None:
    """Create or replace the warehouse tables and populate the dimensions."""
    warehouse = _open_warehouse(options)
    spark = warehouse.spark
    locations = (
        spark.read.parquet(options.locations)
        if options.locations
        else us_location_list(spark)
    )
    bootstrap(warehouse, locations, options.run_time, options.database)
    if options.projects:
        with warehouse.release() as release:
            release.adopt(PROJECTS, options.projects)
    describe_tables(warehouse.snapshot()).show(truncate=False)


def _etl(options: argparse.Namespace) -> int:
    """Load the paginated feed, rebuild both fact tables and record the run."""
    warehouse = _open_warehouse(options)
    if options.url:
        feed = RemoteFeed(options.url, lanes=options.lanes, pause=options.pause)
        landing_dir = landed.table_path(options.data, landed.FEED_PAGES)
        run = fetch_and_run_etl(
            warehouse, feed, landing_dir, options.run_time, resume=options.resume
        )
    else:
        run = run_etl(
            warehouse,
            landed.read_feed_pages(warehouse.spark, options.data),
            options.run_time,
        )
    run.summary().show(truncate=False)
    return int(run.status != COMPLETED)


def _load(options: argparse.Namespace) -> None:
    """Upsert landed text records or typed updates into the project table."""
    warehouse = _open_warehouse(options)
    if options.input == "records":
        load_landed(warehouse, landed.read_feed_records(warehouse.spark, options.data))
    else:
        load_updates(warehouse, landed.read_updates(warehouse.spark, options.data))


def _refresh(options: argparse.Namespace) -> int:
    """Rebuild both fact tables from the project table."""
    return int(not refresh_facts(_open_warehouse(options), options.run_time).published)


def _stream(options: argparse.Namespace) -> None:
    """Stream into the warehouse until all available data is processed, or continuously with --every."""
    job = STREAMS[options.name](_open_warehouse(options), options.data)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()


def _promote(options: argparse.Namespace) -> None:
    """Upsert rows changed by the upsert_updates stream into the project table."""
    promote_live_projects(_open_warehouse(options))


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse's tables."""
    _write_or_show(_open_warehouse(options).sql(options.text), options)


def _lookup(options: argparse.Namespace) -> None:
    """Find projects by any combination of disaster, state and declaration date range."""
    conditions = []
    if options.disaster is not None:
        conditions.append(lookups.for_disaster(options.disaster))
    if options.state is not None:
        conditions.append(lookups.in_state(options.state))
    if options.declared:
        conditions.append(lookups.declared_between(*options.declared))
    _write_or_show(
        lookups.find_projects(_open_warehouse(options).snapshot(), *conditions), options
    )


def _cluster(options: argparse.Namespace) -> None:
    """Recluster the project table for data skipping. Run after registering existing files or many small loads."""
    overwrite_projects(_open_warehouse(options))


def _list_retired(options: argparse.Namespace) -> None:
    """List warehouse directories that are no longer in use. Nothing is deleted."""
    for path in _open_warehouse(options).retired_folders():
        print(path)


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a data directory."""
    _write_or_show(QUERIES[options.name](build_session(), options.data), options)


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:33}{query.__doc__}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, data, run_time, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse folder")
    data.add_argument(
        "--data",
        required=True,
        help="the folder that holds the input tables as NAME.parquet",
    )
    run_time.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="ISO 8601; default: now",
    )
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="reliefledger", description="Maintain and query a warehouse of projects."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    setup = add_command("bootstrap", _bootstrap, warehouse, run_time)
    setup.add_argument(
        "--locations",
        help="a Parquet location list; default: US states and territories",
    )
    setup.add_argument(
        "--projects",
        help="existing Parquet files to start the project table from, used in place",
    )
    setup.add_argument(
        "--database",
        help="the catalog database that names the tables; default: default",
    )

    etl = add_command("etl", _etl, warehouse, data, run_time)
    etl.add_argument(
        "--url",
        help="fetch this feed into the data folder and load that run; default: all landed pages",
    )
    etl.add_argument(
        "--resume",
        type=int,
        metavar="RUN_ID",
        help="with --url, continue a fetch run that was cut short",
    )
    etl.add_argument(
        "--lanes",
        type=int,
        default=RemoteFeed.lanes,
        help="how many requests may be open at once",
    )
    etl.add_argument(
        "--pause",
        type=float,
        default=RemoteFeed.pause,
        help="seconds between the requests of a lane",
    )

    add_command("load", _load, warehouse, data).add_argument(
        "input", choices=["records", "updates"]
    )
    add_command("refresh", _refresh, warehouse, run_time)

    stream = add_command("stream", _stream, warehouse, data)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="the interval between batches, such as '1 minute'"
    )

    add_command("promote", _promote, warehouse)
    add_command("sql", _sql, warehouse, output).add_argument("text")

    lookup = add_command("lookup", _lookup, warehouse, output)
    lookup.add_argument("--disaster", type=int, help="a disaster number")
    lookup.add_argument("--state", help="a state code, exactly as stored")
    lookup.add_argument(
        "--declared",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="both included",
    )

    add_command("lay-out", _cluster, warehouse)
    add_command("retired", _list_retired, warehouse)
    add_command("query", _query, data, output).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    add_command("list", _list)
    return parser
