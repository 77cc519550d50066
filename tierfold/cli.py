"""Command-line interface. Every command exits with status 1 if its job fails."""

import argparse
import logging
import os
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import timedelta
from getpass import getpass

from pyspark.sql import DataFrame, SparkSession

from tierfold import schemas
from tierfold.plans import resumable
from tierfold.plans.backfill import backfill_days
from tierfold.plans.compaction import WAITING, compact
from tierfold.plans.database import DatabaseCompactor
from tierfold.plans.housekeeping import flush_stale
from tierfold.plans.ingest import summarise_dumps
from tierfold.queries import get_query_catalogue
from tierfold.session import build_session
from tierfold.sources.csv_export import write_export
from tierfold.sources.database import Database
from tierfold.sources.feeds import read_feed
from tierfold.sources.store import TableStore
from tierfold.sources.tables import open_table
from tierfold.streaming.compaction import seed, start_compaction

log = logging.getLogger("tierfold")

PASSWORD_VARIABLE = "TIERFOLD_PASSWORD"

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in ``argv`` and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.run(
            spark or build_session(arguments.master, dict(arguments.conf)), arguments
        )
    except ValueError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one pass from Parquet tables into a store, and print a per-tier report."""
    compact(spark, arguments.readings, arguments.summaries, arguments.target).read(
        "report"
    ).orderBy("type").show()


def _compact_by_tier(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one pass with a commit after every tier. Run it again to resume."""
    store = TableStore(spark, arguments.target)
    resumable.begin_pass(store, *_load_sources(spark, arguments))
    resumable.finish_pass(store)


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill a store one day at a time. Run it again to resume."""
    for day in backfill_days(
        TableStore(spark, arguments.target), *_load_sources(spark, arguments)
    ):
        log.info("finished %s", day)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Continuously compact a store as poll files arrive in a folder, until interrupted."""
    store = TableStore(spark, arguments.target)
    stop_event = _stop_on_signal()
    if arguments.readings or arguments.summaries:
        seed(store, *_load_sources(spark, arguments))
    arrivals_df = read_feed(spark, arguments.feed, schemas.ARRIVALS_SCHEMA)
    query = start_compaction(
        arrivals_df, store, every=timedelta(seconds=arguments.every)
    )
    while not query.awaitTermination(1):
        if stop_event.is_set():
            query.stop()


def _database(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact the tables of a SQL database in place, once or until interrupted."""
    password = os.environ.get(PASSWORD_VARIABLE) or getpass()
    database = Database(
        arguments.address,
        arguments.name,
        arguments.user,
        password,
        arguments.timeout,
        arguments.connections,
    )
    compactor = DatabaseCompactor(
        spark,
        database,
        arguments.readings_table,
        arguments.summaries_table,
        log_folder=arguments.log,
        ledger_table=arguments.ledger,
        piece_rows=arguments.piece_rows,
    )
    stop_event = _stop_on_signal()
    # The first pass is not retried, so invalid credentials or table names fail fast.
    log.info("%s", compactor.run_pass(stop_event))
    if arguments.every is not None:
        for result in filter(
            any, compactor.poll(stop_event, timedelta(seconds=arguments.every))
        ):
            log.info("%s", result)


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Summarise a folder of loggers' text dumps into a store."""
    summarise_dumps(TableStore(spark, arguments.target), arguments.dumps)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export a store's summaries as CSV, partitioned by resolution and month."""
    write_export(TableStore(spark, arguments.store).read("summaries"), arguments.output)


def _flush(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Close the last window of each series that has stopped reporting. Stop the store's streaming job first."""
    store = TableStore(spark, arguments.store)
    outcomes_df = flush_stale(
        store, store.read("readings", [WAITING]), timedelta(hours=arguments.hours)
    )
    outcomes_df.groupBy("status").count().show()


def _consolidate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge a compacted store's small files into a few large ones. Stop the store's streaming job first."""
    TableStore(spark, arguments.store).consolidate(["readings", "summaries", "audit"])


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in query on a folder of tables, and save or preview its result."""
    result_df = get_query_catalogue()[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _load_sources(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if not (arguments.readings and arguments.summaries):
        raise ValueError("--readings and --summaries must be given together")
    readings_df = open_table(spark, arguments.readings, schemas.READINGS_SCHEMA)
    return readings_df, open_table(spark, arguments.summaries, schemas.SUMMARIES_SCHEMA)


def _stop_on_signal() -> threading.Event:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierfold", description="Tiered rollups and retention of sensor readings."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda text: text.split("=", 1),
        help="Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, /, **required_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option, help_text in required_options.items():
            command.add_argument(f"--{option}", required=True, help=help_text)
        return command

    readings = "Parquet table of readings"
    summaries = "Parquet table of summaries"
    target = "folder of the store"

    command = add_command("compact", _compact, readings=readings, target=target)
    command.add_argument(
        "--summaries", help=f"{summaries}; leave it out to continue an existing store"
    )

    add_command(
        "compact-by-tier",
        _compact_by_tier,
        readings=readings,
        summaries=summaries,
        target=target,
    )
    add_command(
        "backfill", _backfill, readings=readings, summaries=summaries, target=target
    )

    command = add_command(
        "stream",
        _stream,
        feed="folder in which polls land as Parquet files",
        target=target,
    )
    command.add_argument("--readings", help=f"{readings} that a new store starts from")
    command.add_argument(
        "--summaries", help=f"{summaries} that a new store starts from"
    )
    command.add_argument(
        "--every", type=float, default=1, help="seconds between looks for new input"
    )

    command = add_command(
        "database",
        _database,
        address="JDBC URL without the database's name",
        name="name of the database",
        user=f"login; the password is taken from {PASSWORD_VARIABLE} or asked for",
    )
    command.add_argument("--readings-table", default=DatabaseCompactor.readings_table)
    command.add_argument("--summaries-table", default=DatabaseCompactor.summaries_table)
    command.add_argument(
        "--log", help="folder to which the outcome of every window is appended as text"
    )
    command.add_argument(
        "--ledger", help="table in which every committed window is recorded"
    )
    command.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="most connections at once",
    )
    command.add_argument(
        "--piece-rows",
        type=int,
        default=DatabaseCompactor.piece_rows,
        help="rows per transaction",
    )
    command.add_argument(
        "--timeout",
        type=int,
        default=Database.timeout_seconds,
        help="seconds per login or statement",
    )
    command.add_argument(
        "--every",
        type=float,
        nargs="?",
        const=1,
        help="keep polling, this many seconds apart",
    )

    add_command("ingest", _ingest, dumps="folder of text files", target=target)
    add_command("export", _export, store=target, output="new folder for the CSV files")
    add_command("consolidate", _consolidate, store=target)

    command = add_command("flush", _flush, store=target)
    command.add_argument(
        "--hours",
        type=float,
        default=24,
        help="how far a series must lag behind the newest",
    )

    command = add_command(
        "query",
        _query,
        data="folder with readings.parquet, summaries.parquet and so on",
    )
    command.add_argument(
        "name",
        choices=sorted(get_query_catalogue()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
