"""Command-line interface: ``python -m barspark <command>``."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barspark.jobs import analysis, maintenance, models, polling
from barspark.jobs.ingest import import_documents, read_landing_bars, load_landing
from barspark.plans.catalog import get_queries
from barspark.session import build_session
from barspark.sources.bar_store import BarStore, ParquetBarStore
from barspark.sources.landing import read_landing_stream
from barspark.sources.published import read_published, list_superseded_folders
from barspark.sources.quote_service import QuoteService
from barspark.sources.sql_store import SqlBarStore
from barspark.sources.tables import read_table
from barspark.streaming.documents import start_load

# Read secrets from environment variables to keep them out of shell history and process listings.
API_KEY_ENV_VAR = "BARSPARK_API_KEY"
CREDENTIAL_ENV_VARS = {"user": "BARSPARK_SQL_USER", "password": "BARSPARK_SQL_PASSWORD"}

_PATH_ARG_HELP = {
    "checkpoint": "where the stream keeps its progress",
    "data": "the input tables",
    "documents": "the saved documents",
    "flat": "the bar table that another program wrote",
    "history": "the published history that takes corrections",
    "landing": "the raw responses of the quote service",
    "models": "the saved models",
    "output": "where the results are published",
    "store": "the Parquet bar store",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barspark").setLevel(logging.INFO)
    args.command(args)


def _fetch(args: Namespace) -> None:
    """Fetch quotes for the given symbols and write the responses to the landing folder."""
    service = _open_service(args)
    polling.poll_symbols(
        build_session(), service, args.symbols, args.size, args.landing
    )


def _poll(args: Namespace) -> None:
    """Fetch quotes for every watchlist symbol whose stored bars are out of date."""
    service = _open_service(args)
    spark = build_session()
    watchlist = read_table(spark, args.data, "watchlist")
    sessions = read_table(spark, args.data, "market_sessions")
    store = _open_store(spark, args)
    polling.poll_watchlist(service, watchlist, sessions, store, args.landing)


def _import(args: Namespace) -> None:
    """Import saved JSON documents, one per file, into the landing folder."""
    import_documents(build_session(), args.documents, args.landing)


def _daily(args: Namespace) -> None:
    """Ingest a landing folder, append its new bars, and publish models, reports and plot data."""
    spark = build_session()
    summary = analysis.run_daily_analysis(
        spark, args.landing, _open_store(spark, args), args.output, args.symbols
    )
    summary.orderBy("symbol").show(truncate=False)


def _charts(args: Namespace) -> None:
    """Render the analysis figure for every symbol modelled in the last daily run."""
    forecasts = read_published(build_session(), f"{args.output}/forecasts")
    analysis.chart_forecasts(forecasts, args.output).show(truncate=False)


def _load(args: Namespace) -> None:
    """Append new bars from a landing folder to the store."""
    spark = build_session()
    appended = load_landing(spark, args.landing, _open_store(spark, args))
    print(f"appended {appended.count()} bars")


def _watch(args: Namespace) -> None:
    """Stream new bars from a landing folder into a Parquet store."""
    spark = build_session()
    responses = read_landing_stream(spark, args.landing)
    store = ParquetBarStore(spark, args.store)
    start_load(responses, store, args.checkpoint, args.every).awaitTermination()


def _migrate(args: Namespace) -> None:
    """Initialise a Parquet store from a flat bar table written by another program."""
    migrated = ParquetBarStore(build_session(), args.store).take_over(args.flat)
    print(f"took over {migrated.count()} rows")


def _compact(args: Namespace) -> None:
    """Publish a Parquet store's deduplicated bars, quarantining rows without a symbol or date."""
    stored_bars = _read_store(build_session(), args.store)
    print(f"kept {maintenance.compact_store(stored_bars, args.output).count()} bars")


def _merge(args: Namespace) -> None:
    """Upsert landed bars and corrections into a history table initialised from the store."""
    spark = build_session()
    maintenance.start_history(_read_store(spark, args.store), args.history)
    history = maintenance.merge_bars(
        read_landing_bars(spark, args.landing), args.history
    )
    history.groupBy("merge_action").count().show()


def _train(args: Namespace) -> None:
    """Fit and save one model per symbol in a Parquet store."""
    models.train_on_history(_read_store(build_session(), args.store), args.models)


def _score(args: Namespace) -> None:
    """Publish the saved models' predictions for landed bars newer than their training data."""
    bars = read_landing_bars(build_session(), args.landing)
    print(f"scored {models.score_bars(bars, args.models, args.output).count()} bars")


def _show(args: Namespace) -> None:
    """Preview a published table."""
    read_published(build_session(), args.table).show(args.rows, truncate=False)


def _list_superseded(args: Namespace) -> None:
    """List the folders that a published table no longer references."""
    for folder in list_superseded_folders(build_session(), args.table):
        print(folder)


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in get_queries().items():
        print(f"{name:27}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    result = get_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _open_service(args: Namespace) -> QuoteService:
    if API_KEY_ENV_VAR not in os.environ:
        raise SystemExit(f"set {API_KEY_ENV_VAR} to the key of the quote service")
    return QuoteService(
        args.endpoint,
        os.environ[API_KEY_ENV_VAR],
        connections=args.connections,
        pause_seconds=args.pause,
        retry_seconds=tuple(args.retry_after),
        market_zone=args.market_zone,
    )


def _open_store(spark: SparkSession, args: Namespace) -> BarStore:
    if not args.store.startswith("jdbc:"):
        return ParquetBarStore(spark, args.store)
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    properties = dict(args.jdbc_option) | credentials
    return SqlBarStore(spark, args.store, args.table, properties, args.writers)


def _read_store(spark: SparkSession, path: str) -> DataFrame:
    store = ParquetBarStore(spark, path)
    if not store.exists():
        raise SystemExit(f"there is no bar store at {path}")
    return store.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barspark", description="Daily price bars on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for key in path_args:
            subparser.add_argument(
                f"--{key}", required=True, metavar="FOLDER", help=_PATH_ARG_HELP[key]
            )
        return subparser

    fetch = _add_service_args(add_command("fetch", _fetch, "landing"))
    fetch.add_argument("--symbols", nargs="+", required=True)
    fetch.add_argument("--size", choices=("compact", "full"), default="compact")
    _add_service_args(_add_store_args(add_command("poll", _poll, "data", "landing")))
    add_command("import", _import, "documents", "landing")

    daily = _add_store_args(add_command("daily", _daily, "landing", "output"))
    daily.add_argument("--symbols", nargs="+", help="restrict the run to these symbols")
    add_command("charts", _charts, "output")
    _add_store_args(add_command("load", _load, "landing"))
    watch = add_command("watch", _watch, "landing", "store", "checkpoint")
    watch.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )

    add_command("take-over", _migrate, "flat", "store")
    add_command("compact", _compact, "store", "output")
    add_command("merge", _merge, "landing", "store", "history")
    add_command("train", _train, "store", "models")
    add_command("score", _score, "landing", "models", "output")

    show = add_command("show", _show)
    show.add_argument("table", metavar="FOLDER")
    show.add_argument("--rows", type=int, default=20)
    add_command("superseded", _list_superseded).add_argument("table", metavar="FOLDER")

    add_command("list", _list)
    query = add_command("query", _query, "data")
    query.add_argument("name", choices=get_queries(), metavar="NAME")
    query.add_argument(
        "--output", help="a new folder for the result; else a preview is shown"
    )
    return parser


def _add_service_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--endpoint", required=True, help="the URL of the quote service"
    )
    parser.add_argument(
        "--connections", type=int, default=1, help="requests made at a time"
    )
    parser.add_argument(
        "--pause", type=float, default=0.0, help="seconds to wait after a request"
    )
    parser.add_argument(
        "--retry-after",
        nargs="*",
        type=float,
        default=QuoteService.retry_seconds,
        metavar="SECONDS",
        help="the waits before each further try of a request that met passing trouble",
    )
    parser.add_argument(
        "--market-zone", default="UTC", help="the time zone of the market's clock"
    )
    return parser


def _add_store_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--store", required=True, help="a Parquet folder or a JDBC URL")
    parser.add_argument(
        "--table", default="stored_bars", help="the table behind a JDBC URL"
    )
    parser.add_argument(
        "--writers", type=int, default=SqlBarStore.writers, help="JDBC connections"
    )
    parser.add_argument(
        "--jdbc-option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    return parser
