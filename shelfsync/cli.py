"""Command-line interface. Run `python -m shelfsync COMMAND`, or pass the same arguments through spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfsync.catalog.checks import describe_table, run_checks
from shelfsync.catalog.merge import install_catalog, read_catalog
from shelfsync.jobs import bookkeeping, flat_loads
from shelfsync.jobs.backlog import LEDGER, load_backlog
from shelfsync.jobs.credentials import authorize
from shelfsync.jobs.fetch import call_api, fetch, fetch_orders
from shelfsync.jobs.loaders import load_compact
from shelfsync.jobs.order_sync import sync_order_statuses
from shelfsync.jobs.sync import sync, verdicts_of
from shelfsync.plans import named_queries, parse_parameters
from shelfsync.schemas import PLATFORMS, TABLE_SCHEMAS
from shelfsync.session import build_session
from shelfsync.sinks.dataset import Dataset
from shelfsync.sinks.export import EXPORT_FORMATS, write_export
from shelfsync.sources.api import ApiClient, apps_from_environment
from shelfsync.sources.oauth import build_consent_url
from shelfsync.sources.page_files import (
    read_page_files,
    filter_runs_by_start_date,
    stream_page_files,
)
from shelfsync.sources.tables import read_table, read_tables
from shelfsync.streaming import orders, pages, records
from shelfsync.streaming.refresh import refresh
from shelfsync.streaming.runner import stream_table

# Exit code for a failed check with ERROR severity. Loaded data is not rolled back.
CHECKS_FAILED = 3

# Jobs for the `run` and `stream` commands, each with its input tables.
_BATCH_JOBS = {
    "merge": (flat_loads.merge_staged, ["staged_products"]),
    "replace": (flat_loads.refresh_in_full, ["staged_products", "sync_runs"]),
    "quarantine": (bookkeeping.quarantine, ["api_pages"]),
    "audit": (bookkeeping.audit_runs, ["api_pages", "sync_runs"]),
    "item-ids": (bookkeeping.store_item_ids, ["api_pages"]),
    "history": (bookkeeping.store_history, ["staged_products"]),
    "token-state": (bookkeeping.store_token_state, ["token_saves"]),
    "orders": (sync_order_statuses, ["order_pages"]),
}
_STREAMING_JOBS = {
    "merge": (records.merge_records, ["staged_products"]),
    "merge-and-check": (records.merge_and_check, ["staged_products"]),
    "stock-alerts": (records.track_stock_alerts, ["staged_products"]),
    "page-intake": (pages.take_in_pages, ["api_pages"]),
    "page-health": (pages.track_page_health, ["api_pages"]),
    "unanswered-requests": (pages.track_unanswered, ["api_requests", "api_pages"]),
    "order-status": (orders.track_order_status, ["shop_orders"]),
}

_CALL_SCHEMA = "shop_id bigint, platform string, path string, params map<string, string>, method string"

_OPTIONS = {
    "--dataset": {"required": True, "help": "the dataset's folder"},
    "--pages": {"required": True, "help": "the landed pages"},
    "--page-format": {
        "choices": ["json", "parquet"],
        "default": "json",
        "help": "json is what `fetch` lands",
    },
    "--days": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "only these days' runs",
    },
    "--platforms": {"nargs": "+", "choices": PLATFORMS, "default": PLATFORMS},
    "--platform": {"required": True, "choices": PLATFORMS},
    "--data": {
        "required": True,
        "help": "the folder of the input tables, NAME.parquet each",
    },
    "--landing": {
        "required": True,
        "help": "the folder in whose subfolder NAME each table's Parquet files arrive",
    },
    "--files-per-batch": {
        "type": int,
        "help": "take in a backlog in batches of this many files",
    },
    "--products": {"required": True, "help": "a Parquet table of products"},
    "--warehouse": {"required": True, "help": "the folder that holds the datasets"},
    "--name": {"required": True, "help": "the dataset's name"},
    "--dev-mode": {
        "action": "store_true",
        "help": "load into a fresh dataset beside the named one",
    },
    "--max-loads": {"type": int, "help": "stop after this many days"},
    "--target": {"required": True, "help": "the folder that holds the exports"},
    "--format": {"choices": EXPORT_FORMATS, "default": "parquet"},
    "--redirect": {"required": True, "help": "where the seller is sent with the code"},
    "--grants": {
        "required": True,
        "help": "JSON lines with shop_id, platform and code",
    },
    "--schedule": {
        "help": "fetch only the accounts on which this schedule is switched on"
    },
    "--status": {"required": True, "help": "an order status, such as COMPLETED"},
    "--created": {
        "required": True,
        "nargs": 2,
        "type": int,
        "metavar": ("FROM", "TO"),
        "help": "Unix times",
    },
    "--calls": {
        "required": True,
        "help": "JSON lines with shop_id, platform, path, params and method",
    },
    "--keep-versions": {
        "type": int,
        "default": 1,
        "help": "how many of the latest versions must stay readable",
    },
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "the query's own parameters",
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder instead of showing its start"
    },
    "batch_job": {"choices": list(_BATCH_JOBS)},
    "streaming_job": {"choices": list(_STREAMING_JOBS)},
    "query": {
        "choices": sorted(named_queries()),
        "metavar": "QUERY",
        "help": "a name from the command `queries`",
    },
    "statement": {
        "help": "a Spark SQL query in which the dataset's tables stand under their names"
    },
}

_Command = Callable[[argparse.Namespace], int | None]
_COMMANDS: dict[str, tuple[_Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[_Command], _Command]:
    def register(handler: _Command) -> _Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _dataset(args: argparse.Namespace) -> Dataset:
    return Dataset(_get_spark(), args.dataset)


def _client(platforms: Sequence[str]) -> ApiClient:
    return ApiClient(apps_from_environment(platforms))


def _read_landed_pages(args: argparse.Namespace) -> DataFrame:
    if args.page_format == "json":
        pages_df = read_page_files(_get_spark(), args.pages)
    else:
        pages_df = (
            _get_spark().read.schema(TABLE_SCHEMAS["api_pages"]).parquet(args.pages)
        )
    return filter_runs_by_start_date(pages_df, *args.days) if args.days else pages_df


def _show_check_results(results_df: DataFrame) -> int:
    results = results_df.orderBy("check_name").collect()
    for result in results:
        print(
            f"{result.severity or 'PASS':<5}  {result.check_name}: {result.description}"
        )
    return CHECKS_FAILED if any(result.severity == "ERROR" for result in results) else 0


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


@_register_command("consent-url", "--platform", "--redirect")
def _consent_url(args: argparse.Namespace) -> None:
    """Print the OAuth consent URL where a seller authorizes the application."""
    print(build_consent_url(_client([args.platform]), args.platform, args.redirect))


@_register_command("authorize", "--dataset", "--grants", "--platforms")
def _authorize(args: argparse.Namespace) -> None:
    """Exchange sellers' authorization codes for tokens and store the tokens."""
    client = _client(args.platforms)
    grants_df = (
        _get_spark()
        .read.schema("shop_id bigint, platform string, code string")
        .json(args.grants, mode="FAILFAST")
    )
    print(
        f"Stored tokens for {authorize(_dataset(args), client, grants_df).count()} of {grants_df.count()} accounts."
    )


@_register_command(
    "fetch", "--dataset", "--data", "--pages", "--platforms", "--schedule"
)
def _fetch(args: argparse.Namespace) -> None:
    """Fetch every account's catalog from the marketplaces and write the pages to the landing directory."""
    client = _client(args.platforms)
    accounts_df, token_saves_df = read_tables(
        _get_spark(), args.data, "shop_accounts", "token_saves"
    )
    runs_df = fetch(
        _dataset(args), client, accounts_df, token_saves_df, args.pages, args.schedule
    )
    runs_df.groupBy("platform", "status").count().show()


@_register_command("orders", "--dataset", "--data", "--status", "--created", "--output")
def _orders(args: argparse.Namespace) -> None:
    """Fetch each shop's first page of Shopee orders with the given status."""
    client = _client(["shopee"])
    accounts_df, token_saves_df = read_tables(
        _get_spark(), args.data, "shop_accounts", "token_saves"
    )
    _write_or_show(
        fetch_orders(
            _dataset(args),
            client,
            accounts_df,
            token_saves_df,
            args.status,
            *args.created,
        ),
        args.output,
    )


@_register_command("call", "--dataset", "--data", "--calls", "--platforms", "--output")
def _call(args: argparse.Namespace) -> None:
    """Sign and send arbitrary API requests."""
    client = _client(args.platforms)
    calls_df = _get_spark().read.schema(_CALL_SCHEMA).json(args.calls, mode="FAILFAST")
    _write_or_show(
        call_api(
            _dataset(args),
            client,
            calls_df,
            read_table(_get_spark(), args.data, "token_saves"),
        ),
        args.output,
    )


@_register_command("install", "--dataset", "--products")
def _install(args: argparse.Namespace) -> None:
    """Import an existing products table as the dataset's catalog."""
    install_catalog(
        _dataset(args),
        _get_spark().read.schema(TABLE_SCHEMAS["products"]).parquet(args.products),
    )


@_register_command(
    "sync", "--dataset", "--pages", "--page-format", "--days", "--platforms"
)
def _sync(args: argparse.Namespace) -> int:
    """Merge landed pages into the catalog and run the quality checks."""
    dataset = _dataset(args)
    return _show_check_results(
        verdicts_of(dataset, sync(dataset, _read_landed_pages(args), args.platforms))
    )


@_register_command(
    "refresh", "--dataset", "--pages", "--page-format", "--files-per-batch"
)
def _refresh(args: argparse.Namespace) -> int:
    """Merge the pages that have landed since the last refresh. Intended for scheduled runs."""
    dataset = _dataset(args)
    if args.page_format == "json":
        load = refresh(
            dataset, stream_page_files(_get_spark(), args.pages, args.files_per_batch)
        )
    else:
        load = refresh(
            dataset,
            stream_table(_get_spark(), args.pages, "api_pages", args.files_per_batch),
        )
    if load is None:
        print("Nothing new has landed.")
        return 0
    return _show_check_results(verdicts_of(dataset, load))


@_register_command(
    "backlog", "--dataset", "--pages", "--page-format", "--days", "--max-loads"
)
def _backlog(args: argparse.Namespace) -> None:
    """Backfill landed pages day by day, resuming from the last load and including late-arriving runs."""
    dataset = _dataset(args)
    load_backlog(dataset, _read_landed_pages(args), args.max_loads)
    dataset.read(LEDGER).orderBy("load_date", ascending=False).show()


@_register_command(
    "load",
    "--warehouse",
    "--name",
    "--pages",
    "--page-format",
    "--days",
    "--platforms",
    "--dev-mode",
)
def _load(args: argparse.Namespace) -> None:
    """Merge six-column records into a named dataset without running quality checks."""
    print(
        load_compact(
            _read_landed_pages(args),
            args.warehouse,
            args.name,
            args.platforms,
            args.dev_mode,
        )
    )


@_register_command("run", "batch_job", "--dataset", "--data")
def _run(args: argparse.Namespace) -> None:
    """Run a batch job that loads flat records into the catalog or updates an auxiliary table."""
    job, table_names = _BATCH_JOBS[args.batch_job]
    job(_dataset(args), *read_tables(_get_spark(), args.data, *table_names))


@_register_command(
    "stream", "streaming_job", "--dataset", "--landing", "--files-per-batch"
)
def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    job, table_names = _STREAMING_JOBS[args.streaming_job]
    streams = (
        stream_table(_get_spark(), f"{args.landing}/{name}", name, args.files_per_batch)
        for name in table_names
    )
    job(_dataset(args), *streams)


@_register_command("check", "--dataset", "--platforms")
def _check(args: argparse.Namespace) -> int:
    """Run the quality checks on the catalog without changing anything."""
    return _show_check_results(run_checks(read_catalog(_dataset(args)), args.platforms))


@_register_command("export", "--dataset", "--target", "--format")
def _export(args: argparse.Namespace) -> None:
    """Export the catalog as plain files, partitioned by store."""
    print(write_export(read_catalog(_dataset(args)), args.target, args.format))


@_register_command("tables", "--dataset")
def _tables(args: argparse.Namespace) -> None:
    """List a dataset's tables with a profile of each column."""
    snapshot = _dataset(args).snapshot()
    for name in snapshot.tables():
        table_df = snapshot.read_by_name(name)
        describe_table(name, table_df).show(len(table_df.columns), truncate=60)


@_register_command("unused-folders", "--dataset", "--keep-versions")
def _unused_folders(args: argparse.Namespace) -> None:
    """Print the folders referenced only by old dataset versions. Nothing is deleted."""
    for folder in _dataset(args).unused_folders(args.keep_versions):
        print(folder)


@_register_command("sql", "statement", "--dataset", "--output")
def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query against a dataset's tables."""
    _dataset(args).snapshot().create_views()
    _write_or_show(_get_spark().sql(args.statement), args.output)


@_register_command("queries")
def _queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:<28}{query.__doc__}")


@_register_command("query", "query", "--data", "--set", "--output")
def _query(args: argparse.Namespace) -> None:
    """Run one of the named queries over a folder of input tables."""
    query = named_queries()[args.query]
    parameters = parse_parameters(query, args.set)
    _write_or_show(query(_get_spark(), args.data, **parameters), args.output)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="shelfsync", description="Marketplace product catalogs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfsync").setLevel(logging.INFO)
    return args.run(args) or 0
