"""Command-line interface: ``python -m tallyfolio COMMAND``. Exits with 1 if a job aborts or does not publish."""

import argparse
import inspect
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tallyfolio.operators.staging import Staged
from tallyfolio.plans import build, load, nightly
from tallyfolio.plans.dashboard import refresh_dashboard
from tallyfolio.plans.portfolio import MARTS
from tallyfolio.plans.sheets import IncrementalSheetReader
from tallyfolio.queries.catalog import GROUPS, get_all_queries, get_group_queries
from tallyfolio.session import build_session
from tallyfolio.sources.readers import read_tables, stream_table
from tallyfolio.sources.schemas import (
    LANDED_TABLES,
    RAW_TABLES,
    RAW_TRADES,
    RESPONSE_TABLES,
    TRADE_INBOX,
)
from tallyfolio.sources.sheet_sql import query_sheet, with_sheet_headings
from tallyfolio.storage.warehouse import Build, Warehouse
from tallyfolio.streaming.catalog import STREAM_JOBS, JobInputs

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except load.LoadAbortedError as error:
        log.error("%s", error)
        _warehouse(options).quarantine(load.FAILED_FETCHES).read_batch(error.load).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
        return 1


def _build_parser() -> argparse.ArgumentParser:
    flags = {
        "--input": {
            "required": True,
            "help": "folder of input tables, each as NAME.parquet",
        },
        "--warehouse": {"required": True, "help": "folder of the stored tables"},
        "--sheets": {
            "help": "folder of CSV trade sheets, to load and clear in place of the trade_inbox table"
        },
        "--guard": {
            "action": "store_true",
            "help": "stop before storing market data if a fetch has failed",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": datetime.now(UTC).date(),
            "help": "default: today",
        },
        "--screen": {
            "action": "store_true",
            "help": "set aside rows that would fail a check, and publish the rest",
        },
        "--save": {
            "help": "store the result in this new folder as Parquet, in place of showing it"
        },
        "--every": {
            "help": "keep running and look for input at this interval, such as '1 minute'"
        },
    }
    parser = argparse.ArgumentParser(
        prog="tallyfolio", description="Value and check an investment portfolio."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *flag_names: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in flag_names:
            subparser.add_argument(flag, **flags[flag])
        return subparser

    add_command("import", _import, "--input", "--warehouse")
    add_command("load", _load, "--input", "--warehouse", "--sheets", "--guard")
    add_command("build", _build, "--warehouse", "--as-of", "--screen")
    add_command(
        "nightly",
        _nightly,
        "--input",
        "--warehouse",
        "--sheets",
        "--guard",
        "--as-of",
        "--screen",
    )
    add_command("dashboard", _dashboard, "--warehouse")
    add_command("sql", _sql, "--warehouse", "--save").add_argument("statement")
    add_command(
        "stream", _stream, "--input", "--warehouse", "--as-of", "--every"
    ).add_argument("name", choices=STREAM_JOBS)
    add_command("query", _query, "--input", "--as-of", "--save").add_argument(
        "name", choices=get_all_queries(), metavar="NAME"
    )
    add_command("list", _list)
    return parser


def _import(options: argparse.Namespace) -> None:
    """Initialise a warehouse from existing raw tables."""
    warehouse = _warehouse(options)
    load.import_history(
        warehouse, read_tables(warehouse.spark, options.input, RAW_TABLES)
    )


def _load(options: argparse.Namespace) -> None:
    """Load landed trades and market data into the raw tables."""
    warehouse = _warehouse(options)
    with _open_landed_inputs(warehouse, options) as landed:
        load.run_load(warehouse, landed, guarded=options.guard)


def _build(options: argparse.Namespace) -> int:
    """Rebuild and check the marts from the raw tables."""
    warehouse = _warehouse(options)
    return _report_build_status(
        _select_builder(options)(warehouse, warehouse.read_raw(), options.as_of)
    )


def _nightly(options: argparse.Namespace) -> int:
    """Load, then build. Safe to run again after a failure."""
    warehouse = _warehouse(options)
    with _open_landed_inputs(warehouse, options) as landed:
        nightly_build = nightly.run_nightly(
            warehouse,
            landed,
            options.as_of,
            builder=_select_builder(options),
            guarded=options.guard,
        )
    return _report_build_status(nightly_build)


def _dashboard(options: argparse.Namespace) -> int:
    """Refresh the report tables from the published build."""
    warehouse = _warehouse(options)
    published = warehouse.published_build()
    if published is None:
        log.error("no build has been published in %s", options.warehouse)
        return 1
    max_date = published.read("dim_date").selectExpr("max(date)").first()[0]
    refresh_dashboard(
        warehouse,
        published.read("daily_snapshot"),
        published.read("dim_assets"),
        max_date,
    ).show()
    return 0


def _sql(options: argparse.Namespace) -> None:
    """Run SQL over the raw tables, ledger_sheet, the staging views and the published marts."""
    warehouse = _warehouse(options)
    raw = warehouse.read_raw()
    published = warehouse.published_build()
    marts = {name: published.read(name) for name in MARTS} if published else {}
    for name, df in {**raw, **Staged.from_raw(raw).relations(), **marts}.items():
        df.createOrReplaceTempView(name)
    _save_or_show(
        query_sheet(with_sheet_headings(raw[RAW_TRADES]), options.statement), options
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job over the files that have landed."""
    warehouse, (source_tables, create_job) = (
        _warehouse(options),
        STREAM_JOBS[options.name],
    )
    streams = {
        name: stream_table(warehouse.spark, options.input, name)
        for name in source_tables
    }
    job = create_job(JobInputs(streams, warehouse.read_raw(), options.as_of, warehouse))
    if options.every:
        job.follow(options.every).awaitTermination()
    else:
        job.catch_up()


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    query = get_all_queries()[options.name]
    query_kwargs = (
        {"as_of": options.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    _save_or_show(query(build_session(), options.input, **query_kwargs), options)


def _list(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for group in GROUPS:
        print(group)
        for name, query in get_group_queries(group).items():
            print(f"  {name:<30}{query.__doc__.splitlines()[0]}")


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _select_builder(options: argparse.Namespace) -> nightly.Builder:
    return build.build_screened if options.screen else build.build_marts


@contextmanager
def _open_landed_inputs(
    warehouse: Warehouse, options: argparse.Namespace
) -> Iterator[Mapping[str, DataFrame]]:
    """Yield the input tables for a load. Sheets are cleared on success; on failure their read offsets are kept."""
    if not options.sheets:
        yield read_tables(warehouse.spark, options.input, LANDED_TABLES)
        return
    sheet_reader = IncrementalSheetReader(warehouse, options.sheets)
    sheet_reader.read()
    yield {
        TRADE_INBOX: sheet_reader.deliveries(),
        **read_tables(warehouse.spark, options.input, RESPONSE_TABLES),
    }
    sheet_reader.clear()


def _report_build_status(completed_build: Build) -> int:
    if completed_build.is_published:
        log.info("published %s", completed_build.folder.path)
        return 0
    log.error("checks failed; %s was not published", completed_build.folder.path)
    completed_build.read(build.QUALITY_REPORT).filter("NOT passed").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return 1


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
