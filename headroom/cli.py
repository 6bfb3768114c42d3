"""Budget and bid-target opportunity analytics for advertising accounts, on Spark."""

import argparse
import inspect
import logging
from collections import ChainMap
from collections.abc import Collection, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from headroom.catalog import QUERIES
from headroom.cluster import build_session
from headroom.config import CustomRange, RunConfig, Selection, current_day
from headroom.jobs.backfill import (
    inventory,
    landed_reports,
    load_reports,
    stored_reports,
)
from headroom.jobs.compaction import compact_snapshots
from headroom.jobs.daily import OPTIONAL_INPUTS, run_day
from headroom.jobs.dashboard import PAGES, read_published_report
from headroom.jobs.publish import MAIN_INSTANCE
from headroom.jobs.rate_sync import rate_table, sync_rates
from headroom.jobs.readiness import input_states, is_ready
from headroom.sources.rate_files import read_rate_files
from headroom.sources.schemas import TABLES
from headroom.sources.shard_folders import read_landed_reports
from headroom.sources.tables import InputFolder, Inputs, create_empty_df

# Exit code for a job whose inputs are not ready, so that a scheduler can retry it later.
EXIT_NOT_READY = 3


def custom_range(text: str) -> CustomRange:
    start, end = text.split(":")
    return CustomRange(int(start), int(end))


def instance(text: str) -> tuple[str, CustomRange]:
    name, offsets = text.split("=")
    return name, custom_range(offsets)


def _build_config(args: argparse.Namespace) -> RunConfig:
    now = datetime.now(timezone.utc)
    return RunConfig(
        args.as_of or current_day(), args.currency, args.range, args.console_url, now
    )


def _load_inputs(
    spark: SparkSession,
    args: argparse.Namespace,
    optional: Collection[str] = OPTIONAL_INPUTS,
) -> Inputs:
    """Load the Parquet tables in `--data`, overridden by any other specified sources."""
    overrides = {}
    if args.shard_folders:
        overrides |= read_landed_reports(spark, args.shard_folders)
    if args.rate_files:
        overrides["fx_feed"] = read_rate_files(spark, args.rate_files)
    return ChainMap(overrides, InputFolder(spark, args.data, optional))


def _list(args: argparse.Namespace) -> bool:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query)}")
    return True


def _query(args: argparse.Namespace) -> bool:
    """Run a named query, and show its first rows or write all of them."""
    query = QUERIES[args.name]
    options = (
        {"config": args.config}
        if "config" in inspect.signature(query).parameters
        else {}
    )
    return _output_result(query(build_session(), args.data, **options), args)


def _page(args: argparse.Namespace) -> bool:
    """Show a dashboard page from the published report, optionally filtered by manager or account."""
    selection = Selection(args.manager, args.account)
    report = read_published_report(
        build_session(), args.store, selection, args.instance
    )
    return _output_result(PAGES[args.name](report, args.config), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> bool:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return True


def _check(args: argparse.Namespace) -> bool:
    """Show the status of every input, and fail if the report is not ready to run."""
    inputs = _load_inputs(build_session(), args, optional=TABLES)
    input_states(inputs).orderBy("input_name").show()
    return is_ready(inputs)


def _load(args: argparse.Namespace) -> bool:
    """Load or reload the last 31 days of every report into the store."""
    spark = build_session()
    landed = (
        _load_inputs(spark, args)
        if args.shard_folders
        else landed_reports(spark, args.data)
    )
    load_reports(spark, landed, args.store, args.config.backfill_window, args.run_id)
    row_counts = inventory(stored_reports(spark, args.store))
    row_counts.groupBy("report").sum("row_count").toDF("report", "rows").orderBy(
        "report"
    ).show()
    return True


def _sync_rates(args: argparse.Namespace) -> bool:
    """Merge the landed exchange rates into the store's rate table."""
    spark = build_session()
    inputs = _load_inputs(spark, args)
    table = rate_table(spark, f"{args.store}/fx_rates").seed(inputs["fx_rates"])
    return sync_rates(table, inputs["fx_feed"], args.config)


def _daily(args: argparse.Namespace) -> bool:
    """Sync rates, apply reloaded results, check readiness and publish the report."""
    spark = build_session()
    inputs = _load_inputs(spark, args)
    if args.stored_reports:
        # Pass empty stats: `load` already wrote them directly to the table the daily run uses.
        overrides = {
            "campaign_stats": create_empty_df(spark, TABLES["campaign_stats"].columns)
        }
        inputs = ChainMap(overrides, stored_reports(spark, args.store), inputs)
    if args.compact:
        inputs = compact_snapshots(spark, inputs, args.store, args.config)
    instances = dict(args.instance)
    return run_day(
        spark, inputs, args.store, args.config, instances, args.run_id, args.force
    )


def _stream(args: argparse.Namespace) -> bool:
    """Incrementally update a stream's table in the store with files landed since the last run."""
    QUERIES[f"stream_{args.name}"](
        build_session(), args.data, f"{args.store}/{args.name}"
    ).show()
    return True


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder with a <table>.parquet per input"
    )

    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, help="folder of the tables that jobs maintain"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )

    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="run day (default: today)"
    )
    config_parser.add_argument(
        "--currency", default="EUR", help="reference currency (default: EUR)"
    )
    config_parser.add_argument(
        "--range", type=custom_range, default=CustomRange(), metavar="START:END"
    )
    config_parser.add_argument(
        "--console-url", default=RunConfig.console_url, help="target of links"
    )
    run_parser = argparse.ArgumentParser(
        add_help=False, parents=[data_parser, config_parser]
    )

    source_parser = argparse.ArgumentParser(add_help=False, parents=[run_parser])
    source_parser.add_argument(
        "--shard-folders", help="read reports from per-manager JSON folders here"
    )
    source_parser.add_argument(
        "--rate-files", help="read rate responses from saved JSON files here"
    )

    job_parser = argparse.ArgumentParser(
        add_help=False, parents=[source_parser, store_parser]
    )
    job_parser.add_argument(
        "--run-id", help="a run started again with its id skips finished stages"
    )

    parser = argparse.ArgumentParser(prog="headroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list)
    add_command("check", _check, source_parser)
    add_command("load", _load, job_parser)
    add_command("sync-rates", _sync_rates, source_parser, store_parser)
    daily_parser = add_command("daily", _daily, job_parser)
    daily_parser.add_argument(
        "--stored-reports", action="store_true", help="read what `load` stored"
    )
    daily_parser.add_argument(
        "--instance",
        type=instance,
        action="append",
        default=[],
        metavar="NAME=START:END",
    )
    daily_parser.add_argument(
        "--compact",
        action="store_true",
        help="keep what the report needs of history in the store, and read only new loads",
    )
    daily_parser.add_argument(
        "--force", action="store_true", help="publish even if inputs are not ready"
    )
    page_parser = add_command("page", _page, config_parser, store_parser, output_parser)
    page_parser.add_argument("name", choices=PAGES)
    page_parser.add_argument(
        "--manager", action="append", help="show only this manager; repeatable"
    )
    page_parser.add_argument(
        "--account", type=int, action="append", help="likewise for an account"
    )
    page_parser.add_argument(
        "--instance", default=MAIN_INSTANCE, help="which published report to read"
    )
    streams = [
        name.removeprefix("stream_") for name in QUERIES if name.startswith("stream_")
    ]
    add_command("stream", _stream, data_parser, store_parser).add_argument(
        "name", choices=streams
    )
    query_parser = add_command("query", _query, run_parser, output_parser)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "currency" in args:
        try:
            args.config = _build_config(args)
        except ValueError as error:
            parser.error(str(error))
    return 0 if args.action(args) else EXIT_NOT_READY
