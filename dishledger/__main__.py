"""Command-line interface. See `python -m dishledger --help`."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from dishledger.operators.constraints import OnViolation
from dishledger.quality.checks import validate_feeds
from dishledger.quality.stored import audit_model, count_rejected_and_held_rows
from dishledger.reports.refresh import PayoutPolicy, refresh_reports
from dishledger.session import build_session
from dishledger.sources.feeds import open_feeds
from dishledger.storage.scratch import scratch_scope
from dishledger.streaming.warehouse import WAREHOUSE_STREAM, keep_current
from dishledger.warehouse import model, staging, tables
from dishledger.warehouse.extraction import LiveSources
from dishledger.warehouse.layers import Layer, Warehouse
from dishledger.warehouse.retention import list_obsolete_load_paths
from dishledger.warehouse.staging import SYSTEMS


def refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run one incremental pass over some or all layers."""
    if Layer.STAGING in args.layers:
        with scratch_scope():
            _run_staging(warehouse, args)
    if Layer.MODEL in args.layers:
        model.refresh_model(warehouse)
    if Layer.REPORTS in args.layers:
        policy = PayoutPolicy(args.versions, args.grain)
        refresh_reports(warehouse, args.run_dates, policy, recompute=args.recompute)


def _run_staging(warehouse: Warehouse, args: argparse.Namespace) -> None:
    loads = [load for name in args.systems for load in SYSTEMS[name]]
    if args.sources:
        sources = LiveSources.from_settings(
            json.loads(args.sources.read_text(encoding="utf-8"))
        )
        feeds, loads = sources.feeds(warehouse), [
            load for load in sources.loads() if load in loads
        ]
    else:
        feeds = open_feeds(warehouse.spark, args.feeds)
        if warehouse.on_violation is OnViolation.STOP:
            validate_feeds(feeds)
    staging.refresh_staging(warehouse, feeds, loads)


def stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep all layers current from landed files."""
    start_stream = WAREHOUSE_STREAM.start if args.once else keep_current
    start_stream(warehouse, args.landing).awaitTermination()


def status(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the cursors, rejected and held row counts, and any constraint violations."""
    cursors = (
        warehouse.cursors(Layer.STAGING)
        .read()
        .unionByName(warehouse.cursors(Layer.MODEL).read())
    )
    for summary in (
        cursors,
        count_rejected_and_held_rows(warehouse),
        audit_model(warehouse).filter("violations > 0"),
    ):
        summary.orderBy(*summary.columns).show(1000, truncate=False)


def unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the folders that the warehouse no longer needs, one per line. Nothing is removed."""
    for table in map(warehouse.table, tables.ALL_TABLES + tables.WORKING_TABLES):
        for path in list_obsolete_load_paths(table) if table.exists() else ():
            print(path)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(
        prog="dishledger",
        description="An incremental food-delivery warehouse on Spark.",
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {
        func: subparsers.add_parser(func.__name__, help=func.__doc__)
        for func in (refresh, stream, status, unused)
    }
    for command, subparser in commands.items():
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.set_defaults(command=command, strict=False)

    add_arg = commands[refresh].add_argument
    add_source_arg = commands[refresh].add_mutually_exclusive_group().add_argument
    add_source_arg("--feeds", help="a folder with <feed>.parquet for each feed")
    add_source_arg(
        "--sources",
        type=Path,
        help="a JSON file with the kind, location and field names of each feed's source",
    )
    add_arg(
        "--layers",
        nargs="+",
        choices=[layer.value for layer in Layer],
        default=list(Layer),
    )
    add_arg(
        "--systems",
        nargs="+",
        choices=SYSTEMS,
        default=list(SYSTEMS),
        help="the source systems to stage",
    )
    add_arg(
        "--run-dates",
        nargs="+",
        type=date.fromisoformat,
        default=[date.today()],
        help="pay the month before each",
    )
    add_arg(
        "--versions",
        choices=("current", "all"),
        default="current",
        help="settle only open versions, or all",
    )
    add_arg(
        "--grain",
        choices=("line", "order"),
        default="line",
        help="pay couriers per sales line or per order",
    )
    add_arg(
        "--recompute",
        action="store_true",
        help="compute all report rows again, and not only the changed ones",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="stop at a row that breaks a constraint instead of setting it aside",
    )
    commands[stream].add_argument(
        "--landing",
        required=True,
        help="a folder with a subfolder of files for each feed",
    )
    commands[stream].add_argument(
        "--once", action="store_true", help="stop when the landed files are done"
    )

    args = parser.parse_args(argv)
    if (
        args.command is refresh
        and Layer.STAGING in args.layers
        and not (args.feeds or args.sources)
    ):
        parser.error("staging needs --feeds or --sources")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dishledger").setLevel(logging.INFO)
    on_violation = OnViolation.STOP if args.strict else OnViolation.SET_ASIDE
    args.command(Warehouse(build_session(), args.warehouse, on_violation), args)


if __name__ == "__main__":
    main()
