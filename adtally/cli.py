"""Clean advertising and store exports, keep a warehouse of them, and report from it."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from adtally.advice import alerts, budget
from adtally.assistant.conversation import Conversation
from adtally.assistant.periods import read_events
from adtally.assistant.sql_guard import run_sql
from adtally.incremental.ad_load import IncrementalAdLoader
from adtally.incremental.warehouse_load import IncrementalWarehouseLoader
from adtally.operators.filters import Slicers
from adtally.plans.cleaning_run import clean_exports
from adtally.plans.csv_refresh import control_totals, refresh_from_csv
from adtally.plans.dashboard_refresh import publish_dashboard
from adtally.plans.warehouse_build import BrokenWarehouse, build_warehouse
from adtally.registry import discover_queries
from adtally.reports.views import ads_and_sales
from adtally.session import get_session
from adtally.sources.csv_export import export_csv
from adtally.sources.feeds import FEEDS, read_input
from adtally.sources.landing import land_uploads
from adtally.sources.releases import begin_release
from adtally.streaming.alerts import AnomalyAlerts
from adtally.streaming.backfill import backfill
from adtally.streaming.deliveries import Deliveries
from adtally.streaming.tables import (
    CleanCampaigns,
    OrderLedger,
    QualityMonitor,
    SpendVsRevenue,
)
from adtally.warehouse.catalog import open_warehouse

MAX_DISPLAY_ROWS = 100
STREAMS = {
    "clean-campaigns": CleanCampaigns,
    "order-ledger": OrderLedger,
    "spend-vs-revenue": SpendVsRevenue,
    "anomaly-alerts": AnomalyAlerts,
    "quality-monitor": QualityMonitor,
}

type Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean both exports and store the clean tables with a quality report."""
    return clean_exports(spark, args.data_dir, args.clean_dir).read("quality_report")


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build and verify the warehouse from the clean tables."""
    return build_warehouse(spark, args.clean_dir, args.warehouse_dir).read("row_counts")


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpack the table of uploads into a landing folder."""
    print(
        f"{land_uploads(read_input(spark, args.data_dir, 'export_files'), args.landing_dir)} files landed"
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from a landing folder of CSV files to a verified warehouse."""
    return control_totals(
        refresh_from_csv(spark, args.landing_dir, args.output_dir, args.run_name)
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the ten dashboard datasets."""
    slicers = Slicers(args.date_from, args.date_to, args.brand, args.region)
    return publish_dashboard(
        open_warehouse(spark, args.warehouse_dir), args.output_dir, slicers
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one read-only query on the views daily_detail and kpi_summary."""
    open_warehouse(spark, args.warehouse_dir).register()
    return run_sql(spark, args.statement)


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Hold a conversation in plain words, with the given questions or else those typed, and show the last result."""
    warehouse = open_warehouse(spark, args.warehouse_dir)
    events = read_events(spark, args.events)
    conversation = Conversation(
        ads_and_sales(warehouse.ads, warehouse.sales), events, args.today
    )
    rows = None
    for answer in map(conversation.ask, args.text or sys.stdin):
        print(answer.explanation, answer.sql_text or "", sep="\n", flush=True)
        rows = answer.rows.orderBy("rank_no")
    return rows


def _budget(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split a monthly budget by return on ad spend."""
    split = budget.allocate_budget(
        open_warehouse(spark, args.warehouse_dir).ads, args.budget, args.region
    )
    return split.orderBy("amount_inr", ascending=False)


def _alerts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the costliest rows with unusual spend or cost per click."""
    return alerts.anomaly_alerts(
        open_warehouse(spark, args.warehouse_dir).ads, args.kind, args.brand
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add one Parquet batch of raw ad rows to a stored clean table."""
    load = IncrementalAdLoader(spark, args.table_dir)
    load.apply(spark.read.parquet(args.batch_path), args.batch_start)
    return load.log()


def _maintain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add Parquet batches of raw rows of either feed to a stored warehouse, without rebuilding it."""
    load = IncrementalWarehouseLoader(spark, args.warehouse_dir)
    load.apply(
        {
            feed: spark.read.parquet(path)
            for feed in FEEDS
            if (path := vars(args)[feed.name])
        },
        args.batch_start,
    )
    return load.report()


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill a stream job from the stored exports, into a new folder."""
    return backfill(STREAMS[args.job], spark, args.data_dir, args.stream_dir)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a stream job on the delivered files."""
    job = STREAMS[args.job](spark, Deliveries(args.deliveries_dir), args.output_dir)
    job.start(args.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query straight on the input tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str, **options) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, help=purpose, description=purpose, **options
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--csv",
            metavar="FOLDER",
            help="write the whole result as CSV instead of showing it",
        )
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add(_clean, "data_dir", "clean_dir")
    add(_build, "clean_dir", "warehouse_dir")
    add(_land, "data_dir", "landing_dir")
    refresh = add(_refresh, "landing_dir", "output_dir")
    refresh.add_argument(
        "--run-name", help="give a restart the same name, to skip the finished steps"
    )
    dashboard = add(_dashboard, "warehouse_dir", "output_dir")
    dashboard.add_argument("--date-from", type=date.fromisoformat)
    dashboard.add_argument("--date-to", type=date.fromisoformat)
    dashboard.add_argument("--brand")
    dashboard.add_argument("--region")
    add(_sql, "warehouse_dir", "statement")
    ask = add(_ask, "warehouse_dir")
    ask.add_argument("text", nargs="*")
    ask.add_argument(
        "--events", metavar="DATA_DIR", help="a folder with the table business_events"
    )
    ask.add_argument(
        "--today",
        type=date.fromisoformat,
        help="by default the latest date in the warehouse",
    )
    split = add(_budget, "warehouse_dir")
    split.add_argument("--budget", type=int, default=budget.DEFAULT_BUDGET)
    split.add_argument("--region")
    flagged = add(_alerts, "warehouse_dir")
    flagged.add_argument("--kind", choices=alerts.FLAG_FILTERS, default="either")
    flagged.add_argument("--brand")
    add(_load, "batch_path", "table_dir").add_argument(
        "batch_start", type=date.fromisoformat
    )
    maintain = add(_maintain, "warehouse_dir")
    maintain.add_argument("batch_start", type=date.fromisoformat)
    for feed in FEEDS:
        maintain.add_argument(f"--{feed.name}", metavar="BATCH_PATH")
    add(_replay, "data_dir", "stream_dir").add_argument("job", choices=STREAMS)
    stream = add(_stream, "deliveries_dir", "output_dir")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running, and look for files at this interval, such as '1 minute'",
    )
    queries = discover_queries()
    listing = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    ready_made = add(
        _query,
        "data_dir",
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    ready_made.add_argument("name", choices=queries, metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = get_session()
    try:
        result = args.command(spark, args)
    except (AnalysisException, BrokenWarehouse, FileNotFoundError, ValueError) as error:
        print(f"adtally: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    if result is not None and args.csv:
        release = begin_release(spark, args.csv)
        export_csv(result, release, "result")
        release.publish()
        print(release.table_path("result"))
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
