"""Incrementally refresh all three warehouse layers from a single stream over the eight feeds."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dishledger.functions.times import next_month
from dishledger.reports.payouts import stored_payouts
from dishledger.reports.refresh import PayoutPolicy, refresh_reports
from dishledger.sources.feeds import SCHEMAS, Feeds, open_feeds
from dishledger.streaming.landing import StreamJob
from dishledger.warehouse import model, staging
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.tables import FIRST_YEAR, LEDGER, SETTLEMENT

REFRESH_INTERVAL = timedelta(minutes=30)
# Micro-batch boundaries are arbitrary and must not affect payouts.
STREAM_POLICY = PayoutPolicy(versions="latest")


def merge_feeds(warehouse: Warehouse, incoming_feeds: Feeds) -> None:
    """Load newly landed rows through the staging, model and reports layers.

    A scheduled run selects rows by change timestamp, so it skips late events and corrected deliveries.
    This function selects by arrival order and includes them, so the reports always match a single
    run over all the data. The latest order change sets the current date, and the ledger covers every
    month that has ended by then.
    """
    staging.refresh_staging(warehouse, incoming_feeds, by_arrival=True)
    model.refresh_model(warehouse, by_arrival=True)
    as_of_date = staging.ORDERS.saved_mark(warehouse).date()
    refresh_reports(
        warehouse, _run_dates(date(FIRST_YEAR, 1, 1), as_of_date), STREAM_POLICY
    )


def _run_dates(start_date: date, end_date: date) -> list[date]:
    run_dates = [start_date]
    while next_month(run_dates[-1]) <= end_date:
        run_dates.append(next_month(run_dates[-1]))
    return run_dates


WAREHOUSE_STREAM = StreamJob(
    "warehouse", tuple(SCHEMAS), merge_feeds, (SETTLEMENT, LEDGER)
)


def keep_current(warehouse: Warehouse, landing: str) -> StreamingQuery:
    """Start a stream that refreshes the warehouse every 30 minutes, resuming from its last checkpoint."""
    return WAREHOUSE_STREAM.start(warehouse, landing, every=REFRESH_INTERVAL)


def stream_warehouse_refresh(spark: SparkSession, feeds_path: str) -> DataFrame:
    """Replay all feeds into a new warehouse, stopping the stream after each batch, and return the stored payouts."""
    warehouse = Warehouse.empty(spark)
    WAREHOUSE_STREAM.replay(warehouse, open_feeds(spark, feeds_path))
    return stored_payouts(warehouse)
