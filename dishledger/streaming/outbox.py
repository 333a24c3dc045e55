"""Streaming jobs for the bonus system's outbox: the sales fact table and 30-minute monitoring metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_SUM_TYPE, total
from dishledger.functions.sql import as_columns
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.sources.payments import event_totals
from dishledger.storage.spec import TableSpec
from dishledger.streaming.landing import AggregatingStreamJob, StreamJob
from dishledger.warehouse import model, staging
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.tables import FACT_SALES, SALE_COLUMNS, TS

OUTBOX_WINDOWS = TableSpec(
    "live/outbox_half_hours",
    {
        "window_start": TS,
        "event_type": "string",
        "event_count": "bigint",
        "broken_count": "bigint",
        "line_count": "bigint",
        "cost_sum": MONEY_SUM_TYPE,
        "last_id": "bigint",
    },
    key=("window_start", "event_type"),
)


def merge_events(warehouse: Warehouse, batch_feeds: Feeds) -> None:
    """Stage events and load their line items regardless of age. A line never overwrites one from a higher event id."""
    staging.EVENTS.run(warehouse, batch_feeds, by_arrival=True)
    model.SALES_JOB.run(warehouse, by_arrival=True)


def half_hour_totals(events_df: DataFrame) -> DataFrame:
    """Aggregate volume, malformed payloads and cost by 30-minute event-time window and type (batch or streaming)."""
    measures = {
        "event_count": "count(*)",
        "broken_count": "count_if(is_broken)",
        "line_count": "sum(line_count)",
        "cost_sum": total("cost"),
        "last_id": "max(id)",
    }
    windows = event_totals(events_df).groupBy(
        F.window("event_ts", "30 minutes"), "event_type"
    )
    return windows.agg(*as_columns(measures)).selectExpr(
        "window.start AS window_start", "event_type", *measures
    )


def _store_windows(warehouse: Warehouse, changed: Feeds) -> None:
    warehouse.table(OUTBOX_WINDOWS).upsert(changed["bonus_outbox"], check_key=False)


SALES_STREAM = StreamJob("sales", ("bonus_outbox",), merge_events, (FACT_SALES,))
MONITOR_STREAM = AggregatingStreamJob(
    "outbox_monitor",
    ("bonus_outbox",),
    _store_windows,
    (OUTBOX_WINDOWS,),
    half_hour_totals,
)


def stream_outbox_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load orders and products, stream the outbox into staging and the sales fact, and return the fact table."""
    warehouse = Warehouse.empty(spark)
    feeds = open_feeds(spark, input_dir)
    model.load_tables(warehouse, feeds, [model.ORDERS_JOB, model.PRODUCTS_JOB])
    SALES_STREAM.replay(warehouse, feeds)
    return warehouse.read(FACT_SALES).select(*SALE_COLUMNS)


def stream_outbox_half_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the outbox into 30-minute tumbling windows. Late events always count toward their event-time window."""
    warehouse = Warehouse.empty(spark)
    MONITOR_STREAM.replay(warehouse, open_feeds(spark, input_dir))
    return warehouse.read(OUTBOX_WINDOWS)
