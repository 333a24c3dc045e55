"""Incremental extract recipes: preview source records after the saved cursors without loading them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.canonical import with_row_json
from dishledger.functions.sql import literal
from dishledger.operators.conform import Field, conform_payloads
from dishledger.operators.incremental import filter_after_watermark
from dishledger.sources.courier_service import current_deliveries, dated_deliveries
from dishledger.sources.feeds import open_feeds, read_saved_cursors
from dishledger.sources.payments import INITIAL_ID_WATERMARK
from dishledger.warehouse import staging
from dishledger.warehouse.layers import Layer, Warehouse
from dishledger.warehouse.tables import TS


def unstaged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return outbox events with an id above the saved watermark."""
    return _read_after_saved_cursors(spark, folder, "id", staging.EVENTS)[
        "bonus_outbox"
    ]


def unstaged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return bonus accounts with an id above the saved watermark."""
    return _read_after_saved_cursors(spark, folder, "id", staging.ACCOUNTS)[
        "bonus_users"
    ]


def ranks_above(
    spark: SparkSession, folder: str, threshold: int = INITIAL_ID_WATERMARK
) -> DataFrame:
    """Return loyalty ranks with an id above `threshold`, preserving all five decimal places."""
    return filter_after_watermark(
        open_feeds(spark, folder)["bonus_ranks"], "id", threshold
    )


def unstaged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions after the saved watermark in each of the order system's three collections, as JSON."""
    unstaged_by_feed = _read_after_saved_cursors(
        spark, folder, "update_ts", *staging.ORDER_SYSTEM
    )
    versions = (
        with_row_json(df, "document").selectExpr(
            f"{literal(feed)} AS feed", "object_id", "update_ts", "document"
        )
        for feed, df in unstaged_by_feed.items()
    )
    return reduce(DataFrame.unionByName, versions)


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest change timestamp of each timestamped feed (null if empty), to detect stale feeds."""
    feeds = open_feeds(spark, folder)
    timestamps_by_feed = {
        **{
            load.feed: feeds[load.feed].select("update_ts")
            for load in staging.ORDER_SYSTEM
        },
        "bonus_outbox": feeds["bonus_outbox"].select("event_ts"),
        "courier_feed": feeds["courier_feed"].select("fetched_ts"),
        "delivery_feed": dated_deliveries(feeds["delivery_feed"]).select("delivery_ts"),
    }
    latest_timestamps = (
        df.toDF("ts").selectExpr(f"{literal(feed)} AS feed", "max(ts) AS newest_ts")
        for feed, df in timestamps_by_feed.items()
    )
    return reduce(DataFrame.unionByName, latest_timestamps)


def staging_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feeds with id or timestamp cursors, and read their exact watermarks from the stored cursor table."""
    warehouse = Warehouse.empty(spark)
    loads = [load for load in staging.ALL_LOADS if load is not staging.COURIERS]
    staging.refresh_staging(warehouse, open_feeds(spark, folder), loads)
    watermark_fields = [
        Field("last_loaded_id", "bigint"),
        Field("last_loaded_ts", TS),
        Field("last_delivery_ts", TS),
    ]
    cursors = conform_payloads(
        warehouse.cursors(Layer.STAGING).read(), "workflow_settings", watermark_fields
    )
    return cursors.select("workflow_key", *(field.name for field in watermark_fields))


def latest_deliveries_page(
    spark: SparkSession, folder: str, offset: int = 0, page_size: int = 50
) -> DataFrame:
    """Return one page of deliveries, newest first. Spark retains only the top N rows per partition for this query."""
    deliveries = current_deliveries(
        open_feeds(spark, folder)["delivery_feed"], "order_key", "courier_id"
    )
    projected = deliveries.select(
        "delivery_id", "delivery_ts", "order_key", "courier_id"
    )
    return (
        projected.orderBy(["delivery_ts", "delivery_id"], ascending=False)
        .offset(offset)
        .limit(page_size)
    )


def _read_after_saved_cursors(
    spark: SparkSession, folder: str, watermark_column: str, *loads: staging.StagingLoad
) -> dict[str, DataFrame]:
    warehouse = Warehouse.empty(spark)
    feeds = open_feeds(spark, folder)
    warehouse.cursors(Layer.STAGING).restore(
        read_saved_cursors(spark, folder), [load.workflow_key for load in loads]
    )
    return {
        load.feed: filter_after_watermark(
            feeds[load.feed], watermark_column, load.saved_mark(warehouse)
        )
        for load in loads
    }
