"""Pipelines that load the staging layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dishledger.operators.incremental import Watermark
from dishledger.plans.summary import build_summary_df
from dishledger.sources.feeds import open_feeds, read_saved_cursors
from dishledger.warehouse import staging
from dishledger.warehouse.layers import Layer, Warehouse

_CURSOR_COLUMNS = {"cursor_id": "bigint", "cursor_ts": "timestamp_ntz"}


def stage_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the outbox by id. All events are stored unmodified, including malformed ones."""
    return _run_initial_load(spark, folder, staging.EVENTS)


def stage_bonus_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the loyalty ranks by id, with exact decimals. Ranks whose name is too long are quarantined."""
    return _run_initial_load(spark, folder, staging.RANKS)


def stage_bonus_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the mapping between bonus accounts and order-system users by id."""
    return _run_initial_load(spark, folder, staging.ACCOUNTS)


def stage_user_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest version of each user as canonical JSON."""
    return _run_initial_load(spark, folder, staging.USERS)


def stage_restaurant_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest version of each restaurant, including its menu, as canonical JSON."""
    return _run_initial_load(spark, folder, staging.RESTAURANTS)


def stage_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest version of each order as canonical JSON."""
    return _run_initial_load(spark, folder, staging.ORDERS)


def stage_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the courier snapshots. `processed_ts` is the time of the poll in which a courier's data last changed."""
    return _run_initial_load(spark, folder, staging.COURIERS).drop("record_id")


def stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the last record received for each delivery as canonical JSON."""
    return _run_initial_load(spark, folder, staging.DELIVERIES)


def staging_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all eight feeds into an empty warehouse and return each feed's staged row count and cursor."""
    warehouse = Warehouse.empty(spark)
    results = staging.refresh_staging(warehouse, open_feeds(spark, folder))
    # Couriers arrive as full snapshots, so they have no source watermark to report.
    watermarks = {
        feed: result.mark
        for feed, result in results.items()
        if result.rows_read and feed != staging.COURIERS.feed
    }
    rows = [
        (
            load.feed,
            warehouse.table(load.table).count(),
            *_cursor_values(watermarks.get(load.feed)),
        )
        for load in staging.ALL_LOADS
    ]
    return build_summary_df(
        spark,
        {"source_table": "string", "staged_rows": "bigint", **_CURSOR_COLUMNS},
        rows,
    )


def staging_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume from the cursors saved with the feeds and return each load's rows read, keys upserted and final cursor."""
    warehouse = Warehouse.empty(spark)
    loads = {
        load.workflow_key: load
        for load in staging.ALL_LOADS
        if load is not staging.COURIERS
    }
    warehouse.cursors(Layer.STAGING).restore(read_saved_cursors(spark, folder), loads)
    results = staging.refresh_staging(
        warehouse, open_feeds(spark, folder), list(loads.values())
    )
    rows = [
        (
            key,
            results[load.feed].rows_read,
            results[load.feed].keys,
            *_cursor_values(results[load.feed].mark),
        )
        for key, load in loads.items()
    ]
    columns = {
        "workflow_key": "string",
        "rows_read": "bigint",
        "keys_upserted": "bigint",
        **_CURSOR_COLUMNS,
    }
    return build_summary_df(spark, columns, rows)


def _run_initial_load(
    spark: SparkSession, folder: str, load: staging.StagingLoad
) -> DataFrame:
    warehouse = Warehouse.empty(spark)
    load.run(warehouse, open_feeds(spark, folder))
    return warehouse.read(load.table)


def _cursor_values(watermark: Watermark | None) -> tuple[int | None, datetime | None]:
    return (
        (None, watermark.replace(microsecond=0))
        if isinstance(watermark, datetime)
        else (watermark, None)
    )
