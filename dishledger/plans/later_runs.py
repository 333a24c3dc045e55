"""Incremental load pipelines: each job runs once on the feeds as of a cutoff, then again on the full feeds.

`loaded_run` identifies the run, 1 or 2, that last wrote a row.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dishledger.plans.refresh import refresh_warehouse
from dishledger.reports.payouts import PAYOUT_KEY, stored_payouts
from dishledger.reports.refresh import refresh_settlement
from dishledger.sources.feeds import CUT_OFF, Feeds, feeds_as_of, open_feeds
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import LOAD_NO
from dishledger.warehouse import model, staging, tables
from dishledger.warehouse.layers import Warehouse

# Defaults for `warehouse_refresh_incremental`: the cutoff that splits the feeds and the run date of both runs.
NEXT_PASS_CUT = datetime(2024, 3, 14)
NEXT_PASS_RUN_DATE = date(2024, 4, 1)


def staged_events_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Stage the outbox incrementally. The id cursor also picks up late events timestamped before the cutoff."""
    return _load_in_two_runs(
        spark, folder, cutoff, staging.EVENTS.run, tables.STAGED_EVENTS
    )


def staged_users_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Stage users incrementally. The timestamp cursor skips users that have not changed since the cutoff."""
    return _load_in_two_runs(
        spark, folder, cutoff, staging.USERS.run, tables.STAGED_USERS
    )


def staged_orders_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Stage orders incrementally. A newer version replaces the whole document, matching a single full load."""
    return _load_in_two_runs(
        spark, folder, cutoff, staging.ORDERS.run, tables.STAGED_ORDERS
    )


def staged_couriers_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Stage couriers incrementally. New snapshots are read in full, but only changes are written and timestamped."""
    return _load_in_two_runs(
        spark, folder, cutoff, staging.COURIERS.run, tables.STAGED_COURIERS
    ).drop("record_id")


def staged_deliveries_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Stage deliveries incrementally. Records that arrive after the cutoff but predate the cursor are skipped."""
    return _load_in_two_runs(
        spark, folder, cutoff, staging.DELIVERIES.run, tables.STAGED_DELIVERIES
    )


def dim_products_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Load the product history incrementally. The second run writes only the versions that it closes or opens."""
    return _load_model_in_two_runs(spark, folder, cutoff, model.PRODUCTS_JOB).select(
        *tables.PRODUCT_COLUMNS, "loaded_run"
    )


def dim_orders_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Load the order dimension incrementally.

    Only changed and deferred orders are linked to newer restaurant versions. No order is deleted.
    """
    return _load_model_in_two_runs(spark, folder, cutoff, model.ORDERS_JOB).select(
        *tables.ORDER_COLUMNS, "loaded_run"
    )


def fact_sales_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Load the sales fact table incrementally.

    Late events are skipped, and a line item resent after its product changed produces a second row.
    """
    return _load_model_in_two_runs(spark, folder, cutoff, model.SALES_JOB).select(
        *tables.SALE_COLUMNS, "loaded_run"
    )


def settlement_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Recompute the settlement in both runs. A day with no sales left under current versions keeps its original row."""
    load_fn = partial(_load_and_settle, recompute=True)
    return _load_in_two_runs(
        spark, folder, cutoff, load_fn, tables.SETTLEMENT
    ).withColumnRenamed("loaded_run", "refreshed_run")


def settlement_changed_days_incremental(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Return the same amounts as `settlement_incremental`, recomputing only changed days as a regular refresh does."""
    load_fn = partial(_load_and_settle, recompute=False)
    return _load_in_two_runs(spark, folder, cutoff, load_fn, tables.SETTLEMENT).drop(
        "loaded_run"
    )


def warehouse_refresh_incremental(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = NEXT_PASS_CUT,
    run_date: date = NEXT_PASS_RUN_DATE,
) -> DataFrame:
    """Refresh the warehouse twice and return the payouts, marked inserted, updated or unchanged by the second run."""
    warehouse = Warehouse.empty(spark)
    feeds = open_feeds(spark, folder)
    refresh_warehouse(warehouse, feeds_as_of(feeds, cutoff), run_date)
    initial_payouts_df = stored_payouts(warehouse).selectExpr(
        *PAYOUT_KEY, "struct(*) AS earlier"
    )
    refresh_warehouse(warehouse, feeds, run_date)
    joined_df = (
        stored_payouts(warehouse)
        .selectExpr(*PAYOUT_KEY, "struct(*) AS now")
        .join(initial_payouts_df, list(PAYOUT_KEY), "left")
    )
    action_expr = "CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = now THEN 'unchanged' ELSE 'updated' END"
    return joined_df.selectExpr("now.*", f"{action_expr} AS action")


def _load_and_settle(warehouse: Warehouse, feeds: Feeds, recompute: bool) -> None:
    model.load_tables(warehouse, feeds, [model.SALES_JOB])
    refresh_settlement(warehouse, recompute=recompute)


def _load_model_in_two_runs(
    spark: SparkSession, folder: str, cutoff: datetime, job: model.ModelJob
) -> DataFrame:
    return _load_in_two_runs(
        spark, folder, cutoff, partial(model.load_tables, wanted=[job]), job.table
    )


def _load_in_two_runs(
    spark: SparkSession,
    folder: str,
    cutoff: datetime,
    load_fn: Callable[[Warehouse, Feeds], object],
    spec: TableSpec,
) -> DataFrame:
    warehouse = Warehouse.empty(spark)
    feeds = open_feeds(spark, folder)
    table = warehouse.table(spec)
    load_fn(warehouse, feeds_as_of(feeds, cutoff))
    initial_load_no = table.last_load_no()
    load_fn(warehouse, feeds)
    loaded_run_expr = f"IF({LOAD_NO} <= {initial_load_no}, 1, 2) AS loaded_run"
    return table.read(with_load_no=True).selectExpr(
        f"* EXCEPT ({LOAD_NO})", loaded_run_expr
    )
