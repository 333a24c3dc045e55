"""End-to-end warehouse refresh, from the feeds to the stored reports."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dishledger.reports.ledger import RUN_DATE
from dishledger.reports.payouts import stored_payouts
from dishledger.reports.refresh import (
    DEFAULT_POLICY,
    PayoutPolicy,
    backfill_run_dates,
    refresh_reports,
)
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.storage.scratch import scratch_scope
from dishledger.storage.table import LoadResult
from dishledger.warehouse import model, staging, tables
from dishledger.warehouse.extraction import LiveSources
from dishledger.warehouse.layers import Layer, Warehouse


def refresh_warehouse(
    warehouse: Warehouse,
    feeds: Feeds,
    run_date: date,
    policy: PayoutPolicy = DEFAULT_POLICY,
    loads: Sequence[staging.StagingLoad] = staging.ALL_LOADS,
) -> dict[Layer, Mapping[str, staging.StagingResult | LoadResult]]:
    """Incrementally load the eight feeds into staging and the model, then refresh both reports.

    The first run creates the tables. It is safe to rerun after a failure: loads that saved their
    cursor are no-ops, and the others resume or repeat their work without creating duplicates.
    """
    with scratch_scope():
        return {
            Layer.STAGING: staging.refresh_staging(warehouse, feeds, loads),
            Layer.MODEL: model.refresh_model(warehouse),
            Layer.REPORTS: refresh_reports(warehouse, [run_date], policy),
        }


def refresh_from_sources(
    warehouse: Warehouse,
    sources: LiveSources,
    run_date: date,
    policy: PayoutPolicy = DEFAULT_POLICY,
) -> dict[Layer, Mapping[str, staging.StagingResult | LoadResult]]:
    """Refresh the warehouse, extracting records after the saved cursors directly from the source systems."""
    return refresh_warehouse(
        warehouse, sources.feeds(warehouse), run_date, policy, sources.loads()
    )


def warehouse_refresh(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a complete warehouse from the feeds and return the stored payouts."""
    warehouse = Warehouse.empty(spark)
    refresh_warehouse(warehouse, open_feeds(spark, folder), run_date)
    return stored_payouts(warehouse)


def reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the model, backfill the reports for every month that has orders, and return the stored ledger."""
    warehouse = Warehouse.empty(spark)
    model.load_tables(warehouse, open_feeds(spark, folder))
    refresh_reports(warehouse, backfill_run_dates(warehouse))
    return warehouse.read(tables.LEDGER)
