"""Filtering recipes: latest records, changed records, current versions, closed orders and orders by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.sql import literal
from dishledger.functions.times import in_months, previous_month
from dishledger.operators.history import OPEN_END, get_current_versions
from dishledger.operators.timeline import Timeline, find_change_points
from dishledger.reports.ledger import RUN_DATE
from dishledger.sources.documents import (
    closed_orders,
    latest_versions,
    loadable_versions,
    menu_entries,
)
from dishledger.sources.feeds import open_feeds
from dishledger.sources.payments import current_lines
from dishledger.warehouse.rows import build_restaurant_versions
from dishledger.warehouse.star import FeedStarSchema


def candidate_restaurant_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loadable restaurant document as an open-ended SCD2 candidate row, before change detection."""
    versions = build_restaurant_versions(
        loadable_versions(open_feeds(spark, folder)["restaurant_docs"])
    )
    return versions.selectExpr(
        "restaurant_id",
        "restaurant_name",
        "active_from",
        f"{literal(OPEN_END)} AS active_to",
    )


def latest_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest payment line for each order and product, with its event id and line number."""
    lines = current_lines(open_feeds(spark, folder)["bonus_outbox"])
    return lines.select(
        "order_key", "product_id", "event_id", "line_no", "product_cost"
    )


def user_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return user versions in which the name or login changed, along with the previous values."""
    versions = open_feeds(spark, folder)["user_docs"].distinct()
    tracked_columns = ["name", "login"]
    changes = find_change_points(
        versions,
        Timeline.by_time(["object_id"], "update_ts"),
        tracked_columns,
        carry=tracked_columns,
    )
    return changes.filter("previous IS NOT NULL").selectExpr(
        "object_id AS user_id",
        "update_ts",
        "previous.name AS old_name",
        "name",
        "previous.login AS old_login",
        "login",
    )


def current_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each product with its effective start time."""
    products = get_current_versions(
        FeedStarSchema(open_feeds(spark, folder)).product_history()
    )
    return products.select(
        "product_id", "product_name", "product_price", "restaurant_id", "active_from"
    )


def current_menu_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each restaurant's latest menu, including invalid entries. A null or empty menu produces no rows."""
    entries = menu_entries(
        latest_versions(open_feeds(spark, folder)["restaurant_docs"])
    )
    return entries.selectExpr(
        "object_id AS restaurant_id",
        "menu_position",
        "product_id",
        "product_name",
        "product_price",
    )


def closed_order_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed orders with their raw status values."""
    orders = closed_orders(open_feeds(spark, folder)["order_docs"])
    return orders.select("order_key", "order_status", "order_date", "cost")


def last_month_orders(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the model's orders for the ledger's settlement period, the calendar month before `run_date`."""
    orders = (
        FeedStarSchema(open_feeds(spark, folder))
        .orders()
        .filter(in_months("order_ts", [previous_month(run_date)]))
    )
    return orders.select("order_key", "restaurant_id", "order_ts", "order_status")
