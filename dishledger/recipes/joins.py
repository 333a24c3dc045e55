"""Recipes for joins and dimension lookups."""

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.money import MONEY_SUM_TYPE, round_to_cents
from dishledger.operators.lookup import lookup
from dishledger.reports.export import denormalize_sales
from dishledger.reports.ledger import priced_deliveries
from dishledger.sources.feeds import open_feeds
from dishledger.warehouse import model
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.star import FeedStarSchema, StoredStarSchema
from dishledger.warehouse.tables import DIM_ORDERS, DIM_TIMESTAMPS


def account_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bonus accounts of known users, with each user's surrogate key and name."""
    feeds = open_feeds(spark, folder)
    accounts = feeds["bonus_users"].selectExpr(
        "id AS account_id", "order_user_id AS user_id"
    )
    matched_accounts = lookup(
        accounts, FeedStarSchema(feeds).users(), ["user_id"], "inner"
    )
    return matched_accounts.selectExpr(
        "account_id", "user_id", "lower(hex(user_sk)) AS user_sk", "user_name"
    )


def lines_at_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment lines for known products, with each product's current name and price."""
    lines = FeedStarSchema(open_feeds(spark, folder)).priced_lines()
    return lines.select(
        "order_key", "product_id", "price", "product_name", "product_price"
    )


def delivered_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery with its courier, order month and sales line total (null if it has no lines)."""
    deliveries = priced_deliveries(FeedStarSchema(open_feeds(spark, folder)))
    amount_expr = f"{round_to_cents('amount', MONEY_SUM_TYPE)} AS amount"
    return deliveries.selectExpr(
        "delivery_id",
        "courier_name",
        "order_key",
        "month_start",
        "line_count",
        amount_expr,
    )


def orders_on_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Load the orders and join them to the time dimension to add calendar fields."""
    warehouse = Warehouse.empty(spark)
    model.load_tables(warehouse, open_feeds(spark, folder), [model.ORDERS_JOB])
    orders_with_calendar = lookup(
        warehouse.read(DIM_ORDERS),
        warehouse.read(DIM_TIMESTAMPS),
        ["timestamp_sk"],
        "inner",
    )
    return orders_with_calendar.select(
        "order_key", "year", "month", "day", "time", "date"
    )


def stored_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales fact table and join it to its stored dimensions."""
    warehouse = Warehouse.empty(spark)
    model.load_tables(warehouse, open_feeds(spark, folder), [model.SALES_JOB])
    return denormalize_sales(StoredStarSchema(warehouse))
