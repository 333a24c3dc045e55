"""The daily settlement: sales, platform fees and the amount owed per restaurant."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_TYPE, MONEY_SUM_TYPE, round_to_cents
from dishledger.functions.sql import as_columns
from dishledger.functions.times import day_of
from dishledger.operators.constraints import build_validity_condition
from dishledger.sources.documents import IS_CLOSED
from dishledger.sources.feeds import open_feeds
from dishledger.storage.table import Table
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.star import FeedStarSchema, Star, VersionScope
from dishledger.warehouse.tables import SETTLEMENT, SETTLEMENT_MEASURES

# The share of every charged amount that the platform keeps for processing the order.
PROCESSING_FEE = Decimal("0.25")


def processing_fee(charged_amount: str, data_type: str = MONEY_TYPE) -> str:
    """Build the SQL expression for the platform's fee on a charged amount, rounded to cents."""
    return round_to_cents(f"{charged_amount} * {PROCESSING_FEE}", data_type)


def restaurant_reward(
    charged_amount: str, bonus_payment: str, data_type: str = MONEY_TYPE
) -> str:
    """Build the SQL expression for the restaurant's reward net of fee and bonus payments, rounded only at the end."""
    return round_to_cents(
        f"{charged_amount} * {1 - PROCESSING_FEE} - {bonus_payment}", data_type
    )


def daily_settlement(star: Star, versions: VersionScope = "current") -> DataFrame:
    """Aggregate closed orders that have sales lines into one unvalidated row per restaurant and day.

    Turnover is valued at menu prices, while fee and reward are based on charged amounts. Each amount
    is rounded independently, so they may not add up.

    With `versions="current"` a line is included only while the product and restaurant versions it
    was loaded under are open, so a day's totals decrease after a later price change or rename. Otherwise
    every line is included, at the price provided by the star schema.
    """
    orders = star.named_orders().filter(IS_CLOSED)
    lines = star.priced_lines()
    if versions == "current":
        orders = orders.filter("restaurant_is_open")
        lines = lines.filter("product_is_open")
    return settle_orders(orders, lines)


def settle_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate pre-filtered orders (with restaurant names) and priced lines into `daily_settlement` rows."""
    # Pre-aggregating by order makes the join one-to-one and avoids a distinct count of orders.
    order_totals = lines.groupBy("order_key").agg(
        F.expr("sum(`count` * product_price) AS at_menu_prices"),
        F.expr("sum(total_sum) AS charged"),
        F.expr("sum(bonus_payment) AS paid_in_bonuses"),
        F.expr("sum(bonus_grant) AS granted"),
    )
    measures = {
        "orders_count": "CAST(count(*) AS int)",
        "orders_total_sum": round_to_cents("sum(at_menu_prices)"),
        "orders_bonus_payment_sum": round_to_cents("sum(paid_in_bonuses)"),
        "orders_bonus_granted_sum": round_to_cents("sum(granted)"),
        "order_processing_fee": processing_fee("sum(charged)"),
        "restaurant_reward_sum": restaurant_reward(
            "sum(charged)", "sum(paid_in_bonuses)"
        ),
    }
    return (
        orders.join(order_totals, "order_key")
        .groupBy(
            "restaurant_id",
            F.expr(f"{day_of('order_ts')} AS settlement_date"),
            "restaurant_name",
        )
        .agg(*as_columns(measures))
    )


def roll_up(settlement: DataFrame) -> DataFrame:
    """Aggregate daily settlement rows by restaurant and month, with subtotals for each and a grand total."""
    daily_rows = settlement.selectExpr(
        "*", "left(CAST(settlement_date AS string), 7) AS settlement_month"
    )
    money_columns = [
        name
        for name, data_type in SETTLEMENT_MEASURES.items()
        if data_type == MONEY_TYPE
    ]
    measures = {
        "report_rows": "count(*)",
        "orders_count": "sum(orders_count)",
        **{
            name: round_to_cents(f"sum({name})", MONEY_SUM_TYPE)
            for name in money_columns
        },
    }
    totals = daily_rows.cube("restaurant_id", "settlement_month").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'restaurant_month', 'restaurant', 'month', 'all') AS total_level"
        ),
        *as_columns(measures),
    )
    return totals.selectExpr(
        "total_level",
        "coalesce(restaurant_id, '') AS restaurant_id",
        "coalesce(settlement_month, '') AS settlement_month",
        *measures,
    )


def read_accepted_and_rejected_rows(report: Table) -> DataFrame:
    """Read a report table's accepted and rejected rows, with `storable` set to true for the accepted ones."""
    rejected_rows = report.rejected().selectExpr(
        *report.spec.columns, "false AS storable"
    )
    return report.read().selectExpr("*", "true AS storable").unionByName(rejected_rows)


def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the settlement for all history. Days with a negative or oversized amount are rejected but still returned."""
    report = Warehouse.empty(spark).table(SETTLEMENT)
    report.upsert(
        daily_settlement(FeedStarSchema(open_feeds(spark, folder))), check_key=False
    )
    return read_accepted_and_rejected_rows(report)


def settlement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly restaurant statements with subtotals and a grand total from the days that pass validation."""
    return roll_up(
        daily_settlement(FeedStarSchema(open_feeds(spark, folder))).filter(
            build_validity_condition(SETTLEMENT.rules)
        )
    )
