"""Order reconciliation across the order system, the bonus system and the courier service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_SUM_TYPE, round_to_cents
from dishledger.functions.sql import literal
from dishledger.sources.courier_service import current_deliveries
from dishledger.sources.documents import IS_CLOSED, current_orders
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.sources.payments import current_lines

# SQL condition for each discrepancy type. `is_closed` is null for an unknown order.
ISSUES = {
    "unknown_order": "is_closed IS NULL",
    "unpaid": "is_closed AND paid_sum IS NULL",
    "undelivered": "is_closed AND delivery_count = 0",
    "paid_not_closed": "NOT is_closed AND paid_sum IS NOT NULL",
    "amount_differs": "order_cost != paid_sum",
    "many_deliveries": "delivery_count > 1",
}


def find_discrepancies(feeds: Feeds) -> DataFrame:
    """Return one row per order and discrepancy, covering order ids found in any of the three systems."""
    orders = current_orders(feeds["order_docs"]).selectExpr(
        "order_key", "cost AS order_cost", f"coalesce({IS_CLOSED}, false) AS is_closed"
    )
    lines = current_lines(feeds["bonus_outbox"]).select("order_key", "product_cost")
    deliveries = current_deliveries(feeds["delivery_feed"], "order_key").filter(
        "order_key IS NOT NULL"
    )
    all_records = orders.unionByName(lines, allowMissingColumns=True).unionByName(
        deliveries, allowMissingColumns=True
    )
    order_totals = all_records.groupBy("order_key").agg(
        F.expr("max(is_closed) AS is_closed"),
        F.expr("max(order_cost) AS order_cost"),
        F.expr(f"{round_to_cents('sum(product_cost)', MONEY_SUM_TYPE)} AS paid_sum"),
        F.expr("count(delivery_id) AS delivery_count"),
    )
    issue_exprs = ", ".join(
        f"IF({condition}, {literal(issue)}, NULL)"
        for issue, condition in ISSUES.items()
    )
    order_issues = order_totals.selectExpr(
        "order_key",
        f"explode(array({issue_exprs})) AS issue",
        "order_cost",
        "paid_sum",
        "delivery_count",
    )
    return order_issues.filter("issue IS NOT NULL")


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile orders, payments and deliveries, and report each order's discrepancies."""
    return find_discrepancies(open_feeds(spark, folder))
