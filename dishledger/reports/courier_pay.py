"""Courier pay reports: itemized payouts, tier history, grain comparison and platform margin."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_SUM_TYPE, round_to_cents, total
from dishledger.functions.sql import as_columns
from dishledger.functions.times import month_number, previous_month
from dishledger.operators.lookup import lookup
from dishledger.reports.ledger import (
    RUN_DATE,
    month_measures,
    priced_deliveries,
    priced_orders,
)
from dishledger.reports.settlement import processing_fee
from dishledger.reports.tiers import TIERS, TIP_SHARE, Tier, for_tier
from dishledger.sources.documents import IS_CLOSED
from dishledger.sources.feeds import open_feeds
from dishledger.storage.scratch import materialize
from dishledger.warehouse.star import FeedStarSchema, Star

COURIER_MONTH = ("courier_id", "month_start")


def itemize_payouts(
    star: Star, run_date: date, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Return each delivery's unrounded contribution to its courier's reward for the month before the run date."""
    deliveries = priced_deliveries(star, [previous_month(run_date)], tiers)
    extra_columns = ("delivery_id", "order_key", "line_count", "tip_sum")
    return _with_tier(deliveries, extra_columns, tiers).selectExpr(
        "delivery_id",
        "courier_id",
        "order_key",
        "CAST(line_count AS int) AS line_count",
        "tier",
        f"CAST(coalesce({for_tier('tier', 'raised_{}', tiers)}, 0) AS int) AS floored_lines",
        f"try_cast({for_tier('tier', 'line_pay_{}', tiers)} AS decimal(18,4)) AS order_pay",
        f"try_cast(tip_sum * {TIP_SHARE} * line_weight AS decimal(18,4)) AS tip_pay",
    )


def compare_grains(star: Star, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Return the tier and reward per courier-month at both grains, and how much more the line grain pays."""
    line_measures = month_measures("line", tiers)
    order_measures = month_measures("order", tiers)
    measures = {
        "line_tier": line_measures["tier"],
        "order_tier": order_measures["tier"],
        "line_reward": line_measures["courier_reward_sum"],
        "order_reward": order_measures["courier_reward_sum"],
    }
    courier_months = (
        priced_deliveries(star, tiers=tiers)
        .groupBy(*COURIER_MONTH)
        .agg(*as_columns(measures))
    )
    return courier_months.selectExpr(
        "courier_id",
        "year(month_start) AS settlement_year",
        "month(month_start) AS settlement_month",
        *measures,
        f"{round_to_cents('line_reward - order_reward')} AS overpaid",
    )


def track_tiers(star: Star, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Compare each courier's tier with the previous month's. A month without deliveries resets the streak."""
    line_measures = month_measures("line", tiers)
    measures = {
        "deliveries": "count(*)",
        "rate_avg": line_measures["rate_avg"],
        "tier": line_measures["tier"],
    }
    # Each window partition has one row per month, regardless of how many deliveries the courier has.
    window_clause = "OVER (PARTITION BY courier_id ORDER BY month_start)"
    month_index = month_number("month_start")
    streak_start = (
        f"max(IF(tier <=> previous_tier, NULL, {month_index})) {window_clause}"
    )
    return (
        priced_deliveries(star, tiers=tiers)
        .groupBy(*COURIER_MONTH)
        .agg(*as_columns(measures))
        .selectExpr(
            "*",
            f"IF(lag({month_index}) {window_clause} = {month_index} - 1, lag(tier) {window_clause}, NULL) AS previous_tier",
        )
        .selectExpr(
            "*",
            """CASE WHEN previous_tier IS NULL THEN 'new' WHEN tier > previous_tier THEN 'up'
                WHEN tier < previous_tier THEN 'down' ELSE 'same' END AS movement""",
            f"{month_index} - {streak_start} + 1 AS months_in_tier",
        )
    )


def restaurant_margins(star: Star, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Compute the margin per restaurant and month: fees on closed orders minus courier pay for all orders."""
    orders = materialize(priced_orders(star, tiers=tiers).drop("user_id"))
    deliveries = _with_tier(
        lookup(star.deliveries(), orders, ["order_key"], "inner"),
        ["restaurant_id"],
        tiers,
    )
    income = orders.selectExpr(
        "restaurant_id", "month_start", f"IF({IS_CLOSED}, amount, NULL) AS charged"
    )
    costs = deliveries.selectExpr(
        "restaurant_id",
        "month_start",
        f"{for_tier('tier', 'line_pay_{}', tiers)} AS pay",
    )
    return (
        income.unionByName(costs, allowMissingColumns=True)
        .groupBy("restaurant_id", "month_start")
        .agg(
            F.expr(
                f"{processing_fee('coalesce(sum(charged), 0)', MONEY_SUM_TYPE)} AS fee_income"
            ),
            F.expr(f"{total('pay')} AS courier_cost"),
        )
        .selectExpr(
            "*",
            f"{round_to_cents('fee_income - courier_cost', MONEY_SUM_TYPE)} AS margin",
        )
    )


def _with_tier(
    deliveries: DataFrame, extra_columns: Sequence[str], tiers: Sequence[Tier]
) -> DataFrame:
    """Add the courier's monthly `tier` to priced deliveries, keeping the line pay columns and `extra_columns`."""
    pay_columns = [
        name for name in deliveries.columns if name.startswith(("line_pay_", "raised_"))
    ]
    delivery_pay = materialize(
        deliveries.selectExpr(
            *COURIER_MONTH, "rate", "line_weight", *extra_columns, *pay_columns
        )
    )
    monthly_tiers = delivery_pay.groupBy(*COURIER_MONTH).agg(
        F.expr(f"{month_measures('line', tiers)['tier']} AS tier")
    )
    return lookup(delivery_pay, monthly_tiers, COURIER_MONTH, "inner")


def courier_payout_statement(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Itemize each courier's monthly payout by delivery, so that it can be audited and disputed."""
    return itemize_payouts(FeedStarSchema(open_feeds(spark, folder)), run_date)


def ledger_grain_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Report the difference in each courier's pay between the line grain and the order grain."""
    return compare_grains(FeedStarSchema(open_feeds(spark, folder)))


def courier_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report month-over-month changes in each courier's pay tier."""
    return track_tiers(FeedStarSchema(open_feeds(spark, folder)))


def platform_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly fee income per restaurant, net of courier pay."""
    return restaurant_margins(FeedStarSchema(open_feeds(spark, folder)))
