"""Aggregation recipes: sums, counts, averages and payouts, using exact decimal arithmetic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_SUM_TYPE, round_to_cents, total
from dishledger.functions.sql import as_columns
from dishledger.functions.times import day_of, previous_month
from dishledger.operators.conform import Field
from dishledger.reports.ledger import (
    RUN_DATE,
    month_measures,
    monthly_ledger,
    priced_deliveries,
)
from dishledger.reports.settlement import processing_fee, restaurant_reward
from dishledger.reports.tiers import TIERS, mean_rating, tier_number
from dishledger.sources.courier_service import current_deliveries
from dishledger.sources.feeds import open_feeds
from dishledger.sources.payments import current_lines, parse_payment_lines
from dishledger.storage.scratch import materialize
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.star import FeedStarSchema
from dishledger.warehouse.tables import HIGHEST_RATE, LEDGER, LOWEST_RATE


def daily_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units, revenue and revenue net of bonus payments by product and payment date."""
    measures = {
        "units": "sum(quantity)",
        "revenue": total("product_cost"),
        "in_money": total("product_cost - bonus_payment"),
    }
    lines = current_lines(open_feeds(spark, folder)["bonus_outbox"])
    return lines.groupBy("product_id", F.expr(f"{day_of('event_ts')} AS paid_on")).agg(
        *as_columns(measures)
    )


def product_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw payment lines and distinct orders per product. The difference is the number of resent lines."""
    events = open_feeds(spark, folder)["bonus_outbox"]
    lines = parse_payment_lines(events, [Field("product_id")]).filter(
        "product_id IS NOT NULL"
    )
    return lines.groupBy("product_id").agg(
        F.expr("count(*) AS lines"), F.expr("count(DISTINCT order_key) AS orders")
    )


def courier_lifetime_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each courier's lifetime mean rating, rounded as stored, and the tier based on the unrounded mean."""
    deliveries = current_deliveries(
        open_feeds(spark, folder)["delivery_feed"], "courier_id", "rate"
    )
    rated_deliveries = deliveries.filter(
        f"courier_id IS NOT NULL AND rate BETWEEN {LOWEST_RATE} AND {HIGHEST_RATE}"
    )
    measures = {
        "rate_avg": mean_rating("sum(rate)", "count(*)"),
        "tier": tier_number("sum(rate)", "count(*)"),
    }
    return rated_deliveries.groupBy("courier_id").agg(*as_columns(measures))


def pay_below_top_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each courier's monthly order pay at their actual tier with the pay at the top tier."""
    ledger_measures = month_measures("line")
    measures = {
        "tier": ledger_measures["tier"],
        "order_pay": ledger_measures["courier_order_sum"],
        "top_tier_pay": round_to_cents(f"sum(line_pay_{len(TIERS)})"),
    }
    deliveries = priced_deliveries(FeedStarSchema(open_feeds(spark, folder)))
    return deliveries.groupBy("courier_id", "month_start").agg(*as_columns(measures))


def monthly_delivery_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly processing fees on delivered orders, courier order pay, and fees net of that pay.

    An order delivered twice incurs courier pay for both deliveries, but its fee is counted once.
    """
    deliveries = materialize(
        priced_deliveries(FeedStarSchema(open_feeds(spark, folder)))
    )
    order_amounts = deliveries.select("order_key", "month_start", "amount").distinct()
    order_pay = F.expr(f"{month_measures('line')['courier_order_sum']} AS pay")
    courier_pay = deliveries.groupBy("courier_id", "month_start").agg(order_pay)
    measures = {
        "fees": processing_fee("coalesce(sum(amount), 0)", MONEY_SUM_TYPE),
        "order_pay": total("pay"),
    }
    month_columns = as_columns(
        {
            "settlement_year": "year(month_start)",
            "settlement_month": "month(month_start)",
        }
    )
    monthly_totals = (
        order_amounts.unionByName(courier_pay, allowMissingColumns=True)
        .groupBy(month_columns)
        .agg(*as_columns(measures))
    )
    return monthly_totals.selectExpr(
        "*", f"{round_to_cents('fees - order_pay', MONEY_SUM_TYPE)} AS remainder"
    )


def lowest_tier_line_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lowest-tier courier pay for each payment line, and flag lines where the minimum pay applies."""
    return current_lines(open_feeds(spark, folder)["bonus_outbox"]).selectExpr(
        "order_key",
        "product_id",
        f"{round_to_cents(TIERS[0].pay('product_cost'))} AS pay",
        f"{TIERS[0].is_raised('product_cost')} AS is_minimum",
    )


def order_fee_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each paid order's total, net of bonus payments, into fee and reward, and report any cent added by rounding."""
    order_total = "sum(product_cost)"
    bonus_total = "sum(bonus_payment)"
    fee = processing_fee(order_total)
    reward = restaurant_reward(order_total, bonus_total)
    measures = {
        "fee": fee,
        "reward": reward,
        "rounding_gain": round_to_cents(
            f"{fee} + {reward} + {bonus_total} - {order_total}"
        ),
    }
    lines = current_lines(open_feeds(spark, folder)["bonus_outbox"])
    return lines.groupBy("order_key").agg(*as_columns(measures))


def ledger_after_two_months(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ledger after upserting the previous and current monthly runs. The first run's rows are preserved."""
    ledger = Warehouse.empty(spark).table(LEDGER)
    run_dates = (previous_month(run_date), run_date)
    ledger_rows = materialize(
        monthly_ledger(FeedStarSchema(open_feeds(spark, folder)), run_dates)
    )
    for batch_date in run_dates:
        ledger.upsert(
            ledger_rows.filter(
                f"settlement_month = {previous_month(batch_date).month}"
            ),
            check_key=False,
        )
    return ledger.read()
