"""The monthly courier ledger: rating-tiered pay for delivered orders, plus tips.

A delivery is attributed to the month in which its order was placed, regardless of order status.
The ledger supports two grains. At `"line"`, the grain used for payouts, a delivery's rating,
tip and minimum pay count once for each sales line of its order. At `"order"` they count once.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.money import round_to_cents
from dishledger.functions.sql import as_columns, as_select_exprs
from dishledger.functions.times import month_start, previous_month
from dishledger.operators.lookup import lookup
from dishledger.reports.settlement import (
    processing_fee,
    read_accepted_and_rejected_rows,
)
from dishledger.reports.tiers import (
    TIERS,
    TIP_SHARE,
    Tier,
    for_tier,
    mean_rating,
    tier_number,
)
from dishledger.sources.feeds import open_feeds
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.star import FeedStarSchema, Star
from dishledger.warehouse.tables import LEDGER

# Default run date for the built-in jobs.
RUN_DATE = date(2024, 3, 15)

Grain = Literal["line", "order"]


def get_payout_months(run_dates: Iterable[date]) -> list[date]:
    """Return the first day of the calendar month before each run date, deduplicated and sorted."""
    return sorted(set(map(previous_month, run_dates)))


def priced_orders(star: Star, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Return the star schema's orders with courier pay precomputed for every tier.

    A courier's tier is known only after the whole month is aggregated. Pricing each order for all
    tiers avoids both a second pass and joining deliveries to individual lines.
    Adds `amount` (null for orders without lines), `line_count`, and for each grain
    `<grain>_weight` and `<grain>_pay_<tier>`; `raised_<tier>` counts the lines raised to the minimum pay.
    """
    numbered_tiers = list(enumerate(tiers, 1))
    measures = {
        "lines": "count(*)",
        "amount": "sum(total_sum)",
        **{
            f"line_pay_{number}": f"sum({tier.pay('total_sum')})"
            for number, tier in numbered_tiers
        },
        **{
            f"raised_{number}": f"count_if({tier.is_raised('total_sum')})"
            for number, tier in numbered_tiers
        },
    }
    order_totals = star.lines().groupBy("order_key").agg(*as_columns(measures))
    derived_columns = {
        "month_start": month_start("order_ts"),
        "line_count": "coalesce(lines, 0)",
        "line_weight": "coalesce(lines, 1)",
        "order_weight": "1L",
        **{
            f"order_pay_{number}": tier.pay("amount") for number, tier in numbered_tiers
        },
    }
    return (
        star.orders()
        .join(order_totals, "order_key", "left")
        .selectExpr("* EXCEPT (lines)", *as_select_exprs(derived_columns))
    )


def priced_deliveries(
    star: Star, months: Sequence[date] | None = None, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Join deliveries to `priced_orders`, optionally restricted to orders placed in `months`."""
    star = star if months is None else star.of_months(months)
    return lookup(star.deliveries(), priced_orders(star, tiers), ["order_key"], "inner")


def month_measures(grain: Grain, tiers: Sequence[Tier] = TIERS) -> dict[str, str]:
    """Build the aggregate expressions for a courier-month's priced deliveries, keyed by column name."""
    rating_sum = f"sum(rate * {grain}_weight)"
    rating_count = f"sum({grain}_weight)"
    tier = tier_number(rating_sum, rating_count, tiers)
    order_pay = for_tier(tier, f"sum({grain}_pay_{{}})", tiers)
    tips = f"sum(tip_sum * {grain}_weight)"
    return {
        "tier": tier,
        "orders_count": "CAST(count(DISTINCT order_key) AS int)",
        "orders_total_sum": round_to_cents("sum(amount)"),
        "rate_avg": mean_rating(rating_sum, rating_count),
        "order_processing_fee": processing_fee("sum(amount)"),
        "courier_order_sum": round_to_cents(order_pay),
        "courier_tips_sum": round_to_cents(tips),
        "courier_reward_sum": round_to_cents(f"{order_pay} + {tips} * {TIP_SHARE}"),
    }


def monthly_ledger(
    star: Star,
    run_dates: Iterable[date] | None = None,
    grain: Grain = "line",
    tiers: Sequence[Tier] = TIERS,
) -> DataFrame:
    """Return one unvalidated row per courier for the calendar month before each run date, or for every month.

    If none of a courier's orders has a sales line, the amounts are null rather than the minimum pay.
    """
    months = None if run_dates is None else get_payout_months(run_dates)
    return (
        priced_deliveries(star, months, tiers)
        .groupBy("courier_id", "courier_name", "month_start")
        .agg(*as_columns(month_measures(grain, tiers)))
        .selectExpr(
            "*",
            "year(month_start) AS settlement_year",
            "month(month_start) AS settlement_month",
        )
        .selectExpr(*LEDGER.columns)
    )


def courier_ledger(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    tiers: Sequence[Tier] = TIERS,
    grain: Grain = "line",
) -> DataFrame:
    """Write the ledger for the month before the run date. Rows with null amounts or a rating below 1 are rejected."""
    ledger = Warehouse.empty(spark).table(LEDGER)
    ledger.upsert(
        monthly_ledger(
            FeedStarSchema(open_feeds(spark, folder)), [run_date], grain, tiers
        ),
        check_key=False,
    )
    return read_accepted_and_rejected_rows(ledger)


def courier_ledger_per_order(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    tiers: Sequence[Tier] = TIERS,
) -> DataFrame:
    """Write the ledger with rating, minimum pay and tip counted once per delivered order."""
    return courier_ledger(spark, folder, run_date, tiers, grain="order")
