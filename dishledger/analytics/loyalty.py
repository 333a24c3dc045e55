"""Loyalty programme analytics: account ranks and running bonus balances per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_SUM_TYPE, round_to_cents, total
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import latest_per_key
from dishledger.operators.timeline import (
    Timeline,
    find_change_points,
    with_running_aggregate,
)
from dishledger.sources.documents import closed_orders
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.sources.payments import current_lines
from dishledger.storage.scratch import materialize

# Exclusive upper bound on any amount that fits the money types.
_AMOUNT_UPPER_BOUND = "1e16"


def get_paid_orders(feeds: Feeds) -> DataFrame:
    """Return the amount `charged` and bonuses `granted` and `spent` per closed order with a user and payment lines."""
    order_totals = (
        current_lines(feeds["bonus_outbox"])
        .groupBy("order_key")
        .agg(
            F.expr(f"{total('product_cost')} AS charged"),
            F.expr(f"{total('bonus_grant')} AS granted"),
            F.expr(f"{total('bonus_payment')} AS spent"),
        )
    )
    orders = closed_orders(feeds["order_docs"]).filter("user_id IS NOT NULL")
    return orders.select("order_key", "user_id", "order_date").join(
        order_totals, "order_key"
    )


def assign_loyalty_ranks(
    accounts: DataFrame, ranks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each account with its user's total spend, highest qualifying rank and amount left to the next rank."""
    user_spend = orders.groupBy("user_id").agg(F.expr("sum(charged) AS charged"))
    account_spend = lookup(
        accounts.selectExpr("id AS account_id", "order_user_id AS user_id"),
        user_spend,
        ["user_id"],
    )
    spent = round_to_cents("coalesce(charged, 0)", MONEY_SUM_TYPE)
    bucketed = account_spend.selectExpr(
        "account_id",
        "user_id",
        f"{spent} AS spent",
        f"{_log_bucket(spent)} AS magnitude",
    )
    join_condition = "magnitude = band_magnitude AND coalesce(spent >= low, true) AND coalesce(spent < high, true)"
    return bucketed.join(
        _build_rank_ranges(ranks), F.expr(join_condition), "left"
    ).selectExpr(
        "account_id",
        "user_id",
        "spent",
        "earned.*",
        "try_cast(high - spent AS decimal(19,5)) AS to_next_rank",
    )


def _log_bucket(amount: str) -> str:
    """Return SQL for the amount's logarithmic bucket, which lets a range join run as an equi-join."""
    return f"int(4 * log2(1 + greatest(double({amount}), 0)))"


def _build_rank_ranges(ranks: DataFrame) -> DataFrame:
    """Build the spend range [`low`, `high`) for each rank and for no rank, with one row per overlapping log bucket."""
    thresholds = latest_per_key(ranks, ["min_payment_threshold"], ["id"]).selectExpr(
        "min_payment_threshold AS low",
        "struct(id AS rank_id, name AS rank_name, bonus_percent) AS earned",
    )
    boundaries = find_change_points(
        thresholds, Timeline((), ("low",), _log_bucket("low")), ["low"], ["low"]
    )
    ranges = boundaries.selectExpr(
        "stack(2, true, earned, low, following.low, previous IS NULL, NULL, NULL, low)"
    ).toDF("applies", "earned", "low", "high")
    buckets = f"sequence({_log_bucket('low')}, {_log_bucket(f'coalesce(high, {_AMOUNT_UPPER_BOUND})')})"
    return ranges.filter("applies").selectExpr(
        "earned", "low", "high", f"explode({buckets}) AS band_magnitude"
    )


def compute_running_balances(orders: DataFrame) -> DataFrame:
    """Compute the user's running bonus balance after each paid order. Balances start at 0 and may go negative."""
    transactions = materialize(orders.filter("order_date IS NOT NULL").drop("charged"))
    user_timeline = Timeline.by_time(["user_id"], "order_date", "order_key")
    balances = with_running_aggregate(
        transactions, user_timeline, "balance", "sum", "granted - spent"
    )
    return balances.withColumn(
        "balance", F.expr(round_to_cents("balance", MONEY_SUM_TYPE))
    )


def loyalty_ranks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Return each bonus account's loyalty rank, based on its closed orders."""
    feeds = open_feeds(spark, feeds_dir)
    return assign_loyalty_ranks(
        feeds["bonus_users"], feeds["bonus_ranks"], get_paid_orders(feeds)
    )


def bonus_balance_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Return each user's bonus points granted, points spent and running balance per order."""
    return compute_running_balances(get_paid_orders(open_feeds(spark, feeds_dir)))
