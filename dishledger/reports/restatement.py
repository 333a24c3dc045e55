"""Adjustments to days that were already settled, after late order edits and payment corrections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_SUM_TYPE, round_to_cents
from dishledger.functions.sql import literal
from dishledger.functions.times import day_of
from dishledger.operators.constraints import build_validity_condition
from dishledger.operators.merge import latest_per_key
from dishledger.reports.settlement import restaurant_reward
from dishledger.sources.documents import IS_CLOSED, order_versions
from dishledger.sources.feeds import CUT_OFF, Feeds, open_feeds
from dishledger.sources.payments import (
    LINE_KEY,
    LINE_RULES,
    LINE_VERSION,
    parse_payment_lines,
)


def restate(feeds: Feeds, settled_at: datetime) -> DataFrame:
    """Return the restaurant-days before `settled_at` whose current reward differs from the reward as of that time.

    Rows known by then are exploded into both the as-settled and current snapshots, so each feed is
    read and parsed once. An order whose date was edited moves from one day to another.
    """

    def explode_snapshots(df: DataFrame, timestamp_column: str) -> DataFrame:
        snapshot_flags = f"IF({timestamp_column} <= {literal(settled_at)}, array(true, false), array(false))"
        return df.selectExpr("*", f"explode({snapshot_flags}) AS as_settled")

    versions = explode_snapshots(order_versions(feeds["order_docs"]), "update_ts")
    orders = latest_per_key(
        versions, ["order_key", "as_settled"], ["update_ts"]
    ).filter(
        f"{IS_CLOSED} AND restaurant_id IS NOT NULL AND {day_of('order_date')} < {literal(settled_at.date())}"
    )
    lines = explode_snapshots(
        parse_payment_lines(feeds["bonus_outbox"]).filter(
            build_validity_condition(LINE_RULES)
        ),
        "event_ts",
    )
    payments = (
        latest_per_key(lines, [*LINE_KEY, "as_settled"], LINE_VERSION)
        .groupBy("order_key", "as_settled")
        .agg(
            F.expr("sum(product_cost) AS charged"),
            F.expr("sum(bonus_payment) AS paid_in_bonuses"),
        )
    )

    def build_reward_expr(snapshot_filter: str) -> str:
        charged, bonuses = (
            f"sum(IF({snapshot_filter}, {column}, 0))"
            for column in ("charged", "paid_in_bonuses")
        )
        return restaurant_reward(charged, bonuses, MONEY_SUM_TYPE)

    return (
        orders.join(payments, ["order_key", "as_settled"])
        .groupBy("restaurant_id", F.expr(f"{day_of('order_date')} AS settlement_date"))
        .agg(
            F.expr(f"{build_reward_expr('as_settled')} AS old_reward"),
            F.expr(f"{build_reward_expr('NOT as_settled')} AS new_reward"),
        )
        .filter("old_reward != new_reward")
        .selectExpr(
            "*",
            f"{round_to_cents('new_reward - old_reward', MONEY_SUM_TYPE)} AS adjustment",
        )
    )


def settlement_restatement(
    spark: SparkSession, folder: str, settled_at: datetime = CUT_OFF
) -> DataFrame:
    """Report the restaurant-days that have changed since settlement, with the adjustment owed."""
    return restate(open_feeds(spark, folder), settled_at)
