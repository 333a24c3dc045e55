"""Order status transition metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.times import micros_between
from dishledger.operators.timeline import Timeline, find_change_points
from dishledger.sources.documents import order_versions
from dishledger.sources.feeds import open_feeds


def aggregate_status_transitions(order_docs: DataFrame) -> DataFrame:
    """Count order status transitions per restaurant, with the mean and maximum time spent in the previous status.

    A transition is attributed to the restaurant on the order version that introduces the new status.
    """
    versions = (
        order_versions(order_docs)
        .filter("order_status IS NOT NULL")
        .selectExpr(
            "order_key", "update_ts", "upper(order_status) AS status", "restaurant_id"
        )
        .distinct()
    )
    changes = find_change_points(
        versions,
        Timeline.by_time(["order_key"], "update_ts"),
        ["status"],
        ["status", "update_ts"],
    )
    duration_seconds = f"{micros_between('previous.update_ts', 'update_ts')} / 1e6"
    return (
        changes.filter("previous IS NOT NULL AND restaurant_id IS NOT NULL")
        .groupBy(
            "restaurant_id",
            F.expr("previous.status AS from_status"),
            F.expr("status AS to_status"),
        )
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr(f"avg({duration_seconds}) AS mean_seconds"),
            F.expr(f"max({duration_seconds}) AS max_seconds"),
        )
    )


def order_status_transitions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Return status transition counts and durations per restaurant, including closed orders cancelled later."""
    return aggregate_status_transitions(open_feeds(spark, feeds_dir)["order_docs"])
