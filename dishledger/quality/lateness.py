"""Audits for out-of-order data: late rows behind a cursor, and early rows that precede their parent records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_SUM_TYPE, round_to_cents
from dishledger.functions.sql import literal
from dishledger.functions.times import (
    SECOND,
    interval,
    micros_between,
    truncate_to_seconds,
)
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import earliest_per_key
from dishledger.operators.timeline import (
    Timeline,
    find_change_points,
    with_running_aggregate,
)
from dishledger.sources.courier_service import (
    INITIAL_DELIVERY_WATERMARK,
    dated_deliveries,
)
from dishledger.sources.documents import loadable_versions, order_versions
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.sources.payments import event_totals
from dishledger.storage.scratch import materialize


def find_late_events(events: DataFrame) -> DataFrame:
    """Find events timestamped at or before an event with a lower id. Ties count because cursors are exclusive."""
    with_watermark = with_running_aggregate(
        events,
        Timeline.by_id([], "id"),
        "high_water_ts",
        "max",
        "event_ts",
        include_current=False,
    )
    return event_totals(with_watermark.filter("event_ts <= high_water_ts")).selectExpr(
        "id",
        "event_type",
        "event_ts",
        "high_water_ts",
        f"{micros_between('event_ts', 'high_water_ts')} AS lag_micros",
        "line_count",
        f"{round_to_cents('cost', MONEY_SUM_TYPE)} AS cost_at_risk",
    )


def find_deliveries_behind_cursor(delivery_feed: DataFrame) -> DataFrame:
    """Find records that a poll would skip when resuming from the watermark of all earlier polls.

    `loss_kind` classifies each skipped record as a new delivery, a rating or tip correction,
    or a duplicate.
    """
    records = materialize(
        dated_deliveries(delivery_feed, "rate", "tip_sum").drop("payload")
    )
    polls = records.groupBy("fetched_ts").agg(F.expr("max(delivery_ts) AS newest_ts"))
    poll_timeline = Timeline.by_time([], "fetched_ts", width=timedelta(days=1))
    cursors = with_running_aggregate(
        polls, poll_timeline, "seen_ts", "max", "newest_ts", include_current=False
    ).selectExpr(
        "fetched_ts",
        f"greatest({truncate_to_seconds('seen_ts')}, {literal(INITIAL_DELIVERY_WATERMARK)}) AS cursor_ts",
    )
    changes = find_change_points(
        records,
        Timeline.by_id(["delivery_id"], "record_id"),
        ["rate", "tip_sum"],
        ["record_id"],
    )
    loss_kinds = changes.selectExpr(
        "record_id", "IF(previous IS NULL, 'new', 'correction') AS loss_kind"
    )
    return (
        lookup(records, cursors, ["fetched_ts"], "inner")
        .filter(f"delivery_ts < cursor_ts + {interval(SECOND)}")
        .join(loss_kinds, "record_id", "left")
        .selectExpr(
            "record_id",
            "delivery_id",
            "delivery_ts",
            "cursor_ts",
            "coalesce(loss_kind, 'repeat') AS loss_kind",
        )
    )


def find_early_arriving_orders(feeds: Feeds) -> DataFrame:
    """Find orders whose first version arrived before any loadable version of their user or restaurant."""

    def get_first_valid_timestamps(parent: str, validity_condition: str) -> DataFrame:
        versions = loadable_versions(feeds[f"{parent}_docs"]).filter(validity_condition)
        return versions.groupBy(F.expr(f"object_id AS {parent}_id")).agg(
            F.expr(f"min(update_ts) AS {parent}_ts")
        )

    first_versions = earliest_per_key(
        order_versions(feeds["order_docs"]), ["order_key"], ["update_ts"]
    )
    orders = first_versions.filter("user_id IS NOT NULL AND restaurant_id IS NOT NULL")
    orders = lookup(
        orders,
        get_first_valid_timestamps("user", "name IS NOT NULL AND login IS NOT NULL"),
        ["user_id"],
    )
    orders = lookup(
        orders,
        get_first_valid_timestamps("restaurant", "name IS NOT NULL"),
        ["restaurant_id"],
    )
    early_orders = orders.selectExpr(
        "order_key",
        "update_ts AS arrived_ts",
        "coalesce(user_ts > update_ts, true) AS for_user",
        "coalesce(restaurant_ts > update_ts, true) AS for_restaurant",
        "IF(user_ts IS NULL OR restaurant_ts IS NULL, NULL, greatest(user_ts, restaurant_ts)) AS ready_ts",
    ).filter("for_user OR for_restaurant")
    return early_orders.selectExpr(
        "order_key",
        "arrived_ts",
        "IF(for_user, IF(for_restaurant, 'both', 'user'), 'restaurant') AS waits_for",
        "ready_ts",
        f"(ready_ts - arrived_ts) div {interval(SECOND)} AS wait_seconds",
    )


def late_events_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report outbox events that an id cursor stages but a timestamp cursor may skip, with the amount at risk."""
    return find_late_events(open_feeds(spark, folder)["bonus_outbox"])


def delivery_cursor_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report late and corrected deliveries that polling by delivery timestamp would miss."""
    return find_deliveries_behind_cursor(open_feeds(spark, folder)["delivery_feed"])


def early_arriving_orders_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders that must wait for their user or restaurant, with the wait time (null if it never arrives)."""
    return find_early_arriving_orders(open_feeds(spark, folder))
