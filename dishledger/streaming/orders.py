"""Streaming jobs for order versions: current order state, and closed orders without an on-time delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_TYPE
from dishledger.functions.sql import as_columns
from dishledger.functions.times import floor_time, interval
from dishledger.sources.courier_service import dated_deliveries
from dishledger.sources.documents import (
    IS_CLOSED,
    ORDER_DETAILS,
    loadable_versions,
    order_versions,
)
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.streaming.landing import StreamJob
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.tables import TS

# Delivery SLA: an order is overdue if it is not delivered within this time of being placed.
DELIVERY_PROMISE = timedelta(minutes=60)

CURRENT_ORDERS = TableSpec(
    "live/current_orders",
    {
        "object_id": "string",
        "update_ts": TS,
        "first_update_ts": TS,
        "order_date": TS,
        "final_status": "string",
        "user_id": "string",
        "restaurant_id": "string",
        "cost": MONEY_TYPE,
    },
    key=("object_id",),
)
DELIVERY_TIMES = TableSpec(
    "live/delivery_times",
    {"order_key": "string", "delivery_id": "string", "delivery_ts": TS},
    key=("order_key", "delivery_id", "delivery_ts"),
)
ORDER_MATCHES = TableSpec(
    "live/order_matches",
    {
        "order_key": "string",
        "order_date": TS,
        "matched_deliveries": "bigint",
        "first_delivery_ts": TS,
        "overdue": "boolean",
    },
    key=("order_key", "order_date"),
)


def merge_order_versions(warehouse: Warehouse, batch_feeds: Feeds) -> None:
    """Upsert each order's latest version as a whole record, along with its earliest update timestamp."""
    table = warehouse.table(CURRENT_ORDERS).create()
    versions_df = loadable_versions(batch_feeds["order_docs"]).selectExpr(
        "*",
        "update_ts AS first_update_ts",
        "user_ref.id AS user_id",
        "restaurant_ref.id AS restaurant_id",
    )
    version_struct = (
        "struct(update_ts, order_date, final_status, user_id, restaurant_id, cost)"
    )
    merged_df = (
        versions_df.select(*CURRENT_ORDERS.columns)
        .unionByName(table.read_matching(versions_df, ["object_id"]))
        .groupBy("object_id")
        .agg(
            F.expr(f"max_by({version_struct}, update_ts) AS newest"),
            F.expr("min(first_update_ts) AS first_update_ts"),
        )
    )
    table.upsert(
        merged_df.selectExpr("object_id", "first_update_ts", "newest.*"),
        check_key=False,
    )


def match_deliveries(orders_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Aggregate the deliveries made within the SLA for each distinct `order_key` and `order_date`.

    The SLA window spans two time buckets of the same length. Adding the bucket to the join key
    avoids a Cartesian product for an order with many dates and deliveries.
    """
    sla_interval = interval(DELIVERY_PROMISE)
    first_bucket = floor_time("order_date", DELIVERY_PROMISE)
    order_buckets_df = orders_df.selectExpr(
        "*",
        f"explode(array({first_bucket}, {first_bucket} + {sla_interval})) AS period",
    )
    delivery_buckets_df = deliveries_df.selectExpr(
        "*", f"{floor_time('delivery_ts', DELIVERY_PROMISE)} AS period"
    )
    join_condition = f"""o.order_key = d.order_key AND o.period = d.period
        AND delivery_ts BETWEEN order_date AND order_date + {sla_interval}"""
    measures = {
        "matched_deliveries": "count(DISTINCT delivery_id)",
        "first_delivery_ts": "min(delivery_ts)",
        "overdue": "min(delivery_ts) IS NULL",
    }
    joined_df = order_buckets_df.alias("o").join(
        delivery_buckets_df.alias("d"), F.expr(join_condition), "left"
    )
    return joined_df.groupBy("o.order_key", "order_date").agg(*as_columns(measures))


def merge_matches(warehouse: Warehouse, batch_feeds: Feeds) -> None:
    """Recompute matches for orders with a new closed version or a new delivery. Either may arrive first."""
    times_table = warehouse.table(DELIVERY_TIMES)
    matches_table = warehouse.table(ORDER_MATCHES).create()
    deliveries_df = dated_deliveries(batch_feeds["delivery_feed"], "order_key").filter(
        "order_key IS NOT NULL"
    )
    new_times_df = materialize(deliveries_df.select(*DELIVERY_TIMES.columns).distinct())
    times_table.upsert(new_times_df, check_key=False)
    closed_df = order_versions(batch_feeds["order_docs"]).filter(
        f"{IS_CLOSED} AND order_date IS NOT NULL"
    )
    affected_df = matches_table.read_matching(new_times_df, ["order_key"])
    orders_df = materialize(
        closed_df.select(*ORDER_MATCHES.key)
        .union(affected_df.select(*ORDER_MATCHES.key))
        .distinct()
    )
    matches_table.upsert(
        match_deliveries(
            orders_df, times_table.read_matching(orders_df, ["order_key"])
        ),
        check_key=False,
    )


ORDER_STREAM = StreamJob(
    "current_orders",
    ("order_docs",),
    merge_order_versions,
    (CURRENT_ORDERS,),
    unread=ORDER_DETAILS,
)
MATCH_STREAM = StreamJob(
    "order_matches",
    ("order_docs", "delivery_feed"),
    merge_matches,
    (ORDER_MATCHES,),
    unread=ORDER_DETAILS,
)


def stream_order_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream order versions into a table of current orders, handling duplicates and out-of-order arrival."""
    warehouse = Warehouse.empty(spark)
    ORDER_STREAM.replay(warehouse, open_feeds(spark, input_dir))
    return warehouse.read(CURRENT_ORDERS)


def stream_delivery_order_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream orders and deliveries, and flag each order that was ever closed but not delivered within the SLA."""
    warehouse = Warehouse.empty(spark)
    MATCH_STREAM.replay(warehouse, open_feeds(spark, input_dir))
    return warehouse.read(ORDER_MATCHES)
