"""Approximate distinct customer counts, delivery time quantiles and frequent products using bounded-size sketches."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.times import SECOND, interval, month_start
from dishledger.operators.conform import Field
from dishledger.operators.constraints import build_validity_condition, required
from dishledger.operators.lookup import lookup
from dishledger.sources.courier_service import current_deliveries
from dishledger.sources.documents import closed_orders, current_orders
from dishledger.sources.feeds import open_feeds
from dishledger.sources.payments import parse_payment_lines
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import Table
from dishledger.warehouse.layers import Warehouse

# A HyperLogLog sketch with 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# Longer delivery durations are treated as timestamp errors.
MAX_DELIVERY_DURATION = timedelta(days=1)
# A frequent-items sketch of this size has a maximum error of about 0.01% of all lines. A threshold
# of 0.09% therefore includes every product with at least 0.1% of the lines, and none with less than 0.08%.
MAX_ITEMS_TRACKED = 40_000
MIN_FREQUENT_SHARE = Decimal("0.0009")
# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 512

CUSTOMER_SKETCHES = TableSpec(
    "analytics/customer_sketches",
    {
        "restaurant_id": "string",
        "month_start": "date",
        "orders_count": "bigint",
        "customers": "binary",
    },
    key=("restaurant_id", "month_start"),
    sorted_by=("month_start", "restaurant_id"),
)


def update_customer_sketches(sketch_table: Table, orders: DataFrame) -> None:
    """Merge orders into the stored sketch for each restaurant and month. The orders must not already be counted."""
    new_sketches = materialize(
        orders.filter(
            build_validity_condition(required("restaurant_id", "user_id", "order_date"))
        )
        .groupBy("restaurant_id", F.expr(f"{month_start('order_date')} AS month_start"))
        .agg(
            F.expr("count(*) AS orders_count"),
            # Hash the id first because the sketch ignores empty strings.
            F.expr(
                f"hll_sketch_agg(xxhash64(user_id), {HLL_LOG_REGISTERS}) AS customers"
            ),
        )
    )
    combined = new_sketches.unionByName(
        sketch_table.create().read_matching(
            new_sketches, ["month_start", "restaurant_id"]
        )
    )
    merged = combined.groupBy(*CUSTOMER_SKETCHES.key).agg(
        F.expr("sum(orders_count) AS orders_count"),
        F.expr("hll_union_agg(customers) AS customers"),
    )
    sketch_table.upsert(merged, check_key=False)


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per restaurant using only the sketches."""
    cumulative_sketch = "hll_union_agg(customers) OVER (PARTITION BY restaurant_id ORDER BY month_start)"
    return sketches.selectExpr(
        "restaurant_id",
        "month_start",
        "orders_count",
        "hll_sketch_estimate(customers) AS month_customers",
        f"hll_sketch_estimate({cumulative_sketch}) AS customers_to_date",
    )


def estimate_delivery_quantiles(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate order-to-delivery time quantiles per restaurant in whole seconds, excluding implausible durations."""
    valid_orders = orders.filter("restaurant_id IS NOT NULL").select(
        "order_key", "restaurant_id", "order_date"
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    return (
        lookup(deliveries, valid_orders, ["order_key"], "inner")
        .filter("delivery_ts >= order_date")
        .selectExpr(
            "restaurant_id",
            f"(delivery_ts - order_date) div {interval(SECOND)} AS seconds",
        )
        .filter(f"seconds <= {MAX_DELIVERY_DURATION // SECOND}")
        .groupBy("restaurant_id")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr(
                f"approx_percentile(seconds, array({probabilities}), {QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "restaurant_id",
            "deliveries",
            *(f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_frequent_products(lines: DataFrame) -> DataFrame:
    """Find products that account for roughly 0.1% or more of all lines, in one pass that shuffles only sketches."""
    top_k = int(1 / MIN_FREQUENT_SHARE) + 1
    partial_sketches = (
        lines.filter("product_id IS NOT NULL")
        .selectExpr(
            "product_id", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {MAX_ITEMS_TRACKED}) AS sketch"
            ),
            F.expr("count(*) AS lines"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would try to combine zero sketches.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_ITEMS_TRACKED}), {top_k}) AS leaders"
        ),
        F.expr("sum(lines) AS total_lines"),
    )
    estimates = summary.selectExpr(
        "inline(leaders) AS (product_id, estimated_lines)", "total_lines"
    )
    return estimates.filter(f"estimated_lines >= {MIN_FREQUENT_SHARE} * total_lines")


def approx_restaurant_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store a customer sketch per restaurant and month from closed orders, then estimate distinct customers."""
    sketch_table = Warehouse.empty(spark).table(CUSTOMER_SKETCHES)
    update_customer_sketches(
        sketch_table, closed_orders(open_feeds(spark, feeds_dir)["order_docs"])
    )
    return estimate_distinct_customers(sketch_table.read())


def approx_delivery_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery times per restaurant."""
    feeds = open_feeds(spark, feeds_dir)
    deliveries = current_deliveries(feeds["delivery_feed"], "order_key")
    return estimate_delivery_quantiles(deliveries, current_orders(feeds["order_docs"]))


def approx_frequent_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimate the most frequent products in the raw payment feed, without deduplicating resent events."""
    return estimate_frequent_products(
        parse_payment_lines(
            open_feeds(spark, feeds_dir)["bonus_outbox"], [Field("product_id")]
        )
    )
