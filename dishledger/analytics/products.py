"""Product revenue rankings and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import total
from dishledger.functions.times import month_start
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import top_per_key
from dishledger.operators.pairs import frequent_pairs
from dishledger.sources.documents import closed_orders
from dishledger.sources.feeds import open_feeds
from dishledger.sources.payments import current_lines
from dishledger.storage.scratch import materialize


def rank_products_by_revenue(
    orders: DataFrame, lines: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` products by revenue per restaurant and month, with the restaurant's total monthly revenue."""
    group_keys = ["restaurant_id", "month_start"]
    order_months = orders.filter(
        "restaurant_id IS NOT NULL AND order_date IS NOT NULL"
    ).selectExpr(
        "order_key", "restaurant_id", f"{month_start('order_date')} AS month_start"
    )
    totals = (
        lookup(lines, order_months, ["order_key"], "inner")
        .groupingSets(
            [[*group_keys, "product_id"], group_keys], *group_keys, "product_id"
        )
        .agg(
            F.expr(f"{total('product_cost')} AS revenue"),
            F.expr("sum(quantity) AS units"),
            F.expr("count(*) AS orders_count"),
        )
    )
    # Rank the monthly subtotal first so that the top-N filter keeps it alongside the top products.
    top_rows = top_per_key(
        totals,
        group_keys,
        "product_id IS NULL DESC, revenue DESC, product_id",
        top_n + 1,
        "place",
    )
    month_revenue = "first(revenue) OVER (PARTITION BY restaurant_id, month_start ORDER BY place) AS month_revenue"
    ranked = top_rows.selectExpr(
        *group_keys,
        "place - 1 AS product_rank",
        "product_id",
        "revenue",
        "units",
        "orders_count",
        month_revenue,
    )
    return ranked.filter("product_rank > 0")


def find_frequent_pairs(lines: DataFrame, min_orders: int) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders.

    `lift` is the ratio of observed co-occurrences to the number expected if the products were independent.
    """
    baskets = materialize(
        lines.filter("quantity > 0").selectExpr(
            "order_key AS basket", "product_id AS item"
        )
    )
    basket_count = baskets.select("basket").distinct().count()
    return frequent_pairs(baskets, min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        f"double(together) * {basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def top_products(spark: SparkSession, feeds_dir: str, top_n: int = 5) -> DataFrame:
    """Return the top products per restaurant and month, ranked by charged revenue from closed orders."""
    feeds = open_feeds(spark, feeds_dir)
    return rank_products_by_revenue(
        closed_orders(feeds["order_docs"]), current_lines(feeds["bonus_outbox"]), top_n
    )


def product_pairs(
    spark: SparkSession, feeds_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs frequently purchased together, with no limit on basket size."""
    return find_frequent_pairs(
        current_lines(open_feeds(spark, feeds_dir)["bonus_outbox"]), min_orders
    )
