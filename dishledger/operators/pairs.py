"""Exact frequent item pair counting that avoids generating every pair in the largest baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.operators.lookup import lookup
from dishledger.operators.merge import top_per_key
from dishledger.storage.scratch import materialize

# Baskets with more items than this are considered large and are split into blocks of about this size.
BLOCK_SIZE = 64


def frequent_pairs(
    basket_items_df: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find item pairs that co-occur in at least `min_support` baskets, given distinct (`basket`, `item`) rows.

    The result has columns `item_a` < `item_b`, `together`, `baskets_a` and `baskets_b`.

    Infrequent items are dropped first. Then, as in prefix filtering, each item is excluded from its
    `min_support - 1` largest baskets, if they exceed `block_size`. A frequent pair still co-occurs in
    its smallest shared basket, so no pair is lost, while an oversized basket generates no
    candidates. Co-occurrences in the skipped baskets are added back by lookup.

    `basket_items_df` is read several times, so it should be materialized.
    """
    basket_sizes_df = (
        basket_items_df.groupBy("basket")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size > {block_size}")
    )
    large_baskets_df = materialize(basket_sizes_df)
    frequent_items_df = materialize(
        _find_frequent_items(basket_items_df, large_baskets_df, min_support)
    )
    filtered_df = lookup(basket_items_df, frequent_items_df, ["item"], "inner").filter(
        "NOT array_contains(skipped, basket)"
    )
    candidates_df = _count_cooccurrences(
        lookup(filtered_df, large_baskets_df, ["basket"]), block_size
    )
    for side in "ab":
        item_stats_df = frequent_items_df.selectExpr(
            f"item AS item_{side}",
            f"baskets AS baskets_{side}",
            f"skipped AS skipped_{side}",
        )
        candidates_df = lookup(candidates_df, item_stats_df, [f"item_{side}"], "inner")

    # Each skipped basket is known to contain one item of the pair, so only the other needs a lookup.
    probes_df = (
        candidates_df.selectExpr("*", "array_union(skipped_a, skipped_b) AS skipped")
        .filter(f"met + size(skipped) >= {min_support}")
        .selectExpr("*", "explode_outer(skipped) AS basket")
        .selectExpr(
            "*", "IF(array_contains(skipped_a, basket), item_b, item_a) AS item"
        )
    )
    large_basket_items_df = lookup(
        basket_items_df, large_baskets_df, ["basket"], "inner"
    )
    return (
        lookup(probes_df, large_basket_items_df, ["basket", "item"])
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg(F.expr("max(met) + count(size) AS together"))
        .filter(f"together >= {min_support}")
    )


def _find_frequent_items(
    basket_items_df: DataFrame, large_baskets_df: DataFrame, min_support: int
) -> DataFrame:
    """Return the items that meet `min_support`, each with its basket count and the large baskets to skip."""
    item_counts_df = (
        basket_items_df.groupBy("item")
        .agg(F.expr("count(*) AS baskets"))
        .filter(f"baskets >= {min_support}")
    )
    large_basket_items_df = lookup(
        basket_items_df, large_baskets_df, ["basket"], "inner"
    )
    largest_baskets_df = top_per_key(
        large_basket_items_df,
        ["item"],
        "size DESC, basket DESC",
        min_support - 1,
        "place",
    )
    skipped_baskets_df = largest_baskets_df.groupBy("item").agg(
        F.expr("collect_list(basket) AS skipped")
    )
    return item_counts_df.join(skipped_baskets_df, "item", "left").selectExpr(
        "item", "baskets", "coalesce(skipped, array()) AS skipped"
    )


def _count_cooccurrences(basket_items_df: DataFrame, block_size: int) -> DataFrame:
    """Count co-occurrences per item pair as `met`, grouping by basket and block pair to keep groups small."""
    num_blocks_expr = f"int(ceil(coalesce(size, 1) / {block_size}))"
    replicated_df = basket_items_df.selectExpr(
        "basket",
        "item",
        f"pmod(hash(item), {num_blocks_expr}) AS block",
        f"explode(sequence(0, {num_blocks_expr} - 1)) AS partner",
    )
    block_pairs_df = replicated_df.groupBy(
        "basket",
        F.expr("least(block, partner) AS low"),
        F.expr("greatest(block, partner) AS high"),
    ).agg(F.expr("collect_list(struct(item, block)) AS members"))
    return (
        block_pairs_df.selectExpr(
            "low = high AS is_diagonal", "members", "explode(members) AS a"
        )
        .selectExpr("is_diagonal", "a", "explode(members) AS b")
        .filter("a.item < b.item AND (is_diagonal OR a.block != b.block)")
        .groupBy(F.expr("a.item AS item_a"), F.expr("b.item AS item_b"))
        .agg(F.expr("count(*) AS met"))
    )
