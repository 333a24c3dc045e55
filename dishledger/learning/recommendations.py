"""Recommend products a user has not yet purchased, based on popularity at the restaurants they order from.

A `shelf` is a ranking of products by buyer count. There is one ranking per restaurant, plus a
global one that covers users trying a new restaurant. A product's score is its popularity in each
ranking, weighted by the user's affinity for that ranking (their purchase frequency).
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.sql import as_columns, literal
from dishledger.learning.store import ModelFolder
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import top_per_key
from dishledger.operators.timeline import Timeline, with_running_aggregate
from dishledger.sources.documents import closed_orders
from dishledger.sources.feeds import CUT_OFF, Feeds, open_feeds
from dishledger.sources.payments import current_lines
from dishledger.storage.scratch import materialize

# Weight of the global ranking, as an equivalent number of user purchases.
EXPLORATION_WEIGHT = 2
_ALL_PRODUCTS = "'all'"
# Ranks are generated in chunks of this size, so users with large purchase histories are spread across tasks.
_STRETCH = 1000
# Score thresholds are lowered by this relative tolerance, which far exceeds any rounding error.
_ROUNDING = 0.01
_KEY = ["user_id", "product_id"]


def get_purchases(feeds: Feeds) -> DataFrame:
    """Return the payment lines of closed orders with a non-null user and order date."""
    orders = closed_orders(feeds["order_docs"]).filter(
        "user_id IS NOT NULL AND order_date IS NOT NULL"
    )
    lines = current_lines(feeds["bonus_outbox"]).select("order_key", "product_id")
    return lookup(
        lines,
        orders.select("order_key", "user_id", "restaurant_id", "order_date"),
        ["order_key"],
        "inner",
    )


def fit_recommender(purchases: DataFrame, model_folder: ModelFolder) -> None:
    """Compute and save purchase history (`had`), product rankings (`shelves`) and user affinities (`tastes`)."""
    ranking_keys_expr = f"explode(array_compact(array({_ALL_PRODUCTS}, concat('restaurant:', restaurant_id)))) AS shelf"
    purchase_counts = purchases.groupBy("user_id", "restaurant_id", "product_id").agg(
        F.expr("count(*) AS times")
    )
    interactions = model_folder.save_table("had", purchase_counts).selectExpr(
        "*", ranking_keys_expr
    )
    affinity_aggs = {
        "weight": f"IF(shelf = {_ALL_PRODUCTS}, {EXPLORATION_WEIGHT}, sum(times))",
        "known": "count(*)",
    }
    affinities = model_folder.save_table(
        "tastes",
        interactions.groupBy("user_id", "shelf").agg(*as_columns(affinity_aggs)),
    )

    buyer_counts = interactions.groupBy("shelf", "product_id").agg(
        F.expr("count(*) AS buyers")
    )
    user_counts = affinities.groupBy("shelf").agg(F.expr("count(*) AS visitors"))
    popularity = lookup(buyer_counts, user_counts, ["shelf"], "inner").selectExpr(
        "*", "buyers / visitors AS popularity"
    )
    model_folder.save_table("shelves", _with_product_ranks(materialize(popularity)))


def _with_product_ranks(popularity: DataFrame) -> DataFrame:
    """Rank products within each `shelf` by descending buyer count, then ID, and add product-level statistics.

    The statistics are global popularity (`overall`), the number of `restaurants`, and whether the product
    was also purchased elsewhere (`is_shared`). Shared and exclusive products are ranked separately.
    """
    product_aggs = {
        "all_buyers": "max(buyers)",
        "overall": f"max(IF(shelf = {_ALL_PRODUCTS}, popularity, NULL))",
        "restaurants": "count(*) - 1",
    }
    with_stats = lookup(
        popularity,
        popularity.groupBy("product_id").agg(*as_columns(product_aggs)),
        ["product_id"],
        "inner",
    )
    columns = ("shelf", "product_id", "popularity", "overall", "restaurants")
    with_sort_keys = with_stats.selectExpr(
        *columns, "buyers < all_buyers AS is_shared", "-buyers AS standing"
    )
    rank_spec = Timeline(("shelf", "is_shared"), ("standing", "product_id"), "part")
    partitioned = with_sort_keys.repartitionByRange(
        *rank_spec.keys, *rank_spec.order_by
    ).withColumn("part", F.spark_partition_id())
    return with_running_aggregate(
        materialize(partitioned), rank_spec, "place", "sum", "1"
    ).drop("standing", "part")


def recommend(model_folder: ModelFolder, top_k: int) -> DataFrame:
    """Return up to `top_k` highest-scoring unpurchased products for each user in a saved model.

    The result is exact without scoring every user-product pair. For any user, products exclusive to
    a restaurant follow that restaurant's ranking, and products from none of the user's restaurants
    follow the global ranking. Apart from the top of each ranking, only shared products from the
    user's restaurants can therefore reach the top k.
    """
    top_candidates = materialize(
        _top_k_per_user(
            _exclude_purchased(
                _score_top_candidates(model_folder, top_k), model_folder
            ),
            top_k,
        )
    )
    shared_candidates = _exclude_purchased(
        _compute_full_scores(
            _find_shared_candidates(top_candidates, model_folder), model_folder
        ),
        model_folder,
    )
    scores = (
        top_candidates.drop("product_rank")
        .unionByName(shared_candidates)
        .groupBy(_KEY)
        .agg(F.expr("max(score) AS score"))
    )
    return _top_k_per_user(scores, top_k).select(
        "user_id", "product_rank", "product_id"
    )


def _score_top_candidates(model_folder: ModelFolder, top_k: int) -> DataFrame:
    """Score the top products in each user's rankings. `score` is exact, or a lower bound for shared products.

    If a user has purchased n products in a ranking, its first n + `top_k` entries include `top_k` new ones.
    """
    rank_chunks = model_folder.table("tastes").selectExpr(
        "*", f"explode(sequence(1, known + {top_k}, {_STRETCH})) AS start"
    )
    candidate_ranks = rank_chunks.repartition("user_id", "start").selectExpr(
        "*",
        f"explode(sequence(start, least(start + {_STRETCH - 1}, known + {top_k}))) AS place",
    )
    return _aggregate_scores(
        candidate_ranks.join(model_folder.table("shelves"), ["shelf", "place"])
    )


def _find_shared_candidates(
    top_candidates: DataFrame, model_folder: ModelFolder
) -> DataFrame:
    """Find shared products from each user's restaurants that could reach the user's lowest `top_candidates` score.

    Pruning uses an upper bound: for a product sold at m restaurants, count its largest contribution m times.
    """
    affinities = model_folder.table("tastes").filter(f"shelf != {_ALL_PRODUCTS}")
    upper_bound_bucket = _log_bucket(
        f"popularity * restaurants + {EXPLORATION_WEIGHT} * overall"
    )
    product_buckets = (
        model_folder.table("shelves")
        .filter("is_shared")
        .selectExpr("*", f"{upper_bound_bucket} AS level")
    )
    max_buckets = product_buckets.groupBy("shelf").agg(F.expr("max(level) AS top"))
    thresholds = top_candidates.groupBy("user_id").agg(
        F.expr("double(min(score)) AS bar")
    )
    user_stats = thresholds.join(
        affinities.groupBy("user_id").agg(F.expr("count(*) AS visited")), "user_id"
    )
    min_bucket = _log_bucket(f"bar / weight * {1 - _ROUNDING}")
    eligible = lookup(
        lookup(affinities, user_stats, ["user_id"], "inner"),
        max_buckets,
        ["shelf"],
        "inner",
    ).filter(f"{min_bucket} <= top")
    candidate_buckets = eligible.selectExpr(
        "user_id", "visited", "shelf", f"explode(sequence({min_bucket}, top)) AS level"
    )
    return materialize(
        candidate_buckets.join(product_buckets, ["shelf", "level"])
        .select(*_KEY, "visited", "restaurants")
        .distinct()
    )


def _compute_full_scores(candidates: DataFrame, model_folder: ModelFolder) -> DataFrame:
    """Score each user-product pair over their common restaurants, joining from the side with fewer restaurants."""
    affinities, rankings = (
        model_folder.table(name).filter(f"shelf != {_ALL_PRODUCTS}")
        for name in ("tastes", "shelves")
    )
    by_product = (
        candidates.filter("restaurants <= visited")
        .select(_KEY)
        .join(rankings, "product_id")
    )
    by_user = (
        candidates.filter("restaurants > visited")
        .select(_KEY)
        .join(affinities, "user_id")
    )
    contributions = lookup(by_product, affinities, ["user_id", "shelf"], "inner")
    return _aggregate_scores(
        contributions.unionByName(
            lookup(by_user, rankings, ["product_id", "shelf"], "inner")
        )
    )


def _aggregate_scores(contributions: DataFrame) -> DataFrame:
    """Sum restaurant scores per user and product. The global score is added once, whether or not it has a row."""
    restaurant_score = f"sum(CAST(IF(shelf = {_ALL_PRODUCTS}, 0, weight * popularity) AS decimal(28,12)))"
    score_expr = f"CAST({restaurant_score} AS decimal(36,12)) + CAST({EXPLORATION_WEIGHT} * max(overall) AS decimal(28,12)) AS score"
    return contributions.groupBy(_KEY).agg(F.expr(score_expr))


def _exclude_purchased(scores: DataFrame, model_folder: ModelFolder) -> DataFrame:
    return scores.join(model_folder.table("had"), _KEY, "left_anti")


def _top_k_per_user(scores: DataFrame, top_k: int) -> DataFrame:
    return top_per_key(
        scores, ["user_id"], "score DESC, product_id", top_k, "product_rank"
    )


def _log_bucket(value: str) -> str:
    """Bucket a value on a log scale (four buckets per doubling), so a range join can run as an equi-join."""
    return f"floor(4 * log2({value}))"


def recommend_products(
    spark: SparkSession,
    folder: str,
    train_before: datetime = CUT_OFF,
    top_k: int = 10,
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save the recommender on purchases before `train_before`, then return each user's recommendations."""
    model_folder = ModelFolder.at(spark, model_path)
    fit_recommender(
        get_purchases(open_feeds(spark, folder)).filter(
            f"order_date < {literal(train_before)}"
        ),
        model_folder,
    )
    return recommend(model_folder, top_k)
