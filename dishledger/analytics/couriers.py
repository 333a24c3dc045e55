"""Courier shift sessionization and courier ratings adjusted for restaurant effects."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import total
from dishledger.functions.sql import as_columns, literal
from dishledger.functions.times import floor_time, interval
from dishledger.operators.lookup import lookup
from dishledger.sources.courier_service import current_deliveries
from dishledger.sources.documents import current_orders
from dishledger.sources.feeds import open_feeds
from dishledger.storage.scratch import materialize
from dishledger.warehouse.tables import HIGHEST_RATE, LOWEST_RATE

# A gap longer than this between consecutive deliveries starts a new shift.
MAX_SHIFT_GAP = timedelta(hours=2)

# Number of alternating fits of the courier and restaurant effects, and the pseudo-count
# that shrinks an effect towards zero when it is based on few deliveries.
NUM_ITERATIONS = 10
SHRINKAGE = 5
_ITERATIONS_PER_CHECKPOINT = 2


def sessionize_deliveries(
    deliveries: DataFrame, max_gap: timedelta = MAX_SHIFT_GAP
) -> DataFrame:
    """Split each courier's deliveries into shifts at gaps over `max_gap`, and aggregate valid tips and ratings.

    Deliveries in the same time bucket of length `max_gap` always share a shift, so they are pre-aggregated.
    The window then processes only a few rows per day, regardless of the courier's delivery volume.
    """
    valid_rating = f"IF(rate BETWEEN {LOWEST_RATE} AND {HIGHEST_RATE}, rate, NULL)"
    period_aggs = {
        "first_ts": "min(delivery_ts)",
        "last_ts": "max(delivery_ts)",
        "deliveries": "count(*)",
        "tips": "sum(IF(tip_sum >= 0, tip_sum, NULL))",
        "rate_sum": f"sum({valid_rating})",
        "ratings": f"count({valid_rating})",
    }
    shift_aggs = {
        "shift_start": "min(first_ts)",
        "shift_end": "max(last_ts)",
        "deliveries": "sum(deliveries)",
        "tips": total("tips"),
        "rate_avg": "try_divide(sum(rate_sum), sum(ratings))",
    }
    courier_window = "OVER (PARTITION BY courier_id ORDER BY first_ts)"
    return (
        deliveries.filter("courier_id IS NOT NULL")
        .groupBy(
            "courier_id", F.expr(f"{floor_time('delivery_ts', max_gap)} AS period")
        )
        .agg(*as_columns(period_aggs))
        .selectExpr(
            "*",
            f"first_ts > lag(last_ts) {courier_window} + {interval(max_gap)} AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) {courier_window} AS shift")
        .groupBy("courier_id", "shift")
        .agg(*as_columns(shift_aggs))
        .drop("shift")
    )


def fit_rating_effects(
    ratings: DataFrame, iterations: int = NUM_ITERATIONS, shrinkage: int = SHRINKAGE
) -> DataFrame:
    """Return each courier's mean `rate`, both raw and adjusted for restaurant effects.

    A rating is modeled as the global mean plus a courier effect plus a restaurant effect.
    The effects are fitted alternately, on ratings pre-aggregated once per courier and restaurant.
    """
    by_pair = ratings.groupBy("courier_id", "restaurant_id")
    pair_stats = materialize(
        by_pair.agg(F.expr("count(*) AS ratings"), F.expr("sum(rate) AS rate_sum"))
    )
    mean = literal(
        pair_stats.selectExpr("coalesce(sum(rate_sum) / sum(ratings), 0)").first()[0]
    )

    def fit_effects(group_key: str, with_other_effects: DataFrame) -> DataFrame:
        return with_other_effects.groupBy(group_key).agg(
            F.expr(
                f"sum(rate_sum - ratings * ({mean} + effect)) / (sum(ratings) + {shrinkage}) AS effect"
            ),
            F.expr("sum(ratings) AS rated_deliveries"),
            F.expr("sum(rate_sum) / sum(ratings) AS raw_rating"),
        )

    def join_effects(join_key: str, effects: DataFrame) -> DataFrame:
        return lookup(
            pair_stats, effects.select(join_key, "effect"), [join_key], "inner"
        )

    courier_effects = fit_effects(
        "courier_id", pair_stats.selectExpr("*", "0D AS effect")
    )
    for iteration in range(1, iterations):
        restaurant_effects = fit_effects(
            "restaurant_id", join_effects("courier_id", courier_effects)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            restaurant_effects = materialize(restaurant_effects)
        courier_effects = fit_effects(
            "courier_id", join_effects("restaurant_id", restaurant_effects)
        )
    return courier_effects.selectExpr(
        "courier_id",
        "rated_deliveries",
        "raw_rating",
        f"{mean} + effect AS adjusted_rating",
    )


def courier_shifts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Return each courier's shifts with their delivery count, total tips and mean rating."""
    feed = open_feeds(spark, feeds_dir)["delivery_feed"]
    return sessionize_deliveries(
        current_deliveries(feed, "courier_id", "rate", "tip_sum")
    )


def adjusted_courier_ratings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Return courier ratings adjusted for restaurant effects, which matters because ratings determine pay."""
    feeds = open_feeds(spark, feeds_dir)
    deliveries = current_deliveries(
        feeds["delivery_feed"], "order_key", "courier_id", "rate"
    )
    rated_deliveries = deliveries.filter(
        f"courier_id IS NOT NULL AND rate BETWEEN 1 AND {HIGHEST_RATE}"
    )
    orders = (
        current_orders(feeds["order_docs"])
        .filter("restaurant_id IS NOT NULL")
        .select("order_key", "restaurant_id")
    )
    return fit_rating_effects(lookup(rated_deliveries, orders, ["order_key"], "inner"))
