"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import total
from dishledger.functions.sql import literal
from dishledger.functions.times import day_of
from dishledger.learning.store import ModelFolder
from dishledger.reports.ledger import RUN_DATE
from dishledger.sources.documents import closed_orders
from dishledger.sources.feeds import open_feeds
from dishledger.storage.scratch import materialize
from dishledger.warehouse.tables import FIRST_YEAR

RFM_FEATURES = ("recency_days", "orders_count", "spent")
NUM_SEGMENTS = 5
SEED = 1


def compute_rfm_features(orders: DataFrame, today: date) -> DataFrame:
    """Compute each user's days since last order, order count and total spend from orders before `today`."""
    order_day = day_of("order_date")
    valid_orders = orders.filter(
        f"user_id IS NOT NULL AND cost >= 0 AND year({order_day}) >= {FIRST_YEAR} AND {order_day} < {literal(today)}"
    )
    return valid_orders.groupBy("user_id").agg(
        F.expr(f"datediff({literal(today)}, max({order_day})) AS recency_days"),
        F.expr("count(*) AS orders_count"),
        F.expr(f"{total('cost')} AS spent"),
    )


def fit_segments(
    rfm_df: DataFrame, model_folder: ModelFolder, num_segments: int = NUM_SEGMENTS
) -> None:
    """Fit k-means on log-transformed, standardized RFM features, and save the centroids and scaling parameters."""
    moment_exprs = [
        f"array(coalesce(avg(log1p({name})), 0), coalesce(stddev_pop(log1p({name})), 0))"
        for name in RFM_FEATURES
    ]
    scaling = dict(zip(RFM_FEATURES, rfm_df.selectExpr(*moment_exprs).first()))
    centroids = [[0.0] * len(RFM_FEATURES)]
    if any(stddev for _, stddev in scaling.values()):
        features_df = rfm_df.select(
            array_to_vector(
                F.expr(f"array({', '.join(_scaled_feature_exprs(scaling))})")
            ).alias("features")
        )
        centroids = [
            centroid.tolist()
            for centroid in KMeans(k=num_segments, seed=SEED)
            .fit(features_df)
            .clusterCenters()
        ]
    # Sort centroids by ascending spend so segment IDs keep their meaning across fits.
    model_folder.save_parameters(
        {
            "scaling": scaling,
            "centres": sorted(centroids, key=lambda centroid: centroid[-1]),
        }
    )


def assign_segments(rfm_df: DataFrame, model_folder: ModelFolder) -> DataFrame:
    """Add a `segment` column with the index of the nearest saved centroid."""
    parameters = model_folder.parameters()
    feature_exprs = _scaled_feature_exprs(parameters["scaling"])
    distance_exprs = (
        " + ".join(
            f"pow({x} - {literal(c)}, 2)" for x, c in zip(feature_exprs, centroid)
        )
        for centroid in parameters["centres"]
    )
    with_distances = rfm_df.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS distances"
    )
    segment_expr = "int(array_position(distances, array_min(distances))) - 1 AS segment"
    return with_distances.selectExpr("* EXCEPT (distances)", segment_expr)


def _scaled_feature_exprs(scaling: Mapping[str, Sequence[float]]) -> list[str]:
    return [
        f"(log1p({name}) - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for name, (mean, stddev) in scaling.items()
    ]


def customer_segments(
    spark: SparkSession,
    folder: str,
    today: date = RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Cluster customers with closed orders into five segments for targeting bonus offers, and save the model."""
    rfm_df = materialize(
        compute_rfm_features(
            closed_orders(open_feeds(spark, folder)["order_docs"]), today
        )
    )
    model_folder = ModelFolder.at(spark, model_path)
    fit_segments(rfm_df, model_folder)
    return assign_segments(rfm_df, model_folder)
