"""Predict cancellation probability and delivery time for new orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.sql import literal
from dishledger.functions.times import micros_between
from dishledger.learning.regression import EffectsRegression, hour_features
from dishledger.learning.store import ModelFolder
from dishledger.operators.lookup import lookup
from dishledger.sources.courier_service import current_deliveries
from dishledger.sources.documents import current_orders
from dishledger.sources.feeds import CUT_OFF, Feeds, open_feeds
from dishledger.storage.scratch import materialize

# Deliveries longer than this are assumed to have an incorrect timestamp.
MAX_DELIVERY_MINUTES = 1440
# Default route distance limit. Longer distances are treated as measurement errors and set to null.
MAX_ROUTE_M = 100_000

_ORDER_FEATURES = {
    "log_cost": "IF(cost >= 0, ln(1 + cost), NULL)",
    "log_items": "ln(1 + item_count)",
    **hour_features("order_date"),
}
CANCELLATION_MODEL = EffectsRegression(
    "binomial", "int(cancelled)", _ORDER_FEATURES, {"restaurant_id": 5, "user_id": 4}
)
# Log-transforming the label makes effects multiplicative and limits the influence of rare, very slow deliveries.
DELIVERY_TIME_MODEL = EffectsRegression(
    "gaussian",
    "ln(1 + actual_minutes)",
    {"root_km": "sqrt(km)", "log_km": "ln(1 + km)", **_ORDER_FEATURES},
    {"restaurant_id": 3, "courier_id": 8},
)


def build_cancellation_dataset(feeds: Feeds) -> DataFrame:
    """Return closed and cancelled orders with their label and the features available at order time."""
    finished_orders = _get_orders_with_item_count(feeds).filter(
        "order_date IS NOT NULL AND upper(order_status) IN ('CLOSED', 'CANCELLED')"
    )
    feature_columns = ("order_date", "user_id", "restaurant_id", "cost", "item_count")
    return finished_orders.selectExpr(
        "order_key", "upper(order_status) = 'CANCELLED' AS cancelled", *feature_columns
    )


def build_delivery_time_dataset(
    feeds: Feeds, max_route_m: int = MAX_ROUTE_M
) -> DataFrame:
    """Return deliveries with a plausible duration, along with the features available at dispatch time."""
    deliveries = current_deliveries(
        feeds["delivery_feed"], "order_key", "courier_id", "distance_m"
    )
    with_duration = lookup(
        deliveries, _get_orders_with_item_count(feeds), ["order_key"], "inner"
    ).selectExpr(
        *(
            "delivery_id",
            "order_date",
            "restaurant_id",
            "courier_id",
            "cost",
            "item_count",
        ),
        f"IF(distance_m BETWEEN 0 AND {max_route_m:d}, distance_m / 1000, NULL) AS km",
        f"{micros_between('order_date', 'delivery_ts')} / 6e7 AS actual_minutes",
    )
    return with_duration.filter(f"actual_minutes BETWEEN 0 AND {MAX_DELIVERY_MINUTES}")


def _get_orders_with_item_count(feeds: Feeds) -> DataFrame:
    return current_orders(
        feeds["order_docs"].selectExpr(
            "*", "array_size(order_items.quantity) AS item_count"
        )
    )


def predict_order_cancellation(
    spark: SparkSession,
    folder: str,
    train_before: datetime = CUT_OFF,
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save the cancellation model on orders before `train_before`, then score the remaining orders."""
    orders = materialize(build_cancellation_dataset(open_feeds(spark, folder)))
    model_folder = ModelFolder.at(spark, model_path)
    CANCELLATION_MODEL.fit(
        orders.filter(f"order_date < {literal(train_before)}"), model_folder
    )
    scored = CANCELLATION_MODEL.predict(
        orders.filter(f"order_date >= {literal(train_before)}"),
        model_folder,
        "probability",
    )
    return scored.select("order_key", "cancelled", "probability")


def predict_delivery_minutes(
    spark: SparkSession,
    folder: str,
    train_before: datetime = CUT_OFF,
    model_path: str | None = None,
    max_route_m: int = MAX_ROUTE_M,
) -> DataFrame:
    """Fit and save the delivery time model on orders before `train_before`, then score the remaining orders."""
    deliveries = materialize(
        build_delivery_time_dataset(open_feeds(spark, folder), max_route_m)
    )
    model_folder = ModelFolder.at(spark, model_path)
    DELIVERY_TIME_MODEL.fit(
        deliveries.filter(f"order_date < {literal(train_before)}"), model_folder
    )
    scored = DELIVERY_TIME_MODEL.predict(
        deliveries.filter(f"order_date >= {literal(train_before)}"),
        model_folder,
        "log_minutes",
    )
    minutes_expr = f"least(greatest(expm1(log_minutes), 0), {MAX_DELIVERY_MINUTES})"
    return scored.selectExpr(
        "delivery_id", "actual_minutes", f"{minutes_expr} AS predicted_minutes"
    )
