"""Forecast daily closed orders as each restaurant's recent level multiplied by global weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.sql import literal
from dishledger.functions.times import day_of
from dishledger.sources.documents import closed_orders
from dishledger.sources.feeds import open_feeds
from dishledger.storage.scratch import materialize

FIRST_FORECAST_DAY = date(2024, 3, 1)
# Half-life of the exponential decay applied to past observations.
HALF_LIFE_DAYS = 28
_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count `orders` per restaurant and `day`. Days with no orders are omitted."""
    valid_orders = orders.filter("restaurant_id IS NOT NULL AND order_date IS NOT NULL")
    return valid_orders.groupBy(
        "restaurant_id", F.expr(f"{day_of('order_date')} AS day")
    ).agg(F.expr("count(*) AS orders"))


def forecast_orders(history: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast `predicted_orders` per restaurant from `first_day`, using only earlier `count_daily_orders` rows.

    A restaurant's level is its order count divided by its exposure (the total seasonal demand since
    its first order), both exponentially weighted towards recent days. Exposure is computed as a
    geometric series per weekday, which accounts for zero-order days without generating rows for them.
    """
    train_df = history.selectExpr(
        "*", f"datediff({literal(first_day)}, day) - 1 AS age"
    ).filter("age >= 0")
    seasonality = _compute_weekly_seasonality(train_df)
    weekly_decay = literal(_DECAY**7)
    exposure_expr = " + ".join(
        f"{literal(demand * _DECAY**age)} * (1 - pow({weekly_decay}, (greatest(max(age), 6) - {age}) div 7 + 1))"
        for age, demand in enumerate(seasonality)
    )
    level_expr = f"sum(orders * pow({literal(_DECAY)}, age)) * (1 - {weekly_decay}) / ({exposure_expr}) AS level"
    next_week_factors = f"array({', '.join(map(literal, reversed(seasonality)))})"
    return (
        train_df.groupBy("restaurant_id")
        .agg(F.expr(level_expr))
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS ahead")
        .selectExpr(
            "restaurant_id",
            f"date_add({literal(first_day)}, ahead) AS forecast_date",
            f"level * {next_week_factors}[ahead % 7] AS predicted_orders",
        )
    )


def _compute_weekly_seasonality(train_df: DataFrame) -> list[float]:
    """Return a demand factor per weekday, most recent first, from a weighted mean over days with orders."""
    daily_totals = train_df.groupBy("age").agg(F.expr("sum(orders) AS orders"))
    weight = f"pow({literal(_DECAY)}, age)"
    means = daily_totals.groupBy(F.expr("pmod(age, 7)")).agg(
        F.expr(f"try_divide(sum(orders * {weight}), sum({weight}))")
    )
    mean_by_weekday = dict(means.collect())
    return [1.0 + (mean_by_weekday.get(age) or 0.0) for age in range(7)]


def forecast_restaurant_orders(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = 14,
) -> DataFrame:
    """Backtest the forecast as of `first_day`, returning predicted and actual order counts."""
    history = materialize(
        count_daily_orders(closed_orders(open_feeds(spark, folder)["order_docs"]))
    )
    actuals = history.filter(f"day >= {literal(first_day)}").withColumnRenamed(
        "day", "forecast_date"
    )
    joined = forecast_orders(history, first_day, days).join(
        actuals, ["restaurant_id", "forecast_date"], "left"
    )
    return joined.selectExpr(
        "restaurant_id",
        "forecast_date",
        "coalesce(orders, 0) AS actual_orders",
        "predicted_orders",
    )
