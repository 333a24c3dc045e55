"""Test ML model accuracy on held-out data and behaviour on synthetic edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from dishledger.learning import (
    anomalies,
    forecast,
    predictions,
    recommendations,
    segments,
)
from dishledger.learning.store import ModelFolder
from dishledger.plain_sql import load_statement
from dishledger.sources.feeds import CUT_OFF, open_feeds
from tests.compare import connect_duckdb, collect_sorted_rows
from tests.costs import measured, without_broadcasts
from tests.samples import at, make_df, write_feeds
from tests.tangled import generate_fuzzed_feeds


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data):
    return str(data / request.param)


def test_cancellation_model_meets_auc_threshold(spark, folder):
    scored_pdf = predictions.predict_order_cancellation(spark, folder).toPandas()
    num_positive = scored_pdf.cancelled.sum()
    num_negative = (~scored_pdf.cancelled).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.cancelled].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert auc >= 0.62


def test_delivery_time_model_beats_training_median_baseline(spark, folder):
    labeled_pdf = predictions.build_delivery_time_dataset(
        open_feeds(spark, folder)
    ).toPandas()
    median = labeled_pdf[labeled_pdf.order_date < CUT_OFF].actual_minutes.median()
    scored_pdf = predictions.predict_delivery_minutes(spark, folder).toPandas()
    assert sorted(scored_pdf.delivery_id) == sorted(
        labeled_pdf[labeled_pdf.order_date >= CUT_OFF].delivery_id
    )
    mae, baseline_mae = (
        (scored_pdf.actual_minutes - y_pred).abs().mean()
        for y_pred in (scored_pdf.predicted_minutes, median)
    )
    assert mae <= 0.85 * baseline_mae


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    history_df = forecast.count_daily_orders(
        forecast.closed_orders(open_feeds(spark, folder)["order_docs"])
    )
    counts = Counter(
        {
            (restaurant, day): orders
            for restaurant, day, orders in collect_sorted_rows(history_df)
        }
    )
    rows = collect_sorted_rows(forecast.forecast_restaurant_orders(spark, folder))
    first_day = forecast.FIRST_FORECAST_DAY
    assert len(rows) == 14 * len(
        {restaurant for restaurant, day in counts if day < first_day}
    )
    assert all(actual == counts[restaurant, day] for restaurant, day, actual, _ in rows)
    seasonal_naive = [
        counts[restaurant, first_day + timedelta((day - first_day).days % 7 - 7)]
        for restaurant, day, *_ in rows
    ]
    *_, actual, predicted = zip(*rows)
    error, baseline_error = (
        np.linalg.norm(np.log1p(y_pred) - np.log1p(actual))
        for y_pred in (predicted, seasonal_naive)
    )
    assert error <= 0.9 * baseline_error


def test_segments_explain_most_rfm_variance(spark, folder):
    customers_pdf = segments.customer_segments(spark, folder).toPandas()
    log_features = np.log1p(customers_pdf[list(segments.RFM_FEATURES)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_errors = (
        scaled_features
        - scaled_features.groupby(customers_pdf.segment).transform("mean")
    ) ** 2
    assert set(customers_pdf.segment) == set(range(5))
    assert squared_errors.to_numpy().sum() <= 0.35 * scaled_features.size


def test_recommendations_exclude_past_purchases_and_meet_popularity_baseline(
    spark, folder
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    purchases_df = recommendations.get_purchases(open_feeds(spark, folder))
    for user, product, order_date in collect_sorted_rows(
        purchases_df, "user_id", "product_id", "order_date"
    ):
        (train if order_date < CUT_OFF else holdout)[user].add(product)
    for user, _, product in collect_sorted_rows(
        recommendations.recommend_products(spark, folder)
    ):
        recommended[user].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    assert recommended.keys() == train.keys()
    assert all(
        len(products - train[user]) == 10 and products <= buyer_counts.keys()
        for user, products in recommended.items()
    )

    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    popularity_baseline = {
        user: set(
            [
                product
                for product in ranked_products[: len(purchased) + 10]
                if product not in purchased
            ][:10]
        )
        for user, purchased in train.items()
    }
    hits, baseline_hits = (
        sum(bool(top_k[user] & holdout[user]) for user in train)
        for top_k in (recommended, popularity_baseline)
    )
    assert hits >= baseline_hits


def test_recommendations_match_brute_force_top_k(spark, data, tmp_path):
    recommended_df = recommendations.recommend_products(
        spark, str(data / "sf0.01"), model_path=str(tmp_path / "model")
    )
    model = ModelFolder.at(spark, str(tmp_path / "model"))
    all_scores_df = (
        model.table("tastes")
        .join(model.table("shelves"), "shelf")
        .join(model.table("had"), ["user_id", "product_id"], "left_anti")
        .selectExpr(
            "user_id",
            "product_id",
            "CAST(weight * popularity AS decimal(28,12)) AS score",
        )
        .groupBy("user_id", "product_id")
        .sum("score")
    )
    rank_expr = "row_number() OVER (PARTITION BY user_id ORDER BY `sum(score)` DESC, product_id) AS rank"
    assert collect_sorted_rows(recommended_df) == collect_sorted_rows(
        all_scores_df.selectExpr("user_id", rank_expr, "product_id").where("rank <= 10")
    )


def test_recommender_avoids_cross_join_with_popularity_ties_and_hot_product(
    spark, tmp_path
):
    session = without_broadcasts(spark)
    num_users = 1000
    product_expr = "explode(array('cola', format_string('p%04d', id))) AS product_id"
    purchases_df = session.range(num_users).selectExpr(
        "string(id) AS user_id", "string(id) AS restaurant_id", product_expr
    )
    model = ModelFolder(session, str(tmp_path))
    with measured(session) as metrics:
        recommendations.fit_recommender(purchases_df, model)
        recommended = collect_sorted_rows(recommendations.recommend(model, 2))
    candidates = {
        user: [product for product in range(3) if product != user]
        for user in range(num_users)
    }
    assert set(recommended) == {
        (str(user), n + 1, f"p{candidates[user][n]:04d}")
        for user in candidates
        for n in range(2)
    }
    assert len(recommended) == 2 * num_users < metrics.shuffled_rows < 200 * num_users


def test_predictions_are_finite_for_fuzzed_inputs(spark, tmp_path):
    folder = write_feeds(tmp_path, **generate_fuzzed_feeds(7))
    assert (
        predictions.predict_order_cancellation(spark, folder)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )
    assert (
        predictions.predict_delivery_minutes(spark, folder)
        .toPandas()
        .predicted_minutes.between(0, 1440)
        .all()
    )
    assert (
        forecast.forecast_restaurant_orders(spark, folder)
        .toPandas()
        .predicted_orders.between(0, 100)
        .all()
    )


def test_saved_model_reproduces_scores_without_label_column(spark, tmp_path):
    folder = write_feeds(tmp_path, **generate_fuzzed_feeds(7))
    model_path = str(tmp_path / "model")
    expected = collect_sorted_rows(
        predictions.predict_order_cancellation(spark, folder, model_path=model_path),
        "order_key",
        "probability",
    )
    holdout_df = (
        predictions.build_cancellation_dataset(open_feeds(spark, folder))
        .where("order_date >= '2024-02-15'")
        .drop("cancelled")
    )
    rescored_df = predictions.CANCELLATION_MODEL.predict(
        holdout_df, ModelFolder(spark, model_path), "probability"
    )
    assert collect_sorted_rows(rescored_df, "order_key", "probability") == expected


def test_forecast_captures_weekly_seasonality_for_existing_and_new_restaurants(spark):
    first_day = date(2024, 3, 1)

    def get_demand(day):
        return 3000 if day.weekday() == 5 else 1000

    days = [first_day + timedelta(offset) for offset in range(-70, 5)]
    history = [
        ("old", day, get_demand(day) * (100 if day < first_day else 1)) for day in days
    ]
    history += [("new", day, get_demand(day)) for day in days[60:70]]
    forecast_df = forecast.forecast_orders(
        make_df(spark, "restaurant_id string, day date, orders bigint", history),
        first_day,
        7,
    )
    for restaurant, day, orders in collect_sorted_rows(forecast_df):
        assert orders == pytest.approx(
            get_demand(day) * (100 if restaurant == "old" else 1), rel=0.01
        )


def test_recommends_all_unpurchased_products_when_fewer_than_k_remain(spark, tmp_path):
    purchases = [
        ("o1", "ann", "r1", "soup"),
        ("o1", "ann", "r1", "tea"),
        ("o2", "bob", "r1", "soup"),
        ("o3", "cy", None, "pie"),
    ]
    purchases += [("o4", "all", "r2", product) for product in ("soup", "tea", "pie")]
    schema = "order_key string, user_id string, restaurant_id string, product_id string, order_date timestamp_ntz"
    model = ModelFolder(spark, str(tmp_path))
    recommendations.fit_recommender(
        make_df(spark, schema, [(*row, at("2024-01-01")) for row in purchases]), model
    )
    expected = [
        ("ann", 1, "pie"),
        ("bob", 1, "tea"),
        ("bob", 2, "pie"),
        ("cy", 1, "soup"),
        ("cy", 2, "tea"),
    ]
    assert collect_sorted_rows(recommendations.recommend(model, 10)) == expected


def test_flags_injected_payout_anomalies_but_not_weekly_peaks(spark, tmp_path):
    rng = Random(8)
    anomaly_factors = {(3, 10): 10, (7, 20): 0.1, (9, 5): -1}
    rows = []
    for payee in range(40):
        for day in range(1, 29):
            orders = (20 + 5 * payee) * (2 if day % 7 == 0 else 1)
            reward = Decimal(
                round(
                    orders
                    * 500
                    * rng.uniform(0.8, 1.2)
                    * anomaly_factors.get((payee, day), 1)
                )
            )
            reason = "reward is negative" if reward < 0 else None
            rows.append(
                (
                    "settlement",
                    str(payee),
                    date(2024, 2, day),
                    "Soups",
                    orders,
                    reward,
                    reason,
                )
            )
    schema = "report string, payee_id string, period_start date, payee_name string, orders_count int"
    payouts_df = make_df(
        spark, f"{schema}, reward_sum decimal(14,2), reason string", rows
    )
    model = ModelFolder(spark, str(tmp_path))
    anomalies.fit_payout_baselines(payouts_df, model)
    flagged = collect_sorted_rows(
        anomalies.detect_anomalous_payouts(payouts_df, model),
        "payee_id",
        "day(period_start)",
        "substring_index(reason, ' ', -1)",
    )
    assert flagged == [("3", 10, "high"), ("7", 20, "low"), ("9", 5, "negative")]


def test_flags_all_invalid_payouts_with_low_overall_anomaly_rate(spark, data):
    folder = str(data / "sf0.01")
    flagged_df = anomalies.payout_anomalies(spark, folder).where(
        "report = 'settlement'"
    )
    flagged_keys = set(collect_sorted_rows(flagged_df, "payee_id", "period_start"))
    with connect_duckdb(folder) as connection:
        report = connection.sql(load_statement("settlement_report")).fetchall()
    assert {
        (restaurant, day) for restaurant, day, *_, is_valid in report if not is_valid
    } < flagged_keys
    assert len(flagged_keys) < 0.01 * len(report)
