"""Test results with no reference SQL output: estimates against exact values, generated ids against invariants."""

import math

import numpy as np
import pytest

from dishledger.analytics import sketches
from dishledger.plain_sql import load_statement
from tests.compare import connect_duckdb, collect_sorted_rows
from tests.samples import write_feeds
from tests.tangled import generate_fuzzed_feeds


@pytest.fixture(scope="module", params=["sample", "tangled"])
def folder(request, spark, data, tmp_path_factory):
    if request.param == "sample":
        return str(data / "sf0.01")
    return write_feeds(tmp_path_factory.mktemp("feeds"), **generate_fuzzed_feeds(6))


def run_exact_query(folder, sql):
    views = {
        name: f"({load_statement(name)})"
        for name in (
            "closed_orders",
            "latest_orders",
            "current_deliveries",
            "payment_lines",
        )
    }
    with connect_duckdb(folder) as connection:
        return connection.sql(sql.format(**views)).fetchall()


def test_incremental_load_merges_into_stored_sketches(spark, warehouse):
    table = warehouse.table(sketches.CUSTOMER_SKETCHES)
    for start_id in (0, 30_000):
        users_df = spark.range(start_id, start_id + 50_000).selectExpr(
            "string(id) AS user_id"
        )
        sketches.update_customer_sketches(
            table,
            users_df.selectExpr(
                "*", "'r1' AS restaurant_id", "DATE '2024-01-05' AS order_date"
            ),
        )
    ((order_count, customer_count),) = collect_sorted_rows(
        sketches.estimate_distinct_customers(table.read()),
        "orders_count",
        "month_customers",
    )
    assert order_count == 100_000 and customer_count == pytest.approx(80_000, rel=0.03)
    assert len(table.read().first().customers) < 17_000


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 1000 = 0 THEN 'just in' WHEN id % 1300 = 1 THEN 'just out' ELSE string(id) END"
    lines_df = spark.range(1_000_000).selectExpr(f"{product_expr} AS product_id")
    ((product_id, estimate, total),) = collect_sorted_rows(
        sketches.estimate_frequent_products(lines_df)
    )
    assert (product_id, total) == ("just in", 1_000_000) and abs(estimate - 1000) <= 200
