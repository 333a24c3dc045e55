"""Test that an incremental refresh reads roughly the same number of rows regardless of history size."""

import json
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from datetime import date
from multiprocessing import get_context
from pathlib import Path

from dishledger.plans.refresh import refresh_warehouse
from dishledger.session import build_session
from dishledger.sources.feeds import feeds_as_of
from dishledger.storage import table as table_module
from dishledger.warehouse import tables
from dishledger.warehouse.layers import Layer, Warehouse
from tests.conftest import SPARK_CONF
from tests.samples import FOUR_ORDERS, at, make_feeds

RUN_DATE = date(2024, 12, 10)


def generate_steady_feeds(spark, days):
    """Generate feeds with one paid and delivered order every ten minutes for `days` days ending on 2024-12-10."""
    order_ts_expr = "TIMESTAMP_NTZ '2024-12-10 12:00:00' + id * INTERVAL 10 MINUTES"
    orders_df = spark.range(-144 * days, 0, numPartitions=2).selectExpr(
        "id + 9000000 AS n", f"{order_ts_expr} AS ts"
    )
    amount_fields = "'price', 9, 'quantity', 1, 'product_cost', 9, 'bonus_payment', 0, 'bonus_grant', 0"
    line_expr = f"named_struct('product_id', 'p1', {amount_fields})"
    delivery_fields = "'courier_id', 'c1', 'address', '', 'delivery_ts', string(ts), 'rate', 5, 'tip_sum', 0"
    order_exprs = ("'CLOSED'", "struct('u1')", "struct('r1')", "9", "NULL", "NULL")
    generated_feeds = {
        "order_docs": orders_df.selectExpr("string(n)", "ts", "ts", *order_exprs),
        "bonus_outbox": orders_df.selectExpr(
            "n",
            "ts",
            "'payment'",
            f"to_json(named_struct('order_id', string(n), 'product_payments', array({line_expr})))",
        ),
        "delivery_feed": orders_df.selectExpr(
            "n",
            "ts",
            f"to_json(named_struct('delivery_id', string(n), 'order_id', string(n), {delivery_fields}))",
        ),
    }
    feeds = dict(make_feeds(spark, **FOUR_ORDERS))
    return feeds | {
        name: df.toDF(*feeds[name].columns) for name, df in generated_feeds.items()
    }


def get_total_input_rows(spark):
    """Return the total input row count of all finished tasks from the Spark event log."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    events = map(json.loads, log_path.read_text().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def rows_read_by_next_pass(folder, history_days):
    """Return the number of rows an incremental refresh reads for each history length.

    Must run in a separate process because event logging has to be enabled before Spark starts.
    """
    log_conf = {
        "enabled": "true",
        "dir": folder,
        "compress": "false",
        "rolling.enabled": "false",
    }
    spark = build_session(
        "local[*]",
        SPARK_CONF
        | {f"spark.eventLog.{name}": value for name, value in log_conf.items()},
    )
    table_module.PAGE_ROWS = 100

    def backfill_warehouse(days):
        warehouse = Warehouse(spark, f"{folder}/{days}")
        refresh_warehouse(
            warehouse,
            feeds_as_of(generate_steady_feeds(spark, days), at("2024-12-10 11:25")),
            RUN_DATE,
        )
        return warehouse

    def measure_incremental_refresh(warehouse):
        rows_before = get_total_input_rows(spark)
        loads = refresh_warehouse(
            warehouse, generate_steady_feeds(spark, days=1), RUN_DATE
        )
        assert loads[Layer.MODEL][tables.FACT_SALES.name].accepted == 3
        assert [load.accepted for load in loads[Layer.REPORTS].values()] == [1, 0]
        return get_total_input_rows(spark) - rows_before

    with spark, ThreadPoolExecutor() as pool:
        return list(
            map(
                measure_incremental_refresh,
                list(pool.map(backfill_warehouse, history_days)),
            )
        )


def test_incremental_refresh_reads_similar_row_count_with_10x_history(
    tmp_path, record_property
):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        short_history_rows, long_history_rows = pool.submit(
            rows_read_by_next_pass, str(tmp_path), [50, 500]
        ).result()
    record_property("rows_read", (short_history_rows, long_history_rows))
    assert (
        0 < long_history_rows < 2 * short_history_rows
        and long_history_rows < 144 * 500 / 4
    )
