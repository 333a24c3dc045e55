"""Test that streams converge to the batch result regardless of arrival order or mid-batch failures."""

from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest

from dishledger.functions.sql import to_ddl
from dishledger.reports.payouts import stored_payouts
from dishledger.sources.feeds import SCHEMAS
from dishledger.storage.table import Table
from dishledger.streaming import couriers, menus, orders, outbox, settlement
from dishledger.streaming.warehouse import (
    WAREHOUSE_STREAM,
    merge_feeds,
    stream_warehouse_refresh,
)
from dishledger.warehouse import tables
from tests.compare import collect_sorted_rows
from tests.samples import (
    FOUR_ORDERS,
    make_arrow_table,
    make_courier,
    make_delivery,
    make_payment_event,
    make_feeds,
    make_payment_line,
    to_decimals,
    make_order,
    make_restaurant,
    write_feeds,
)

FOUR_ORDERS_REWARDS = dict(
    zip(("c1", "c2", "r1", "r2"), to_decimals("840", "209.50", "3955", "7.52"))
)


def make_table_reader(spec, *columns):
    return lambda warehouse: warehouse.read(spec).selectExpr(*(columns or "*"))


# Job name -> (stream, table after whose write a batch failure is injected, result reader).
STREAMS = {
    "stream_outbox_merge": (
        outbox.SALES_STREAM,
        tables.FACT_SALES,
        make_table_reader(tables.FACT_SALES, *tables.SALE_COLUMNS),
    ),
    "stream_outbox_half_hours": (
        outbox.MONITOR_STREAM,
        outbox.OUTBOX_WINDOWS,
        make_table_reader(outbox.OUTBOX_WINDOWS),
    ),
    "stream_order_upsert": (
        orders.ORDER_STREAM,
        orders.CURRENT_ORDERS,
        make_table_reader(orders.CURRENT_ORDERS),
    ),
    "stream_delivery_order_match": (
        orders.MATCH_STREAM,
        orders.DELIVERY_TIMES,
        make_table_reader(orders.ORDER_MATCHES),
    ),
    "stream_product_history": (
        menus.MENU_STREAM,
        menus.MENU_OBSERVATIONS,
        make_table_reader(menus.PRODUCT_HISTORY, *tables.PRODUCT_COLUMNS),
    ),
    "stream_daily_settlement": (
        settlement.SETTLEMENT_STREAM,
        settlement.SETTLED_ORDERS,
        settlement.live_settlement,
    ),
    "stream_courier_months": (
        couriers.MONTH_STREAM,
        couriers.COURIER_MONTHS,
        couriers.live_courier_months,
    ),
    "stream_courier_changes": (
        couriers.CHANGE_STREAM,
        couriers.COURIER_CHANGES,
        make_table_reader(couriers.COURIER_CHANGES),
    ),
}


def write_feed_batch(folder, batch_id, **rows):
    for feed in rows:
        (folder / feed).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(to_ddl(SCHEMAS[feed]), rows[feed]),
            folder / feed / f"{batch_id}.parquet",
        )


def test_warehouse_stream_payouts_match_batch_after_late_data_and_menu_changes(
    warehouse, tmp_path
):
    late_event, *newer_events = FOUR_ORDERS["bonus_outbox"]
    incorrect_delivery = make_delivery(
        0, "d1", "2024-01-10 12:45:00", "o1", "c1", rate=1
    )
    corrected_delivery, *other_deliveries = FOUR_ORDERS["delivery_feed"]
    stale_order = make_order(
        "o1", "2024-01-10 12:00:00", status="OPEN", ts="2024-01-10 11:00:00"
    )
    batches = [
        FOUR_ORDERS
        | {
            "bonus_outbox": newer_events,
            "delivery_feed": [incorrect_delivery, *other_deliveries],
        },
        {
            "bonus_outbox": [late_event],
            "delivery_feed": [corrected_delivery],
            "order_docs": [stale_order],
        },
        {
            "restaurant_docs": [
                make_restaurant("r1", "2024-02-05", "Broths", p1="120", p2="5000")
            ],
            "bonus_outbox": [
                make_payment_event(
                    4, "2024-02-06", "o2", make_payment_line("p1", 100, granted=5)
                )
            ],
        },
    ]
    for batch_id, rows_by_feed in enumerate(batches):
        write_feed_batch(tmp_path / "landing", batch_id, **rows_by_feed)
        WAREHOUSE_STREAM.start(warehouse, str(tmp_path / "landing")).awaitTermination()
    assert (
        dict(collect_sorted_rows(stored_payouts(warehouse), "payee_id", "reward_sum"))
        == FOUR_ORDERS_REWARDS
    )


def test_full_feed_replay_matches_batch_payouts(spark, tmp_path):
    payouts_df = stream_warehouse_refresh(spark, write_feeds(tmp_path, **FOUR_ORDERS))
    assert (
        dict(collect_sorted_rows(payouts_df, "payee_id", "reward_sum"))
        == FOUR_ORDERS_REWARDS
    )


def test_no_changes_are_lost_when_input_spans_micro_batches(warehouse, tmp_path):
    write_feed_batch(
        tmp_path / "landing",
        0,
        courier_feed=[make_courier(3, "c1", "Kim"), make_courier(5, "c2", "Lee")],
    )
    late_records = [
        make_courier(1, "c1", "Kim"),
        make_courier(2, "c1", "Kay"),
        make_courier(4, "c2", "Lee"),
    ]
    write_feed_batch(tmp_path / "landing", 1, courier_feed=late_records)
    query = replace(couriers.CHANGE_STREAM, max_bytes=1).start(
        warehouse, str(tmp_path / "landing")
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert collect_sorted_rows(
        warehouse.read(couriers.COURIER_CHANGES),
        "record_id",
        "change_type",
        "previous_name",
    ) == [
        (1, "new", None),
        (2, "changed", "Kim"),
        (3, "changed", "Kay"),
        (4, "new", None),
    ]


def test_late_menu_does_not_become_current_and_cancellation_deletes_settlement_row(
    spark, warehouse
):
    restaurant_docs = [
        *FOUR_ORDERS["restaurant_docs"],
        make_restaurant("r1", "2024-01-03", p1="100", p2="5000"),
    ]
    merge_feeds(
        warehouse,
        make_feeds(spark, **FOUR_ORDERS | {"restaurant_docs": restaurant_docs}),
    )
    late_restaurant_doc = make_restaurant("r1", "2024-01-02", "Broths", p1="999")
    cancelled_order = make_order(
        "o3", "2024-01-31 23:59:59", "u1", "r2", "CANCELLED", ts="2024-02-02"
    )
    merge_feeds(
        warehouse,
        make_feeds(
            spark, restaurant_docs=[late_restaurant_doc], order_docs=[cancelled_order]
        ),
    )
    assert collect_sorted_rows(
        warehouse.read(tables.SETTLEMENT), "restaurant_name", "orders_total_sum"
    ) == [("Soups", 5300)]
    price_history_df = warehouse.read(tables.DIM_PRODUCTS).filter("product_id = 'p1'")
    assert collect_sorted_rows(
        price_history_df, "day(active_from)", "product_price"
    ) == [(1, 100), (2, 999), (3, 100)]
