"""Tests for incremental staging, model and report loads, using cases that can be verified by hand."""

import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from dishledger.__main__ import main
from dishledger.operators.constraints import ConstraintViolation
from dishledger.operators.history import OPEN_END
from dishledger.plans.refresh import refresh_warehouse
from dishledger.quality.stored import count_rejected_and_held_rows
from dishledger.reports.export import (
    publish_by_month,
    read_published,
    denormalize_sales,
)
from dishledger.reports.ledger import monthly_ledger
from dishledger.reports.refresh import (
    refresh_ledger,
    refresh_reports,
    refresh_settlement,
)
from dishledger.reports.settlement import daily_settlement
from dishledger.reports.tiers import Tier
from dishledger.sources.feeds import feeds_as_of
from dishledger.warehouse import model, staging, tables
from dishledger.warehouse.layers import Layer, LayerNotReady, Warehouse
from dishledger.warehouse.star import FeedStarSchema, StoredStarSchema
from tests.compare import collect_sorted_rows
from tests.samples import (
    FOUR_ORDERS,
    at,
    make_courier,
    make_delivery,
    make_payment_event,
    make_feeds,
    make_payment_line,
    to_decimals,
    make_order,
    make_restaurant,
    make_user,
    write_feeds,
)
from tests.tangled import generate_fuzzed_feeds

FEBRUARY = date(2024, 2, 10)
MARCH = date(2024, 3, 10)
SOUPS_SETTLEMENT_ROW = (
    "r1",
    date(2024, 1, 10),
    "Soups",
    2,
    *to_decimals("5300", "20", "265", "1325", "3955"),
)
# Fee and reward are rounded separately, so their sum exceeds the amount charged by one cent.
PIES_SETTLEMENT_ROW = (
    "r2",
    date(2024, 1, 31),
    "Pies",
    1,
    *to_decimals("10.02", "0", "0", "2.51", "7.52"),
)


@pytest.fixture(scope="module")
def paid_january(spark, tmp_path_factory):
    """Return a warehouse refreshed once with FOUR_ORDERS, for tests to copy."""
    january_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("january")))
    refresh_warehouse(january_warehouse, make_feeds(spark, **FOUR_ORDERS), FEBRUARY)
    return january_warehouse


def test_single_refresh_computes_restaurant_and_courier_payouts(
    paid_january, warehouse
):
    shutil.copytree(paid_january.folder, warehouse.folder)
    expected_ledger = [
        (
            "c1",
            2024,
            1,
            "Kim",
            2,
            *to_decimals("5300", "4.00", "1325", "650", "200", "840"),
        ),
        (
            "c2",
            2024,
            1,
            "Lee",
            1,
            *to_decimals("10.02", "5.00", "2.51", "200", "10", "209.50"),
        ),
    ]
    assert collect_sorted_rows(warehouse.read(tables.SETTLEMENT)) == [
        SOUPS_SETTLEMENT_ROW,
        PIES_SETTLEMENT_ROW,
    ]
    assert collect_sorted_rows(warehouse.read(tables.LEDGER)) == expected_ledger

    refresh_ledger(warehouse, [MARCH])
    assert collect_sorted_rows(warehouse.read(tables.LEDGER)) == expected_ledger
    rejected_rows = collect_sorted_rows(
        warehouse.table(tables.LEDGER).rejected(),
        "courier_id",
        "courier_reward_sum",
        "reason",
    )
    assert rejected_rows == [("c2", None, "orders_total_sum is missing")]


def test_ledger_supports_order_grain_and_custom_tiers(spark):
    star = FeedStarSchema(make_feeds(spark, **FOUR_ORDERS))
    columns = ("rate_avg", "courier_order_sum", "courier_reward_sum")
    assert collect_sorted_rows(monthly_ledger(star, [FEBRUARY], "order"), *columns)[
        0
    ] == to_decimals("3.50", "360", "455")
    flat_tiers = [Tier(Decimal(0), Decimal("0.125"), Decimal(0))]
    assert collect_sorted_rows(
        monthly_ledger(star, [FEBRUARY], "order", flat_tiers), *columns
    )[0] == to_decimals("3.50", "662.50", "757.50")


def test_menu_changes_create_product_versions_and_reduce_past_settlements(
    spark, warehouse
):
    def load_and_settle(**feed_rows):
        model.load_tables(warehouse, make_feeds(spark, **feed_rows), [model.SALES_JOB])
        refresh_settlement(warehouse)

    load_and_settle(**FOUR_ORDERS)
    load_and_settle(
        restaurant_docs=[make_restaurant("r1", "2024-02-05", p1="120", p2="5000")]
    )
    reduced_row = (
        "r1",
        date(2024, 1, 10),
        "Soups",
        1,
        *to_decimals("5000", "0", "250", "1250", "3750"),
    )
    assert collect_sorted_rows(warehouse.read(tables.SETTLEMENT)) == [
        reduced_row,
        PIES_SETTLEMENT_ROW,
    ]
    assert collect_sorted_rows(
        daily_settlement(StoredStarSchema(warehouse), versions="all")
    ) == [SOUPS_SETTLEMENT_ROW, PIES_SETTLEMENT_ROW]

    renamed_restaurant = make_restaurant(
        "r1", "2024-02-06", "Broths", p1="120", p2="5000"
    )
    resent_event = make_payment_event(
        4, "2024-02-07", "o2", make_payment_line("p1", 100)
    )
    load_and_settle(
        restaurant_docs=[
            renamed_restaurant,
            make_restaurant("r2", "2024-02-06", "Pies"),
        ],
        bonus_outbox=[resent_event],
    )
    assert collect_sorted_rows(
        warehouse.read(tables.DIM_PRODUCTS), "product_id", "active_to"
    ) == [
        ("p1", at("2024-02-04 23:59:59.999999")),
        ("p1", at("2024-02-05 23:59:59.999999")),
        ("p1", OPEN_END),
        ("p2", at("2024-02-05 23:59:59.999999")),
        ("p2", OPEN_END),
        ("p3", OPEN_END),
    ]
    assert collect_sorted_rows(warehouse.read(tables.SETTLEMENT)) == [
        reduced_row,
        PIES_SETTLEMENT_ROW,
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.FACT_SALES).filter("order_key = 'o2'"), "event_id"
    ) == [(2,), (4,)]


def test_early_arriving_rows_are_held_until_parents_load(spark, warehouse):
    child_rows = {
        name: FOUR_ORDERS[name]
        for name in ("order_docs", "bonus_outbox", "delivery_feed")
    }
    # Add a synthetic event with a truncated JSON payload.
    child_rows["bonus_outbox"] = [
        *child_rows["bonus_outbox"],
        (0, at("2024-01-01"), "payment", '{"order_id": "o'),
    ]
    model.load_tables(warehouse, make_feeds(spark, **child_rows))
    assert warehouse.cursors(Layer.MODEL).marks("users") is None
    assert collect_sorted_rows(count_rejected_and_held_rows(warehouse)) == [
        ("model/dim_deliveries", "held", "order_sk is not in model/dim_orders", 4),
        ("model/dim_orders", "held", "user_sk is not in model/dim_users", 4),
        ("model/fact_product_sales", "held", "order_sk is not in model/dim_orders", 4),
        ("model/fact_product_sales", "rejected", "event_value is not a JSON object", 1),
    ]

    withdrawn_order = make_order("o4", "2024-02-01", status=None, ts="2024-02-02")
    model.load_tables(
        warehouse, make_feeds(spark, **FOUR_ORDERS | {"order_docs": [withdrawn_order]})
    )
    assert collect_sorted_rows(daily_settlement(StoredStarSchema(warehouse))) == [
        SOUPS_SETTLEMENT_ROW,
        PIES_SETTLEMENT_ROW,
    ]
    assert warehouse.table(tables.DIM_ORDERS).held_count() == 0
    assert collect_sorted_rows(
        warehouse.table(tables.DIM_DELIVERIES).held(), "delivery_id"
    ) == [("d4",)]


def test_full_report_recompute_matches_incremental_refresh(spark, warehouse):
    feeds = make_feeds(spark, **generate_fuzzed_feeds(9))
    refresh_warehouse(warehouse, feeds_as_of(feeds, at("2024-03-10 03:00")), MARCH)
    initial_reports = [
        collect_sorted_rows(warehouse.read(spec)) for spec in tables.REPORT_TABLES
    ]
    refresh_warehouse(warehouse, feeds, MARCH)
    incremental_reports = [
        collect_sorted_rows(warehouse.read(spec)) for spec in tables.REPORT_TABLES
    ]
    refresh_reports(warehouse, [MARCH], recompute=True)
    assert (
        initial_reports
        != incremental_reports
        == [collect_sorted_rows(warehouse.read(spec)) for spec in tables.REPORT_TABLES]
    )


def test_duplicate_invalid_menu_entries_are_counted_separately(spark, warehouse):
    menu = [{"id": "p1", "name": "Soup", "price": Decimal(-1)}] * 3
    feeds = make_feeds(spark, restaurant_docs=[("r1", at("2024-01-01"), "Soups", menu)])
    model.load_tables(warehouse, feeds, [model.PRODUCTS_JOB])
    assert collect_sorted_rows(count_rejected_and_held_rows(warehouse)) == [
        ("model/dim_products", "rejected", "product_price is negative", 3)
    ]


def test_delivery_outside_time_dimension_is_stored_and_reported(
    spark, paid_january, warehouse
):
    shutil.copytree(paid_january.folder, warehouse.folder)
    staging.DELIVERIES.run(
        warehouse,
        make_feeds(
            spark, delivery_feed=[make_delivery(9, "d9", "2500-01-01 00:00:00")]
        ),
    )
    result = model.DELIVERIES_JOB.run(warehouse)
    assert (result.accepted, result.unmet) == (
        1,
        {"delivery_ts is not in model/dim_timestamps": 1},
    )


def test_order_date_change_updates_old_and_new_settlement_dates(spark, warehouse):
    for feed_rows in (
        FOUR_ORDERS,
        {
            "order_docs": [
                make_order("o2", "2024-01-11 09:00:00", "u2", ts="2024-02-05")
            ]
        },
    ):
        model.load_tables(warehouse, make_feeds(spark, **feed_rows), [model.SALES_JOB])
        refresh_settlement(warehouse)
    settlement_df = warehouse.table(tables.SETTLEMENT).read(with_load_no=True)
    assert collect_sorted_rows(
        settlement_df, "day(settlement_date)", "int(orders_total_sum)", "load_no"
    ) == [
        (10, 5200, 2),
        (11, 100, 2),
        (31, 10, 1),
    ]


@pytest.mark.parametrize(
    ("change", "rewritten"),
    [
        (
            {
                "delivery_feed": [
                    make_delivery(5, "d2", "2024-02-02 10:00:00", "o2", "c2")
                ]
            },
            ["c1", "c2"],
        ),
        ({"order_docs": [make_order("o2", "2024-02-02", "u2")]}, ["c1"]),
        (
            {
                "bonus_outbox": [
                    make_payment_event(
                        4, "2024-02-02", "o3", make_payment_line("p3", 9000)
                    )
                ]
            },
            ["c2"],
        ),
        (
            {
                "bonus_outbox": [
                    make_payment_event(
                        4, "2024-02-02", "o4", make_payment_line("p3", 9000)
                    )
                ]
            },
            [],
        ),
    ],
    ids=[
        "delivery reassigned",
        "order leaves the month",
        "line corrected",
        "line of another month",
    ],
)
def test_ledger_refresh_rewrites_only_affected_couriers(
    spark, paid_january, warehouse, change, rewritten
):
    shutil.copytree(paid_january.folder, warehouse.folder)
    model.load_tables(warehouse, make_feeds(spark, **change))
    refresh_ledger(warehouse, [FEBRUARY])
    ledger = warehouse.table(tables.LEDGER)
    assert collect_sorted_rows(ledger.read()) == collect_sorted_rows(
        monthly_ledger(StoredStarSchema(warehouse), [FEBRUARY])
    )
    assert collect_sorted_rows(ledger.loaded_after(1), "courier_id") == [
        (courier_id,) for courier_id in rewritten
    ]


def test_staging_failure_blocks_model_refresh_but_not_other_loads(spark, warehouse):
    feeds = dict(make_feeds(spark, **FOUR_ORDERS))
    feeds["order_docs"] = feeds["order_docs"].drop("final_status")
    with pytest.raises(ExceptionGroup, match="failed: order_docs"):
        staging.stage_order_system(warehouse, feeds)
    assert staging.stage_bonus_system(warehouse, feeds)["bonus_outbox"].rows_read == 3
    assert (
        warehouse.table(tables.STAGED_USERS).count(),
        warehouse.table(tables.STAGED_ORDERS).count(),
    ) == (2, 0)
    assert staging.ORDERS.saved_mark(warehouse) == at("2022-01-01")
    with pytest.raises(LayerNotReady):
        model.refresh_model(warehouse)


def test_user_upsert_preserves_surrogate_key_and_skips_invalid_versions(
    spark, warehouse
):
    def load_users(*documents):
        model.load_tables(
            warehouse, make_feeds(spark, user_docs=documents), [model.USERS_JOB]
        )
        return collect_sorted_rows(
            warehouse.read(tables.DIM_USERS), "user_id", "user_sk", "user_name"
        )

    u1_row, u2_row = load_users(make_user("u1"), make_user("u2"))
    assert load_users(
        make_user("u1", "2024-01-02", "Anna"), make_user("u2", "2024-01-02", None)
    ) == [(*u1_row[:2], "Anna"), u2_row]


def test_courier_processed_ts_updates_only_when_content_changes(spark, warehouse):
    def stage_and_get_ts(*records):
        staging.COURIERS.run(warehouse, make_feeds(spark, courier_feed=records))
        return warehouse.read(tables.STAGED_COURIERS).first().processed_ts

    reformatted_record = (2, at("2024-01-08"), '{"name":"Ким" , "_id":"c1"}')
    change_and_revert = [
        make_courier(3, "c1", "Kim", "2024-01-15"),
        make_courier(4, "c1", "Ким", "2024-01-22"),
    ]
    assert (
        stage_and_get_ts(make_courier(1, "c1", "Ким"))
        == stage_and_get_ts(reformatted_record)
        == at("2024-01-01")
    )
    assert (
        stage_and_get_ts(*change_and_revert)
        == stage_and_get_ts(reformatted_record, *change_and_revert)
        == at("2024-01-22")
    )


def test_delivery_cursor_tracks_all_records_read_and_resumes_at_next_second(
    spark, warehouse
):
    batch_with_correction = [
        make_delivery(1, "d1", "2024-01-10 12:00:00.25"),
        make_delivery(2, "d1", "2024-01-09 12:00:00"),
    ]
    result = staging.DELIVERIES.run(
        warehouse, make_feeds(spark, delivery_feed=batch_with_correction)
    )
    assert result == staging.StagingResult(
        rows_read=2, keys=1, mark=at("2024-01-10 12:00:00.25")
    )
    next_batch = [
        make_delivery(3, "d2", "2024-01-10 12:00:00.75"),
        make_delivery(4, "d3", "2024-01-10T12:00:01"),
    ]
    staging.DELIVERIES.run(warehouse, make_feeds(spark, delivery_feed=next_batch))
    assert collect_sorted_rows(
        warehouse.read(tables.STAGED_DELIVERIES), "object_id", "record_id"
    ) == [("d1", 2), ("d3", 4)]
    watermarks = warehouse.cursors(Layer.STAGING).marks(staging.DELIVERIES.workflow_key)
    assert watermarks == {
        "last_delivery_ts": at("2024-01-10 12:00:01"),
        "last_record_id": 4,
    }


def test_export_overwrites_only_month_partitions_in_input(spark, tmp_path):
    february_event = make_payment_event(
        4, "2024-02-01", "o4", make_payment_line("p3", 10)
    )
    sales_df = denormalize_sales(
        FeedStarSchema(
            make_feeds(
                spark,
                **FOUR_ORDERS
                | {"bonus_outbox": [*FOUR_ORDERS["bonus_outbox"], february_event]}
            )
        )
    )
    publish_by_month(sales_df, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("*/order_month=*")) == [
        "order_month=2024-01",
        "order_month=2024-02",
    ]
    assert read_published(spark, str(tmp_path)).count() == 5
    publish_by_month(sales_df.filter("order_key = 'o2'"), str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path)), "order_key") == [
        ("o2",),
        ("o4",),
    ]


def test_cli_runs_layers_separately_and_rejects_invalid_feeds_in_strict_mode(
    warehouse, tmp_path, capsys
):
    feeds_dir = write_feeds(
        tmp_path,
        **FOUR_ORDERS
        | {"user_docs": [make_user("u1"), make_user("u2"), make_user("u3", name=None)]}
    )
    with pytest.raises(ConstraintViolation, match="required values are missing"):
        main(["refresh", warehouse.folder, "--feeds", feeds_dir, "--strict"])
    assert not warehouse.table(tables.STAGED_USERS).exists()

    main(["refresh", warehouse.folder, "--feeds", feeds_dir, "--layers", "staging"])
    main(
        [
            "refresh",
            warehouse.folder,
            "--layers",
            "model",
            "reports",
            "--run-dates",
            "2024-02-10",
            "--grain",
            "order",
        ]
    )
    assert collect_sorted_rows(warehouse.read(tables.LEDGER), "courier_reward_sum") == [
        to_decimals("209.50"),
        to_decimals("455"),
    ]
    main(["status", warehouse.folder])
    assert "user_name is missing" in capsys.readouterr().out
    main(["unused", warehouse.folder])
    assert capsys.readouterr().out == ""
