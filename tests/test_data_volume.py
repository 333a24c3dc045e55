"""Test the shuffle and write volume of load steps with automatic broadcast joins disabled."""

import pytest

from dishledger.operators.pruning import build_pruning_predicate
from dishledger.reports.changes import SETTLEMENT_INPUTS, ModelChanges
from dishledger.reports.settlement import daily_settlement
from dishledger.storage import table as table_module
from dishledger.storage.cursors import CursorTable
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import Table
from dishledger.warehouse import model, staging
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.star import StoredStarSchema
from tests.compare import collect_sorted_rows
from tests.costs import measured, without_broadcasts
from tests.samples import FOUR_ORDERS, make_feeds

NOTES = TableSpec("notes", {"key": "string", "text": "string"}, key=("key",))


@pytest.fixture
def session(spark):
    return without_broadcasts(spark)


@pytest.fixture
def table(session, tmp_path):
    return Table(session, str(tmp_path / "notes"), NOTES)


def make_notes_df(session, start, end, text_expr="string(id)"):
    return session.range(start, end, numPartitions=2).selectExpr(
        "sha2(string(id), 256) AS key", f"{text_expr} AS text"
    )


def test_read_after_multiple_upserts_avoids_full_shuffle(session, table, monkeypatch):
    for start, end, text_expr in [
        (0, 1000, "'a'"),
        (990, 2000, "'b'"),
        (995, 1005, "'c'"),
        (2000, 3000, "'d'"),
    ]:
        table.upsert(make_notes_df(session, start, end, text_expr))
    expected = [("a", 990), ("b", 1000), ("c", 10), ("d", 1000)]
    with measured(session) as metrics:
        assert collect_sorted_rows(table.read().groupBy("text").count()) == expected
    assert 0 < metrics.shuffled_rows < 100
    monkeypatch.setattr(table_module, "BROADCAST_KEYS", 5)
    assert collect_sorted_rows(table.read().groupBy("text").count()) == expected


def test_upsert_and_materialize_write_fewer_bytes_than_default_parquet(
    session, table, tmp_path
):
    df = make_notes_df(session, 0, 20_000)
    with measured(session) as baseline:
        df.write.parquet(str(tmp_path / "plain"))
    for write in (table.upsert, materialize):
        with measured(session) as metrics:
            write(df)
        assert 0 < metrics.written_bytes < 0.7 * baseline.written_bytes


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(
        without_broadcasts(spark), str(tmp_path_factory.mktemp("loaded"))
    )
    model.load_tables(warehouse, make_feeds(warehouse.spark, **FOUR_ORDERS))
    return warehouse


def test_orders_for_changed_days_are_materialized_without_hash_columns(loaded):
    since = {
        loaded.table(spec).create().spec.short_name: 0 for spec in SETTLEMENT_INPUTS
    }
    _, orders_df = ModelChanges(loaded, since).changed_days("current")
    settlement_df = daily_settlement(StoredStarSchema(loaded, orders_df))
    assert collect_sorted_rows(settlement_df, "restaurant_id", "orders_count") == [
        ("r1", 2),
        ("r2", 1),
    ]
    assert "binary" not in dict(orders_df.dtypes).values()


def test_pruning_predicate_finds_lowest_keys_without_shuffle(session):
    expected = build_pruning_predicate(session.range(3), "id", 2)
    with measured(session) as metrics:
        assert (
            build_pruning_predicate(
                session.range(9000).selectExpr("id div 3 AS id"), "id", 2
            )
            == expected
        )
    assert metrics.shuffled_rows == 0
    assert (
        build_pruning_predicate(
            session.range(9000).selectExpr("id div 1000 AS id"), "id", 2
        )
        == expected
    )


def get_shuffle_columns(df):
    """Return the set of column names for each shuffle exchange in the physical plan."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
    assert shuffles
    return shuffles


def build_job_batch(job, warehouse):
    return job.batch(
        warehouse, *(warehouse.read(source.table) for source in job.inputs)
    )


def test_product_versions_add_surrogate_keys_after_last_shuffle(loaded):
    shuffles = get_shuffle_columns(build_job_batch(model.PRODUCTS_JOB, loaded))
    assert not any(columns & {"product_sk", "restaurant_sk"} for columns in shuffles)


def test_restart_before_cursor_save_does_not_rewrite_events(
    session, tmp_path, monkeypatch
):
    warehouse = Warehouse(session, str(tmp_path))
    feeds = make_feeds(session, **FOUR_ORDERS)
    with monkeypatch.context() as patch:
        patch.setattr(CursorTable, "save", lambda *_: None)
        first_result = staging.EVENTS.run(warehouse, feeds)
    with measured(session) as metrics:
        assert staging.EVENTS.run(warehouse, feeds) == first_result
    assert metrics.written_rows == 0 and staging.EVENTS.saved_mark(warehouse) == 3
    assert collect_sorted_rows(warehouse.read(staging.EVENTS.table), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_versioned_upsert_of_materialized_batch_shuffles_only_keys(session, tmp_path):
    spec = TableSpec(
        "notes",
        {"key": "bigint", "version": "int", "text": "string"},
        ("key",),
        version=("version",),
    )
    table = Table(session, str(tmp_path / "notes"), spec)
    text_expr = "sha2(string(id), 512) AS text"
    table.upsert(
        session.range(10).selectExpr(
            "id AS key", "int(id % 2 * 2) AS version", text_expr
        )
    )
    batch_df = materialize(
        session.range(20_000, numPartitions=2).selectExpr(
            "id AS key", "1 AS version", text_expr
        )
    )
    with measured(session) as metrics:
        assert (
            table.upsert(batch_df, only_newer=True, is_materialized=True).accepted
            == 19_995
        )
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (1, 19_995),
        (2, 5),
    ]
    assert 0 < metrics.shuffled_bytes < 64 * 20_000


def assert_parent_keys_not_shuffled(warehouse, job, **parent_jobs):
    batch_df = build_job_batch(job, warehouse)
    for foreign_key, parent_job in parent_jobs.items():
        assert (
            batch_df.join(
                warehouse.read(parent_job.table), [foreign_key, parent_job.table.key[0]]
            ).count()
            == 4
        )
    assert not any(
        columns & set(parent_jobs) for columns in get_shuffle_columns(batch_df)
    )


def test_deliveries_add_foreign_keys_after_last_shuffle(loaded):
    assert_parent_keys_not_shuffled(
        loaded,
        model.DELIVERIES_JOB,
        order_sk=model.ORDERS_JOB,
        courier_sk=model.COURIERS_JOB,
    )


def test_sales_lines_are_shuffled_only_for_product_and_order_joins(loaded):
    assert (
        sum(
            "total_sum" in columns
            for columns in get_shuffle_columns(build_job_batch(model.SALES_JOB, loaded))
        )
        == 2
    )
    assert_parent_keys_not_shuffled(
        loaded,
        model.SALES_JOB,
        order_sk=model.ORDERS_JOB,
        product_sk=model.PRODUCTS_JOB,
    )


def test_orders_add_foreign_keys_after_last_shuffle(loaded):
    assert_parent_keys_not_shuffled(
        loaded,
        model.ORDERS_JOB,
        user_sk=model.USERS_JOB,
        restaurant_sk=model.RESTAURANTS_JOB,
    )


def test_uniqueness_check_does_not_shuffle_full_keys(session, table):
    with measured(session) as metrics:
        assert table.upsert(make_notes_df(session, 0, 20_000)).accepted == 20_000
    assert metrics.shuffled_rows >= 20_000 and metrics.shuffled_bytes < 24 * 20_000
