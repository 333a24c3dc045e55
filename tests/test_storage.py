"""Test table storage, cursors and scratch storage."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from dishledger.operators.constraints import (
    ConstraintViolation,
    OnViolation,
    not_negative,
    required,
)
from dishledger.storage import table as table_module
from dishledger.storage.cursors import CursorTable
from dishledger.storage.files import ConcurrentWrite, Journal
from dishledger.storage.scratch import materialize, scratch_scope
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import WITHDRAWN, LoadResult, Table
from dishledger.warehouse.retention import list_obsolete_load_paths
from tests.compare import collect_sorted_rows
from tests.samples import at, make_df

STOCK = TableSpec(
    "stock",
    {"key": "string", "amount": "int", "owner": "int"},
    key=("key",),
    rules=(*required("amount"), *not_negative("amount")),
    parents={"owner": "owners"},
    defaults={"amount": 0},
    version=("amount",),
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "stock"), STOCK, OnViolation.SET_ASIDE)


def upsert_rows(table, *rows, **options):
    return table.upsert(
        make_df(table.spark, "key string, amount int, owner int", rows), **options
    )


def test_table_requires_creation_and_starts_empty_with_declared_schema(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create().read().dtypes == list(STOCK.columns.items())
    assert (
        upsert_rows(table) == LoadResult()
        and table.count() == table.last_load_no() == 0
    )


def test_upsert_updates_valid_rows_rejects_invalid_rows_and_holds_orphans(table):
    upsert_rows(table, ("a", 1, 1), ("b", 1, 1), ("c", 1, 1))
    batch = [
        ("a", 2, 1),
        ("b", -1, 1),
        ("d", None, None),
        ("e", 1, None),
        (None, 1, 1),
        ("f", 1, 1),
        ("f", 2, 1),
    ]
    for _ in range(2):
        assert upsert_rows(table, *batch) == LoadResult(accepted=1, rejected=5, held=1)
        assert collect_sorted_rows(table.read(), "key", "amount") == [
            ("a", 2),
            ("b", 1),
            ("c", 1),
        ]
        assert collect_sorted_rows(table.held(), "key", "reason") == [
            ("e", "owner is not in owners")
        ]
        assert collect_sorted_rows(table.rejected(), "key", "reason") == [
            (None, "key is missing"),
            ("b", "amount is negative"),
            ("d", "amount is missing"),
            *[("f", "key is not unique")] * 2,
        ]


def test_missing_column_uses_default_value(spark, table):
    table.upsert(make_df(spark, "key string, owner int", [("a", 1)]))
    assert collect_sorted_rows(table.read()) == [("a", 0, 1)]


@pytest.mark.parametrize(
    "bad_row", [("b", None, 1), ("b", -1, 1), ("b", 1, None), ("a", 3, 1)]
)
def test_strict_upsert_raises_and_leaves_table_unchanged(spark, tmp_path, bad_row):
    strict_table = Table(spark, str(tmp_path), STOCK, OnViolation.STOP)
    upsert_rows(strict_table, ("a", 1, 1))
    with pytest.raises(ConstraintViolation):
        upsert_rows(strict_table, ("a", 2, 1), bad_row)
    assert (
        collect_sorted_rows(strict_table.read()) == [("a", 1, 1)]
        and collect_sorted_rows(strict_table.rejected()) == []
    )


def test_failed_upsert_leaves_table_unchanged(spark, table):
    upsert_rows(table, ("0", 1, 1))
    failing_df = spark.range(800).selectExpr(
        "string(id) AS key",
        "IF(id < 799, 5, raise_error('lost')) AS amount",
        "1 AS owner",
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == [("0", 1, 1)]


def test_upsert_with_only_newer_skips_stale_rows(table):
    upsert_rows(table, ("a", 5, 1), ("b", 5, 1))
    assert upsert_rows(
        table, ("a", 4, 1), ("b", 6, 1), ("c", 1, 1), ("a", -1, 1), only_newer=True
    ) == LoadResult(2, 1, 0)
    assert collect_sorted_rows(table.read(), "key", "amount") == [
        ("a", 5),
        ("b", 6),
        ("c", 1),
    ]


def test_compaction_defers_rewriting_large_initial_load(table, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_LIVE_FOLDERS", 2)
    expected = {str(key): 0 for key in range(20)}
    upsert_rows(table, *((key, 0, 1) for key in expected))
    initial_files = set(table.read().inputFiles())
    initial_files_in_use = []
    for batch_id in range(1, 6):
        changes = {"0": batch_id, f"new{batch_id}": batch_id}
        upsert_rows(table, *((key, amount, 1) for key, amount in changes.items()))
        expected |= changes
        assert collect_sorted_rows(table.read(), "key", "amount") == sorted(
            expected.items()
        )
        initial_files_in_use.append(initial_files <= set(table.read().inputFiles()))
    assert initial_files_in_use == [True, True, False, False, False]
    assert collect_sorted_rows(table.loaded_after(4), "key") == [
        ("0",),
        ("new4",),
        ("new5",),
    ]

    def get_parent_dirs(files):
        return {str(Path(urlparse(file).path).parent) for file in files}

    obsolete_paths = set(list_obsolete_load_paths(table))
    assert obsolete_paths >= get_parent_dirs(initial_files)
    assert obsolete_paths.isdisjoint(get_parent_dirs(table.read().inputFiles()))


def test_filtered_reads_exclude_superseded_rows(spark, table):
    upsert_rows(table, *((str(key), 0, key) for key in range(50)))
    upsert_rows(table, ("1", 1, 99), ("2", 1, 1))
    lookup_keys_df = make_df(spark, "key string, owner int", [("1", 1)])
    assert collect_sorted_rows(table.read_candidates(lookup_keys_df, ["key"])) == [
        ("1", 1, 99)
    ]
    assert collect_sorted_rows(
        table.read_matching(lookup_keys_df, ["owner"]), "key"
    ) == [("2",)]
    assert collect_sorted_rows(table.read_where("owner < 3"), "key") == [("0",), ("2",)]
    assert all("load-0000000002" in path for path in table.loaded_after(1).inputFiles())


def test_compaction_preserves_deletes_and_rejected_rows(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_LIVE_FOLDERS", 2)
    upsert_rows(table, *((str(key), 0, 1) for key in range(12)))
    table.upsert(
        table.read().filter("key = '7'").selectExpr("*", f"'{WITHDRAWN}' AS reason")
    )
    for batch_id in range(1, 4):
        upsert_rows(table, (f"new{batch_id}", 1, 1), (f"bad{batch_id}", -1, 1))
        assert (table.count(), table.rejected().count()) == (11 + batch_id, batch_id)
        assert table.read().filter("key = '7'").isEmpty()


def test_replace_by_overwrites_entire_group(spark, tmp_path):
    grouped_table = Table(
        spark, str(tmp_path), replace(STOCK, key=("key", "amount"), replace_by=("key",))
    )
    upsert_rows(grouped_table, ("a", 1, 1), ("a", 2, 1), ("b", 1, 1))
    upsert_rows(grouped_table, ("a", 3, 1), ("a", 4, 1))
    assert collect_sorted_rows(grouped_table.read(), "key", "amount") == [
        ("a", 3),
        ("a", 4),
        ("b", 1),
    ]


def test_journal_rejects_concurrent_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add({"by": "first"}, after=None)
    with pytest.raises(ConcurrentWrite):
        journal.add({"by": "second"}, after=None)
    assert journal.last()["by"] == "first"


def test_journal_returns_latest_entry_for_any_entry_count(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for entry_number in range(20):
        journal.add({}, journal.last())
        assert journal.last() == {"number": entry_number}


def test_saving_watermarks_preserves_other_watermarks_and_cursors(spark, tmp_path):
    cursors = CursorTable(spark, str(tmp_path))
    cursors.save("one", {"a_ts": at("2024-01-01 00:00:00.5"), "b_id": 2**40})
    cursors.save("two", {"b_id": 0})
    cursors.save("one", {"a_ts": None, "b_id": 2**41})
    cursors.save("three", {"a_ts": None})
    assert cursors.marks("one") == {"a_ts": at("2024-01-01 00:00:00.5"), "b_id": 2**41}
    assert cursors.marks("three") is None
    assert dict(collect_sorted_rows(cursors.read())).keys() == {"one", "two"}


def test_unparseable_watermark_is_treated_as_missing(spark, tmp_path):
    # Synthetic malformed cursor settings.
    malformed_settings = [
        '{"a_ts": null}',
        '{"a_ts": "2024-02-30 00:00:00"}',
        '{"a_ts": "2024-02-01", "b_id": 1.0}',
        "[]",
        "{",
    ]
    saved_cursors = {
        str(index): text for index, text in enumerate(malformed_settings)
    } | {"quoted": '{"b_id": "7"}'}
    cursors = CursorTable(spark, str(tmp_path))
    cursors.restore(
        make_df(spark, CursorTable.SCHEMA, saved_cursors.items()), saved_cursors
    )
    assert [cursors.marks(key) for key in saved_cursors] == [
        *[{}] * len(malformed_settings),
        {"b_id": 7},
    ]


def test_scratch_scope_deletes_materialized_files_on_exit(spark):
    with scratch_scope():
        df = materialize(spark.range(3))
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert df.count() == 3 and file.exists()
    assert not file.parent.exists() and file.parent.parent.exists()
