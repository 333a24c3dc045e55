"""Test the live source readers against an embedded database, export files and stub page fetchers."""

import io
import json
import urllib.request
from decimal import Decimal

import pytest

from dishledger.__main__ import main
from dishledger.sources.exports import exported_orders, read_export, write_export
from dishledger.sources.feeds import SCHEMAS
from dishledger.sources.paged import IncompleteListing, Listing, http_pages, read_pages
from dishledger.warehouse import staging, tables
from dishledger.warehouse.extraction import LiveSources, Source
from dishledger.warehouse.layers import Layer
from tests.compare import collect_sorted_rows
from tests.samples import FOUR_ORDERS, at, make_feeds, write_feeds


def make_page_fetcher(records):
    return lambda request: records[request["offset"] :][: request["limit"]]


def test_malformed_export_lines_are_quarantined(spark, tmp_path):
    valid_line = '{"object_id": "u1", "update_ts": "2024-01-01T00:00:00.000001", "name": "a\\nb", "unknown": 1}'
    stale_line = valid_line.replace(".000001", "")
    # Synthetic malformed lines.
    malformed_lines = [
        valid_line[:-5],
        valid_line + valid_line,
        "[]",
        f"[{valid_line}]",
        '{"object_id": "u2"}',
        valid_line.replace("2024-01-01", "yesterday"),
    ]
    (tmp_path / "users.json").write_text(
        "\n".join([valid_line, stale_line, "", *malformed_lines])
    )
    documents_df = read_export(
        spark,
        str(tmp_path / "users.json"),
        SCHEMAS["user_docs"],
        at("2024-01-01"),
        str(tmp_path / "bad"),
    )
    assert collect_sorted_rows(documents_df) == [
        ("u1", at("2024-01-01 00:00:00.000001"), "a\nb", None)
    ]
    assert collect_sorted_rows(spark.read.text(str(tmp_path / "bad"))) == sorted(
        (line,) for line in malformed_lines
    )


def test_document_store_source_reads_only_documents_after_watermark(
    spark, warehouse, tmp_path
):
    documents_df = make_feeds(spark, **FOUR_ORDERS)["order_docs"].selectExpr(
        "object_id AS _id", "update_ts", "7 AS unknown"
    )
    documents_df.write.orc(str(tmp_path / "orders"))
    source = Source(
        "document_store", str(tmp_path / "orders"), {"object_id": "_id"}, format="orc"
    )
    warehouse.cursors(Layer.STAGING).save(
        "order_system_orders", {"last_loaded_ts": at("2024-01-10 18:00")}
    )
    feeds = LiveSources({"order_docs": source}).feeds(warehouse)
    assert collect_sorted_rows(feeds["order_docs"], "object_id", "object_value") == [
        ("o3", '{"_id":"o3","unknown":7,"update_ts":"2024-01-31 23:59:59"}'),
        ("o4", '{"_id":"o4","unknown":7,"update_ts":"2024-02-01 00:00:00"}'),
    ]


def test_orders_round_trip_through_export_files(spark, tmp_path):
    update_ts = at("2024-03-10 02:30:00.000001")
    order_ts = at("1970-01-01")
    note = 'ё "a"\n\\ 🍜'
    full_order = (
        "o1",
        update_ts,
        order_ts,
        " closed",
        {"id": "u1"},
        {"id": None},
        Decimal("999999999999.99"),
        [None, {}],
        note,
    )
    minimal_order = ("o2", update_ts, *[None] * 7)
    stale_order = ("o3", at("2022-01-01"), *[None] * 7)
    write_export(
        make_feeds(
            spark, order_docs=[full_order, full_order, minimal_order, stale_order]
        )["order_docs"],
        str(tmp_path / "orders"),
    )
    assert collect_sorted_rows(
        exported_orders(spark, str(tmp_path / "orders"), str(tmp_path / "bad"))
    ) == [
        *[
            (
                "o1",
                update_ts,
                order_ts,
                " closed",
                "u1",
                None,
                Decimal("999999999999.99"),
                2,
                note,
            )
        ]
        * 2,
        minimal_order,
    ]


def test_read_export_applies_field_mapping(spark, tmp_path):
    document = {
        "_id": "r1",
        "changed": "2024-01-02 00:00:00",
        "menu": [{"_id": "p1", "id": 0}],
    }
    (tmp_path / "r.json").write_text(json.dumps(document))
    field_mapping = {"object_id": "_id", "update_ts": "changed", "menu.id": "_id"}
    paths = str(tmp_path / "r.json"), str(tmp_path / "bad")
    documents_df = read_export(
        spark,
        paths[0],
        SCHEMAS["restaurant_docs"],
        at("2024-01-01"),
        paths[1],
        field_mapping,
    )
    assert collect_sorted_rows(documents_df, "object_id", "update_ts", "menu.id") == [
        ("r1", at("2024-01-02"), ["p1"])
    ]


def test_cli_refresh_reads_configured_sources_and_stages_full_documents(
    spark, warehouse, tmp_path
):
    timestamp_field = {"update_ts": "2024-01-10 12:00:00.5"}
    order_refs = {"user": {"id": "u1"}, "restaurant": {"id": "r1"}}
    exports = {
        "user_docs": {
            "login": "ann",
            "name": "Анна",
            "_id": "u1",
            "new": {"z": [1.50, None], "a": None},
        },
        "restaurant_docs": {
            "_id": "r1",
            "name": "Soups",
            "menu": [{"_id": "p1", "name": "Soup", "price": 100}],
        },
        "order_docs": {
            "_id": "o1",
            "date": "2024-01-10 12:00:00",
            "final_status": "CLOSED",
            **order_refs,
        },
    }
    field_mapping = {"object_id": "_id", "menu.id": "_id", "order_date": "date"}
    field_mapping |= {"user_ref": "user", "restaurant_ref": "restaurant"}
    feeds_dir = write_feeds(tmp_path, **FOUR_ORDERS)
    source_config = {
        feed: {"kind": "files", "location": f"{feeds_dir}/{feed}.parquet"}
        for feed in SCHEMAS
    }
    for feed, document in exports.items():
        # The second line is a synthetic record that deliberately has no timestamp.
        (tmp_path / feed).write_text(
            json.dumps(document | timestamp_field) + '\n{"_id": "undated"}\n'
        )
        source_config[feed] = {
            "kind": "files",
            "location": str(tmp_path / feed),
            "fields": field_mapping,
        }
    (tmp_path / "sources.json").write_text(json.dumps(source_config))
    main(
        [
            "refresh",
            warehouse.folder,
            "--sources",
            str(tmp_path / "sources.json"),
            "--run-dates",
            "2024-02-10",
        ]
    )

    expected_json = (
        '{"_id":"u1","login":"ann","name":"Анна","new":{"a":null,"z":[1.5,null]},'
    )
    expected_json += '"update_ts":"2024-01-10 12:00:00.5"}'
    assert collect_sorted_rows(warehouse.read(tables.STAGED_USERS)) == [
        ("u1", expected_json, at("2024-01-10 12:00:00.5"))
    ]
    quarantined_df = spark.read.text(
        f"{warehouse.folder}/staging/unreadable_lines/user_docs"
    )
    assert collect_sorted_rows(quarantined_df) == [('{"_id": "undated"}',)]
    assert collect_sorted_rows(
        warehouse.read(tables.SETTLEMENT), "restaurant_id", "orders_total_sum"
    ) == [("r1", 200)]


def test_read_pages_raises_on_truncated_pages(spark):
    records = [str(index) for index in range(1000)]
    with pytest.raises(IncompleteListing, match="got 500 of 950"):
        read_pages(
            spark,
            lambda request: records[request["offset"] :][:50],
            Listing(page_size=100),
            connections=2,
        )


@pytest.mark.parametrize("total", [0, 50, 100, 101, 777])
def test_read_pages_returns_each_record_exactly_once(spark, total):
    records = [str(index) for index in range(total)]
    records_df = read_pages(
        spark, make_page_fetcher(records), Listing(), connections=3, pages_per_turn=2
    )
    assert collect_sorted_rows(records_df) == [
        (index // 50 * 50, index % 50 + 1, str(index)) for index in range(total)
    ]


def test_http_pages_sends_query_parameters_and_preserves_raw_json(monkeypatch):
    requests = []
    bodies = [
        ' [ {"tip": 1.10, "s": "],"} ,\n{"é": [1]} ] ',
        "[]",
        '{"error": "slow down"}',
    ]

    def fake_urlopen(request, timeout):
        requests.append((request.full_url, timeout))
        return io.BytesIO(bodies[len(requests) - 1].encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    fetch_page = http_pages("https://couriers.invalid/deliveries", timeout_seconds=5)
    listing = Listing("date", "desc", 2, at("2024-01-01 10:00"))
    assert fetch_page({**listing.parameters(), "offset": 4}) == [
        '{"tip": 1.10, "s": "],"}',
        '{"é": [1]}',
    ]
    query = "sort_field=date&sort_direction=desc&limit=2&from=2024-01-01+10%3A00%3A00&offset=4"
    assert requests == [(f"https://couriers.invalid/deliveries?{query}", 5)]
    assert fetch_page({}) == []
    with pytest.raises(ValueError, match="list of records"):
        fetch_page({})
