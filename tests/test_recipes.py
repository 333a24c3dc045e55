"""Test the value parsing and incremental extract recipes on edge cases, against hand-computed results."""

import json
from datetime import date
from decimal import Decimal

import pytest

from dishledger.recipes import extracts, values
from tests.compare import collect_sorted_rows
from tests.samples import at, make_delivery, make_user, write_feeds

# These records are synthetic, and some are deliberately malformed.
EDGE_CASE_FEEDS = {
    "courier_feed": [
        (
            1,
            at("2024-01-01"),
            '{"_id": "c1", "name": "A", "name": " B ", "profile": {"vehicle": "bike", "zone": "7"}}',
        ),
        (2, at("2024-01-01"), '{"_id": 1.50, "Name": "C", "profile": {"zone": 7.0}}'),
        (3, at("2024-01-01"), '{"_id": "c3"} and more'),
    ],
    "bonus_outbox": [
        (
            1,
            at("2023-12-31 23:59:59.999999"),
            "rank_change",
            '{"user_id": "5", "balance": -0.005, "rank": {"id": 2}}',
        ),
        (
            2,
            at("2024-02-29"),
            "rank_change",
            '{"user_id": 1e2, "balance": null, "rank": {"id": 32768}}',
        ),
        (4, at("2024-03-10 02:30:00"), "payment", "[]"),
    ],
    "delivery_feed": [
        make_delivery(1, "d1", "2024-02-29T23:59:59.75", rate="good"),
        make_delivery(2, "d2", "2023-02-29 12:00:00", fetched="2024-03-01"),
    ],
    "bonus_users": [(-1, "u0"), (0, "u1")],
    "user_docs": [
        make_user("u1", "2024-01-01"),
        make_user("u1", "2024-01-01 00:00:00.000001", login=None),
    ],
    "saved_cursors": [
        ("bonus_system_events", '{"last_loaded_id": 2}'),
        ("bonus_system_users", '{"last_loaded_id": null}'),
        ("order_system_users", '{"last_loaded_ts": "2024-01-01T00:00:00"}'),
    ],
}
LEAP_DAY_END = at("2024-02-29 23:59:59.75")

EXAMPLES = {
    values.courier_names: [
        (1, True, "c1", " B "),
        (2, True, "1.50", None),
        (3, False, None, None),
    ],
    values.courier_profiles: [(1, "c1", "bike", 7), (2, "1.50", None, None)],
    values.bonus_account_events: [
        (1, 5, Decimal("-0.01"), 2, 0),
        (2, None, None, None, 2),
    ],
    values.delivery_receipts: [
        (
            "d1",
            '{"courier_id":"c1","delivery_id":"d1","delivery_ts":"2024-02-29 23:59:59","rate":null}',
        )
    ],
    values.delivery_time_spellings: [
        (1, "2024-02-29T23:59:59.75", LEAP_DAY_END, "2024-02-29 23:59:59"),
        (2, "2023-02-29 12:00:00", None, None),
    ],
    values.delivery_time_bounds: [
        (1, at("2024-03-01"), at("2024-02-01"), at("2024-02-29 23:59:59.999999"))
    ],
    extracts.unstaged_events: [(4, at("2024-03-10 02:30:00"), "payment", "[]")],
    extracts.unstaged_accounts: [(0, "u1")],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_FEEDS)


@pytest.mark.parametrize("job", EXAMPLES)
def test_recipe_returns_expected_rows(spark, folder, job):
    assert collect_sorted_rows(job(spark, folder)) == EXAMPLES[job]


def test_calendar_fields_do_not_round_up_into_next_year(spark, folder):
    assert collect_sorted_rows(
        values.event_calendar(spark, folder), "year", "month", "day", "date"
    ) == [
        (2023, 12, 31, date(2023, 12, 31)),
        (2024, 2, 29, date(2024, 2, 29)),
        (2024, 3, 10, date(2024, 3, 10)),
    ]


def test_document_one_microsecond_after_watermark_is_extracted_in_full(spark, folder):
    ((feed, document),) = collect_sorted_rows(
        extracts.unstaged_documents(spark, folder), "feed", "document"
    )
    assert feed == "user_docs"
    assert json.loads(document) == {
        "object_id": "u1",
        "update_ts": "2024-01-01 00:00:00",
        "name": "Ann",
        "login": None,
    }
