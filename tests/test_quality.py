"""Test the feed quality checks as pre-load validation. Their results are compared with SQL in other tests."""

import pytest

from dishledger.operators.constraints import ConstraintViolation, OnViolation
from dishledger.quality import checks
from tests.samples import FOUR_ORDERS, make_order, write_feeds


@pytest.mark.parametrize(
    ("check", "bad_order"),
    [
        (checks.check_not_null, make_order("o5", "2024-01-01", status=None)),
        (checks.check_ranges, make_order("o5", "2021-12-31 23:59:59")),
        (checks.check_unique, make_order("o1", "2024-01-01")),
        (checks.check_references, make_order("o5", "2024-01-01", user_id="nobody")),
    ],
)
def test_strict_check_passes_valid_feeds_and_raises_on_invalid_row(
    spark, tmp_path_factory, check, bad_order
):
    valid_feeds_dir = write_feeds(tmp_path_factory.mktemp("clean"), **FOUR_ORDERS)
    assert check(spark, valid_feeds_dir, OnViolation.STOP).isEmpty()
    invalid_feeds = FOUR_ORDERS | {
        "order_docs": [*FOUR_ORDERS["order_docs"], bad_order]
    }
    with pytest.raises(ConstraintViolation, match="for example"):
        check(
            spark,
            write_feeds(tmp_path_factory.mktemp("spoiled"), **invalid_feeds),
            OnViolation.STOP,
        )
