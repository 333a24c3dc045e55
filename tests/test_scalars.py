"""Test the scalar SQL expressions for timestamps, monetary amounts and pay tiers."""

from datetime import date
from decimal import Decimal

import pytest

from dishledger.functions.money import round_to_cents
from dishledger.functions.sql import literal
from dishledger.functions.times import (
    calendar_parts,
    in_months,
    previous_month,
    truncate_to_seconds,
)
from dishledger.reports.tiers import TIERS, mean_rating, tier_number
from tests.samples import at, to_decimals


def values(spark, *expressions):
    return tuple(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    originals = (
        None,
        "it's a \\ ё",
        -(2**40),
        -1.5e-9,
        Decimal("0.10"),
        date(2024, 2, 29),
        at("2024-03-10 02:30:00.000001"),
    )
    assert values(spark, *map(literal, originals)) == originals


def test_timestamps_ignore_session_time_zone_and_round_down(spark):
    dst_gap_ts = literal(at("2024-03-10 02:30:00.25"))
    pre_epoch_ts = literal(at("1969-12-31 23:59:59.5"))
    assert values(
        spark, truncate_to_seconds(dst_gap_ts), truncate_to_seconds(pre_epoch_ts)
    ) == (
        at("2024-03-10 02:30"),
        at("1969-12-31 23:59:59"),
    )
    assert values(spark, *calendar_parts(dst_gap_ts).values()) == (
        2024,
        3,
        10,
        "02:30:00.250000",
        date(2024, 3, 10),
    )


def test_previous_month_includes_first_and_last_microsecond(spark):
    assert previous_month(date(2024, 1, 1)) == date(2023, 12, 1)
    timestamps = (
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
    )
    conditions = [
        in_months(literal(at(ts)), [previous_month(date(2024, 3, 31))])
        for ts in timestamps
    ]
    assert values(spark, *conditions) == (False, True, True, False)


def test_money_is_rounded_half_away_from_zero_and_overflows_to_null(spark):
    assert values(
        spark,
        round_to_cents("2.505"),
        round_to_cents("-2.505"),
        round_to_cents("999999999999.995"),
    ) == to_decimals("2.51", "-2.51", None)


def test_tier_is_selected_by_unrounded_mean_rating(spark):
    rating_sums = (399_000, 400_000, 450_000, 489_996, 490_000)
    assert values(
        spark, *(tier_number(str(rating_sum), "100000") for rating_sum in rating_sums)
    ) == (1, 2, 3, 3, 4)
    assert values(
        spark, mean_rating("489996", "100000"), mean_rating("33", "8")
    ) == to_decimals("4.90", "4.13")


def test_minimum_pay_applies_unless_amount_is_null(spark):
    amounts = ("1999.99", "2000.20", "CAST(NULL AS decimal)")
    assert values(spark, *map(TIERS[0].pay, amounts)) == to_decimals(
        "100", "100.01", None
    )


def test_unsorted_tiers_are_rejected():
    with pytest.raises(ValueError, match="rising"):
        tier_number("1", "1", TIERS[::-1])
