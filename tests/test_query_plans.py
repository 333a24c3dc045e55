"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from dishledger.operators.incremental import filter_after_watermark
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import latest_per_key
from dishledger.reports.ledger import RUN_DATE, monthly_ledger
from dishledger.reports.settlement import daily_settlement
from dishledger.session import configure
from dishledger.sources.feeds import CUT_OFF, open_feeds
from dishledger.sources.payments import current_lines
from dishledger.warehouse.star import FeedStarSchema


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def own_session(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def feeds(own_session, data):
    return open_feeds(own_session, str(data / "sf0.001"))


def test_watermark_filter_is_pushed_down_to_scan(feeds):
    assert "GreaterThan(update_ts,2024-02-15T00:00)" in plan_of(
        filter_after_watermark(feeds["order_docs"], "update_ts", CUT_OFF)
    )


def test_payload_is_parsed_once_and_versions_are_partially_deduplicated_before_shuffle(
    feeds,
):
    plan = plan_of(current_lines(feeds["bonus_outbox"]))
    assert plan.count("parseJson") == plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_reports_avoid_expensive_operators_and_prune_unused_columns(feeds):
    star_schema = FeedStarSchema(feeds)
    for plan in map(
        plan_of,
        (daily_settlement(star_schema), monthly_ledger(star_schema, [RUN_DATE])),
    ):
        assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
        assert not re.search("note:string|order_items:|category:", plan)


def test_ledger_filters_orders_by_month_before_aggregating_lines(feeds):
    plan = (
        monthly_ledger(FeedStarSchema(feeds), [RUN_DATE])
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    aggregate_subplan = plan[plan.index("AS lines") :]
    assert re.search(
        r"Join LeftSemi, \(order_key",
        aggregate_subplan[: aggregate_subplan.index("parseJson")],
    )


def test_configure_keeps_broadcast_joins_disabled(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert configure(session).conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )


def test_lookup_uses_skew_join_when_dimension_is_deduplicated_on_join_key(own_session):
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(own_session)
    own_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    own_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    own_session.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_df = own_session.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    dimension_df = latest_per_key(
        own_session.range(120_000).selectExpr("id div 2 AS key", "id"), ["key"], ["id"]
    )
    result_df = lookup(skewed_df, dimension_df, ["key"]).selectExpr(
        "count(id)", "max(value)"
    )
    assert result_df.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(result_df)
