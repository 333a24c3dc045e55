"""Streaming jobs for the courier service: courier change detection and month-to-date aggregates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_TYPE, MONEY_SUM_TYPE, total
from dishledger.functions.sql import as_columns, literal
from dishledger.functions.times import month_start
from dishledger.operators.constraints import (
    REASON_COLUMN,
    not_negative,
    build_validity_condition,
    required,
    within,
)
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import latest_per_key
from dishledger.operators.timeline import Timeline, find_change_points
from dishledger.reports.tiers import mean_rating, tier_number
from dishledger.sources.courier_service import (
    COURIER_RECORD_RULES,
    courier_records,
    current_deliveries,
)
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import WITHDRAWN
from dishledger.streaming.landing import StreamJob
from dishledger.streaming.totals import PendingChanges, replace_totals
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.tables import HIGHEST_RATE, LOWEST_RATE, TS

MONTH = ["courier_id", "month_start"]
COUNTED_DELIVERY_RULES = (
    *required("rate", "tip_sum"),
    within("rate", LOWEST_RATE, HIGHEST_RATE),
    *not_negative("tip_sum"),
)

_RECORD = {"record_id": "bigint", "courier_id": "string", "processed_ts": TS}
# Keep a digest of every record: an unchanged record can become a change when an earlier one arrives late.
COURIER_RECORDS = TableSpec(
    "live/courier_records",
    {**_RECORD, "courier_name": "string", "digest": "binary"},
    key=("courier_id", "record_id"),
)
LAST_COURIER_RECORDS = replace(
    COURIER_RECORDS, name="live/last_courier_records", key=("courier_id",)
)
COURIER_CHANGES = TableSpec(
    "live/courier_changes",
    {
        **_RECORD,
        "change_type": "string",
        "courier_name": "string",
        "previous_name": "string",
    },
    key=("courier_id", "record_id"),
)
# `month_start` is null if a delivery's latest record fails `COUNTED_DELIVERY_RULES`.
COUNTED_DELIVERIES = TableSpec(
    "live/counted_deliveries",
    {
        "delivery_id": "string",
        "record_id": "bigint",
        "courier_id": "string",
        "month_start": "date",
        "rate": "smallint",
        "tip_sum": MONEY_TYPE,
    },
    key=("delivery_id",),
    version=("record_id",),
)
COURIER_MONTHS = TableSpec(
    "live/courier_months",
    {
        "courier_id": "string",
        "month_start": "date",
        "deliveries": "bigint",
        "tips_sum": MONEY_SUM_TYPE,
        "rate_avg": "decimal(3,2)",
        "tier": "int",
    },
    key=tuple(MONTH),
)


def merge_snapshots(warehouse: Warehouse, batch_feeds: Feeds) -> None:
    """Append each courier's first record, and any that differ from the previous one, to the change log.

    In-order data needs only each courier's latest stored record. If a record arrives out of order, that
    courier's full history is compared again, and changes that no longer apply are retracted.
    """
    changes_table, records_table, latest_table = (
        warehouse.table(spec).create()
        for spec in (COURIER_CHANGES, COURIER_RECORDS, LAST_COURIER_RECORDS)
    )
    valid_df = courier_records(batch_feeds["courier_feed"], with_content=True).filter(
        build_validity_condition(COURIER_RECORD_RULES)
    )
    hashed_df = valid_df.selectExpr(
        "*", "fetched_ts AS processed_ts", "unhex(sha2(content, 256)) AS digest"
    )
    records_df = materialize(hashed_df.select(*COURIER_RECORDS.columns))
    courier_key = ["courier_id"]
    earliest_df = records_df.groupBy(courier_key).agg(
        F.expr("min(record_id) AS earliest_id")
    )
    latest_df = materialize(
        latest_table.read_candidates(records_df, courier_key).join(
            earliest_df, courier_key
        )
    )
    out_of_order_df = latest_df.filter("record_id >= earliest_id")

    history_df = latest_df.drop("earliest_id").unionByName(
        records_table.read_matching(out_of_order_df, courier_key)
    )
    timeline_df = records_df.unionByName(history_df).distinct()
    change_points_df = find_change_points(
        timeline_df,
        Timeline.by_id(courier_key, "record_id"),
        ["digest"],
        ["record_id", "courier_name"],
    )
    changes_df = materialize(
        lookup(change_points_df, earliest_df, courier_key, "inner").filter(
            "record_id >= earliest_id"
        )
    )
    stored_df = lookup(
        changes_table.read_candidates(out_of_order_df, courier_key),
        earliest_df,
        courier_key,
        "inner",
    )
    stale_df = stored_df.filter("record_id >= earliest_id").join(
        changes_df, "record_id", "left_anti"
    )
    updates_df = changes_df.selectExpr(
        "*",
        "IF(previous IS NULL, 'new', 'changed') AS change_type",
        "previous.courier_name AS previous_name",
    ).unionByName(
        stale_df.selectExpr("*", f"{literal(WITHDRAWN)} AS {REASON_COLUMN}"),
        allowMissingColumns=True,
    )
    changes_table.upsert(updates_df, check_key=False)
    records_table.upsert(records_df, check_key=False)
    latest_table.upsert(
        latest_per_key(timeline_df, courier_key, ["record_id"]), check_key=False
    )


def merge_courier_months(warehouse: Warehouse, batch_feeds: Feeds) -> None:
    """Recompute the monthly courier aggregates affected by new records or by the records they replace."""
    records_df = current_deliveries(
        batch_feeds["delivery_feed"], "courier_id", "rate", "tip_sum"
    ).selectExpr(
        "*",
        f"IF({build_validity_condition(COUNTED_DELIVERY_RULES)}, {month_start('delivery_ts')}, NULL) AS month_start",
    )
    changes = PendingChanges.of(warehouse.table(COUNTED_DELIVERIES), records_df)
    old_and_new_df = changes.table.read_matching(
        changes.rows, ["delivery_id"]
    ).unionByName(changes.rows)
    affected_months_df = materialize(old_and_new_df.select(*MONTH).dropna().distinct())
    measures = {
        "deliveries": "count(*)",
        "tips_sum": total("tip_sum"),
        "rate_avg": mean_rating("sum(rate)", "count(*)"),
        "tier": tier_number("sum(rate)", "count(*)"),
    }
    totals_df = (
        changes.afterwards(affected_months_df, MONTH)
        .groupBy(*MONTH)
        .agg(*as_columns(measures))
    )
    replace_totals(warehouse.table(COURIER_MONTHS), affected_months_df, totals_df)
    changes.store()


def live_courier_months(warehouse: Warehouse) -> DataFrame:
    """Return the monthly courier aggregates, excluding months with no remaining deliveries."""
    return warehouse.read(COURIER_MONTHS).filter("deliveries IS NOT NULL")


CHANGE_STREAM = StreamJob(
    "courier_changes", ("courier_feed",), merge_snapshots, (COURIER_CHANGES,)
)
MONTH_STREAM = StreamJob(
    "courier_months", ("delivery_feed",), merge_courier_months, (COURIER_MONTHS,)
)


def stream_courier_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream full courier snapshots and return only the new or changed records."""
    warehouse = Warehouse.empty(spark)
    CHANGE_STREAM.replay(warehouse, open_feeds(spark, input_dir))
    return warehouse.read(COURIER_CHANGES)


def stream_courier_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream deliveries and their corrections into each courier's monthly count, tips, rating and tier."""
    warehouse = Warehouse.empty(spark)
    MONTH_STREAM.replay(warehouse, open_feeds(spark, input_dir))
    return live_courier_months(warehouse)
