"""Recipes for parsing JSON into typed columns, serializing rows to JSON and extracting timestamp parts."""

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.canonical import with_row_json
from dishledger.functions.money import MONEY_TYPE
from dishledger.functions.sql import as_select_exprs
from dishledger.functions.times import (
    MICROSECOND,
    SECOND,
    calendar_parts,
    interval,
    month_start,
    truncate_to_seconds,
)
from dishledger.operators.conform import Field, conform_payloads
from dishledger.sources.courier_service import (
    DELIVERY_FIELDS,
    courier_records,
    current_deliveries,
    dated_deliveries,
)
from dishledger.sources.feeds import open_feeds


def courier_names(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the id and name from each courier record (null if the field is missing or the JSON is malformed)."""
    records = courier_records(open_feeds(spark, folder)["courier_feed"])
    return records.select("record_id", "is_readable", "courier_id", "courier_name")


def courier_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the nested vehicle and zone, which the model does not store, from each parseable courier record."""
    fields = [
        Field("courier_id", path="_id"),
        Field("vehicle", path="profile.vehicle"),
        Field("zone", "int", "profile.zone"),
    ]
    profiles = conform_payloads(
        open_feeds(spark, folder)["courier_feed"], "payload", fields
    )
    return profiles.select("record_id", "courier_id", "vehicle", "zone")


def bonus_account_events(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and strictly cast the account, balance and rank of each parseable outbox event, reporting failed casts."""
    fields = [
        Field("account_id", "bigint", "user_id"),
        Field("balance", MONEY_TYPE),
        Field("rank_id", "smallint", "rank.id"),
    ]
    events = conform_payloads(
        open_feeds(spark, folder)["bonus_outbox"], "event_value", fields
    )
    return events.select("id", "account_id", "balance", "rank_id", "failed_casts")


def delivery_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each delivery to a JSON receipt for downstream systems, with explicit nulls for unparseable values."""
    deliveries = current_deliveries(
        open_feeds(spark, folder)["delivery_feed"], "courier_id", "rate"
    )
    receipts = with_row_json(
        deliveries.select("delivery_id", "delivery_ts", "courier_id", "rate"), "receipt"
    )
    return receipts.select("delivery_id", "receipt")


def delivery_time_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parseable record's delivery time as a raw string, a timestamp and a string truncated to seconds."""
    fields = [Field("as_sent", path="delivery_ts"), DELIVERY_FIELDS["delivery_ts"]]
    timestamps = conform_payloads(
        open_feeds(spark, folder)["delivery_feed"], "payload", fields
    )
    truncated_ts_expr = (
        f"CAST({truncate_to_seconds('delivery_ts')} AS string) AS to_the_second"
    )
    return timestamps.selectExpr(
        "record_id", "as_sent", "delivery_ts", truncated_ts_expr
    )


def delivery_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the poll resume timestamp and inclusive month bounds for each record with a delivery timestamp."""
    month_start_expr = month_start("delivery_ts")
    return dated_deliveries(open_feeds(spark, folder)["delivery_feed"]).selectExpr(
        "record_id",
        f"{truncate_to_seconds('delivery_ts')} + {interval(SECOND)} AS resume_from",
        f"CAST({month_start_expr} AS timestamp_ntz) AS month_from",
        f"CAST(add_months({month_start_expr}, 1) AS timestamp_ntz) - {interval(MICROSECOND)} AS month_to",
    )


def event_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the time dimension's calendar fields from each outbox event's timestamp."""
    return open_feeds(spark, folder)["bonus_outbox"].selectExpr(
        "id", *as_select_exprs(calendar_parts("event_ts"))
    )
