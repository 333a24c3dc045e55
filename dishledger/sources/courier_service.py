"""Parse courier service records. The latest record for a key supersedes earlier ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from dishledger.functions.canonical import canonical_payload
from dishledger.functions.json_values import IS_READABLE, PAYLOAD
from dishledger.functions.money import MONEY_TYPE
from dishledger.functions.sql import evaluate_once, literal
from dishledger.functions.times import SECOND
from dishledger.operators.conform import Field, parse_for_fields, read_fields
from dishledger.operators.constraints import Rule, build_validity_condition, required
from dishledger.operators.merge import latest_per_key

# The initial load includes only deliveries after this second.
INITIAL_DELIVERY_WATERMARK = datetime(2023, 12, 1)

COURIER_FIELDS = (Field("courier_id", path="_id"), Field("courier_name", path="name"))
DELIVERY_FIELDS = {
    field.name: field
    for field in (
        Field("delivery_id"),
        Field("order_key", path="order_id"),
        Field("courier_id"),
        Field("address"),
        Field("delivery_ts", "timestamp_ntz"),
        Field("rate", "smallint"),
        Field("tip_sum", MONEY_TYPE),
        Field("distance_m", "int", path="route.distance_m"),
    )
}

# Minimum validation rules for attributing a record to a courier or a delivery.
_VALID_JSON_RULE = Rule("payload", "is not a JSON object", "NOT is_readable")
COURIER_RECORD_RULES = (_VALID_JSON_RULE, *required("courier_id"))
DELIVERY_RECORD_RULES = (_VALID_JSON_RULE, *required("delivery_id", "delivery_ts"))


def get_resume_timestamp(watermark: datetime) -> datetime:
    """Return the first delivery timestamp to request after a watermark. The service filters by whole seconds."""
    return watermark.replace(microsecond=0) + SECOND


def courier_records(feed_df: DataFrame, *, with_content: bool = False) -> DataFrame:
    """Parse `courier_id` and `courier_name` from every record, optionally adding its canonical `content`."""
    return _parse_records(feed_df, COURIER_FIELDS, with_content)


def delivery_records(
    feed_df: DataFrame, *field_names: str, with_content: bool = False
) -> DataFrame:
    """Parse `delivery_id`, `delivery_ts` and the named fields, optionally adding each record's canonical `content`."""
    fields = [
        DELIVERY_FIELDS[name] for name in ("delivery_id", "delivery_ts", *field_names)
    ]
    return _parse_records(feed_df, fields, with_content)


def dated_deliveries(feed_df: DataFrame, *field_names: str) -> DataFrame:
    """Return records with a delivery id and a valid timestamp, including duplicates and corrections."""
    return delivery_records(feed_df, *field_names).filter(
        build_validity_condition(DELIVERY_RECORD_RULES)
    )


def current_deliveries(
    feed_df: DataFrame, *field_names: str, since: datetime | None = None
) -> DataFrame:
    """Return the last valid record received per delivery, first filtering to `delivery_ts >= since` if given."""
    deliveries_df = dated_deliveries(feed_df, *field_names)
    if since:
        deliveries_df = deliveries_df.filter(f"delivery_ts >= {literal(since)}")
    return latest_per_key(deliveries_df, ["delivery_id"], ["record_id"])


def current_couriers(feed_df: DataFrame) -> DataFrame:
    """Return the last valid record received per courier."""
    return latest_per_key(
        courier_records(feed_df).filter(build_validity_condition(COURIER_RECORD_RULES)),
        ["courier_id"],
        ["record_id"],
    )


def _parse_records(
    feed_df: DataFrame, fields: Sequence[Field], with_content: bool
) -> DataFrame:
    column_exprs = {"is_readable": IS_READABLE, **read_fields(PAYLOAD, fields)}
    if with_content:
        column_exprs["content"] = canonical_payload("payload")
    return parse_for_fields(feed_df, "payload", fields).selectExpr(
        f"* EXCEPT ({PAYLOAD.column})", evaluate_once(column_exprs)
    )
