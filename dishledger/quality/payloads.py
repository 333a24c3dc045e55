"""Validation, schema profiling and parsing of JSON payloads from the bonus system and the courier service."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.canonical import canonical_payload
from dishledger.functions.json_values import (
    IS_READABLE,
    PAYLOAD,
    JsonValue,
    json_type,
    with_payload,
)
from dishledger.functions.sql import evaluate_once, literal
from dishledger.operators.conform import Field, conform_payloads
from dishledger.operators.lookup import lookup
from dishledger.sources.courier_service import DELIVERY_FIELDS
from dishledger.sources.feeds import JSON_FEEDS, Feeds, open_feeds
from dishledger.sources.payments import (
    LINE_NUMERIC_FIELDS,
    PAYMENTS,
    parse_payment_lines,
)
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.warehouse.layers import Warehouse

_ERRORS_TYPE = "array<struct<element_no: int, field_name: string>>"
QUARANTINE = TableSpec(
    "quality/quarantine",
    {
        "source_table": "string",
        "record_key": "string",
        "raw_text": "string",
        "faults": _ERRORS_TYPE,
    },
    key=("source_table", "record_key"),
)

# Delivery schema expected by downstream tools. An omitted rating or tip means that none was given.
DELIVERY_SCHEMA = (
    Field("delivery_id"),
    Field("order_id"),
    Field("courier_id"),
    DELIVERY_FIELDS["delivery_ts"],
    replace(DELIVERY_FIELDS["rate"], default=0),
    replace(DELIVERY_FIELDS["tip_sum"], default=0),
    DELIVERY_FIELDS["distance_m"],
)


def find_malformed_records(feeds: Feeds) -> DataFrame:
    """Return records that would fail strict parsing or casting, in the quarantine table's schema.

    A payload that is not a single JSON object gets one error, with the field name `$`.
    """
    line_errors_expr = _parse_errors_expr(
        JsonValue("line"), LINE_NUMERIC_FIELDS, "index + 1"
    )
    delivery_fields = [
        DELIVERY_FIELDS[name] for name in ("delivery_ts", "rate", "tip_sum")
    ]
    cast_error_exprs = {
        "bonus_outbox": f"flatten(transform({PAYMENTS.elements()}, (line, index) -> {line_errors_expr}))",
        "courier_feed": "NULL",
        "delivery_feed": _parse_errors_expr(PAYLOAD, delivery_fields, "0"),
    }

    def find_malformed_in_feed(feed: str) -> DataFrame:
        key_column, _, payload_column = JSON_FEEDS[feed]
        errors_expr = f"IF({IS_READABLE}, {cast_error_exprs[feed]}, array(struct(0 AS element_no, '$' AS field_name)))"
        with_errors = with_payload(feeds[feed], payload_column).selectExpr(
            f"{literal(feed)} AS source_table",
            f"CAST({key_column} AS string) AS record_key",
            f"{payload_column} AS raw_text",
            evaluate_once({"faults": errors_expr}),
        )
        return with_errors.filter("size(faults) > 0")

    return reduce(DataFrame.unionByName, map(find_malformed_in_feed, JSON_FEEDS))


def _parse_errors_expr(
    parent: JsonValue, fields: Sequence[Field], position: str
) -> str:
    error_exprs = (
        f"IF({field.within(parent).is_unreadable(field.data_type)}, "
        f"struct({position} AS element_no, {literal(field.name)} AS field_name), NULL)"
        for field in fields
    )
    return f"array_compact(array({', '.join(error_exprs)}))"


def profile_fields(feeds: Feeds) -> DataFrame:
    """Count each top-level or payment field by feed and JSON type, with first-seen and last-seen timestamps."""

    def extract_field_types(feed: str) -> DataFrame:
        _, ts_column, payload_column = JSON_FEEDS[feed]
        objects_expr = f"array({PAYLOAD.fields()})"
        if feed == "bonus_outbox":
            objects_expr = f"concat({objects_expr}, coalesce({PAYMENTS.fields_of_elements()}, array()))"
        return (
            with_payload(feeds[feed], payload_column, exact=False)
            .selectExpr(
                f"{ts_column} AS seen_ts",
                f"posexplode({objects_expr}) AS (element_no, fields)",
            )
            .selectExpr("seen_ts", "element_no", "explode(fields) AS (name, value)")
            .selectExpr(
                f"{literal(feed)} AS source_table",
                "concat(IF(element_no > 0, 'product_payments[].', ''), name) AS field_path",
                "seen_ts",
                evaluate_once({"variant_type": "schema_of_variant(value)"}),
            )
        )

    return (
        reduce(DataFrame.unionByName, map(extract_field_types, JSON_FEEDS))
        .groupBy(
            "source_table",
            "field_path",
            F.expr(f"{json_type('variant_type')} AS json_type"),
        )
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("min(seen_ts) AS first_seen_ts"),
            F.expr("max(seen_ts) AS last_seen_ts"),
        )
    )


def group_events_by_content(events: DataFrame) -> DataFrame:
    """Return each event's canonical JSON, with the lowest id and the count of events that share its content.

    Events are grouped by content hash, and only groups with duplicates are joined back.
    """
    parsed = with_payload(events, "event_value", exact=False)
    hashed_events = materialize(
        parsed.selectExpr(
            "id", evaluate_once({"canonical_text": canonical_payload("event_value")})
        ).selectExpr("*", "unhex(sha2(canonical_text, 256)) AS digest")
    )
    groups = hashed_events.groupBy("digest").agg(
        F.expr("min(id) AS first_id"), F.expr("count(*) AS events")
    )
    return lookup(hashed_events, groups.filter("events > 1"), ["digest"]).selectExpr(
        "id",
        "canonical_text",
        "IF(digest IS NULL, NULL, coalesce(first_id, id)) AS first_equal_id",
        "IF(digest IS NULL, NULL, coalesce(events, 1)) AS equal_events",
    )


def check_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records that fail parsing or casting, with their raw payloads, and return one row per error."""
    quarantine = Warehouse.empty(spark).table(QUARANTINE)
    quarantine.upsert(
        find_malformed_records(open_feeds(spark, folder)), check_key=False
    )
    return quarantine.read().selectExpr("source_table", "record_key", "inline(faults)")


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's JSON fields, their types and when they were seen, to detect schema drift."""
    return profile_fields(open_feeds(spark, folder))


def json_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Convert outbox events to canonical JSON to identify duplicates resent with different formatting."""
    return group_events_by_content(open_feeds(spark, folder)["bonus_outbox"])


def payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all outbox payment lines as typed columns, before validation or deduplication."""
    return parse_payment_lines(
        open_feeds(spark, folder)["bonus_outbox"]
    ).withColumnRenamed("order_key", "order_id")


def conform_to_schema(
    spark: SparkSession, folder: str, schema: Sequence[Field] = DELIVERY_SCHEMA
) -> DataFrame:
    """Conform each parseable delivery record to `schema`, counting its failed casts and applied defaults."""
    return conform_payloads(
        open_feeds(spark, folder)["delivery_feed"].drop("fetched_ts"), "payload", schema
    )
