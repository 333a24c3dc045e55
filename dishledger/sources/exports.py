"""Read and write document collections as JSON Lines exports."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.canonical import canonical_payload
from dishledger.functions.json_values import PAYLOAD
from dishledger.functions.sql import to_ddl, evaluate_once, literal
from dishledger.operators.conform import Field, parse_for_fields, read_fields
from dishledger.sources.documents import (
    INITIAL_DOCUMENT_WATERMARK,
    FieldNames,
    source_schema,
)
from dishledger.sources.feeds import SCHEMAS
from dishledger.storage.scratch import materialize


def write_export(documents_df: DataFrame, path: str) -> None:
    """Write one document per line to a new folder, with microsecond-precision timestamps."""
    documents_df.write.option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)


def read_export(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    watermark: datetime,
    rejects_path: str,
    source_names: FieldNames | None = None,
) -> DataFrame:
    """Read documents updated after the watermark into the declared schema, mapping fields via `source_names`.

    Each line must be exactly one document with an `object_id`, an `update_ts` and values of the
    declared types. Invalid lines are appended unchanged to the text files in `rejects_path`.
    """
    # Detect trailing content: the hash after the document parses only if the line contains nothing else.
    envelope_expr = (
        """concat('{"document":', value, ',"seal":', xxhash64(value), '}')"""
    )
    schema = literal(
        f"document struct<{source_schema(columns, source_names or {})}>, seal bigint, damage string"
    )
    options = "map('columnNameOfCorruptRecord', 'damage', 'allowSingleQuotes', 'false')"
    parse_expr = evaluate_once(
        {"parsed": f"from_json({envelope_expr}, {schema}, {options})"}
    )
    parsed_df = _read_lines(spark, path).selectExpr("value", parse_expr)
    valid_document_expr = "IF(parsed.damage IS NULL AND parsed.seal = xxhash64(value), parsed.document, NULL)"
    documents_df = parsed_df.selectExpr(
        "value AS _line",
        f"inline(array(CAST({valid_document_expr} AS struct<{to_ddl(columns)}>)))",
    )
    return _filter_and_quarantine(documents_df, watermark, rejects_path)


def read_schemaless_export(
    spark: SparkSession,
    path: str,
    id_field: str,
    timestamp_field: str,
    watermark: datetime,
    rejects_path: str,
) -> DataFrame:
    """Read documents of any schema updated after the watermark as `object_id`, `update_ts` and `object_value`.

    `object_value` is the full document as canonical JSON. Lines without a valid document, id or
    timestamp are appended unchanged to the text files in `rejects_path`.
    """
    fields = [
        Field("object_id", path=id_field),
        Field("update_ts", "timestamp_ntz", timestamp_field),
    ]
    fields_expr = evaluate_once(read_fields(PAYLOAD, fields))
    parsed_df = parse_for_fields(_read_lines(spark, path), "value", fields).selectExpr(
        "*", fields_expr
    )
    content_expr = f"IF(update_ts > {literal(watermark)}, {canonical_payload('value')}, NULL) AS object_value"
    return _filter_and_quarantine(
        parsed_df.selectExpr("object_id", "update_ts", content_expr, "value AS _line"),
        watermark,
        rejects_path,
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True).filter("trim(value) != ''")


def _filter_and_quarantine(
    documents_df: DataFrame, watermark: datetime, rejects_path: str
) -> DataFrame:
    """Return documents after the watermark and quarantine the raw `_line` of any missing an id or timestamp."""
    rejected_line_expr = (
        "IF(object_id IS NULL OR update_ts IS NULL, _line, NULL) AS _line"
    )
    flagged_df = documents_df.selectExpr("* EXCEPT (_line)", rejected_line_expr)
    materialized_df = materialize(
        flagged_df.filter(f"_line IS NOT NULL OR update_ts > {literal(watermark)}")
    )
    materialized_df.filter("_line IS NOT NULL").select("_line").write.mode(
        "append"
    ).text(rejects_path)
    return materialized_df.filter("_line IS NULL").drop("_line")


def exported_orders(
    spark: SparkSession,
    path: str,
    rejects_path: str,
    watermark: datetime = INITIAL_DOCUMENT_WATERMARK,
) -> DataFrame:
    """Read an order export as one flat row per document, preserving duplicates."""
    orders_df = read_export(spark, path, SCHEMAS["order_docs"], watermark, rejects_path)
    return orders_df.selectExpr(
        "object_id",
        "update_ts",
        "order_date",
        "final_status",
        "user_ref.id AS user_id",
        "restaurant_ref.id AS restaurant_id",
        "cost",
        "array_size(order_items) AS item_count",
        "note",
    )
