"""Canonical JSON serialization, so that equal content produces identical strings.

Keys are sorted recursively by code point, array order and nulls are preserved, non-ASCII
characters are not escaped, and there is no whitespace between tokens.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from dishledger.functions.json_values import (
    HAS_QUOTED_NUMBERS,
    INEXACT_NUMBER_PATTERN,
    IS_READABLE,
    PAYLOAD,
)
from dishledger.functions.sql import quote

# Variant serialization is canonical except in two edge cases. Numbers with an exponent or about
# 38 digits become doubles, and keys are sorted by UTF-16 code unit, which misorders U+E000 to U+FFFF
# relative to supplementary characters. JSON that may contain either takes the slower, exact path.
_NEEDS_EXACT_SERIALIZATION_PATTERN = (
    r"[:,\[]\s*+" + INEXACT_NUMBER_PATTERN + r"|[\x{E000}-\x{FFFF}]|\\u[eEfF]"
)
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|[-0-9][-+.0-9eE]*+'
# Numbers whose decimal exponent exceeds this in absolute value are written in scientific notation.
_MAX_PLAIN_DIGITS = 40


def canonical_payload(column: str) -> str:
    """Return SQL for the canonical JSON of `column`, which is null if unparseable. Apply `with_payload` first."""
    json_expr = quote(column)
    needs_exact_path = f"{HAS_QUOTED_NUMBERS} OR {json_expr} RLIKE r'{_NEEDS_EXACT_SERIALIZATION_PATTERN}'"
    return f"IF({IS_READABLE} AND ({needs_exact_path}), {_serialize_exact(json_expr)}, {PAYLOAD.text()})"


def with_row_json(df: DataFrame, output_col: str) -> DataFrame:
    """Add a column containing the whole row as canonical JSON, with timestamps truncated to seconds."""
    options = (
        "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss')"
    )
    return df.to(_sort_struct_fields(df.schema)).selectExpr(
        "*", f"to_json(struct(*), {options}) AS {quote(output_col)}"
    )


def _sort_struct_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = sorted(data_type.fields, key=lambda field: field.name)
        return StructType(
            [
                StructField(field.name, _sort_struct_fields(field.dataType))
                for field in fields
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_sort_struct_fields(data_type.elementType))
    return data_type


def _serialize_exact(json_expr: str) -> str:
    """Normalize numbers and round-trip them through the variant as strings tagged with the input's MD5 hash."""
    marker = f"md5({json_expr})"
    # JSON has no raw control characters, so chr(1) is a safe placeholder for the marker until the tokens are joined.
    quote_number = f"""t -> IF(t RLIKE '^[-0-9]', concat('"', chr(1), {_normalize_number("t")}, '"'), t)"""
    tokens = f"transform(regexp_extract_all({json_expr}, r'{_TOKEN_PATTERN}', 0), {quote_number})"
    unescaped = (
        f"to_json(try_parse_json(replace(array_join({tokens}, ''), chr(1), {marker})))"
    )
    return f"""regexp_replace({_sort_by_code_point(unescaped)}, concat('"', {marker}, '([^"]*)"'), '$1')"""


def _sort_by_code_point(json_expr: str) -> str:
    """Sort keys by code point, temporarily prefixing U+E000 to U+FFFF with U+D7FF so they sort before surrogates."""
    prefix = chr(0xD7FF)
    prefixed = rf"regexp_replace({json_expr}, r'[{prefix}\x{{E000}}-\x{{FFFF}}]', '{prefix}$0')"
    return f"regexp_replace(to_json(try_parse_json({prefixed})), '{prefix}(.)', '$1')"


def _normalize_number(token: str) -> str:
    """Return SQL for a numeric token's canonical form, derived by decomposing it as 0.`digits` * 10^`point`."""
    mantissa_digits = f"translate(regexp_extract({token}, '^[^eE]*', 0), '-.', '')"
    scale = f"length(regexp_extract({token}, '[.]([0-9]+)'))"
    exponent = f"IF({token} RLIKE '[eE]', try_cast(regexp_extract({token}, '[eE](.*)') AS bigint), 0)"
    point_position = f"try_add({exponent}, length(trim(LEADING '0' FROM {mantissa_digits})) - {scale})"
    parts = f"struct(trim(BOTH '0' FROM {mantissa_digits}) AS digits, {point_position} AS point)"
    formatted = f"""IF(n.digits = '', '0', concat(IF(startswith({token}, '-'), '-', ''), CASE
        WHEN n.point NOT BETWEEN -{_MAX_PLAIN_DIGITS} AND {_MAX_PLAIN_DIGITS} THEN concat('0.', n.digits, 'e', n.point)
        WHEN n.point <= 0 THEN concat('0.', repeat('0', int(-n.point)), n.digits)
        WHEN n.point >= length(n.digits) THEN rpad(n.digits, int(n.point), '0')
        ELSE concat(left(n.digits, int(n.point)), '.', substr(n.digits, int(n.point) + 1)) END))"""
    return f"coalesce(transform(array({parts}), n -> {formatted})[0], {token})"
