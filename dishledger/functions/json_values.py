"""Strict parsing of JSON payloads from external sources.

* A payload is valid if the entire text is a single standard JSON object.
* Keys are case-sensitive. For duplicate keys, the last value is used.
* A number is valid if it follows JSON number syntax, quoted or unquoted, and fits the target type.
  Integer types allow no fraction or exponent; decimals are rounded half away from zero.
* A timestamp must be a valid date and time in `yyyy-MM-dd HH:mm:ss` format. `T` may replace the
  space, and up to six fractional-second digits may follow.
* Missing or invalid values are read as null and never affect other values.

Payloads are parsed into Spark's variant type. `from_json` would convert decimals through binary
floating point and discard an entire array if one element did not match the schema.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dishledger.functions.sql import evaluate_once, literal, quote

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*)"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
# Matches the start of a number that would lose precision when parsed.
INEXACT_NUMBER_PATTERN = r"-?(?:[0-9.]{38}|[0-9.]++[eE])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_COLON_PATTERN = r"\s*+:\s*+"


@dataclass(frozen=True)
class JsonValue:
    """A JSON path in a variant column, with methods that build SQL expressions for its value."""

    column: str
    path: str = "$"

    def __getitem__(self, field_path: str) -> "JsonValue":
        """Return the given field. Use dot notation for nested fields."""
        return JsonValue(
            self.column,
            self.path + "".join(f'["{name}"]' for name in field_path.split(".")),
        )

    def _get(self, data_type: str) -> str:
        return f"try_variant_get({self.column}, {literal(self.path)}, '{data_type}')"

    def _number(self, pattern: str, data_type: str) -> str:
        # Serializing a variant to JSON is much cheaper than casting it to a string.
        return _cast_if_matches(
            f"to_json({self._get('variant')})", f'"?({pattern})"?', data_type
        )

    def text(self) -> str:
        """Extract the value as text: strings unchanged, other values serialized as JSON."""
        return self._get("string")

    def read(self, data_type: str) -> str:
        """Extract the value as a string, integer, decimal or `timestamp_ntz`; null if invalid."""
        if data_type == "string":
            return self.text()
        if data_type == "timestamp_ntz":
            return _cast_if_matches(self.text(), f"({_TIMESTAMP_PATTERN})", data_type)
        if data_type.startswith("decimal"):
            return self._number(_NUMBER_PATTERN, data_type)
        if data_type in _INTEGER_TYPES:
            # A parsed 2.0 serializes as 2, so only the variant type reveals the fractional part.
            is_decimal = (
                f"startswith(schema_of_variant({self._get('variant')}), 'DECIMAL')"
            )
            return (
                f"IF({is_decimal}, NULL, {self._number(_INTEGER_PATTERN, data_type)})"
            )
        raise ValueError(f"JSON values cannot be read as {data_type}")

    def is_omitted(self) -> str:
        """Check whether the field is missing. An explicit JSON null counts as present."""
        return f"({self._get('variant')} IS NULL)"

    def is_unreadable(self, data_type: str) -> str:
        """Check whether the value is present and not JSON null, but cannot be parsed as `data_type`."""
        return f"({self.read(data_type)} IS NULL AND {self.text()} IS NOT NULL)"

    def elements(self) -> str:
        """Extract an array of variants; null if the value is not an array."""
        return self._get("array<variant>")

    def fields(self) -> str:
        """Extract a map of field names to variants; null if the value is not an object."""
        return self._get("map<string,variant>")

    def fields_of_elements(self) -> str:
        """Extract the `fields` of each array element; null if the value is not an array."""
        return self._get("array<map<string,variant>>")


# For use after `with_payload`: the parsed payload, whether it was valid, and whether numbers were quoted.
PAYLOAD = JsonValue("_payload", "$[0]")
IS_READABLE = "(_payload IS NOT NULL)"
HAS_QUOTED_NUMBERS = "(try_variant_get(_payload, '$[2]', 'boolean') IS NOT NULL)"


def with_payload(
    df: DataFrame, column: str, text_fields: Iterable[str] = (), *, exact: bool = True
) -> DataFrame:
    """Parse the JSON in `column` once per row so its fields can be selected through `PAYLOAD`.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is
    wrapped in an array and followed by its own hash as a sentinel. The hash is parsed as the
    second element only if the text contained exactly one value.

    The parser also converts numbers with an exponent or too many digits to doubles, and discards
    number formatting. Such numbers, and any in `text_fields`, are therefore quoted before parsing,
    which does not change the values read. Set `exact=False` to preserve the JSON types instead.
    """
    raw_json = quote(column)
    sentinel = f"CAST(xxhash64({raw_json}) AS string)"
    wrapped_json = f"concat('[', {raw_json}, ',', {sentinel}, ']')"
    if exact:
        field_names = "|".join(rf"\Q{name}\E" for name in text_fields) or "(?!)"
        text_field_number = f'(?:{field_names})"{_COLON_PATTERN}[-0-9]'
        inexact_number = _COLON_PATTERN + INEXACT_NUMBER_PATTERN
        precheck_pattern = literal(f'"(?:{text_field_number}|{inexact_number})')
        # Each match starts where the last ended and consumes whole strings, so string contents are never modified.
        skip_pattern = f'(?:[^"]++|(?!"{text_field_number}|{_STRING_PATTERN}{inexact_number}){_STRING_PATTERN})*+'
        next_number_pattern = literal(
            rf"\G({skip_pattern}{_STRING_PATTERN}{_COLON_PATTERN})({_NUMBER_PATTERN})"
        )
        quoted_json = f"""concat('[', regexp_replace({raw_json}, {next_number_pattern}, '$1"$2"'), ',', {sentinel}, ',true]')"""
        wrapped_json = (
            f"IF({raw_json} RLIKE {precheck_pattern}, {quoted_json}, {wrapped_json})"
        )
    parsed_expr = f"IF({raw_json} RLIKE r'^[ \\t\\r\\n]*[{{]', try_parse_json({wrapped_json}), NULL)"
    validated_expr = (
        f"IF(try_variant_get(_parsed, '$[1]', 'string') = {sentinel}, _parsed, NULL)"
    )
    return df.selectExpr("*", evaluate_once({"_parsed": parsed_expr})).selectExpr(
        "* EXCEPT (_parsed)", evaluate_once({PAYLOAD.column: validated_expr})
    )


def json_type(variant_type: str) -> str:
    """Map a `schema_of_variant` result to its JSON type: string, number, boolean, null, object or array."""
    return f"""CASE substring_index({variant_type}, '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    """Cast the capture group to `data_type`. Without a full match, the group is empty and casts to null."""
    return f"try_cast(regexp_extract({text}, r'^{pattern}\\z') AS {data_type})"
