"""Coerce columns and JSON payloads to a declared schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dishledger.functions.json_values import (
    IS_READABLE,
    PAYLOAD,
    JsonValue,
    with_payload,
)
from dishledger.functions.sql import Value, evaluate_once, literal, quote


@dataclass(frozen=True)
class Field:
    """A column extracted from JSON. `path` is dot-separated and defaults to `name`; `default` fills a missing field."""

    name: str
    data_type: str = "string"
    path: str | None = None
    default: Value = None

    def within(self, parent: JsonValue) -> JsonValue:
        """Return the JSON value at this field's path in `parent`."""
        return parent[self.path or self.name]

    def read(self, parent: JsonValue) -> str:
        """Return a SQL expression for the typed value. An explicit JSON null stays null even if there is a default."""
        value = self.within(parent)
        if self.default is None:
            return value.read(self.data_type)
        default_expr = f"CAST({literal(self.default)} AS {self.data_type})"
        return f"IF({value.is_omitted()}, {default_expr}, {value.read(self.data_type)})"


def read_fields(parent: JsonValue, fields: Sequence[Field]) -> dict[str, str]:
    """Return a SQL expression for each field's typed value, keyed by column name."""
    return {field.name: field.read(parent) for field in fields}


def parse_for_fields(df: DataFrame, column: str, fields: Sequence[Field]) -> DataFrame:
    """Parse the JSON in `column` using `with_payload`, so that `fields` can be extracted losslessly."""
    string_paths = (
        field.path or field.name for field in fields if field.data_type == "string"
    )
    return with_payload(df, column, [path.rpartition(".")[2] for path in string_paths])


def conform_payloads(df: DataFrame, column: str, fields: Sequence[Field]) -> DataFrame:
    """Replace the JSON in `column` with typed columns, dropping rows whose payload cannot be parsed.

    `failed_casts` counts the values that were present but could not be cast, and so became
    null. `defaults_used` counts the missing fields that were filled with their default.
    """
    cast_failures = [
        field.within(PAYLOAD).is_unreadable(field.data_type)
        for field in fields
        if field.data_type != "string"
    ]
    defaults_used = [
        field.within(PAYLOAD).is_omitted()
        for field in fields
        if field.default is not None
    ]
    exprs = {
        **read_fields(PAYLOAD, fields),
        "failed_casts": _count_true(cast_failures),
        "defaults_used": _count_true(defaults_used),
    }
    passthrough_columns = [quote(name) for name in df.columns if name != column]
    return (
        parse_for_fields(df, column, fields)
        .filter(IS_READABLE)
        .selectExpr(*passthrough_columns, evaluate_once(exprs))
    )


def conform_columns(
    df: DataFrame,
    schema: Mapping[str, str],
    defaults: Mapping[str, Value] | None = None,
) -> DataFrame:
    """Select exactly the columns in `schema`, in order, cast to their declared types.

    A missing column is filled with its default, or raises `ValueError` if it has none. Nulls in
    existing columns are preserved. An invalid cast fails the job in ANSI mode.
    """
    input_columns, defaults = set(df.columns), defaults or {}
    if missing := [
        name for name in schema if name not in input_columns and name not in defaults
    ]:
        raise ValueError(
            f"columns are missing and have no default: {', '.join(missing)}"
        )
    return df.selectExpr(
        *(
            f"CAST({quote(name) if name in input_columns else literal(defaults[name])} AS {data_type}) AS {quote(name)}"
            for name, data_type in schema.items()
        )
    )


def _count_true(conditions: Sequence[str]) -> str:
    return " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0"
