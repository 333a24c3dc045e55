"""Helpers for rendering Python names and values as Spark SQL."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | int | float | Decimal | date | datetime | None


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Datetimes use `TIMESTAMP_NTZ`, so the session time zone has no effect."""
    match value:
        case None:
            return "NULL"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case Decimal():
            return f"{value:f}"
        case float():
            return f"({value!r}D)"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def as_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased `selectExpr` arguments from a mapping of column names to expressions."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def as_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Like `as_select_exprs`, but return `Column` objects for methods that require them, such as `agg`."""
    return [F.expr(select_expr) for select_expr in as_select_exprs(expressions)]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quote(name)} {data_type}" for name, data_type in columns.items()
    )


def evaluate_once(expressions: Mapping[str, str]) -> str:
    """Build a single select expression that evaluates each of the given columns once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, so a payload would
    be reparsed for every predicate on its fields. Wrapping the expressions in a generator that
    emits exactly one row blocks the pushdown.
    """
    return f"inline(array(struct({', '.join(as_select_exprs(expressions))})))"
