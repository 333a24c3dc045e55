"""Database-style constraint checks for DataFrames: not-null, range, uniqueness and foreign key."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.sql import Value, literal, quote, quote_all
from dishledger.operators.lookup import lookup

# The column that holds a row's rejection reason. It is null for valid rows.
REASON_COLUMN = "reason"
IS_FLAGGED = f"({REASON_COLUMN} IS NOT NULL)"


class OnViolation(Enum):
    """How a load handles constraint violations: fail, or quarantine the invalid rows."""

    STOP = "stop"
    SET_ASIDE = "set-aside"


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint and the load is configured to fail."""


@dataclass(frozen=True)
class Rule:
    """A row-level constraint on one column. As with SQL's CHECK, a row passes unless `broken_if` is true.

    `value` is the SQL expression that a range rule compares with its bounds.
    """

    column: str
    problem: str
    broken_if: str
    value: str = "NULL"

    @property
    def reason(self) -> str:
        """The rejection reason stored with a row that violates the rule."""
        return f"{self.column} {self.problem}"


def required(*columns: str) -> tuple[Rule, ...]:
    """Build a not-null rule for each column."""
    return tuple(Rule(name, "is missing", f"{quote(name)} IS NULL") for name in columns)


def not_negative(*columns: str) -> tuple[Rule, ...]:
    """Build a rule for each column that rejects negative values."""
    return tuple(
        Rule(name, "is negative", f"{quote(name)} < 0", quote(name)) for name in columns
    )


def within(column: str, low: Value, high: Value, measure: str | None = None) -> Rule:
    """Build an inclusive range rule for `column`, or for the SQL function `measure` applied to it."""
    value = f"{measure}({quote(column)})" if measure else quote(column)
    message = f"{f'has a {measure}' if measure else 'is'} outside {low} to {high}"
    return Rule(
        column,
        message,
        f"({value} < {literal(low)} OR {value} > {literal(high)})",
        value,
    )


def build_validity_condition(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate that is true for rows that violate none of the rules."""
    return f"(NOT coalesce({' OR '.join(rule.broken_if for rule in rules) or 'false'}, false))"


def flag_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set `reason` from the first rule that each row violates, preserving any existing reason."""
    if not rules and REASON_COLUMN in df.columns:
        return df
    when_clauses = " ".join(
        f"WHEN {rule.broken_if} THEN {literal(rule.reason)}" for rule in rules
    )
    return _set_reason(
        df, f"CASE {when_clauses} END" if rules else "CAST(NULL AS string)"
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set `reason` on every row whose key is duplicated among the rows not yet flagged."""
    df = flag_violations(df, ())
    duplicate_keys = find_duplicate_keys(df.filter(f"NOT {IS_FLAGGED}"), keys)
    reason = literal(f"{', '.join(keys)} is not unique")
    return _set_reason(
        lookup(df, duplicate_keys, keys), f"IF(occurrences > 1, {reason}, NULL)"
    ).drop("occurrences")


def _set_reason(df: DataFrame, reason: str) -> DataFrame:
    return df.withColumn(
        REASON_COLUMN,
        F.expr(
            f"coalesce({REASON_COLUMN}, {reason})"
            if REASON_COLUMN in df.columns
            else reason
        ),
    )


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, with the rule's column in `field_name` and its `bad_value`."""
    rule_results = ", ".join(
        f"struct({rule.broken_if} AS _is_broken, {literal(rule.column)} AS field_name, {rule.value} AS bad_value)"
        for rule in rules
    )
    invalid_df = df.filter(f"NOT {build_validity_condition(rules)}")
    return (
        invalid_df.selectExpr("*", f"inline(array({rule_results}))")
        .filter("_is_broken")
        .drop("_is_broken")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in `occurrences`. Keys that contain a null are ignored."""
    key_counts = (
        df.filter(build_validity_condition(required(*keys)))
        .groupBy(*keys)
        .agg(F.expr("count(*) AS occurrences"))
    )
    return key_counts.filter("occurrences > 1")


def find_orphan_keys(
    child_df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return foreign keys missing from `parent_df`, with `child_rows` counted by key and the `per` columns.

    Keys that contain a null reference no parent, so they are not treated as orphans.
    """
    child_keys = (
        child_df.filter(build_validity_condition(required(*keys)))
        .groupBy(*per, *keys)
        .agg(F.expr("count(*) AS child_rows"))
    )
    return child_keys.join(parent_df.select(*keys).distinct(), list(keys), "left_anti")


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with a few example rows if `violations` is not empty."""
    examples = violations.selectExpr(
        f"left(to_json(struct({quote_all(violations.columns)})), 500)"
    ).take(3)
    if examples:
        raise ConstraintViolation(
            f"{message}, for example: " + "; ".join(row[0] for row in examples)
        )
