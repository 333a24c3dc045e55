"""Pushdown predicates built from a batch's keys, so that scans of sorted Parquet skip most of a table.

Ids and dates increase over time, so a batch contains the newest values plus a few late arrivals.
The lowest values are listed explicitly, and a single open-ended range covers the rest.
"""

from datetime import timedelta
from itertools import groupby

from pyspark.sql import DataFrame

from dishledger.functions.sql import Value, literal, quote
from dishledger.functions.times import MICROSECOND, micros_of

MAX_IN_LIST_VALUES = 256
MAX_LISTED_DAYS = 32
# Over-fetch factor: how often values can repeat before finding the lowest distinct ones needs a shuffle.
_REPEAT_FACTOR = 16


def build_pruning_predicate(
    batch_df: DataFrame, column: str, named: int = MAX_IN_LIST_VALUES
) -> str:
    """Build a predicate that matches every non-null value of `column` in the batch."""
    literals = list(
        map(literal, _get_lowest_distinct_values(batch_df, column, named + 1))
    )
    quoted_column = quote(column)
    if not literals:
        return "false"
    return " OR ".join(
        [
            f"{quoted_column} IN ({', '.join(literals[:named])})",
            *(f"{quoted_column} >= {lower_bound}" for lower_bound in literals[named:]),
        ]
    )


def build_day_pruning_predicate(
    batch_df: DataFrame, day_column: str, micros_expr: str, named: int = MAX_LISTED_DAYS
) -> str:
    """Build a predicate on an `epoch_micros` expression that matches every timestamp on the batch's days."""
    day_starts = list(
        map(micros_of, _get_lowest_distinct_values(batch_df, day_column, named + 1))
    )
    micros_per_day = timedelta(days=1) // MICROSECOND
    day_predicates = [
        f"{micros_expr} >= {start} AND {micros_expr} < {start + micros_per_day}"
        for start in day_starts[:named]
    ]
    return (
        " OR ".join(
            [
                *day_predicates,
                *(
                    f"{micros_expr} >= {lower_bound}"
                    for lower_bound in day_starts[named:]
                ),
            ]
        )
        or "false"
    )


def _get_lowest_distinct_values(
    batch_df: DataFrame, column: str, n: int
) -> list[Value]:
    """Return the `n` lowest distinct values. Only heavily duplicated values need a shuffle, so it stays small."""
    values_df = batch_df.selectExpr(f"{quote(column)} AS value").dropna()
    rows = values_df.orderBy("value").limit(n * _REPEAT_FACTOR).collect()
    distinct_values = [value for (value,), _ in groupby(rows)]
    if len(distinct_values) >= n or len(rows) < n * _REPEAT_FACTOR:
        return distinct_values[:n]
    return [
        value for (value,) in values_df.distinct().orderBy("value").limit(n).collect()
    ]
