"""Skew-tolerant many-to-one lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dishledger.functions.sql import quote


def lookup(
    df: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `dimension` that has one row per key, tolerating skewed join keys.

    Spark broadcasts the dimension if it is small enough, and otherwise AQE splits the skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which is not the
    case for a dimension just grouped by the join key. `greatest(key, key)` preserves the key's
    value but hides its partitioning from the planner, forcing a separate shuffle of the dimension.
    """
    select_exprs = [
        (
            f"greatest({quote(name)}, {quote(name)}) AS {quote(name)}"
            if name in join_keys
            else quote(name)
        )
        for name in dimension.columns
    ]
    return df.join(dimension.selectExpr(*select_exprs), list(join_keys), how)
