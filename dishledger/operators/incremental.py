"""Select rows for incremental loads using a high watermark."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from dishledger.functions.sql import literal, quote

Watermark = int | datetime


@dataclass(frozen=True)
class Increment:
    """The rows after a watermark, their count and minimum value, and the watermark to save once they are written."""

    rows: DataFrame
    count: int
    first: Watermark | None
    next_mark: Watermark | None


def filter_after_watermark(
    df: DataFrame, column: str, watermark: Watermark | None
) -> DataFrame:
    """Return the rows strictly after the watermark, or all rows if it is None.

    The watermark is inlined as a literal to allow predicate pushdown.
    """
    return (
        df
        if watermark is None
        else df.filter(f"{quote(column)} > {literal(watermark)}")
    )


def compute_increment(
    df: DataFrame, column: str, watermark: Watermark | None
) -> Increment:
    """Compute the increment after the watermark, scanning only `column`. With no new rows, the watermark is unchanged.

    The rows are also bounded by the next watermark. Rows added to a live source in the meantime
    are left for the next run, so the written data matches the saved watermark.
    """
    pending_df = filter_after_watermark(df, column, watermark)
    count, min_value, max_value = pending_df.selectExpr(
        "count(*)", f"min({quote(column)})", f"max({quote(column)})"
    ).first()
    if max_value is None:
        return Increment(pending_df.limit(0), 0, None, watermark)
    return Increment(
        pending_df.filter(f"{quote(column)} <= {literal(max_value)}"),
        count,
        min_value,
        max_value,
    )
