"""Skew-resistant window operations that spread each key's ordered rows across tasks.

A standard window sorts each key in a single task. Here a key's rows are partitioned into slices
by time or id range. The window runs within each slice, and a second window over a few rows
per slice propagates state across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.sql import quote, quote_all
from dishledger.functions.times import HOUR, MICROSECOND, epoch_micros

_SLICES_PER_SLICE = 1024


@dataclass(frozen=True)
class Timeline:
    """A window specification: partition keys, sort order and an expression that assigns rows to slices.

    The key and order columns must not be null, and `slice_of` must be non-decreasing in sort order.
    When `levels` is greater than 1, running aggregates also slice the per-slice totals.
    """

    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    slice_of: str
    levels: int = 1

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        ts_column: str,
        *tiebreakers: str,
        width: timedelta = HOUR,
    ) -> "Timeline":
        """Create a timeline ordered by `ts_column`, then by `tiebreakers`, with slices of duration `width`."""
        return cls(
            tuple(keys),
            (ts_column, *tiebreakers),
            f"{epoch_micros(quote(ts_column))} div {width // MICROSECOND}",
        )

    @classmethod
    def by_id(
        cls, keys: Sequence[str], id_column: str, width: int = 2**20
    ) -> "Timeline":
        """Create a timeline ordered by a unique integer, with up to `width` rows per slice. Sparse ids yield many slices."""
        return cls(
            tuple(keys), (id_column,), f"{quote(id_column)} div {width}", levels=2
        )

    def of_slices(self, slice_column: str) -> "Timeline":
        """Return the timeline for an aggregate with one row per slice."""
        return Timeline(
            self.keys,
            (slice_column,),
            f"{quote(slice_column)} div {_SLICES_PER_SLICE}",
            self.levels - 1,
        )

    def window(self, frame: str = "") -> str:
        """Build an OVER clause partitioned by key and slice, or by key alone when `levels` is 0."""
        partition_columns = (*self.keys, "_slice") if self.levels else self.keys
        partition_clause = (
            f"PARTITION BY {quote_all(partition_columns)}" if partition_columns else ""
        )
        return f"OVER ({partition_clause} ORDER BY {quote_all(self.order_by)} {frame})"

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the `_slice` column that `window` partitions by."""
        return df.selectExpr("*", f"{self.slice_of} AS _slice")


def find_change_points(
    df: DataFrame, timeline: Timeline, tracked: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose `tracked` columns differ from the previous row.

    Comparisons are null-safe. The `previous` and `following` structs hold the `carry` columns of
    the key's adjacent change points, and are null where there is none.
    """
    window = timeline.window()
    tracked_struct = f"struct({quote_all(tracked)})"
    carry_struct = f"struct({quote_all(carry)})"
    columns = [quote(name) for name in df.columns]
    slice_changes_df = (
        timeline.sliced(df)
        .selectExpr(
            "*", f"{tracked_struct} <=> lag({tracked_struct}) {window} AS _repeats"
        )
        .filter("NOT _repeats")
        .selectExpr(
            "* EXCEPT (_repeats)",
            f"lag({carry_struct}) {window} AS previous",
            f"lead({carry_struct}) {window} AS following",
            f"row_number() {window} AS _position",
        )
    )
    # A slice's first row may duplicate the previous slice's last row, making its second row the first change.
    # Only the first, second and last rows depend on other slices, so move them into one null slice per key.
    return (
        slice_changes_df.selectExpr(
            "* EXCEPT (_slice)",
            "IF(_position <= 2 OR following IS NULL, NULL, _slice) AS _slice",
        )
        .selectExpr(
            "*",
            f"_position = 1 AND {tracked_struct} <=> lag({tracked_struct}) {window} AS _repeats",
        )
        .filter("NOT _repeats")
        .selectExpr(
            *columns,
            f"IF(_position <= 2, lag({carry_struct}) {window}, previous) AS previous",
            f"coalesce(following, lead({carry_struct}) {window}) AS following",
        )
    )


def with_running_aggregate(
    df: DataFrame,
    timeline: Timeline,
    output_column: str,
    aggregate: Literal["sum", "max"],
    value_expr: str,
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add `output_column` with the running sum or maximum of `value_expr` per key.

    `df` is read twice, so it should be cheap to compute or materialized.
    """
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if include_current else '1 PRECEDING'}"
    if timeline.levels == 0:
        return df.selectExpr(
            "*",
            f"{aggregate}({value_expr}) {timeline.window(frame)} AS {quote(output_column)}",
        )
    sliced_df = timeline.sliced(df)
    slice_totals_df = sliced_df.groupBy(*timeline.keys, F.expr("_slice AS _step")).agg(
        F.expr(f"{aggregate}({value_expr}) AS _total")
    )
    running_totals_df = with_running_aggregate(
        slice_totals_df,
        timeline.of_slices("_step"),
        "_earlier",
        aggregate,
        "_total",
        include_current=False,
    )
    preceding_totals_df = running_totals_df.selectExpr(
        *map(quote, timeline.keys), "_step AS _slice", "_earlier AS _before"
    )
    combined_expr = (
        "greatest(_before, _within)"
        if aggregate == "max"
        else "coalesce(_before + _within, _before, _within)"
    )
    return (
        sliced_df.selectExpr(
            "*", f"{aggregate}({value_expr}) {timeline.window(frame)} AS _within"
        )
        .join(preceding_totals_df, [*timeline.keys, "_slice"], "left")
        .selectExpr(
            *map(quote, df.columns), f"{combined_expr} AS {quote(output_column)}"
        )
    )
