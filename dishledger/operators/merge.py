"""Key-based merge operators: deduplicate rows and apply a batch of changes to a target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dishledger.functions.sql import quote, quote_all
from dishledger.operators.lookup import lookup


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_expr: str, n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows per key by the SQL `order_expr`, with a 1-based rank in `rank_column`.

    Spark applies a limit on `row_number` to each input partition before the shuffle, so a hot
    key shuffles at most `n` rows per partition.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {quote_all(keys)} ORDER BY {order_expr}) AS {quote(rank_column)}"
    return df.selectExpr("*", rank_expr).filter(f"{quote(rank_column)} <= {n}")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exempt: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values.

    Rows matching the `exempt` predicate pass through and never replace another row. This lets
    a load retain its invalid rows in the same pass.
    """
    order_expr = ", ".join(f"{quote(name)} DESC" for name in order_by)
    if exempt is None:
        return top_per_key(df, keys, order_expr, 1, "_rank").drop("_rank")
    tagged_df = df.selectExpr(
        "*", f"IF({exempt}, struct({quote_all(order_by)}), NULL) AS _apart"
    )
    return top_per_key(tagged_df, [*keys, "_apart"], order_expr, 1, "_rank").drop(
        "_rank", "_apart"
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest `order_by` values."""
    order_expr = ", ".join(f"{quote(name)} NULLS LAST" for name in order_by)
    return top_per_key(df, keys, order_expr, 1, "_rank").drop("_rank")


def upsert(target: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target with matching rows replaced by the batch and new keys inserted. Nothing is deleted."""
    return target.join(batch_df.select(*keys), list(keys), "left_anti").unionByName(
        batch_df
    )


def get_rows_to_insert(
    target: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one batch row per key missing from the target, for an insert-only merge (first write wins).

    The batch is deduplicated by key, keeping the smallest `order_by` values. Without `order_by`
    the batch must already have one row per key.
    """
    deduplicated_df = (
        earliest_per_key(batch_df, keys, order_by) if order_by else batch_df
    )
    return deduplicated_df.join(target.select(*keys), list(keys), "left_anti")


def compute_upsert_changes(
    target: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert, each with an `action` of inserted, updated or unchanged.

    The batch is deduplicated by key, keeping the greatest `order_by` values. Matched target rows
    take `update_columns` from the batch, including nulls, and keep their other columns.
    A row counts as updated if any of `update_columns` outside `order_by` differs.
    """
    value_columns = [name for name in target.columns if name not in keys]
    existing_df = target.selectExpr(
        *map(quote, keys), f"struct({quote_all(value_columns)}) AS _stored"
    )
    compare_columns = [quote(name) for name in update_columns if name not in order_by]
    is_unchanged = (
        " AND ".join(f"{name} <=> _stored.{name}" for name in compare_columns) or "true"
    )
    merge_exprs = [
        (
            column
            if name in update_columns
            else f"IF(_stored IS NULL, {column}, _stored.{column}) AS {column}"
        )
        for name, column in zip(value_columns, map(quote, value_columns))
    ]
    action_expr = f"CASE WHEN _stored IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action"
    joined_df = latest_per_key(batch_df, keys, order_by).join(
        existing_df, list(keys), "left"
    )
    return joined_df.selectExpr(*map(quote, keys), *merge_exprs, action_expr)


def filter_newer_rows(
    target: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exempt: str = "false",
) -> DataFrame:
    """Return batch rows with a new key or greater `order_by` values than the matching target row.

    Merging only these rows makes a load idempotent and independent of arrival order. Rows
    matching the `exempt` predicate are always kept.
    """
    version_expr = f"struct({quote_all(order_by)})"
    existing_df = target.selectExpr(*map(quote, keys), f"{version_expr} AS _stored")
    return (
        lookup(batch_df, existing_df, keys)
        .filter(f"_stored IS NULL OR {version_expr} > _stored OR {exempt}")
        .drop("_stored")
    )
