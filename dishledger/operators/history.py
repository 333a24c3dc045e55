"""SCD Type 2 history: one row per version of a key, valid from `active_from` to `active_to` inclusive."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from dishledger.functions.sql import literal, quote, quote_all
from dishledger.functions.times import MICROSECOND, interval
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import earliest_per_key, filter_newer_rows
from dishledger.operators.timeline import (
    Timeline,
    find_change_points,
    with_running_aggregate,
)

# Sentinel `active_to` value that marks the current version.
OPEN_END = datetime(2099, 12, 31)
IS_OPEN = f"(active_to = {literal(OPEN_END)})"


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(IS_OPEN)


def build_history(
    versions: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from `versions`, which must have one row per key and `active_from`.

    A version opens a new row if it is the first for its key or if a `tracked` column changes, even
    back to an earlier value. Each row ends one microsecond before the next one starts.
    """
    changes = find_change_points(
        versions, Timeline.by_time(keys, "active_from"), tracked, carry=["active_from"]
    )
    active_to = f"coalesce(following.active_from - {interval(MICROSECOND)}, {literal(OPEN_END)}) AS active_to"
    return changes.selectExpr(*map(quote, versions.columns), active_to)


def history_changes(
    history: DataFrame, versions: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert, by key and `active_from`, to extend a stored history with new versions.

    The result contains the current rows being closed and the new rows being inserted. Closed rows
    are never modified, and versions that are not newer than their key's current row are ignored,
    so applying a batch is idempotent.
    """
    current_df = get_current_versions(history).select(*versions.columns)
    newer_df = filter_newer_rows(current_df, versions, keys, ["active_from"])
    combined_df = current_df.selectExpr("*", "true AS _is_stored").unionByName(
        newer_df.selectExpr("*", "false AS _is_stored")
    )
    return (
        build_history(combined_df, keys, tracked)
        .filter(f"NOT (_is_stored AND {IS_OPEN})")
        .drop("_is_stored")
    )


def refitted_history(
    history: DataFrame, versions: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert to reconcile a stored history with `versions`, including late-arriving ones.

    `versions` must contain every version of the affected keys. A stored row keeps its `active_from`
    even if a late-arriving version makes it redundant, because other tables reference its ID.
    """
    stored_versions = versions.join(history, [*keys, "active_from"], "left_semi")
    retained_versions = (
        build_history(versions, keys, tracked)
        .drop("active_to")
        .unionByName(stored_versions)
        .distinct()
    )
    return (
        build_history(retained_versions, keys, ["active_from"])
        .select(*history.columns)
        .subtract(history)
    )


def get_single_version_changes(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Compute `history_changes` for a batch with one version per key, using a join instead of a sort."""
    version_expr = f"struct({quote_all(batch.columns)})"
    current_df = get_current_versions(history).selectExpr(
        *map(quote, keys), f"{version_expr} AS _open"
    )
    is_unchanged = " AND ".join(
        f"{name} <=> _open.{name}" for name in map(quote, tracked)
    )
    changed_df = lookup(batch, current_df, keys).filter(
        f"_open IS NULL OR active_from > _open.active_from AND NOT ({is_unchanged})"
    )
    stack_expr = f"stack(2, {version_expr}, {literal(OPEN_END)}, _open, active_from - {interval(MICROSECOND)})"
    upserts = changed_df.selectExpr(f"{stack_expr} AS (version, active_to)")
    return upserts.filter("version IS NOT NULL").select("version.*", "active_to")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    ts_column: str,
    output_column: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column`, a struct of `active_from` and `columns` from the version valid at each row's `ts_column`.

    The struct is null before a key's first version. Rows and versions are unioned into one timeline
    and the latest version is forward-filled, which avoids a join explosion for keys with many of
    both. Both inputs are read twice.
    """
    version_expr = f"struct({quote_all(['active_from', *columns])}) AS _version"
    versions = history.selectExpr(
        *map(quote, keys), "active_from AS _at", "false AS _is_row", version_expr
    )
    probe_df = df.selectExpr("*", f"{quote(ts_column)} AS _at", "true AS _is_row")
    combined_df = probe_df.unionByName(versions, allowMissingColumns=True)
    filled_df = with_running_aggregate(
        combined_df,
        Timeline.by_time(keys, "_at", "_is_row"),
        output_column,
        "max",
        "_version",
    )
    return filled_df.filter("_is_row").drop("_at", "_is_row", "_version")


def backdate_first_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a backdated copy of each key's first version, so that `as_of_join` also matches all earlier timestamps."""
    first_versions = earliest_per_key(history, keys, ["active_from"])
    return history.unionByName(
        first_versions.selectExpr(
            "* EXCEPT (active_from)", f"{literal(datetime.min)} AS active_from"
        )
    )
