"""Change data capture (CDC) from successive full snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dishledger.operators.merge import filter_newer_rows
from dishledger.operators.timeline import Timeline, find_change_points


def detect_snapshot_changes(
    existing_df: DataFrame,
    snapshots_df: DataFrame,
    keys: Sequence[str],
    sequence_column: str,
    tracked: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return records that have a new key or whose `tracked` columns differ from the key's previous record.

    `existing_df` holds the latest change per key and has the same columns as `snapshots_df`.
    `sequence_column` is a unique number that orders both. Records at or before a key's latest change
    are ignored, so applying a snapshot is idempotent. The `previous` and `following` structs hold
    `sequence_column` and the `carry` columns of the adjacent changes.
    """
    new_records_df = filter_newer_rows(
        existing_df, snapshots_df, keys, [sequence_column]
    )
    combined_df = existing_df.selectExpr("*", "true AS _is_known").unionByName(
        new_records_df.selectExpr("*", "false AS _is_known")
    )
    changes_df = find_change_points(
        combined_df,
        Timeline.by_id(keys, sequence_column),
        tracked,
        [sequence_column, *carry],
    )
    return changes_df.filter("NOT _is_known").drop("_is_known")
