"""Surrogate keys that remain stable across loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dishledger.functions.sql import quote

DIGEST = "binary"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def hash_key_expr(*columns: str) -> str:
    """Return a SQL expression for a deterministic 128-bit hash of the business key.

    Any load can compute it without reading the table, and gets the same ID after a restart.
    64 bits are not enough: with ten billion keys, the collision probability exceeds 50%.
    """
    string_exprs = [f"CAST({quote(name)} AS string)" for name in columns]
    return (
        "unhex(md5(concat("
        + ", ".join(f"length({expr}), ':', {expr}" for expr in string_exprs)
        + ")))"
    )


def assign_surrogate_keys(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing_df`, each with an integer ID above all existing IDs.

    This is for consumers that need a bigint key. `incoming_df` must have one row per key. Partition
    p of n assigns offsets p, p + n, p + 2n and so on, so IDs never collide across tasks. Rows are
    hash-partitioned and sorted, so a retried task assigns the same IDs.
    """
    next_id = existing_df.selectExpr(
        f"coalesce(max({quote(id_column)}), 0) + 1"
    ).first()[0]
    num_partitions = int(
        incoming_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_in_partition = f"(monotonically_increasing_id() & {2**_ROW_BITS - 1})"
    id_expr = (
        f"{next_id} + {row_in_partition} * {num_partitions} + spark_partition_id()"
    )
    new_df = incoming_df.join(existing_df.select(*keys), list(keys), "left_anti")
    partitioned_df = new_df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
    return partitioned_df.selectExpr("*", f"{id_expr} AS {quote(id_column)}")
