"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishledger.storage.scratch import materialize

# Join key that identifies a document without carrying its text. `variant` distinguishes texts that share an id.
DOCUMENT_KEY = {"doc_id": "CAST(doc_id AS bigint)", "variant": "hash(text)"}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def annotate(
    df: DataFrame,
    annotations_df: DataFrame,
    join_keys: Mapping[str, str],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `annotations_df` to `df` and add the columns returned by `build_columns`.

    `build_columns` receives the matching annotation as a struct, which is null for unmatched rows.
    `join_keys` maps key columns of `annotations_df` to expressions over `df`, and the join is null-safe.
    The annotation columns are packed into one struct, so their names cannot collide with those of `df`.
    This also gives each side its own shuffle, which Spark needs in order to split a skewed key.
    """
    temp_name = f"{temp_column_name(df)}finding"
    annotation = F.col(temp_name)
    join_conditions = [
        F.expr(expression).eqNullSafe(annotation[key])
        for key, expression in join_keys.items()
    ]
    joined_df = df.join(
        annotations_df.select(F.struct("*").alias(temp_name)), join_conditions, "left"
    )
    return joined_df.withColumns(dict(build_columns(annotation))).drop(temp_name)


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given fields of a struct as top-level columns."""
    temp_name = temp_column_name(df)
    return (
        df.withColumn(temp_name, struct)
        .withColumns({field: F.col(temp_name)[field] for field in fields})
        .drop(temp_name)
    )


def with_prefix_sum(
    df: DataFrame, sort_key: Column, value_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with the exclusive prefix sum of `value_col` added as `before`, along with the grand total.

    Each range partition is summed in its own task, and only one total per partition is collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(sort_key).withColumn("range", F.spark_partition_id())
    )
    sums = dict(partitioned_df.groupBy("range").sum(value_col).collect())
    offsets = list(
        accumulate(
            (sums.get(index, 0) for index in range(max(sums, default=0) + 1)), initial=0
        )
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[range]")
    window = (
        Window.partitionBy("range")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.withColumn(
            "before", offset + F.sum(value_col).over(window) - F.col(value_col)
        ).drop("range"),
        offsets[-1],
    )
