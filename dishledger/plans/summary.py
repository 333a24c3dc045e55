"""Run summaries, with one row per load or table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.sql import Value, literal, quote_all
from dishledger.operators.conform import conform_columns


def build_summary_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Build a DataFrame from a run's precomputed counts and watermarks."""
    values_sql = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return conform_columns(
        spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS summary({quote_all(columns)})"
        ),
        columns,
    )
