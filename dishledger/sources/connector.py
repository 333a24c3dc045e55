"""Read document collections through a Spark data source, such as a document store connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.canonical import with_row_json
from dishledger.functions.sql import quote
from dishledger.operators.incremental import filter_after_watermark


@dataclass(frozen=True)
class Connector:
    """A data source format and the reader options that identify one collection."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    def read_changed(
        self,
        spark: SparkSession,
        id_field: str,
        timestamp_field: str,
        watermark: datetime,
    ) -> DataFrame:
        """Read documents updated after `watermark` as `object_id`, `update_ts` and `object_value` (all fields as JSON).

        The filter is pushed down to sources that support predicate pushdown.
        """
        documents = filter_after_watermark(
            spark.read.format(self.format).options(**self.options).load(),
            timestamp_field,
            watermark,
        )
        return with_row_json(documents, "_document").selectExpr(
            f"CAST({quote(id_field)} AS string) AS object_id",
            f"CAST({quote(timestamp_field)} AS timestamp_ntz) AS update_ts",
            "_document AS object_value",
        )
