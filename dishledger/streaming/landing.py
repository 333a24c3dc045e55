"""Stream files from a landing directory, and replay feeds through one.

A landing directory has one subdirectory per feed, which receives fully written Parquet files.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dishledger.functions.sql import to_ddl, literal
from dishledger.session import run_concurrently
from dishledger.sources.feeds import SCHEMAS, Feeds
from dishledger.storage.files import Folder
from dishledger.storage.scratch import (
    compressed_writer,
    scratch_scope,
    create_temporary_folder,
)
from dishledger.storage.spec import TableSpec
from dishledger.warehouse.layers import Warehouse

# Per-feed micro-batch size limit for processing a backlog after downtime. Files are picked up
# in no particular order, so every merge must give the same result regardless of arrival order.
MAX_BATCH_BYTES = 64 * 2**30
REPLAY_BATCHES = 3


def read_landed(
    spark: SparkSession, landing_dir: str, feed: str, max_bytes: int | None = None
) -> DataFrame:
    """Read a feed's landing directory as a stream, using the feed's declared schema."""
    # By default, Spark ignores a file that is a week older than the newest one.
    reader = spark.readStream.schema(to_ddl(SCHEMAS[feed])).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(f"{landing_dir}/{feed}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls `merge` on each micro-batch of new rows from its feeds.

    All feeds share one query, so the job's tables have a single writer and a single checkpoint.
    Tables in `publishes` are created at startup, so they can be read before any file arrives.
    Spark cannot see which columns `merge` uses, so list large unused columns in `unread` to prune them.
    """

    name: str
    feeds: tuple[str, ...]
    merge: Callable[[Warehouse, Feeds], None]
    publishes: tuple[TableSpec, ...]
    unread: tuple[str, ...] = field(default=(), kw_only=True)
    max_bytes: int | None = field(default=MAX_BATCH_BYTES, kw_only=True)

    def start(
        self, warehouse: Warehouse, landing_dir: str, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query from its warehouse checkpoint. Without `every`, process all available files and stop."""
        for spec in self.publishes:
            warehouse.table(spec).create()
        for feed in self.feeds:
            Folder(warehouse.spark, f"{landing_dir}/{feed}").create()
        trigger = (
            {"processingTime": f"{every.total_seconds():.0f} seconds"}
            if every
            else {"availableNow": True}
        )
        checkpoint = f"{warehouse.folder}/streams/{self.name}"
        return (
            self._writer(warehouse, landing_dir)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def replay(
        self, warehouse: Warehouse, feeds: Feeds, num_batches: int = REPLAY_BATCHES
    ) -> None:
        """Replay full tables through the stream, restarting from the checkpoint for each batch."""
        with scratch_scope():
            landing_dir = create_temporary_folder(warehouse.spark)
            pruned_feeds = {feed: feeds[feed].drop(*self.unread) for feed in self.feeds}
            for _ in land_in_batches(
                warehouse.spark, pruned_feeds, landing_dir, num_batches
            ):
                self.start(warehouse, landing_dir).awaitTermination()

    def _writer(self, warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
        spark = warehouse.spark
        streams = {
            feed: read_landed(spark, landing_dir, feed, self.max_bytes).drop(
                *self.unread
            )
            for feed in self.feeds
        }
        tagged_streams = [
            df.selectExpr(f"'{feed}' AS feed", f"struct(*) AS {feed}")
            for feed, df in streams.items()
        ]

        def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Stage the batch as Parquet: a merge reads it several times, and files provide pruning and statistics.
            with scratch_scope():
                path = create_temporary_folder(spark)
                compressed_writer(batch_df).mode("append").parquet(path)
                df = spark.read.schema(batch_df.schema).parquet(path)
                self.merge(
                    warehouse,
                    {
                        feed: df.filter(f"feed = '{feed}'").select(f"{feed}.*")
                        for feed in self.feeds
                    },
                )

        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        )
        return combined_df.writeStream.foreachBatch(merge_batch)


@dataclass(frozen=True)
class AggregatingStreamJob(StreamJob):
    """A single-feed job whose `aggregate` uses Spark's state store. `merge` receives the updated groups."""

    aggregate: Callable[[DataFrame], DataFrame]

    def _writer(self, warehouse: Warehouse, landing_dir: str) -> DataStreamWriter:
        (feed,) = self.feeds
        totals_df = self.aggregate(
            read_landed(warehouse.spark, landing_dir, feed, self.max_bytes)
        )
        writer = totals_df.writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, _batch_id: self.merge(warehouse, {feed: batch_df})
        )


def land_in_batches(
    spark: SparkSession, feeds: Feeds, landing_dir: str, num_batches: int
) -> Iterator[int]:
    """Land all feed rows unchanged, batched in arrival order, and yield each batch's index once it has landed."""

    def stage_batches(feed: str) -> None:
        arrival_column = next(
            column
            for column in ("id", "record_id", "update_ts")
            if column in SCHEMAS[feed]
        )
        quantiles = ", ".join(
            str(batch_no / num_batches) for batch_no in range(1, num_batches + 1)
        )
        bounds = (
            feeds[feed]
            .selectExpr(f"approx_percentile({arrival_column}, array({quantiles}), 100)")
            .first()[0]
            or []
        )
        batch_expr = " + ".join(
            [
                "0",
                *(f"int({arrival_column} > {literal(bound)})" for bound in bounds[:-1]),
            ]
        )
        batched_df = feeds[feed].selectExpr("*", f"{batch_expr} AS batch")
        compressed_writer(batched_df).partitionBy("batch").parquet(
            f"{landing_dir}/coming/{feed}"
        )

    run_concurrently(spark, {feed: partial(stage_batches, feed) for feed in feeds})
    folder = Folder(spark, landing_dir)
    for batch_no in range(num_batches):
        for feed in feeds:
            if folder.has(f"coming/{feed}/batch={batch_no}"):
                Folder(spark, f"{landing_dir}/{feed}").create()
                folder.move(
                    f"coming/{feed}/batch={batch_no}", f"{feed}/batch-{batch_no}"
                )
        yield batch_no
