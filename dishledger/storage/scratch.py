"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from dishledger.storage.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in storage that is shared by all executors and survives executor loss."""
    return f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for Parquet with Zstandard, which compresses ids and JSON much better than Snappy."""
    return rows.write.option("compression", "zstd")


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute the rows once, write them to Parquet in shared storage, and return a DataFrame that reads them.

    This truncates lineage like `checkpoint`, and also gives downstream plans column pruning and
    size statistics. To keep the data beyond a `scratch_scope`, pass an empty folder created with
    `create_temporary_folder` before entering the scope.
    """
    spark = rows.sparkSession
    path = folder or create_temporary_folder(spark)
    compressed_writer(rows).mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing `scratch_scope`, or otherwise the application, exits."""
    folder = TemporaryFolder(spark, _shared_root(spark))
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete temporary folders created in the block on exit, so they do not accumulate in a long-running stream."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        # Local mode runs in one process, so local disk works as shared storage. The folder is deleted on exit.
        sc.setCheckpointDir(
            TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri()).path
        )
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/dishledger"
