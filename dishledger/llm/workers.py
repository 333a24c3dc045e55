"""Distribute this package to Python workers and limit the size of the batches they process."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from importlib.util import find_spec
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

import dishledger
from dishledger.storage.files import TemporaryFolder
from dishledger.storage.scratch import scratch_folder

# Vectorized code needs tens of bytes of memory per byte of text, so text is processed in chunks of this size.
CHUNK_BYTES = 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors, unless they can already import it."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts and not _is_installed(spark):
            package_dir = Path(dishledger.__file__).parent
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            temp_dir = TemporaryFolder(spark, scratch_folder(spark, "library"))
            temp_dir.write_new_bytes("dishledger-sources.zip", zip_buffer.getvalue())
            spark.sparkContext.addPyFile(f"{temp_dir.path}/dishledger-sources.zip")
        _shipped_contexts.add(spark.sparkContext)


def _is_installed(spark: SparkSession) -> bool:
    def check_importable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            spec = find_spec("dishledger")
            yield pa.record_batch({"found": [bool(spec and spec.origin)]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_importable, "found boolean")
        .collect()[0]
        .found
    )


def chunk_bounds(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return slices of consecutive items, each totaling at most `target_size` plus the size of its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def text_chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group whole texts into chunks of about `target_bytes` each."""
    return chunk_bounds(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` of data in `column`."""
    for batch in batches:
        for row_slice in text_chunks(batch[column], target_bytes):
            yield batch[row_slice]
    # Workers are reused across tasks, so memory left in Arrow's pool would count against the executor in later stages.
    pa.default_memory_pool().release_unused()
