"""Compressed blocks of super-k-mers, with low overhead even for very small blocks.

A larger corpus needs more buckets, which leaves each task with fewer strings per bucket. Blocks
therefore carry no schema, and their words are compressed with a dictionary shared by all tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from dishledger.llm.words import join_runs, run_start_mask

BLOCK_SCHEMA = "bucket int, headers binary, words binary"

_HEADER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("length", "<i4")]
)
_COMPRESSION_LEVEL = 5
_DICTIONARY_BYTES = 2**17
# Dictionary training fails on too little input, so these samples are always included.
_DEFAULT_SAMPLES = [b"example number %d" % number for number in range(64)]


def train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary on the samples. The dictionary affects only the compressed block size."""
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, _DEFAULT_SAMPLES + samples, k=64, d=6
    ).as_bytes()


def compress_blocks(
    kmers: pa.RecordBatch, buckets: np.ndarray, dictionary: bytes
) -> pa.RecordBatch:
    """Compress the rows into one block per non-empty bucket. `words` may be empty but must not contain newlines."""
    order = np.argsort(buckets, kind="stable")
    bounds = np.append(np.flatnonzero(run_start_mask(buckets[order])), len(order))
    headers = np.rec.fromarrays(
        [kmers[name].to_numpy()[order] for name in _HEADER_DTYPE.names],
        dtype=_HEADER_DTYPE,
    )
    # Byte-shuffle the headers: grouping bytes of the same significance improves compression.
    byte_planes = np.frombuffer(headers, np.uint8).reshape(-1, _HEADER_DTYPE.itemsize).T
    payloads = join_runs(kmers["words"].take(order), np.diff(bounds), b"\n").to_pylist()
    header_codec = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
    words_codec = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    compressed_headers = [
        header_codec.compress(byte_planes[:, start:end].tobytes())
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int32),
            "headers": pa.array(compressed_headers, pa.binary()),
            "words": pa.array(list(map(words_codec.compress, payloads)), pa.binary()),
        }
    )


def decompress_blocks(blocks: pa.Table, dictionary: bytes) -> pa.RecordBatch:
    """Decompress one or more blocks into a single batch of rows."""
    header_codec = zstandard.ZstdDecompressor()
    words_codec = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    byte_planes = [
        np.frombuffer(header_codec.decompress(compressed), np.uint8)
        for compressed in blocks["headers"].to_pylist()
    ]
    headers = np.frombuffer(
        np.hstack(
            [chunk.reshape(_HEADER_DTYPE.itemsize, -1) for chunk in byte_planes]
        ).T.tobytes(),
        _HEADER_DTYPE,
    )
    payloads = pa.array(
        list(map(words_codec.decompress, blocks["words"].to_pylist())),
        pa.large_binary(),
    )
    columns = {
        name: np.ascontiguousarray(headers[name]) for name in _HEADER_DTYPE.names
    }
    return pa.record_batch(
        columns | {"words": pc.split_pattern(payloads, b"\n").flatten()}
    )
