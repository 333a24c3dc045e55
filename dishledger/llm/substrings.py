"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams. Identical windows share a minimiser,
and adjacent windows usually do. Consecutive windows with the same minimiser are therefore sent to its
bucket as a single string, so each word is shuffled about three times instead of once per window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.sql import as_select_exprs
from dishledger.llm.frames import (
    DOCUMENT_KEY,
    annotate,
    get_shuffle_partitions,
    temp_column_name,
    with_struct_fields,
)
from dishledger.llm.parcels import (
    BLOCK_SCHEMA,
    compress_blocks,
    train_dictionary,
    decompress_blocks,
)
from dishledger.llm.words import (
    GOLDEN_GAMMA,
    WordBatch,
    byte_slices,
    span_mask,
    join_runs,
    duplicate_mask,
    lengths_to_offsets,
    raw_bytes,
    run_start_mask,
    mix64,
)
from dishledger.llm.workers import split_batches, ship_library, text_chunks
from dishledger.storage.scratch import materialize

# One in this many windows is sampled to detect hot minimisers. This affects only partitioning, not results.
_WINDOW_SAMPLE_INTERVAL = 256
_MAX_HOT_MINIMISERS = 2**20
_BUFFER_BYTES = 2**25
# A subset of the sampled windows trains the shuffle compression dictionary, which does not affect results either.
_DICTIONARY_SAMPLE_INTERVAL = 16 * _WINDOW_SAMPLE_INTERVAL
_MAX_DICTIONARY_SAMPLES = 2**14
_MAX_SAMPLE_BYTES = 512


@dataclass(frozen=True)
class PartitioningConfig:
    """Window bucketing settings. Minimisers with more than about `hot_windows` windows are split by window hash."""

    minimiser_words: int = 3
    bucket_windows: int = 2**19
    hot_windows: int = 2**14


def remove_repeated_passages(
    documents: DataFrame,
    window_size: int = 13,
    partitioning: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Remove every sequence of `window_size` words that also occurs in a document with a smaller id.

    `n_words` is the original word count and `n_removed` the number of words removed. Each word is removed
    with its trailing whitespace. Windows are matched exactly, and always against the original input.
    No rows are dropped. Null texts stay null, rows with a null id are excluded from matching,
    and rows with the same id are never deduplicated against each other.
    """
    ship_library(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL").selectExpr(
        *as_select_exprs(DOCUMENT_KEY), "text"
    )
    spans = _find_repeated_spans(texts, window_size, partitioning)
    # A document has fewer distinct spans than words, which bounds the size of each collected set.
    doc_spans = spans.groupBy("doc_id", "variant").agg(
        F.collect_set("span").alias("spans")
    )
    spans_col = temp_column_name(documents)
    annotated = annotate(
        documents,
        materialize(doc_spans),
        DOCUMENT_KEY,
        lambda matched: {spans_col: matched["spans"]},
    )
    deduplicated = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )("text", spans_col)
    return with_struct_fields(
        annotated, deduplicated, ["text", "n_words", "n_removed"]
    ).drop(spans_col)


def _find_repeated_spans(
    texts: DataFrame, window_size: int, partitioning: PartitioningConfig
) -> DataFrame:
    """Return the word ranges to remove. Each `span` packs the start in its high 32 bits and the end in its low 32."""
    spark = texts.sparkSession
    ngram_size = min(partitioning.minimiser_words, window_size)
    sampled = materialize(_sample_windows(texts, window_size, ngram_size))
    estimated_windows = sampled.count() * _WINDOW_SAMPLE_INTERVAL
    n_buckets = max(
        get_shuffle_partitions(spark), estimated_windows // partitioning.bucket_windows
    )
    hot_keys_bc = spark.sparkContext.broadcast(
        _find_hot_minimisers(sampled, estimated_windows, partitioning.hot_windows)
    )
    dictionary_bc = spark.sparkContext.broadcast(
        _build_dictionary(sampled, estimated_windows)
    )

    def emit_shuffle_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_keys, buffer = pd.Index(hot_keys_bc.value), []
        for batch in split_batches(batches, "text"):
            buffer.append(_build_super_kmers(batch, window_size, ngram_size, hot_keys))
            if sum(kmers.nbytes for kmers in buffer) >= _BUFFER_BYTES:
                yield _build_shuffle_blocks(
                    pa.concat_batches(buffer), n_buckets, dictionary_bc.value
                )
                buffer = []
        if buffer:
            yield _build_shuffle_blocks(
                pa.concat_batches(buffer), n_buckets, dictionary_bc.value
            )

    def find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
        return _find_duplicate_windows(
            decompress_blocks(blocks, dictionary_bc.value), window_size
        )

    blocks = texts.mapInArrow(emit_shuffle_blocks, BLOCK_SCHEMA)
    by_bucket = blocks.repartitionById(get_shuffle_partitions(spark), "bucket").groupBy(
        "bucket"
    )
    return by_bucket.applyInArrow(
        find_bucket_duplicates, "doc_id long, variant int, span long"
    )


def _compute_minimisers(
    words: WordBatch, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the minimiser of every window."""
    ngram_hashes = words.window_hashes(ngram_size)
    minimisers = ngram_hashes.copy()
    for shift in range(1, window_size - ngram_size + 1):
        np.minimum(minimisers[:-shift], ngram_hashes[shift:], out=minimisers[:-shift])
    starts = words.window_starts(window_size)
    return starts, minimisers[starts]


def _sample_windows(texts: DataFrame, window_size: int, ngram_size: int) -> DataFrame:
    """Return each sampled window's `minimiser`, with its text as `example` if selected for dictionary training."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = WordBatch(batch["text"])
            starts, minimisers = _compute_minimisers(words, window_size, ngram_size)
            hashes = mix64(minimisers + starts.view(np.uint64) * GOLDEN_GAMMA)
            sampled = np.flatnonzero(hashes % np.uint64(_WINDOW_SAMPLE_INTERVAL) == 0)
            begin = words.starts[starts[sampled]]
            end = words.ends[starts[sampled] + window_size - 1]
            is_example = (
                hashes[sampled] % np.uint64(_DICTIONARY_SAMPLE_INTERVAL) == 0
            ) & (end - begin <= _MAX_SAMPLE_BYTES)
            examples = byte_slices(
                words.data, begin, np.where(is_example, end, begin)
            ).cast(pa.binary())
            yield pa.record_batch(
                {"minimiser": minimisers[sampled].view(np.int64), "example": examples}
            )

    return texts.select("text").mapInArrow(
        sample_partition, "minimiser long, example binary"
    )


def _find_hot_minimisers(
    sampled: DataFrame, estimated_windows: int, hot_windows: int
) -> np.ndarray:
    # At most `_MAX_HOT_MINIMISERS` minimisers can reach this threshold.
    min_count = (
        max(hot_windows, estimated_windows / _MAX_HOT_MINIMISERS)
        / _WINDOW_SAMPLE_INTERVAL
    )
    hot_keys = (
        sampled.groupBy("minimiser")
        .count()
        .where(F.col("count") >= min_count)
        .toArrow()
    )
    return hot_keys["minimiser"].to_numpy().view(np.uint64)


def _build_dictionary(sampled: DataFrame, estimated_windows: int) -> bytes:
    fraction = _MAX_DICTIONARY_SAMPLES / max(
        estimated_windows / _DICTIONARY_SAMPLE_INTERVAL, _MAX_DICTIONARY_SAMPLES
    )
    examples = (
        sampled.select("example")
        .where("length(example) > 0")
        .sample(fraction, seed=0)
        .limit(_MAX_DICTIONARY_SAMPLES)
    )
    return train_dictionary(examples.toArrow()["example"].to_pylist())


def _build_super_kmers(
    batch: pa.RecordBatch, window_size: int, ngram_size: int, hot_keys: pd.Index
) -> pa.RecordBatch:
    """Merge consecutive windows into super-k-mers: space-joined `words`, word offset `start` and bucket key `route`."""
    words = WordBatch(batch["text"])
    starts, bucket_keys = _compute_minimisers(words, window_size, ngram_size)
    is_hot = hot_keys.get_indexer(bucket_keys) >= 0
    if is_hot.any():
        bucket_keys[is_hot] = words.window_hashes(window_size)[starts[is_hot]]
    run_starts = np.flatnonzero(run_start_mask(bucket_keys, words.text_index[starts]))
    kmer_starts = starts[run_starts]
    lengths = np.diff(run_starts, append=len(starts)) + window_size - 1
    text_idx = words.text_index[kmer_starts]
    joined_bytes, _ = raw_bytes(
        join_runs(words.strings(), np.array([len(words)]), b" ")
    )
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    return pa.record_batch(
        {
            "route": mix64(bucket_keys[run_starts]),
            "doc_id": batch["doc_id"].take(text_idx),
            "variant": batch["variant"].take(text_idx),
            "start": (kmer_starts - words.first[text_idx]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "words": byte_slices(
                joined_bytes, offsets[kmer_starts], offsets[kmer_starts + lengths] - 1
            ),
        }
    )


def _build_shuffle_blocks(
    kmers: pa.RecordBatch, n_buckets: int, dictionary: bytes
) -> pa.RecordBatch:
    """Build one compressed shuffle block per bucket.

    A string that also occurs in this batch under a smaller id is a known duplicate and is shuffled without its text.
    A very common passage therefore reaches its bucket once per block, and its other copies are distributed by id.
    """
    doc_ids = kmers["doc_id"].to_numpy()
    is_duplicate = _has_earlier(
        pc.dictionary_encode(kmers["words"]).indices.to_numpy(), doc_ids
    )
    buckets = np.where(
        is_duplicate, mix64(doc_ids.view(np.uint64)), kmers["route"].to_numpy()
    ) % np.uint64(n_buckets)
    words = pc.if_else(
        is_duplicate, pa.scalar(b"", kmers["words"].type), kmers["words"]
    )
    return compress_blocks(
        kmers.drop_columns("words").append_column("words", words), buckets, dictionary
    )


def _has_earlier(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose group contains a smaller document id. Group ids must be dense integers."""
    min_doc_ids = np.full(len(group_ids) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _find_duplicate_windows(kmers: pa.RecordBatch, window_size: int) -> pa.Table:
    """Return the duplicate spans in one bucket.

    Sorting by hash filters out unique windows, and the remaining candidates are sorted by text for exact matching.
    """
    data, offsets = raw_bytes(kmers["words"])
    chunk_results = []
    for chunk in text_chunks(kmers["words"]):
        words = WordBatch(kmers["words"][chunk])
        starts = words.window_starts(window_size)
        kmer_idx = words.text_index[starts]
        shift = offsets[chunk][kmer_idx] - words.text_offsets[kmer_idx]
        bounds = (
            words.starts[starts] + shift,
            words.ends[starts + window_size - 1] + shift,
        )
        chunk_results.append(
            (
                words.window_hashes(window_size)[starts],
                kmer_idx + chunk.start,
                starts - words.first[kmer_idx],
                *bounds,
            )
        )
    hashes, *columns = map(np.concatenate, zip(*chunk_results))
    candidates = np.flatnonzero(duplicate_mask(hashes))
    kmer_idx, word_offsets, byte_starts, byte_ends = (
        column[candidates] for column in columns
    )
    ranks = (
        pc.rank(byte_slices(data, byte_starts, byte_ends), tiebreaker="dense")
        .to_numpy()
        .view(np.int64)
    )
    is_duplicate = _has_earlier(ranks, kmers["doc_id"].to_numpy()[kmer_idx])
    kmer_idx = kmer_idx[is_duplicate]
    word_offsets = word_offsets[is_duplicate]

    run_starts = np.flatnonzero(
        run_start_mask(kmer_idx, word_offsets - np.arange(len(word_offsets)))
    )
    known_dups = np.flatnonzero(np.diff(offsets) == 0)
    chunk = np.concatenate([kmer_idx[run_starts], known_dups])
    start = kmers["start"].to_numpy()[chunk] + np.concatenate(
        [word_offsets[run_starts], np.zeros_like(known_dups)]
    )
    length = np.concatenate(
        [
            np.diff(run_starts, append=len(kmer_idx)) + window_size - 1,
            kmers["length"].to_numpy()[known_dups],
        ]
    )
    doc_keys = kmers.select(["doc_id", "variant"]).take(chunk)
    return pa.table(doc_keys.append_column("span", (start << 32) + start + length))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunk_results = []
    for chunk in text_chunks(texts):
        words = WordBatch(texts[chunk])
        packed = spans[chunk].flatten().to_numpy()
        doc_starts = words.first[pc.list_parent_indices(spans[chunk]).to_numpy()]
        is_removed = span_mask(
            doc_starts + (packed >> 32), doc_starts + (packed & 0xFFFFFFFF), len(words)
        )
        # Retained segments are delimited by text boundaries and by transitions between retained and removed words.
        is_transition = run_start_mask(is_removed)
        first_words = words.first[:-1][words.counts > 0]
        is_transition[first_words] = is_removed[first_words]
        n_transitions = words.count_per_text(is_transition)
        text_ends = words.text_offsets[1:] - 1
        bounds = np.sort(
            np.concatenate(
                [
                    words.text_offsets[:-1],
                    words.starts[is_transition],
                    text_ends[n_transitions % 2 == 0],
                ]
            )
        )
        retained = join_runs(
            byte_slices(words.data, bounds[0::2], bounds[1::2]), n_transitions // 2 + 1
        )
        text = pc.if_else(
            texts[chunk].is_valid(), retained.cast(pa.binary()).view(pa.string()), None
        )
        columns = [text, words.counts, words.count_per_text(is_removed)]
        chunk_results.append(
            pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
        )
    return pa.concat_arrays(chunk_results)
