"""Order-preserving packing of documents into training sequences, split at document or sentence boundaries."""

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.llm.frames import get_shuffle_partitions, with_prefix_sum
from dishledger.llm.subwords import (
    ENCODING_BYTES,
    SubwordTokenizer,
    load_subwords,
    broadcast_tokenizer,
)
from dishledger.llm.words import byte_slices, concat_ranges, raw_bytes, run_start_mask
from dishledger.llm.workers import split_batches, ship_library

_PIECE_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Shard start ids are broadcast to every task, so shards grow beyond their target size rather than exceed this count.
_MAX_SHARDS = 2**22
_SEQUENCES_PER_SHARD = 2**32
_SENTENCE_END_PATTERN = re.compile(rb"""[.!?]["')\]]*$""")


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Split penalties are measured in padding tokens, and splitting between documents is free.

    Only sentences longer than `mid_sentence_penalty` are ever split, since padding is cheaper for shorter
    ones. The corpus is packed in shards of about `shard_bytes` of text, each with its own sequences.
    """

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 192
    shard_bytes: int = 2**22


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents, returning one row per piece: `length` tokens from `start`, placed at `offset` in `sequence_id`.

    `doc_tokens` counts a document's tokens, including the trailing `end_id`. `ids` holds the piece's token ids
    as little-endian 32-bit integers. Sorting by sequence and offset yields the documents in id order,
    regardless of input partitioning. A null text is treated as empty, and rows with a null id come first.
    Every row is packed: rows that share an id are distinguished by `copy`, which is 0 for the first.
    """
    spark = documents.sparkSession
    ship_library(spark)
    tokenizer_definition = broadcast_tokenizer(spark, tokenizer_path)
    sort_key_sql = "coalesce(CAST(doc_id AS bigint), -9223372036854775808L) AS place"
    texts = documents.selectExpr(
        "CAST(doc_id AS bigint)", sort_key_sql, "xxhash64(text) AS variant", "text"
    )
    shard_starts = spark.sparkContext.broadcast(
        _compute_shard_starts(texts, packing.shard_bytes)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = Counter()
        for batch in split_batches(batches, "text", ENCODING_BYTES):
            shard, part = _assign_shards(batch, shard_starts.value, occurrences)
            token_ids = load_subwords(tokenizer_definition.value).encode(
                batch["text"], packing.end_id
            )
            columns = [shard, part, batch["doc_id"], batch["variant"], token_ids]
            yield pa.record_batch(
                columns, ["shard", "part", "doc_id", "variant", "ids"]
            )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, load_subwords(tokenizer_definition.value), packing)

    encoded = texts.mapInArrow(
        encode, "shard int, part long, doc_id long, variant long, ids binary"
    )
    return (
        encoded.repartitionById(get_shuffle_partitions(spark), "shard")
        .groupBy("shard")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def _compute_shard_starts(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the first document id of each shard. An id that spans several shards is listed once per shard."""
    sizes = texts.groupBy("place").agg(
        F.expr("sum(coalesce(octet_length(text), 0) + 16) AS bytes")
    )
    with_offsets, total_bytes = with_prefix_sum(sizes, F.col("place"), "bytes")
    shard_size = max(shard_bytes, total_bytes // _MAX_SHARDS + 1)
    num_starts_sql = f"CAST((before + bytes + {shard_size - 1}) DIV {shard_size} - (before + {shard_size - 1}) DIV {shard_size} AS int)"
    return np.sort(
        with_offsets.selectExpr(f"explode(array_repeat(place, {num_starts_sql}))")
        .toArrow()[0]
        .to_numpy()
    )


def _assign_shards(
    batch: pa.RecordBatch, shard_starts: np.ndarray, occurrences: Counter
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's shard id and that shard's index among the shards for its document id.

    Rows of an id that spans several shards are assigned round-robin. If a retried task reads its rows
    in a different order, only identical rows swap shards, so each shard's content is deterministic.
    """
    sort_keys = batch["place"].to_numpy()
    variants = batch["variant"].to_pylist()
    end_shard = np.searchsorted(shard_starts, sort_keys, "right")
    first_shard = np.minimum(
        np.searchsorted(shard_starts, sort_keys, "left"), end_shard - 1
    )
    part = np.zeros(len(batch), np.int64)
    for row in np.flatnonzero(end_shard - first_shard > 1):
        occurrences[sort_keys[row], variants[row]] += 1
        part[row] = (variants[row] + occurrences[sort_keys[row], variants[row]]) % int(
            end_shard[row] - first_shard[row]
        )
    return (first_shard + part).astype(np.int32), part


def _pack_shard(
    shard: pa.Table, tokenizer: SubwordTokenizer, packing: PackingConfig
) -> pa.Table:
    shard = shard.sort_by(
        [("doc_id", "ascending"), ("variant", "ascending")], null_placement="at_start"
    )
    data, offsets = raw_bytes(shard["ids"].combine_chunks())
    token_ids = data.view(tokenizer.id_type)
    doc_offsets = offsets // tokenizer.id_type.itemsize
    positions, penalties = _find_candidate_splits(
        token_ids, doc_offsets, tokenizer, packing
    )
    splits = np.array(
        find_optimal_splits(positions.tolist(), penalties.tolist(), packing.length)
    )

    piece_offsets = np.union1d(splits, doc_offsets)
    starts = piece_offsets[:-1]
    ends = piece_offsets[1:]
    doc_idx, sequence_idx = (
        np.searchsorted(boundaries, starts, "right") - 1
        for boundaries in (doc_offsets, splits)
    )
    run_starts = np.flatnonzero(
        run_start_mask(
            shard["doc_id"].fill_null(0).to_numpy(),
            shard["doc_id"].is_null().to_numpy(),
        )
    )
    copy_ids = concat_ranges(0, np.diff(run_starts, append=len(shard))) + (
        shard["part"].to_numpy() << 32
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_idx),
            "copy": copy_ids[doc_idx],
            "start": starts - doc_offsets[doc_idx],
            "length": ends - starts,
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
            + sequence_idx,
            "offset": starts - splits[sequence_idx],
            "ids": byte_slices(
                token_ids.astype("<u4").view(np.uint8), 4 * starts, 4 * ends
            ).cast(pa.binary()),
        }
    )


@lru_cache(maxsize=1)
def _token_boundary_flags(
    tokenizer: SubwordTokenizer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return three masks indexed by token id: may end a sentence, ends a line, and starts with a space."""
    ends_line = np.array([token.endswith(b"\n") for token in tokenizer.spellings])
    is_terminator = np.array(
        [bool(_SENTENCE_END_PATTERN.search(token)) for token in tokenizer.spellings]
    )
    return (
        is_terminator | ends_line,
        ends_line,
        np.array([token.startswith(b" ") for token in tokenizer.spellings]),
    )


def _find_candidate_splits(
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    tokenizer: SubwordTokenizer,
    packing: PackingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a sequence may end and the penalty for each."""
    may_end_sentence, ends_line, starts_word = _token_boundary_flags(tokenizer)
    end_idx = np.flatnonzero(may_end_sentence.take(token_ids[:-1], mode="clip"))
    end_idx = end_idx[
        ends_line.take(token_ids[end_idx], mode="clip")
        | starts_word.take(token_ids[end_idx + 1], mode="clip")
    ]
    penalties = np.full(len(token_ids) + 1, -1, np.int32)
    penalties[end_idx + 1] = packing.sentence_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    lengths = np.diff(boundaries)
    is_long = lengths > min(packing.mid_sentence_penalty, packing.length)
    penalties[concat_ranges(boundaries[:-1][is_long] + 1, lengths[is_long] - 1)] = (
        packing.mid_sentence_penalty
    )
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return splits from the first position to the last, at most `max_length` apart, minimizing padding plus penalties.

    Total padding up to a split is `max_length` per sequence minus the split's position, so the best
    reachable predecessor is the one that minimizes `max_length * sequences + penalties`. A monotonic
    queue holds the reachable splits in increasing order of that cost, so the search runs in linear time.
    """
    queue = deque([(0, positions[0], 0)])
    predecessors = [0]
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_length:
            queue.popleft()
        cost, _, best_index = queue[0]
        cost += max_length + penalties[index]
        predecessors.append(best_index)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]
