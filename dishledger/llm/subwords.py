"""Subword tokenization with a pretrained byte-level BPE vocabulary."""

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dishledger.llm.words import WordBatch, byte_slices, lengths_to_offsets, raw_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in vocabulary files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Non-ASCII code points that the pattern treats as whitespace.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# The fast encoder's regex backtracks and overflows on very long pieces.
_MAX_FAST_PIECE_LENGTH = 2**12

# Larger batches have a higher fraction of duplicate words, which are encoded only once.
ENCODING_BYTES = 2**23


class SubwordTokenizer:
    """BPE tokenizer that matches `tokenizers` with `add_special_tokens=False` but is about ten times as fast.

    No token crosses the end of a word, so each distinct word, including its leading whitespace, is
    encoded once per batch, with `tiktoken` applying the merges. Special token strings in the input
    are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError("the tokenizer must be a plain byte-level BPE")
        unprintable = sorted(set(range(256)) - set(_PRINTABLE))
        byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
        special_ids = {token["id"] for token in config["added_tokens"]}
        vocab = {
            token: token_id
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in special_ids
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        self._fast = tiktoken.Encoding(
            "corpus", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._definition = tokenizer_json
        self.size = max(*vocab.values(), *special_ids) + 1
        self.id_type = np.dtype("<u2" if self.size < 2**16 else "<u4")
        id_to_token = {token_id: token for token, token_id in ranks.items()}
        self.spellings = [
            id_to_token.get(token_id, b"") for token_id in range(self.size)
        ]
        self._byte_counts = np.array(list(map(len, self.spellings)))
        self._ends_wide_space = np.zeros((256, 256), bool)
        for code_point in _UNICODE_SPACES:
            self._ends_wide_space[tuple(chr(code_point).encode()[-2:])] = True

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each text as packed `id_type` token ids followed by `end_id`. Nulls are treated as empty texts."""
        words = WordBatch(texts)
        # Split after each word. The trailing space that `WordBatch` appends to each text becomes its end token.
        text_ends = words.text_offsets[1:] - 1
        is_boundary = np.zeros(len(words.data) + 1, bool)
        is_boundary[words.ends] = ~self._ends_wide_space[
            words.data[words.ends - 2], words.data[words.ends - 1]
        ]
        is_boundary[words.text_offsets] = is_boundary[text_ends] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(words.data)]
        pieces = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_string(), len(piece_offsets) - 1, buffers)
        )
        codes = pieces.indices.to_numpy().copy()
        last_pieces = np.searchsorted(piece_offsets, text_ends)
        codes[last_pieces] = len(pieces.dictionary)
        end_token = pa.array(
            [np.array([end_id], self.id_type).tobytes()], pa.large_binary()
        )
        data, offsets = raw_bytes(
            pa.concat_arrays([self._encode_pieces(pieces.dictionary), end_token]).take(
                codes
            )
        )
        bounds = np.concatenate([[0], offsets[last_pieces + 1]])
        return byte_slices(data, bounds[:-1], bounds[1:]).cast(pa.binary())

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode short, space-prefixed words in a single call, and the few remaining pieces individually."""
        data, offsets = raw_bytes(pieces)
        sizes = np.diff(offsets)
        last_byte = data[offsets[1:] - 1]
        prev_byte = data[offsets[1:] - 2]
        is_batchable = (
            (data[offsets[:-1]] == 0x20)
            & (last_byte > 0x20)
            & ~self._ends_wide_space[prev_byte, last_byte]
        )
        is_batchable &= sizes <= _MAX_FAST_PIECE_LENGTH
        batched_idx = np.flatnonzero(is_batchable)
        fallback_idx = np.flatnonzero(~is_batchable)
        text, text_offsets = raw_bytes(pieces.take(batched_idx))
        batched_tokens = self._fast.encode_to_numpy(
            text.tobytes().decode(), disallowed_special=()
        )
        counts = np.diff(
            np.searchsorted(
                lengths_to_offsets(self._byte_counts[batched_tokens]), text_offsets
            )
        )
        fallback_tokens = [
            self._encode_alone(piece) for piece in pieces.take(fallback_idx).to_pylist()
        ]
        ids = np.concatenate(
            [
                batched_tokens,
                [token_id for piece in fallback_tokens for token_id in piece],
            ]
        ).astype(self.id_type)
        bounds = (
            lengths_to_offsets(
                np.concatenate([counts, np.array(list(map(len, fallback_tokens)), int)])
            )
            * ids.itemsize
        )
        inverse_order = np.argsort(
            np.concatenate([batched_idx, fallback_idx]), kind="stable"
        )
        return byte_slices(
            ids.view(np.uint8), bounds[inverse_order], bounds[inverse_order + 1]
        )

    @cached_property
    def _thorough(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode_alone(self, piece: str) -> list[int]:
        if len(piece) <= _MAX_FAST_PIECE_LENGTH:
            return self._fast.encode_ordinary(piece)
        return self._thorough.encode(piece, add_special_tokens=False).ids


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the contents of a `tokenizers` file. Defaults to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_subwords(tokenizer_json: str) -> SubwordTokenizer:
    """Build a tokenizer from the contents of a `tokenizers` file, cached per process."""
    return SubwordTokenizer(tokenizer_json)
