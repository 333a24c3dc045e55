"""A small causal self-attention model over subword ids, with forward and backward passes in NumPy.

A single attention head with a learned relative position bias adds its output to the current token's
embedding. The softmax over the vocabulary is class-factored (Goodman, ICASSP 2001): the network predicts
the next token's class, and corpus bigram counts predict the token within that class. Next-token
probabilities therefore sum to one, at a cost that is independent of the vocabulary size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from dishledger.llm.within_class import WithinClassModel
from dishledger.llm.words import lengths_to_offsets, concat_ranges, raw_bytes

# Logits are clipped to this magnitude so that float32 exponentials neither overflow nor underflow.
_MAX_LOGIT = 30.0
# Class odds are computed for this many windows at a time so that they stay in the CPU cache.
_BLOCK_WINDOWS = 16
_CACHE_LINE = 64


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters of the attention model.

    A window has `context` tokens, of which the last `stride` each predict the next token. The rest is overlap.

    When `classes` is about the square root of the vocabulary size, frequent tokens get their own class
    and the network does most of the prediction. With few classes, the bigram counts dominate.
    """

    width: int = 32
    context: int = 64
    stride: int = 48
    classes: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.stride <= self.context
            or self.width < 1
            or self.width % 2
            or self.classes < 1
        ):
            raise ValueError(
                "sizes must be positive, the width even, and the stride at most the context"
            )


class Windows:
    """Sliding windows over encoded documents, in which each token is a target exactly once.

    Documents are padded at both ends with `pad_id`, so no window crosses a document boundary.
    """

    def __init__(
        self,
        encoded: pa.Array,
        id_type: np.dtype,
        pad_id: int,
        architecture: Architecture,
    ):
        data, offsets = raw_bytes(encoded)
        lengths = np.diff(offsets) // id_type.itemsize
        left_padding = architecture.context - architecture.stride + 1
        self.counts = -(-lengths // architecture.stride)
        starts = lengths_to_offsets(left_padding + self.counts * architecture.stride)
        stream = np.full(starts[-1], pad_id, id_type)
        for start, id_bytes in zip(
            (starts + left_padding).tolist(), np.split(data, offsets[1:-1])
        ):
            stream[start : start + len(id_bytes) // id_type.itemsize] = id_bytes.view(
                id_type
            )
        self._starts = np.repeat(
            starts[:-1], self.counts
        ) + architecture.stride * concat_ranges(0, self.counts)
        self._id_type = id_type
        # Copying a window as a single void item is several times faster than copying it as a row of numbers.
        windows = sliding_window_view(stream, architecture.context + 1)
        self._from_each_token = windows.view(f"V{windows[0].nbytes}")[:, 0]

    def batches(
        self, batch_size: int, shuffle_rng: np.random.Generator | None = None
    ) -> Iterator[np.ndarray]:
        """Yield batches of up to `batch_size` windows. Each row holds a window's tokens plus the next token."""
        starts = shuffle_rng.permutation(self._starts) if shuffle_rng else self._starts
        for offset in range(0, len(starts), batch_size):
            batch = self._from_each_token[starts[offset : offset + batch_size]]
            yield batch.view(self._id_type).astype(np.intp).reshape(len(batch), -1)


class _Activations(NamedTuple):
    tokens: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray


class AttentionModel:
    """Single-head attention model whose parameters are rows of `weights`: token embeddings, then shared layers."""

    def __init__(
        self,
        counts: np.ndarray,
        token_bytes: Sequence[bytes],
        architecture: Architecture,
        seed: int = 0,
    ):
        """Initialize close to the add-one smoothed unigram model of `counts`, which has one entry per token."""
        self.shape = architecture
        self.filler = len(counts)
        self.token_class = np.append(
            _assign_alphabetical_classes(counts, token_bytes, architecture.classes), 0
        )
        self.within_class = WithinClassModel(counts, self.token_class)
        class_counts = self.within_class.class_counts
        rng = np.random.default_rng(seed)
        layers = {
            "query": rng.normal(0, 0.1, (architecture.width, architecture.width)),
            "value": rng.normal(0, 0.1, (architecture.width, architecture.width)),
            "output": rng.normal(0, 0.1, (len(class_counts), architecture.width)),
            "class_bias": np.log(class_counts / class_counts.sum()),
            "distance_bias": -0.5 * np.arange(architecture.context),
        }
        self._layer_shapes = {name: layer.shape for name, layer in layers.items()}
        embeddings = rng.normal(0, 0.1, (self.filler + 1, architecture.width))
        self.weights = np.concatenate([embeddings, self._as_rows(layers)]).astype(
            np.float32
        )
        # Distance from each query position back to each key position. Future tokens have negative distances.
        self._distances = np.arange(architecture.context)[
            -architecture.stride :, None
        ] - np.arange(architecture.context)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return each target's natural log probability, per window, before gains are applied. Padding gets 0."""
        return self.score(windows)[0]

    def score(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `log_probabilities` and each target's bigram key, or -1 if the bigram cannot have a gain."""
        layers = self._layers()
        targets = windows[:, -self.shape.stride :].ravel()
        log_probs, gain_keys = self.within_class.log_shares(
            windows[:, -self.shape.stride - 1 : -1].ravel(), targets
        )
        for block, odds in _iter_class_odds(
            self._forward(windows, layers).hidden, layers
        ):
            log_probs[block] += np.log(
                odds.take(self._class_cells(targets[block])) / odds.sum(axis=0)
            )
        padding = np.flatnonzero(targets == self.filler)
        log_probs[padding], gain_keys[padding] = 0, -1
        return log_probs.reshape(len(windows), -1), gain_keys.reshape(len(windows), -1)

    def gradient(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the summed loss, as row indices into `weights` and their gradients."""
        layers = self._layers()
        width = self.shape.width
        stride = self.shape.stride
        activations = self._forward(windows, layers)
        targets = windows[:, -stride:].ravel()
        loss_mask = targets != self.filler

        d_logits = _aligned_empty(
            (len(layers["output"]), len(targets)), self.weights.dtype
        )
        d_hidden = _aligned_empty(activations.hidden.shape, self.weights.dtype)
        for block, odds in _iter_class_odds(activations.hidden, layers):
            odds *= loss_mask[block] / odds.sum(axis=0)
            odds.ravel()[self._class_cells(targets[block])] -= loss_mask[block]
            d_block = _flatten_windows(d_hidden)[block].reshape(-1, stride, width)
            np.matmul(
                _reshape_by_window(odds, stride).mT, layers["output"], out=d_block
            )
            d_logits[:, block] = odds
        d_attended = _batched_matmul(d_hidden, _aligned_copy(layers["value"].T))
        d_scores = _batched_matmul(d_attended, activations.keys)
        d_scores -= _row_sums(
            _flatten_windows(d_attended * activations.attended)
        ).reshape(-1, stride, 1)
        d_scores *= activations.attention
        d_queries = _batched_matmul(d_scores, activations.tokens)
        d_tokens = _batched_matmul(activations.attention.mT, d_attended)
        d_tokens += _batched_matmul(d_scores.mT, activations.queries)
        d_current = _batched_matmul(d_queries, _aligned_copy(layers["query"].T))
        d_current += d_hidden
        d_tokens.reshape(len(windows), -1)[:, -stride * width :] += d_current.reshape(
            len(windows), -1
        )
        d_position_bias = _row_sums(d_scores.reshape(len(windows), -1).T)
        d_layers = {
            "query": _flatten_windows(activations.tokens[:, -stride:]).T
            @ _flatten_windows(d_queries),
            "value": _flatten_windows(activations.attended).T
            @ _flatten_windows(d_hidden),
            "output": d_logits @ _flatten_windows(activations.hidden),
            "class_bias": _row_sums(d_logits),
            "distance_bias": np.bincount(
                self._distances.clip(0).ravel(), d_position_bias
            ),
        }

        used_ids, d_embeddings = _sum_by_token(
            windows[:, :-1].ravel(), d_tokens.reshape(-1, width), self.filler + 1
        )
        row_indices = np.concatenate(
            [used_ids, np.arange(self.filler + 1, len(self.weights))]
        )
        return row_indices, np.concatenate(
            [d_embeddings, self._as_rows(d_layers)], dtype=self.weights.dtype
        )

    def _forward(
        self, windows: np.ndarray, layers: dict[str, np.ndarray]
    ) -> _Activations:
        stride, ids = self.shape.stride, windows[:, :-1]
        tokens = _aligned_empty((*ids.shape, self.shape.width), self.weights.dtype)
        # The ids are already in range. "clip" only avoids the output buffering of `take`'s default mode.
        self.weights.take(ids, axis=0, out=tokens, mode="clip")
        # With a single head, the key projection is folded into the query projection.
        keys = _aligned_copy(tokens.mT)
        queries = _batched_matmul(tokens[:, -stride:], layers["query"])
        attention = _exp_in_place(_batched_matmul(queries, keys))
        attention *= np.exp(layers["distance_bias"])[self._distances] * (
            self._distances >= 0
        )
        attention *= (1 / _row_sums(_flatten_windows(attention))).reshape(-1, stride, 1)
        attended = _batched_matmul(attention, tokens)
        hidden = _batched_matmul(attended, layers["value"])
        hidden += tokens[:, -stride:]
        return _Activations(tokens, keys, queries, attention, attended, hidden)

    def _class_cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the flat index of each target's class in a (classes, targets) matrix."""
        return self.token_class.take(targets) * len(targets) + np.arange(len(targets))

    def _layers(self) -> dict[str, np.ndarray]:
        layers = {}
        remaining = _aligned_copy(self.weights[self.filler + 1 :]).ravel()
        for name, shape in self._layer_shapes.items():
            size = math.prod(shape)
            layers[name], remaining = remaining[:size].reshape(shape), remaining[size:]
        return layers

    def _as_rows(self, layers: dict[str, np.ndarray]) -> np.ndarray:
        values = np.concatenate([layers[name].ravel() for name in self._layer_shapes])
        return np.append(values, np.zeros(-len(values) % self.shape.width)).reshape(
            -1, self.shape.width
        )


def _assign_alphabetical_classes(
    counts: np.ndarray, token_bytes: Sequence[bytes], num_classes: int
) -> np.ndarray:
    """Split the sorted vocabulary into ranges of roughly equal frequency, so classes group tokens by prefix."""
    order = sorted(range(len(counts)), key=token_bytes.__getitem__)
    mass = counts[order] + 1 / len(counts)
    buckets = ((np.cumsum(mass) - mass / 2) / mass.sum() * num_classes).astype(int)
    token_class = np.empty(len(counts), np.intp)
    token_class[order] = np.unique(
        buckets.clip(max=num_classes - 1), return_inverse=True
    )[1]
    return token_class


def _iter_class_odds(
    hidden: np.ndarray, layers: dict[str, np.ndarray]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the target slice and the (classes, targets) matrix of exponentiated logits for each block of windows.

    The output buffer is reused, so each block overwrites the previous one.
    """
    # Treat the bias as the weight of an extra input fixed at one, which saves a pass over the logits.
    weights = np.column_stack([layers["output"], layers["class_bias"]])
    stride = hidden.shape[1]
    for start in range(0, len(hidden), _BLOCK_WINDOWS):
        vectors = _flatten_windows(hidden[start : start + _BLOCK_WINDOWS])
        if start == 0 or len(vectors) < _BLOCK_WINDOWS * stride:
            logits, inputs = (
                _aligned_empty((size, len(vectors)), hidden.dtype)
                for size in weights.shape
            )
        inputs[:-1], inputs[-1] = vectors.T, 1
        np.matmul(
            weights,
            _reshape_by_window(inputs, stride),
            out=_reshape_by_window(logits, stride),
        )
        yield slice(start * stride, start * stride + len(vectors)), _exp_in_place(
            logits
        )


def _reshape_by_window(matrix: np.ndarray, stride: int) -> np.ndarray:
    """View a matrix with one column per target as one matrix per window."""
    return matrix.reshape(len(matrix), -1, stride).swapaxes(0, 1)


def _flatten_windows(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _batched_matmul(batch: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute one matrix product per window. BLAS multiplies matrices this small without copying them first."""
    return np.matmul(
        batch,
        other,
        out=_aligned_empty((*batch.shape[:-1], other.shape[-1]), other.dtype),
    )


def _aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD instructions do not straddle cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE)


def _aligned_copy(array: np.ndarray) -> np.ndarray:
    copy = _aligned_empty(array.shape, array.dtype)
    copy[:] = array
    return copy


def _exp_in_place(scores: np.ndarray) -> np.ndarray:
    if scores.max() > _MAX_LOGIT or scores.min() < -_MAX_LOGIT:
        scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores)
    return np.exp(scores, out=scores)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, which is several times faster than `sum` on short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _sum_by_token(
    ids: np.ndarray, vectors: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids and the sum of the vectors for each id."""
    is_used = np.zeros(vocab_size, bool)
    row_by_id = np.empty(vocab_size, np.intp)
    is_used[ids] = True
    used_ids = np.flatnonzero(is_used)
    row_by_id[used_ids] = np.arange(len(used_ids))
    # View the vectors as complex numbers to add two components per operation.
    row_indices = row_by_id[ids]
    pairs = vectors.view(np.result_type(vectors, np.complex64))
    sums = np.zeros((len(used_ids), pairs.shape[1]), pairs.dtype)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(row_indices, axis=0)
    np.add.at(sums.ravel(), flat_indices.ravel(), pairs.ravel())
    return used_ids, sums.view(vectors.dtype)
