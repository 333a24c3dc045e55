"""BagMinHash signatures (Ertl, KDD 2018) and exact weighted Jaccard similarity for bags of word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dishledger.llm.words import (
    GOLDEN_GAMMA,
    WordBatch,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)


class Bags(NamedTuple):
    """A batch of multisets stored in flat arrays.

    Bag `b` holds the sorted `elements[first[b]:first[b + 1]]`, whose integer `weights` sum to `totals[b]`.
    """

    elements: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    totals: np.ndarray

    def bag_index(self) -> np.ndarray:
        """Return the index of the bag that each element belongs to."""
        return np.repeat(np.arange(len(self.totals)), np.diff(self.first))


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Build each text's bag of `shingle_size`-word shingles, weighted by count. A shorter text is a single shingle."""
    words = WordBatch(texts)
    totals = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = words.window_hashes(shingle_size)
    for length in np.unique(
        words.counts[(words.counts > 0) & (words.counts < shingle_size)]
    ):
        starts = words.first[:-1][words.counts == length]
        hashes[starts] = words.window_hashes(length)[starts]
    shingles = np.concatenate(
        [np.sort(hashes[start : start + n]) for start, n in zip(words.first, totals)]
    )
    starts = np.flatnonzero(
        run_start_mask(shingles, np.repeat(np.arange(len(totals)), totals))
    )
    weights = np.diff(starts, append=len(shingles))
    return Bags(
        shingles[starts],
        weights,
        np.searchsorted(starts, lengths_to_offsets(totals)),
        totals,
    )


def compute_signatures(bags: Bags, signature_size: int) -> np.ndarray:
    """Compute a BagMinHash signature of `signature_size` components for each bag.

    Two bags match in any one component with probability equal to their weighted Jaccard similarity.

    Each unit of an element's weight has a Poisson process whose points are assigned to random components,
    and each component keeps its earliest point. Points later than the largest component cannot change
    the signature. The processes therefore run up to a time horizon that almost always fills the signature,
    which is extended for any bags left unfilled. The result does not depend on the horizon.
    """
    signatures = np.full((len(bags.totals), signature_size), np.inf)
    horizon = signature_size * (np.log(signature_size) + 3) / bags.totals.clip(1)
    bag_index = bags.bag_index()
    unfilled = bags.totals > 0
    while unfilled.any():
        pending = unfilled[bag_index]
        _run_poisson_processes(
            bags.elements[pending],
            bags.weights[pending],
            bag_index[pending],
            horizon,
            signatures,
        )
        unfilled &= np.isinf(signatures).any(axis=1)
        horizon = 2 * horizon
    return signatures.view(np.uint64)


def _run_poisson_processes(
    elements: np.ndarray,
    weights: np.ndarray,
    bag_index: np.ndarray,
    horizon: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Update the minima in `signatures` in place with all points before the horizon.

    The weight ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on each have one process, whose rate is
    the range's width. A process with a point before the horizon is split in two: one half inherits the
    point and the other restarts from it. Halves above the element's weight are pruned, so the
    work per element grows only logarithmically with its weight.
    """
    range_start = 0
    width = 1
    remaining = np.arange(len(elements))
    while len(remaining):
        element_index = remaining
        lower = np.full(len(remaining), range_start)
        rate = width
        state = _seed(elements[element_index], lower, rate)
        point = _exponential(state) / rate
        while True:
            active = np.flatnonzero(
                (point < horizon[bag_index[element_index]])
                & (lower < weights[element_index])
            )
            element_index = element_index[active]
            lower = lower[active]
            state = state[active]
            point = point[active]
            if rate == 1:
                break
            rate, state = rate // 2, _advance_rng(state)
            offset = (state & 1).astype(np.int64) * rate
            new_state = _seed(elements[element_index], lower + rate - offset, rate)
            element_index = np.tile(element_index, 2)
            lower = np.concatenate([lower + offset, lower + rate - offset])
            state = np.concatenate([state, new_state])
            point = np.concatenate([point, point + _exponential(new_state) / rate])
        _run_unit_processes(state, point, bag_index[element_index], horizon, signatures)
        range_start = width = range_start + width
        remaining = remaining[weights[remaining] > range_start]


def _run_unit_processes(
    state: np.ndarray,
    point: np.ndarray,
    bag_index: np.ndarray,
    horizon: np.ndarray,
    signatures: np.ndarray,
) -> None:
    signature_size = signatures.shape[1]
    while len(state):
        # Low-weight bags have many points per process. When few processes remain, advance each by many steps at once.
        steps = max(1, min(2**14 // len(state), signature_size))
        draws = mix64(
            state[:, None] + GOLDEN_GAMMA * np.arange(1, 2 * steps + 1, dtype=np.uint64)
        )
        points = np.cumsum(
            np.column_stack([point, _exponential(draws[:, 1::2])]), axis=1
        )
        components = ((draws[:, 0::2] >> 32) * np.uint64(signature_size) >> 32).view(
            np.int64
        ) + (bag_index * signature_size)[:, None]
        in_horizon = points < horizon[bag_index][:, None]
        np.minimum.at(
            signatures.ravel(),
            components[in_horizon[:, :-1]],
            points[:, :-1][in_horizon[:, :-1]],
        )
        active = np.flatnonzero(in_horizon[:, -1])
        state = state[active] + np.uint64(2 * steps * int(GOLDEN_GAMMA) % 2**64)
        point = points[active, -1]
        bag_index = bag_index[active]


def _seed(elements: np.ndarray, lower: np.ndarray, width: int) -> np.ndarray:
    """Return the RNG state of each element's process over a weight range. It is the same in every bag."""
    return mix64(elements ^ mix64((2 * lower + width).view(np.uint64)))


def _advance_rng(state: np.ndarray) -> np.ndarray:
    return mix64(~state)


def _exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> 11) + 1) * 2.0**-53)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key."""
    banded = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for component in np.moveaxis(banded, 2, 0):
        keys = mix64(keys * GOLDEN_GAMMA + component)
    return keys.view(np.int64)


def paired_similarity(left: Bags, right: Bags) -> np.ndarray:
    """Return the weighted Jaccard similarity of each bag in `left` with the bag at the same index in `right`."""
    overlap = np.zeros(len(left.totals))
    for pair in range(len(overlap)):
        left_slice, right_slice = (
            slice(*side.first[pair : pair + 2]) for side in (left, right)
        )
        _, i, j = np.intersect1d(
            left.elements[left_slice],
            right.elements[right_slice],
            assume_unique=True,
            return_indices=True,
        )
        overlap[pair] = np.minimum(
            left.weights[left_slice][i], right.weights[right_slice][j]
        ).sum()
    return overlap / (left.totals + right.totals - overlap).clip(1)


def similarity_matrix(
    bags: Bags, num_rows: int, columns_at_once: int = 2048
) -> np.ndarray:
    """Return the weighted Jaccard similarity of each of the first `num_rows` bags with each remaining bag.

    Each occurrence of an element is treated as a separate feature, so overlaps are products
    of indicator matrices. Only features present on both sides get a column.
    """
    bag_index = np.repeat(bags.bag_index(), bags.weights)
    occurrence = np.arange(len(bag_index)) - np.repeat(
        lengths_to_offsets(bags.weights)[:-1], bags.weights
    )
    _, feature = np.unique(
        np.repeat(bags.elements, bags.weights) + occurrence.view(np.uint64),
        return_inverse=True,
    )
    present_by_side = np.zeros((2, len(bag_index)), bool)
    present_by_side[(bag_index >= num_rows).astype(int), feature] = True
    is_shared = present_by_side.all(axis=0)
    shared = np.flatnonzero(is_shared[feature])
    shared = shared[np.argsort(feature[shared])]
    bag_index = bag_index[shared]
    column = (np.cumsum(is_shared) - 1)[feature[shared]]
    overlap = np.zeros((num_rows, len(bags.totals) - num_rows))
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, columns_at_once):
        block = slice(*np.searchsorted(column, [start, start + columns_at_once]))
        indicator = np.zeros(
            (len(bags.totals), min(columns_at_once, num_columns - start)), np.float32
        )
        indicator[bag_index[block], column[block] - start] = 1
        overlap += indicator[:num_rows] @ indicator[num_rows:].T
    return overlap / (
        bags.totals[:num_rows, None] + bags.totals[num_rows:] - overlap
    ).clip(1)
