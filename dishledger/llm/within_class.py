"""The within-class factor of a class-based softmax: P(token | token class, previous token)."""

import numpy as np
import pandas as pd
import pyarrow as pa

from dishledger.llm.words import raw_bytes

# Subtracted from each bigram count to reserve probability mass for unseen bigrams.
_DISCOUNT = 0.75


def count_bigrams(
    encoded_docs: pa.Array, id_dtype: np.dtype, pad_id: int
) -> pa.RecordBatch:
    """Return the count `n` of each (`previous`, `token`) bigram. A document's first token follows `pad_id`."""
    data, offsets = raw_bytes(encoded_docs)
    tokens = data.view(id_dtype)
    keys = np.roll(tokens, 1).astype(np.min_scalar_type((pad_id + 1) ** 2))
    keys[offsets[:-1] // id_dtype.itemsize] = pad_id
    keys *= pad_id + 1
    keys += tokens
    unique_keys, counts = np.unique(keys, return_counts=True)
    return pa.record_batch(
        [*np.divmod(unique_keys.astype(np.int64), pad_id + 1), counts],
        ["previous", "token", "n"],
    )


class WithinClassModel:
    """A bigram model whose probabilities sum to one within each class, given any previous token.

    It is initialized from the unigram `counts` with add-one smoothing. `token_class` has one more
    entry than `counts`, for the padding token.
    """

    def __init__(self, counts: np.ndarray, token_class: np.ndarray):
        self.class_counts = np.bincount(token_class[:-1], counts + 1)
        self._token_class = token_class
        self._alone = np.append((counts + 1) / self.class_counts[token_class[:-1]], 1)
        # (previous token, class) contexts are sparse, so store only observed ones. The last entry covers all others.
        self._cells = pd.Index([], np.int64)
        self._seen = np.ones(1)
        self._left_over = np.ones(1)
        self._pairs = pd.Index([], np.int64)
        self._pair_logs = np.zeros(1)

    def learn_pairs(
        self,
        bigrams: pa.Table,
        totals: pa.Table,
        unindexed_totals: pa.Table | None = None,
    ) -> None:
        """Index `bigrams` and fit their probabilities by absolute discounting (Ney, Essen and Kneser, 1994).

        `totals` has the count `n` of all bigrams, indexed or not, per `previous` and `token_class`.
        `unindexed_totals` has the same for the bigrams scored through `log_gains`, plus their `distinct` count.
        The remaining probability mass backs off to the within-class unigram distribution.
        """
        self._cells = pd.Index(
            self._keys(totals["previous"].to_numpy(), totals["token_class"].to_numpy())
        )
        self._seen, self._left_over = np.append(totals["n"].to_numpy(), 1.0), np.ones(
            len(totals) + 1
        )
        if unindexed_totals is not None:
            indices = self._cells_of(
                unindexed_totals["previous"].to_numpy(),
                unindexed_totals["token_class"].to_numpy(),
            )
            discounted_counts = (
                unindexed_totals["n"].to_numpy()
                - _DISCOUNT * unindexed_totals["distinct"].to_numpy()
            )
            self._left_over[indices] -= discounted_counts / self._seen[indices]
        previous, tokens, discounted_probs = self._own_shares(bigrams)
        np.subtract.at(
            self._left_over,
            self._cells_of(previous, self._token_class[tokens]),
            discounted_probs,
        )
        self._pairs = pd.Index(self._keys(previous, tokens))
        self._pair_logs = np.append(
            np.log(discounted_probs + self._unseen_shares(previous, tokens)), 0
        )

    def log_shares(
        self, previous: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's within-class natural log probability given the previous token, and its bigram key.

        Indexed bigrams get their final value and a key of -1. Unindexed bigrams get only the backoff
        value, so those seen in training still need their correction from `log_gains`.
        """
        keys = self._keys(previous, tokens)
        indices = self._pairs.get_indexer(keys)
        log_probs = self._pair_logs.take(indices)
        unindexed = np.flatnonzero(indices < 0)
        log_probs[unindexed] = np.log(
            self._unseen_shares(previous[unindexed], tokens[unindexed])
        )
        return log_probs, np.where(indices < 0, keys, -1)

    def log_gains(self, bigrams: pa.RecordBatch) -> pa.RecordBatch:
        """Return each unindexed bigram's key (`pair`) and the correction (`gain`) to add to its `log_shares` value."""
        previous, tokens, discounted_probs = self._own_shares(bigrams)
        gains = np.log1p(discounted_probs / self._unseen_shares(previous, tokens))
        return pa.record_batch({"pair": self._keys(previous, tokens), "gain": gains})

    def _keys(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return previous * len(self._token_class) + tokens

    def _cells_of(self, previous: np.ndarray, classes: np.ndarray) -> np.ndarray:
        return self._cells.get_indexer(self._keys(previous, classes))

    def _own_shares(
        self, bigrams: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        previous, tokens, counts = (
            bigrams[name].to_numpy() for name in ("previous", "token", "n")
        )
        return (
            previous,
            tokens,
            (counts - _DISCOUNT)
            / self._seen[self._cells_of(previous, self._token_class[tokens])],
        )

    def _unseen_shares(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (
            self._left_over[self._cells_of(previous, self._token_class[tokens])]
            * self._alone[tokens]
        )
