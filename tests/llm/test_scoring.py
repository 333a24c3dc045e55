"""Tests for attention model invariants and held-out accuracy, and for unigram scores against a Python reference."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dishledger.llm import scoring
from dishledger.llm.attention import Architecture, AttentionModel, Windows
from dishledger.llm.scoring import (
    TrainingConfig,
    compute_attention_scores,
    score_documents,
    compute_unigram_scores,
)
from dishledger.llm.within_class import count_bigrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)

ARCHITECTURE = Architecture(width=4, context=6, stride=4, classes=5)
VOCAB_SIZE = 12


def make_small_model(architecture: Architecture = ARCHITECTURE) -> AttentionModel:
    return AttentionModel(
        np.arange(VOCAB_SIZE) + 100,
        [bytes([97 + i]) for i in range(VOCAB_SIZE)],
        architecture,
    )


@pytest.fixture
def model() -> AttentionModel:
    model = make_small_model()
    model.weights = np.random.default_rng(0).normal(0, 0.7, model.weights.shape)
    return model


def encode_token_ids(docs: list[list[int]]) -> pa.Array:
    return pa.array([np.array(ids, "<u2").tobytes() for ids in docs])


def build_windows(
    docs: list[list[int]], architecture: Architecture = ARCHITECTURE
) -> np.ndarray:
    return np.concatenate(
        list(
            Windows(
                encode_token_ids(docs), np.dtype("<u2"), VOCAB_SIZE, architecture
            ).batches(3)
        )
    )


def test_overlapping_windows_target_each_token_exactly_once():
    docs = [[7], list(range(9)), [3] * 8]
    windows = build_windows(docs)
    targets = windows[:, -ARCHITECTURE.stride :].ravel()
    assert targets[targets != VOCAB_SIZE].tolist() == [
        token for doc in docs for token in doc
    ]
    assert windows[1:3].tolist() == [[12, 12, 12, 0, 1, 2, 3], [1, 2, 3, 4, 5, 6, 7]]


def test_next_token_probabilities_sum_to_one(model):
    windows = np.array(
        [[1, 5, 2, 8, 3, 3, next_token] for next_token in range(VOCAB_SIZE)]
    )
    assert np.exp(model.log_probabilities(windows)[:, -1]).sum() == pytest.approx(1)


@pytest.mark.parametrize("filler", [VOCAB_SIZE, 50_258, 2**16 - 1])
def test_bigrams_do_not_cross_document_boundaries(filler):
    docs = [[7], [1, 2, 1, 2, filler - 1], [filler - 1, filler - 1, 7]]
    bigram_counts = count_bigrams(
        encode_token_ids([[5], *docs])[1:], np.dtype("<u2"), filler
    ).to_pylist()
    expected = Counter(bigram for doc in docs for bigram in zip([filler, *doc], doc))
    assert {
        (row["previous"], row["token"]): row["n"] for row in bigram_counts
    } == expected


def test_learning_bigrams_increases_their_probability_and_preserves_normalization(
    model,
):
    windows = np.array(
        [[1, 5, 2, 8, 3, *bigram] for bigram in np.ndindex(VOCAB_SIZE + 1, VOCAB_SIZE)]
    )

    def compute_transition_matrix() -> np.ndarray:
        return np.exp(model.log_probabilities(windows)[:, -1]).reshape(-1, VOCAB_SIZE)

    before = compute_transition_matrix()
    noise = np.random.default_rng(0).integers(9, size=200).tolist()
    bigrams = pa.table(
        count_bigrams(
            encode_token_ids([[3, 4] * 50, noise]), np.dtype("<u2"), VOCAB_SIZE
        )
    )
    bigrams = bigrams.append_column(
        "token_class", [model.token_class[bigrams["token"].to_numpy()]]
    )
    totals = (
        bigrams.group_by(["previous", "token_class"])
        .aggregate([("n", "sum")])
        .rename_columns({"n_sum": "n"})
    )
    model.within_class.learn_pairs(bigrams.filter(bigrams["n"].to_numpy() > 2), totals)
    after = compute_transition_matrix()
    assert after[3, 4] > 1.8 * before[3, 4] and after.min() > 0
    assert after[11] == pytest.approx(before[11])
    assert after.sum(axis=1) == pytest.approx(1)


def test_attention_is_causal(model):
    original, prefix_changed, suffix_changed = model.log_probabilities(
        np.array([[1, 5, 2, 8, 3, 3, 4], [9, 5, 2, 8, 3, 3, 4], [1, 5, 2, 8, 3, 9, 9]])
    )
    assert (original != prefix_changed).all()
    assert original[:2] == pytest.approx(suffix_changed[:2], rel=1e-12)


def test_gradient_matches_finite_differences(model):
    windows = build_windows([[1, 5, 2, 8, 3, 3, 4, 0, 11], [6, 6]])
    rows, values = model.gradient(windows)
    analytic = np.zeros_like(model.weights)
    numeric = np.zeros_like(model.weights)
    analytic[rows] = values
    baseline = model.log_probabilities(windows).sum()
    for index in np.ndindex(numeric.shape):
        model.weights[index] += 1e-7
        numeric[index] = (baseline - model.log_probabilities(windows).sum()) / 1e-7
        model.weights[index] -= 1e-7
    np.testing.assert_allclose(analytic, numeric, atol=1e-4)


def test_scoring_does_not_materialize_class_logits_for_entire_batch():
    architecture = Architecture(width=4, context=6, stride=4, classes=500)
    model = AttentionModel(
        np.ones(500), [b"%03d" % token for token in range(500)], architecture
    )
    windows = np.random.default_rng(0).integers(
        500, size=(1000, architecture.context + 1)
    )
    tracemalloc.start()
    try:
        model.score(windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes
        < len(windows)
        * architecture.stride
        * architecture.classes
        * model.weights.itemsize
        / 4
    )


def reference_log_probability(
    model: AttentionModel, context_ids: np.ndarray, target: int
) -> float:
    layers = model._layers()
    embeddings = model.weights[context_ids].astype(float)
    scores = (embeddings @ (embeddings[-1] @ layers["query"])).clip(-30, 30)
    attention = np.exp(scores + layers["distance_bias"][: len(context_ids)][::-1])
    hidden = attention @ embeddings / attention.sum() @ layers["value"] + embeddings[-1]
    exp_logits = np.exp(
        (layers["output"] @ hidden + layers["class_bias"]).clip(-30, 30)
    )
    (within_class_log_prob,), _ = model.within_class.log_shares(
        context_ids[-1:], np.array([target])
    )
    return (
        math.log(exp_logits[model.token_class[target]] / exp_logits.sum())
        + within_class_log_prob
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("spread", [0.5, 2, 5])
@pytest.mark.parametrize(
    ("dtype", "tolerance"), [(np.float32, 1e-3), (np.float64, 1e-10)]
)
def test_blockwise_scoring_matches_reference_even_with_clipped_logits(
    spread, dtype, tolerance
):
    model = make_small_model()
    rng = np.random.default_rng(0)
    model.weights = rng.normal(0, spread, model.weights.shape).astype(dtype)
    windows = rng.integers(VOCAB_SIZE, size=(75, ARCHITECTURE.context + 1))
    expected = [
        [
            reference_log_probability(model, ids[:i], ids[i])
            for i in range(-ARCHITECTURE.stride, 0)
        ]
        for ids in windows
    ]
    np.testing.assert_allclose(
        model.log_probabilities(windows), expected, rtol=0, atol=tolerance
    )
    assert np.isfinite(model.gradient(windows)[1]).all()


def test_batch_gradient_equals_sum_of_window_gradients(model):
    windows = np.random.default_rng(0).integers(
        VOCAB_SIZE, size=(75, ARCHITECTURE.context + 1)
    )
    expected = np.zeros_like(model.weights)
    for window in windows:
        np.add.at(expected, *model.gradient(window[None]))
    rows, gradient = model.gradient(windows)
    assert rows.tolist() == [row for row in range(len(expected)) if row != model.filler]
    np.testing.assert_allclose(gradient, expected[rows], rtol=0, atol=1e-10)


def test_attention_learns_dependencies_beyond_previous_token():
    architecture = Architecture(width=8, context=6, stride=4, classes=12)
    rng = np.random.default_rng(0)
    model = make_small_model(architecture)

    def sample_alternating_windows() -> np.ndarray:
        return np.tile(rng.integers(VOCAB_SIZE, size=(64, 2)), 4)[:, :7]

    for _ in range(600):
        rows, gradient = model.gradient(sample_alternating_windows())
        model.weights[rows] -= 0.003 * gradient
    assert np.exp(model.log_probabilities(sample_alternating_windows()).mean()) > 0.8


def test_default_architecture_captures_most_entropy_in_classes_and_uses_long_context():
    token_counts = 1e9 / np.arange(1, 5001) ** 1.2
    architecture = Architecture()
    model = AttentionModel(
        token_counts,
        [b"%04d" % token for token in range(len(token_counts))],
        architecture,
    )
    token_probs, class_probs = (
        counts / counts.sum()
        for counts in (token_counts, model.within_class.class_counts)
    )
    assert (class_probs @ np.log(class_probs)) / (
        token_probs @ np.log(token_probs)
    ) > 0.75
    windows = np.ones((2, architecture.context + 1), np.intp)
    windows[1, :-60] = 2
    model.weights = np.random.default_rng(0).normal(0, 0.1, model.weights.shape)
    assert np.diff(model.log_probabilities(windows)[:, -1]) != 0


def test_training_improves_held_out_likelihood_and_corrupted_text_scores_lower(
    spark, data, monkeypatch
):
    corpus_df = spark.read.parquet(f"{data}/sf0.01/documents.parquet").select(
        "doc_id", "text"
    )
    held_out = corpus_df.filter("doc_id < 60 AND length(text) > 500").collect()
    # Deliberately corrupt copies of the held-out texts by shuffling their characters.
    corrupted = [
        (-1 - doc_id, "".join(random.Random(0).sample(text, len(text))))
        for doc_id, text in held_out
    ]
    corpus_df = corpus_df.union(make_documents_df(spark, corrupted)).repartition(3)

    def compute_per_token_scores(config: TrainingConfig) -> dict[int, float]:
        scores = compute_attention_scores(
            corpus_df, F.col("doc_id") >= 60, training=config
        ).collect()
        return {row.doc_id: row.score / row.n_subwords for row in scores}

    def count_unigrams_only(
        df, id_type, filler, original_pair_counts=scoring._pair_counts
    ):
        """Count every token as following the end-of-text token, so no in-document bigrams are learned."""
        counts_df = (
            original_pair_counts(df, id_type, filler)
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )
        return counts_df.withColumn("previous", F.lit(filler - 1).cast("long"))

    trained = compute_per_token_scores(TrainingConfig())
    untrained = compute_per_token_scores(TrainingConfig(rounds=0))
    assert (
        np.median([trained[doc_id] - untrained[doc_id] for doc_id, _ in held_out]) > 0.6
    )
    monkeypatch.setattr(scoring, "_pair_counts", count_unigrams_only)
    without_bigrams = compute_per_token_scores(TrainingConfig())
    assert (
        0.05
        < np.median(
            [trained[doc_id] - without_bigrams[doc_id] for doc_id, _ in held_out]
        )
        < 0.2
    )
    assert all(trained[-1 - doc_id] < trained[doc_id] for doc_id, _ in held_out)


def reference_unigram_scores(rows: list[tuple], is_training_doc) -> list[tuple]:
    def tokenize(text: str | None) -> list[str | None]:
        return [
            *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
            None,
        ]

    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    return [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            round(
                sum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokenize(text)
                ),
                6,
            ),
        )
        for doc_id, text in rows
    ]


ROWS = [
    *enumerate(
        EDGE_CASE_TEXTS * 2 + [generate_text(i, 300, 400).title() for i in range(9)]
    )
]
ROWS += [(3, "one"), (3, "ONE two"), (None, "a")]
COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "round(base_score, 6)"]


@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_unigram_scores_match_reference_regardless_of_broadcast_size(
    spark, broadcast_words
):
    scores_df = compute_unigram_scores(
        make_documents_df(spark, ROWS), F.expr("doc_id % 3 != 1"), broadcast_words
    )
    expected = reference_unigram_scores(
        ROWS, lambda doc_id: doc_id is not None and doc_id % 3 != 1
    )
    assert Counter(map(tuple, scores_df.selectExpr(COLUMNS).collect())) == Counter(
        expected
    )


@pytest.mark.parametrize("pair_rarity", [1, 1000])
def test_attention_scores_are_independent_of_bigram_broadcast_size(spark, pair_rarity):
    def collect_scores(config: TrainingConfig) -> list[float]:
        scores_df = compute_attention_scores(
            make_documents_df(spark, ROWS + ROWS[-5:]),
            F.expr("doc_id % 3 != 1"),
            training=config,
        )
        return [row.score for row in scores_df.orderBy("doc_id", "text_hash").collect()]

    full_broadcast_scores = collect_scores(TrainingConfig(rounds=0))
    assert len(full_broadcast_scores) == len(ROWS) + 5
    assert collect_scores(
        TrainingConfig(rounds=0, pair_rarity=pair_rarity)
    ) == pytest.approx(full_broadcast_scores, rel=1e-9)


def test_scores_all_rows_with_empty_training_set(spark):
    scores_df = score_documents(
        with_conflicting_columns(make_documents_df(spark, ROWS)), F.lit(False)
    )
    rows = scores_df.selectExpr(*COLUMNS, "score").collect()
    assert Counter(row[:-1] for row in rows) == Counter(
        reference_unigram_scores(ROWS, lambda _: False)
    )
    assert all(-math.inf < row.score < 0 for row in rows)
