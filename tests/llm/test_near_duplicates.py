"""Tests comparing BagMinHash with exact weighted Jaccard, and clustering with an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dishledger.llm.bagminhash import (
    Bags,
    paired_similarity,
    build_shingle_bags,
    compute_signatures,
    similarity_matrix,
)
from dishledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from dishledger.llm.words import lengths_to_offsets, mix64
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def bag_of(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)


def as_bags(*bags: Counter) -> Bags:
    elements = mix64(np.array([element for bag in bags for element in bag], np.uint64))
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return Bags(
        elements,
        weights,
        lengths_to_offsets(list(map(len, bags))),
        np.array([bag.total() for bag in bags]),
    )


def mutate_text(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1}, {1: 10}),
        ({1: 900_000, 2: 5}, {1: 700_001, 3: 90_000}),
        ({1: 3, 2: 30}, {1: 20, 2: 7}),
        ({i: 1 for i in range(900)}, {i: 1 for i in range(100, 1000)}),
        ({i: 1 + i % 7 for i in range(60)}, {i: 1 + i % 5 for i in range(70)}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    n_hashes = 20_000
    exact = jaccard(Counter(left), Counter(right))
    signatures = compute_signatures(as_bags(Counter(left), Counter(right)), n_hashes)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        exact, abs=4 * (exact * (1 - exact) / n_hashes) ** 0.5
    )


def test_signature_is_independent_of_batch():
    texts = ["a", "a b " * 300, *(generate_text(i, 20 * i + 1) for i in range(60))]
    unbatched_signatures = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 240)[0]
        for text in texts
    ]
    np.testing.assert_array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 240),
        unbatched_signatures,
    )


def test_exact_similarities_count_repeated_shingles():
    texts = [
        None,
        "a",
        "a b",
        "a " * 9,
        "a " * 14,
        *(generate_text(i, 80, 2) for i in range(5)),
    ]
    expected = np.array(
        [[jaccard(bag_of(left), bag_of(right)) for right in texts] for left in texts]
    )
    matrix = similarity_matrix(
        build_shingle_bags(pa.array(texts * 2), 5), len(texts), columns_at_once=16
    )
    paired = paired_similarity(
        build_shingle_bags(pa.array(texts[:-1]), 5),
        build_shingle_bags(pa.array(texts[1:]), 5),
    )
    np.testing.assert_array_equal(matrix, expected)
    np.testing.assert_array_equal(paired, np.diagonal(expected, 1))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=10, band_rows=1, block_bytes=40_000)],
)
def test_clusters_match_all_pairs_reference(spark, similarity):
    rng = random.Random(1)
    shared_prefix = generate_text(0, 100)
    # Cover large LSH buckets whose first members match no others, a transitive chain, and groups near the threshold.
    texts = [f"{shared_prefix} {generate_text(i, 40)}" for i in range(1, 40)]
    variants = [mutate_text(text, 1, rng) for text in texts[20:]] + [
        generate_text(50, 150)
    ]
    for _ in range(25):
        variants.append(mutate_text(variants[-1], 2, rng))
    variants += [
        mutate_text(generate_text(60 + i % 3, 120), rng.randrange(5), rng)
        for i in range(90)
    ]
    texts += rng.sample(variants, len(variants))

    bags, expected = list(map(bag_of, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            expected[left] != expected[right]
            and jaccard(bags[left], bags[right]) >= 0.8
        ):
            min_root, max_root = sorted((expected[left], expected[right]))
            expected = [min_root if root == max_root else root for root in expected]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), similarity
    )
    assert sorted(clusters_df.select("doc_id", "class_id").collect()) == list(
        enumerate(expected)
    )


def test_deduplication_handles_edge_cases_and_threshold_boundary(spark):
    def make_numbered_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    long_text = generate_text(1, 200_000)
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "two words"),
        (5, "others"),
        (None, "two words"),
        (7, long_text),
    ]
    expected += [
        (9, make_numbered_text("a", 104)),
        (11, make_numbered_text("b", 104)),
        (12, make_numbered_text("b", 83)),
    ]
    duplicates = [
        (6, "two\n words"),
        (8, f"{long_text} and more"),
        (10, make_numbered_text("a", 84)),
    ]
    duplicates += [(1, None), (6, "two\n words"), *[(5, "two words")] * 20]
    rows = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, duplicates + expected))
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert_conflicting_columns_preserved(rows)


def test_tie_break_for_same_id_and_text_is_independent_of_input_order(spark):
    rows = [(1, "two words", source) for source in ("a", None, "b")]
    schema = "doc_id long, text string, source string"
    result, reversed_result = (
        drop_near_duplicates(spark.createDataFrame(docs, schema)).collect()
        for docs in (rows, rows[::-1])
    )
    assert result == reversed_result and len(result) == 1
