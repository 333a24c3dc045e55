"""Tests for water-filling budget allocation and the invariants of the sampled source mix."""

import random
from collections import Counter

import pytest

from dishledger.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    with_copies,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

SIZES_SCHEMA = "doc_id long, source string, size long"


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "src10", "src2", "é", "￿", "😀", None]
    sizes_df = spark.createDataFrame(
        [(1, source, 1) for source in reversed(sorted_sources * 2)], SIZES_SCHEMA
    )
    assert dict(assign_cyclic_weights(sizes_df, [5, 2, 1]).collect()) == dict(
        zip(sorted_sources, [5, 2, 1] * 3)
    )


@pytest.mark.parametrize(
    ("budget_share", "targets"),
    [
        # With a budget of 1,000, "a" is capped from 555 to 30, then "b" from 485 to 300; "c" and null split the remaining 670.
        (1.0, {"a": 30, "b": 300, "c": 335, None: 335, "empty": 0, "unweighted": 0}),
        (9.0, {"a": 30, "b": 300, "c": 1200, None: 1200, "empty": 0, "unweighted": 0}),
    ],
)
def test_redistributes_excess_budget_until_no_source_exceeds_cap(
    spark, budget_share, targets
):
    size_rows = [
        (1, "a", 10),
        (2, "b", 100),
        (3, "c", 400),
        (4, None, 400),
        (5, "empty", 0),
        (6, "unweighted", 90),
    ]
    weight_rows = [("a", 5), ("b", 2), ("c", 1), (None, 1), ("empty", 4)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight int")
    plan = plan_mix(
        spark.createDataFrame(size_rows, SIZES_SCHEMA), weights_df, budget_share
    )
    assert dict(plan.select("source", "target").collect()) == pytest.approx(targets)


def test_sampling_is_deterministic_and_within_half_a_document_of_source_targets(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "b", "c", "d", "e", None], [60, 2, 10, 10, 10, 8], k=4000
    )
    sizes_df = spark.createDataFrame(
        [(i, source, rng.randrange(101)) for i, source in enumerate(sources)],
        SIZES_SCHEMA,
    )
    weights_df = assign_cyclic_weights(sizes_df, [5, 2, 1])
    baseline, repartitioned, reseeded = (
        with_copies(sizes_df, plan_mix(df, weights_df, seed=seed))
        .orderBy("doc_id")
        .toPandas()
        for df, seed in [(sizes_df, 0), (sizes_df.repartition(3), 0), (sizes_df, 1)]
    )
    assert baseline.equals(repartitioned) and not baseline.equals(reseeded)
    for _, group in baseline.groupby("source", dropna=False):
        assert (
            abs((group["size"] * group["copies"]).sum() - group["target"].iloc[0]) <= 50
        )
        assert group["copies"].max() <= min(3, group["copies"].min() + 1)


def test_apply_mix_upsamples_entire_rows(spark):
    small_docs = [
        (1, "a b", "a"),
        (1, "a b", "a"),
        (2, None, "a"),
        (None, "", "a"),
        (3, "c", "a"),
    ]
    large_docs = [(4, "word " * 200_000, None)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            small_docs + large_docs, "doc_id long, text string, source string"
        )
    )
    sizes_df = compute_document_sizes(docs_df)
    mixed_rows = apply_mix(
        docs_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1]))
    ).collect()
    assert Counter(row[:3] for row in mixed_rows) == Counter(
        small_docs * 3 + large_docs
    )
    assert_conflicting_columns_preserved(mixed_rows)
