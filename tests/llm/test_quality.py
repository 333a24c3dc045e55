"""Tests for quality signals against a Python reference and for the false rejection bound on held-out documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from dishledger.llm.quality import (
    SIGNALS,
    RiskConfig,
    binomial_cdf,
    calibrate,
    filter_by_quality,
    with_signals,
    with_quality_flags,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def plain_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_uppercase = (
        len(re.findall(pattern, text or "")) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(lines),
        n_uppercase,
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        generate_text(0, 300_000, 40),
    ]
    texts += [
        "".join(rng.choices("aB#|é  \n\r", k=rng.randrange(200))) for _ in range(200)
    ]
    rows = (
        with_signals(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(*SIGNALS)
        .collect()
    )
    assert rows == list(map(plain_signals, texts))


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 0), (0, 59), (3, 200), (30, 400), (20, 20)]
)
def test_binomial_cdf_matches_exact_sum(failures, trials):
    expected = sum(
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(failures + 1)
    )
    assert binomial_cdf(failures, trials, 0.05) == pytest.approx(expected, rel=1e-10)


def test_false_rejection_rate_is_bounded_per_stratum(spark):
    rng, n_docs = np.random.default_rng(0), 40_000
    lang = rng.choice(np.array(["prose", "code", None]), n_docs, p=[0.7, 0.03, 0.27])
    is_good = rng.random(n_docs) < 0.5
    # 20% of good code is as symbol-heavy as low-quality text, so the other strata's cutoff would reject too much of it.
    has_symbols = ~is_good | (lang == "code") & (rng.random(n_docs) < 0.2)
    pdf = pd.DataFrame(
        {name: 0 for name in SIGNALS}
        | dict(doc_id=range(n_docs), lang=lang, quality=is_good * 1)
    )
    pdf = pdf.assign(
        n_words=200,
        word_chars=1000,
        n_lines=rng.integers(1, 200, n_docs),
        n_symbols=200 * has_symbols,
    )
    signals_df = spark.createDataFrame(pdf)
    labels_df = signals_df.where("doc_id % 2 = 0").select("doc_id", "quality")
    calibration = calibrate(signals_df, labels_df, RiskConfig(false_rejection=0.05))
    held_out_df = with_quality_flags(
        signals_df.where("doc_id % 2 = 1"), calibration
    ).selectExpr("*", "int(kept) AS share")
    retention_rates = {
        row[:2]: row[2]
        for row in held_out_df.groupBy("lang", "quality").avg("share").collect()
    }

    assert dict(calibration.strata.select("stratum", "steps").collect()) == {
        "prose": 1,
        None: 1,
        "code": 0,
    }
    assert (
        min(retention_rates[stratum, 1] for stratum in ("prose", "code", None)) >= 0.95
    )
    assert retention_rates["prose", 0] == retention_rates[None, 0] == 0


@pytest.mark.parametrize(
    ("labelled", "junk_stays"), [(400, False), (40, True), (0, True)]
)
def test_drops_low_quality_documents_only_with_enough_labels_to_validate_cutoff(
    spark, labelled, junk_stays
):
    # Synthetic low-quality data: every tenth text has pipe characters between its words.
    texts = [
        generate_text(i, 60 + i).replace(" ", " | " if i % 10 == 0 else " ")
        for i in range(400)
    ]
    passing_rows = [(i, text, "en") for i, text in enumerate(texts)] + [
        (1, texts[1], "en"),
        (None, texts[1], None),
    ]
    failing_rows = [
        (1, None, "en"),
        (500, "", None),
        (501, generate_text(1, 49), "en"),
        (502, "again and again " * 40, "en"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            passing_rows + failing_rows, "doc_id long, text string, lang string"
        )
    )
    labels_df = spark.createDataFrame(
        [(i, int(i % 10 > 0)) for i in range(labelled)] * 2 + [(3, None), (None, 1)],
        LABELS_SCHEMA,
    )
    result = filter_by_quality(docs_df, labels_df).collect()
    assert Counter(row[:3] for row in result) == Counter(
        row for row in passing_rows if junk_stays or "|" not in row[1]
    )
    assert_conflicting_columns_preserved(result)
