"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). A training split of the labelled documents is used to
propose increasingly strict sets of cutoffs. Each set is then tested per stratum on the held-out good
documents with an exact binomial test, and each stratum uses the strictest set that passes.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.functions.sql import quote
from dishledger.llm.frames import annotate, with_struct_fields
from dishledger.llm.words import GOLDEN_GAMMA, WordBatch, span_mask, duplicate_mask
from dishledger.llm.workers import ship_library, text_chunks
from dishledger.storage.scratch import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Base rules that need no labels: the text is too short, or more than half of its words are repeated.
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Each rule computes a ratio from 0 to 1 and rejects documents whose ratio exceeds its cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
    "long_words": "1 - n_words / greatest(word_chars, 1)",
}

_SYMBOLS = b"#*$%&|<>"
_CUTOFF_GRID_SIZE = 1000


@dataclass(frozen=True)
class RiskConfig:
    """With probability `confidence`, the cutoffs reject at most `false_rejection` of any stratum's good documents.

    The bound excludes rejections by the base rules. A cutoff is proposed only if it rejects more than
    `bad_per_good` bad documents per good one, to avoid spending the false rejection budget unnecessarily.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    held_out_share: float = 0.7
    bad_per_good: float = 10.0


@dataclass(frozen=True)
class Calibration:
    """Calibrated (rule, threshold) `cutoffs`. Each `stratum` in `strata` applies the first `steps` of them.

    Strata with too few labels to test individually are pooled and flagged with `is_pooled`. A stratum
    with no held-out labels has no guarantee, so no cutoffs are applied to it.
    """

    stratum: str
    cutoffs: list[tuple[str, float]]
    strata: DataFrame


def with_signals(documents: DataFrame) -> DataFrame:
    """Add the `SIGNALS` count columns, computed over the full text. All are 0 for a null text.

    `word_chars` counts code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` those that
    duplicate an earlier line. `n_repeat_words` counts words covered by trigrams that occur more than once.
    """
    ship_library(documents.sparkSession)
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the result.
    signals_udf = F.arrow_udf(
        _count_signals, ", ".join(f"{name} long" for name in SIGNALS)
    ).asNondeterministic()
    return with_struct_fields(documents, signals_udf("text"), SIGNALS)


def calibrate(
    signals_df: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> Calibration:
    """Calibrate cutoffs from the output of `with_signals` and `labels`, which map `doc_id` to a `quality` of 1 or 0.

    Every labelled document that passes the base rules is used once. Null labels are ignored, and a
    document with conflicting labels counts as good. With too few labels, only the base rules apply.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("is_good"))
        .filter("is_good IS NOT NULL")
    )
    eligible = signals_df.filter(f"NOT ({BASE_FAILED})").select(
        "doc_id", F.col(risk.stratum).alias("stratum"), *SIGNALS
    )
    # Duplicate texts have identical signals, so hashing the signals keeps them in the same split.
    is_held_out = F.col("is_good") & (
        F.pmod(F.xxhash64(*SIGNALS), F.lit(_CUTOFF_GRID_SIZE))
        < risk.held_out_share * _CUTOFF_GRID_SIZE
    )
    labelled = materialize(
        eligible.distinct()
        .join(doc_labels, "doc_id")
        .withColumn("is_held_out", is_held_out)
    )
    cutoffs = _propose_cutoffs(
        labelled.filter("NOT is_held_out"),
        risk.bad_per_good / (1 - risk.held_out_share),
    )
    return Calibration(
        risk.stratum,
        cutoffs,
        materialize(_validate_cutoffs(labelled.filter("is_held_out"), cutoffs, risk)),
    )


def with_quality_flags(signals_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Add `base_failed`, `kept` and `failed_rule` (the first failing calibrated rule) to `with_signals` output."""

    def build_flags(matched: Column) -> dict[str, Column]:
        violations = [
            F.when((matched["steps"] > step) & _exceeds_cutoff(rule, threshold), rule)
            for step, (rule, threshold) in enumerate(calibration.cutoffs)
        ]
        failed_rule = F.coalesce(*violations, F.lit(None).cast("string"))
        base_failed = F.expr(BASE_FAILED)
        return {
            "base_failed": base_failed,
            "kept": ~base_failed & failed_rule.isNull(),
            "failed_rule": failed_rule,
        }

    return annotate(
        signals_df,
        calibration.strata,
        {"stratum": quote(calibration.stratum)},
        build_flags,
    )


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Return the rows that pass the base and calibrated rules, unchanged. Each row is evaluated on its own text."""
    packed_df = documents.select(
        "doc_id", "text", risk.stratum, F.struct("*").alias("whole_row")
    )
    # The signals are computed twice so that the join with the labels does not shuffle the text.
    signals_df = with_signals(packed_df)
    return (
        with_quality_flags(signals_df, calibrate(signals_df, labels, risk))
        .filter("kept")
        .select("whole_row.*")
    )


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the exact P(X <= failures), the p-value for the null hypothesis that the true rate is at least `rate`."""
    counts = np.arange(1, failures + 1)
    log_ratios = np.log((trials - counts + 1) / counts * rate / (1 - rate))
    return min(
        1.0,
        math.exp(
            np.logaddexp.reduce(
                np.cumsum(np.append(trials * math.log1p(-rate), log_ratios))
            )
        ),
    )


def _quantize_rule_score(rule: str) -> Column:
    return F.expr(f"ceil(({RULES[rule]}) * {_CUTOFF_GRID_SIZE})")


def _exceeds_cutoff(rule: str, threshold: float) -> Column:
    return _quantize_rule_score(rule) > round(threshold * _CUTOFF_GRID_SIZE)


def _propose_cutoffs(
    labelled: DataFrame, false_rejection_cost: float
) -> list[tuple[str, float]]:
    """Greedily add the cutoff with the highest gain on the remaining documents, taking the median threshold on ties."""
    cutoffs, unused_rules = [], list(RULES)
    while unused_rules:
        binned = labelled.select(
            "is_good", F.posexplode(F.array(*map(_quantize_rule_score, unused_rules)))
        )
        gains = np.zeros((len(unused_rules), _CUTOFF_GRID_SIZE + 2))
        for is_good, rule_idx, bin_idx, count in (
            binned.groupBy(binned.columns).count().collect()
        ):
            gains[rule_idx, bin_idx] += count * (
                -round(false_rejection_cost) if is_good else 1
            )
        gain_above = np.cumsum(gains[:, :0:-1], axis=1)[:, ::-1]
        best_gain = gain_above.max()
        if best_gain <= 0:
            break
        rule_idx = int(gain_above.max(axis=1).argmax())
        tied_bins = np.flatnonzero(gain_above[rule_idx] == best_gain)
        cutoffs.append(
            (
                unused_rules.pop(rule_idx),
                int(tied_bins[len(tied_bins) // 2]) / _CUTOFF_GRID_SIZE,
            )
        )
        labelled = labelled.filter(~_exceeds_cutoff(*cutoffs[-1]))
    return cutoffs


def _validate_cutoffs(
    held_out: DataFrame, cutoffs: list[tuple[str, float]], risk: RiskConfig
) -> DataFrame:
    """Return the number of cutoffs that pass validation for each stratum.

    The significance level is split across the per-stratum tests (Bonferroni correction). Within a stratum,
    fixed-sequence testing stops at the first failing set, so no further correction is needed.
    """
    rejection_counts = [
        F.count_if(
            reduce(
                or_,
                (_exceeds_cutoff(*cutoff) for cutoff in cutoffs[:steps]),
                F.lit(False),
            )
        ).alias(f"after_{steps}")
        for steps in range(len(cutoffs) + 1)
    ]
    counts = materialize(
        held_out.groupBy("stratum").agg(F.count("*").alias("trials"), *rejection_counts)
    )
    n_strata = max(counts.count(), 1)
    alpha = 1 - risk.confidence
    count_cols = counts.columns[1:]
    is_pooled = F.col("trials") < math.log(alpha / n_strata) / math.log1p(
        -risk.false_rejection
    )
    n_pooled, *totals = (
        counts.filter(is_pooled).agg(F.count("*"), *map(F.sum, count_cols)).first()
    )
    adjusted_alpha = alpha / (n_strata - max(n_pooled - 1, 0))
    trials, *failures = (
        F.when(is_pooled, total).otherwise(F.col(name))
        for name, total in zip(count_cols, totals)
    )

    @F.arrow_udf("int")
    def count_passing_steps(trials: pa.Array, failures: pa.Array) -> pa.Array:
        # Failure counts are non-decreasing from one set to the next, so the passing sets form a prefix.
        tests = zip(trials.to_pylist(), failures.to_pylist())
        steps = [
            sum(
                binomial_cdf(k, n, risk.false_rejection) <= adjusted_alpha
                for k in ks[1:]
            )
            for n, ks in tests
        ]
        return pa.array(steps, pa.int32())

    steps = count_passing_steps(trials, F.array(*failures))
    return counts.select(
        "stratum", "trials", is_pooled.alias("is_pooled"), steps.alias("steps")
    )


def _count_signals(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_count_in_chunk(texts[chunk]) for chunk in text_chunks(texts)]
    )


def _count_in_chunk(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)

    def count_bytes_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_offsets))

    word_chars = words.count_per_text(words.ends - words.starts) - count_bytes_per_text(
        words.data >> 6 == 0b10
    )
    n_symbols = count_bytes_per_text(
        reduce(or_, (words.data == symbol for symbol in _SYMBOLS))
    )
    n_capitals = count_bytes_per_text(
        (words.data >= ord("A")) & (words.data <= ord("Z"))
    )
    starts = words.window_starts(3)
    repeat_starts = starts[
        duplicate_mask(
            (words.window_hashes(3) + words.text_index.view(np.uint64) * GOLDEN_GAMMA)[
                starts
            ]
        )
    ]
    n_repeat_words = words.count_per_text(
        span_mask(repeat_starts, repeat_starts + 3, len(words))
    )
    doc_lines = [
        [line for line in (text or b"").split(b"\n") if line.strip()]
        for text in texts.cast("binary").to_pylist()
    ]
    n_lines, n_distinct_lines = np.array(
        [(len(lines), len(set(lines))) for lines in doc_lines]
    ).T
    columns = [
        words.counts,
        word_chars,
        n_symbols,
        n_lines - n_distinct_lines,
        n_repeat_words,
        n_lines,
        n_capitals,
    ]
    return pa.StructArray.from_arrays(columns, SIGNALS)
