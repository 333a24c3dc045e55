"""Mixing sources to target weights by capped water-filling, with built-in functions only.

Sources are never collected, so there may be as many as there are web domains. A null source is
a source like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishledger.llm.frames import annotate, temp_column_name, with_prefix_sum
from dishledger.llm.words import split_words
from dishledger.storage.scratch import materialize

# The place where a source's fraction ends is narrowed down to a 256th of its random order, so many times over.
_REFINEMENT_PASSES = 3


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Each row's `doc_id`, `source` and `size` in words, which is 0 for a null text. The texts are read once."""
    return materialize(
        documents.select(
            "doc_id", "source", F.size(split_words("text")).cast("long").alias("size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each `source` with a `weight`, dealt from a repeating list in code point order, with the null source last."""
    sources = sizes.select("source").distinct().withColumn("one", F.lit(1))
    ranked, _ = with_prefix_sum(sources, F.asc_nulls_last("source"), "one")
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("before") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Per source: `source_size`, its `target`, the `epochs` that all its documents get, and which get one more.

    The sources share `budget_share` of all sizes by weight. A target stops at `max_epochs` times
    its source's size, and the excess is shared again among the others until none is above. If all
    are full, the rest of the budget is left. A source without a positive weight gets nothing.

    For the fraction of an epoch, documents are taken in a seeded random order for as long as that
    brings the sum nearer to the target. So a source misses its target by half a document at most,
    and reruns agree however the rows are partitioned. Rows that share an id are drawn together.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = annotate(
        totals, weights, {"source": "source"}, lambda found: {"weight": found["weight"]}
    )
    sources = materialize(
        weighted.withColumn("weight", F.expr("greatest(CAST(weight AS double), 0D)"))
    )
    cap = F.col("source_size") * float(max_epochs)
    target = F.least(
        cap, F.col("weight") * _solve_water_filling(sources, cap, budget_share)
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    sources = sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )

    drawn = sizes.select("source", "size", _sampling_hash(F.lit(seed)).alias("draw"))
    cuts = _find_sampling_thresholds(
        drawn, sources.selectExpr("source", "target - epochs * source_size AS wanted")
    )
    plan = annotate(
        sources,
        cuts,
        {"source": "source"},
        lambda found: {"last_draw": found["last_draw"]},
    )
    return materialize(plan.withColumn("seed", F.lit(seed)))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with `doc_id` and `source`, with their `source_size`, its `target`, and the `copies` that the mix takes."""

    def columns(found: Column) -> dict[str, Column]:
        return {
            "source_size": found["source_size"],
            "target": found["target"],
            "copies": _copy_count(found),
        }

    return annotate(rows, plan, {"source": "source"}, columns)


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: each row, unchanged, as many times as the plan takes it."""
    name = temp_column_name(documents)
    counted = annotate(
        documents,
        plan,
        {"source": "source"},
        lambda found: {name: _copy_count(found).cast("int")},
    )
    return counted.withColumn(name, F.explode(F.array_repeat(F.lit(0), name))).drop(
        name
    )


def _solve_water_filling(sources: DataFrame, cap: Column, budget_share: float) -> float:
    """The target per unit of weight of the sources that are not full. It only rises, and each rise fills some."""
    level, full = 0.0, None
    while True:
        is_full = (F.col("weight") > 0) & (cap <= F.col("weight") * level)
        left = F.sum("source_size") * budget_share - F.sum(
            F.when(is_full, cap).otherwise(0)
        )
        open_weight = F.sum(F.when(~is_full, F.col("weight")))
        now_full, new_level = sources.agg(
            F.count_if(is_full), F.try_divide(left, open_weight)
        ).first()
        if now_full == full or new_level is None:
            return level
        level, full = max(level, new_level), now_full


def _find_sampling_thresholds(drawn: DataFrame, remainders: DataFrame) -> DataFrame:
    """Per source, the `last_draw` up to which the sizes come nearest to what is `wanted`.

    Sizes are summed by the leading bits of their draws, and then again within the slice where the
    sum passes the mark. However large a source is, only a few hundred sums of it meet in one task.
    """

    def inside(bits: int) -> DataFrame:
        keys = {"source": "source", "slice": f"shiftright(draw, {63 - bits})"}
        return annotate(
            drawn, slices, keys, lambda found: {"wanted": found["wanted"]}
        ).filter("wanted > 0")

    slices = remainders.withColumn("slice", F.lit(0).cast("long"))
    for bits in range(0, 8 * _REFINEMENT_PASSES, 8):
        finer = inside(bits).groupBy(
            "source", "wanted", F.shiftright("draw", 55 - bits).alias("slice")
        )
        summed = _with_size_prefix_sum(finer.agg(F.sum("size").alias("size")), "slice")
        passing = summed.filter("before < wanted AND wanted <= before + size")
        slices = materialize(
            passing.selectExpr("source", "slice", "wanted - before AS wanted")
        )
    draws = (
        inside(8 * _REFINEMENT_PASSES)
        .groupBy("source", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
    )
    last_draw = F.expr(
        "coalesce(max(draw) FILTER (WHERE before + size / 2 <= wanted), min(draw) - 1) AS last_draw"
    )
    return _with_size_prefix_sum(draws, "draw").groupBy("source").agg(last_draw)


def _with_size_prefix_sum(rows: DataFrame, order: str) -> DataFrame:
    so_far = (
        Window.partitionBy("source")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn("before", F.sum("size").over(so_far) - F.col("size"))


def _sampling_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(seed, "doc_id"), 1)


def _copy_count(plan: Column) -> Column:
    return plan["epochs"] + F.when(
        _sampling_hash(plan["seed"]) <= plan["last_draw"], 1
    ).otherwise(0)
