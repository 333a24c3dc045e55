"""Removing repeated runs of lines, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.functions.sql import evaluate_once, literal, as_select_exprs
from dishledger.llm.frames import DOCUMENT_KEY, annotate
from dishledger.llm.words import WORD_PATTERN
from dishledger.operators.lookup import lookup
from dishledger.storage.scratch import materialize


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """The documents without the lines of any `window` consecutive lines that occur earlier, and `n_removed_lines`.

    Earlier means in a document with a smaller id, or further up in the same one. Windows overlap,
    and all are judged on the input. Lines end at \\n and must be equal as they stand. Blank lines
    do not count: a window skips them, and they go only if they lie inside a removed one.

    Every row stays, though its text may become empty. A null text, a text with too few lines and a
    row without an id are left alone. Rows equal in id and text get the same result, and different
    texts under one id are put in a fixed, arbitrary order.

    Windows travel as 128-bit hashes, and the texts are shuffled once at most, by id.
    """
    windows = materialize(_hash_line_windows(documents, window))
    place = F.struct("doc_id", "variant", "span")
    repeated = windows.groupBy("high", "low").agg(
        F.min(place).alias("earliest"), F.count("*").alias("n")
    )
    later = lookup(windows, repeated.filter("n > 1"), ["high", "low"], "inner").filter(
        place != F.col("earliest")
    )
    # A document has fewer distinct windows than lines, which bounds each set.
    spans = later.groupBy("doc_id", "variant").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    gaps = spans.selectExpr(
        "doc_id", "variant", f"{_GAPS_SQL} AS gaps", f"{_COVERED_COUNT_SQL} AS removed"
    )

    def shortened(found: Column) -> dict[str, Column]:
        def kept(lines: Column) -> Column:
            def of_gap(gap: Column) -> Column:
                return F.slice(
                    lines,
                    gap["start"] + 1,
                    F.coalesce(gap["stop"], F.size(lines)) - gap["start"],
                )

            return F.array_join(F.flatten(F.transform(found["gaps"], of_gap)), "\n")

        # Passing the lines through a one-element array splits the text once, and not once per gap.
        text = F.when(found.isNull(), F.col("text")).otherwise(
            F.transform(F.array(F.split("text", "\n")), kept)[0]
        )
        return {"text": text, "n_removed_lines": F.coalesce(found["removed"], F.lit(0))}

    return annotate(documents, gaps, DOCUMENT_KEY, shortened)


# Spans are sorted by both ends, so overlapping ones merge by looking only at the span before.
_GAPS_SQL = """
    array_append(
        filter(
            transform(spans, (span, i) -> struct(coalesce(get(spans, i - 1).stop, 0) AS start, span.start AS stop)),
            gap -> gap.start < gap.stop),
        struct(element_at(spans, -1).stop AS start, CAST(NULL AS int) AS stop))"""
_COVERED_COUNT_SQL = """
    aggregate(
        transform(spans, (span, i) -> span.stop - greatest(span.start, get(spans, i - 1).stop)),
        0L, (total, lines) -> total + lines)"""


def _hash_line_windows(documents: DataFrame, window: int) -> DataFrame:
    """Each window's hash as `high` and `low`, and the half-open `span` of line numbers that it covers."""
    hashed = f"""
        filter(
            transform(split(text, '\\n'), (line, number) -> IF(
                line RLIKE {literal(WORD_PATTERN)}, struct(number, xxhash64(0, line) AS high, xxhash64(1, line) AS low), NULL)),
            line -> line IS NOT NULL)"""
    high, low = (
        ", ".join(f"lines[i + {step}].{half}" for step in range(window))
        for half in ("high", "low")
    )
    windows = f"""
        transform(slice(lines, 1, greatest(size(lines) - {window - 1}, 0)), (line, i) -> struct(
            xxhash64({high}) AS high,
            xxhash64({low}) AS low,
            struct(line.number AS start, lines[i + {window - 1}].number + 1 AS stop) AS span))"""
    lines = documents.filter("doc_id IS NOT NULL").selectExpr(
        *as_select_exprs(DOCUMENT_KEY), evaluate_once({"lines": hashed})
    )
    return lines.selectExpr("doc_id", "variant", f"inline({windows})")
