"""Tests for line deduplication using hand-written cases."""

from collections import Counter

from dishledger.llm.lines import remove_repeated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

CASES = [
    (1, "a\nb\nc\nd", "a\nb\nc\nd", 0),
    (1, "a\nb\nc\nd", "a\nb\nc\nd", 0),
    (2, "x\na\nb\nc\nd\ny", "x\ny", 4),
    (3, "a\nb\nc", "", 3),
    (3, "a\nb\nc", "", 3),
    (3, "same\nid\nother text", "same\nid\nother text", 0),
    (4, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", 0),
    (5, "p\nq\nr\n-\np\nq\nr\n+\nb\nc\nd", "p\nq\nr\n-\n+", 6),
    (6, "\na\n \nb\n\nc\n\nend", "\n\nend", 5),
    (7, "a \nb\nc", "a \nb\nc", 0),
    (8, "\n\n\n\n\n\n", "\n\n\n\n\n\n", 0),
    (9, "", "", 0),
    (10, None, None, 0),
    (None, "a\nb\nc", "a\nb\nc", 0),
]


def test_removes_only_later_occurrences_of_duplicate_line_windows(spark):
    rows = remove_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, [case[:2] for case in CASES]))
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in rows
    ) == Counter(
        (doc_id, expected_text, n_removed)
        for doc_id, _, expected_text, n_removed in CASES
    )
    assert_conflicting_columns_preserved(rows)


def test_removes_many_non_adjacent_duplicates_from_long_text(spark):
    text = "\n".join(f"{i}\na\nb\nc" for i in range(30_000))
    result = (
        remove_repeated_lines(make_documents_df(spark, [(1, "a\nb\nc"), (2, text)]))
        .filter("doc_id = 2")
        .first()
    )
    assert result.text == "\n".join(map(str, range(30_000)))
