"""Tests for each pipeline stage on edge-case rows that an upstream stage would normally remove."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from dishledger.storage.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

DUPLICATE_DOC = (1, generate_text(1, 100), "en", "a", 1)
TEXT_ONLY_DOC = (2, generate_text(2, 100), None, None, None)
NULL_ID_DOC = (None, generate_text(3, 100), "en", "a", 3)
EMPTY_DOCS = [
    (3, None, "en", "a", 0),
    (4, "", "en", "a", 0),
    (None, None, None, None, None),
]
LONG_DOC = (5, generate_text(4, 100_000), "en", "b", 5)
SHORT_DOCS = [DUPLICATE_DOC, DUPLICATE_DOC, TEXT_ONLY_DOC, NULL_ID_DOC, *EMPTY_DOCS]

EXPECTED_DOCS_BY_STAGE = {
    corpus_pipeline.keep_good_documents: [
        DUPLICATE_DOC,
        DUPLICATE_DOC,
        TEXT_ONLY_DOC,
        NULL_ID_DOC,
        LONG_DOC,
    ],
    corpus_pipeline.drop_repeated_lines: [*SHORT_DOCS, LONG_DOC],
    corpus_pipeline.keep_one_per_class: [
        DUPLICATE_DOC,
        TEXT_ONLY_DOC,
        NULL_ID_DOC,
        *EMPTY_DOCS,
        LONG_DOC,
    ],
    corpus_pipeline.mix_sources: [*SHORT_DOCS * 3, LONG_DOC],
}


@pytest.fixture(scope="module")
def odd_documents(spark) -> DataFrame:
    df = spark.createDataFrame(
        [*SHORT_DOCS, LONG_DOC],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return materialize(with_conflicting_columns(df).coalesce(2))


@pytest.mark.parametrize("stage", EXPECTED_DOCS_BY_STAGE)
def test_stage_returns_expected_edge_case_rows(spark, odd_documents, tmp_path, stage):
    pq.write_table(
        pa.table({"doc_id": [1, 1, 2, None], "quality": [1, 0, None, 0]}),
        tmp_path / "labels.parquet",
    )
    result_df = stage(spark, odd_documents, str(tmp_path))
    rows = result_df.collect()
    assert result_df.dtypes == odd_documents.dtypes
    assert Counter(row[:5] for row in rows) == Counter(EXPECTED_DOCS_BY_STAGE[stage])
    assert_conflicting_columns_preserved(rows)


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, odd_documents, tmp_path):
    pieces = corpus_pipeline.pack_sequences(
        spark, odd_documents, str(tmp_path)
    ).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id, piece.copy] += piece.length
    assert token_counts == {
        (piece.doc_id, piece.copy): piece.doc_tokens for piece in pieces
    }
    assert Counter(doc_id for doc_id, _ in token_counts) == Counter(
        row[0] for row in [*SHORT_DOCS, LONG_DOC]
    )
    assert token_counts[3, 0] == token_counts[4, 0] == 1
    assert max(piece.offset + piece.length for piece in pieces) <= 2048
