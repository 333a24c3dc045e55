"""Tests for the predefined jobs and the corpus pipeline on sample and empty tables."""

import html
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dishledger.llm import jobs
from dishledger.storage.scratch import materialize
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.test_lost_executors import losing_each_shuffle_once

SQL_BY_JOB = {
    jobs.documents_without_repeated_lines: jobs.DOCUMENTS_WITHOUT_REPEATED_LINES_SQL,
    jobs.repeated_passage_report: jobs.REPEATED_PASSAGE_REPORT_SQL,
    jobs.archived_pages: jobs.ARCHIVED_PAGES_SQL,
}
OTHER_JOBS = [
    corpus_pipeline.run,
    jobs.document_scores,
    jobs.document_classes,
    jobs.embedding_neighbours,
    jobs.page_texts,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.quality_verdicts,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql_after_shuffle_loss(spark, data, job):
    data_dir = str(data / "sf0.01")
    with losing_each_shuffle_once(spark):
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


def test_jobs_return_no_rows_for_empty_tables(spark, data, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(data / "sf0.001" / f"{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda job: job(spark, str(tmp_path)).collect(),
                [*OTHER_JOBS, *SQL_BY_JOB],
            )
        )


def test_page_texts_extracts_article_text(spark, data):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = pq.read_table(data / "sf0.1" / "pages.parquet").to_pylist()
    texts = dict(
        jobs.page_texts(spark, str(data / "sf0.1")).select("page_id", "text").collect()
    )
    assert [
        page["page_id"]
        for page in pages
        if texts[page["page_id"]] != extract_article_text(page["html"])
    ] == []


def test_quality_verdicts_match_held_out_labels(spark, data, tmp_path):
    labels = pq.read_table(data / "sf0.1" / "labels.parquet")
    pq.write_table(labels[:2000], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data / "sf0.1" / "documents.parquet")
    verdicts = (
        jobs.quality_verdicts(spark, str(tmp_path)).where("NOT base_failed").toPandas()
    )
    retention_rates = (
        verdicts.merge(labels[2000:].to_pandas()).groupby("quality")["kept"].mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_each_pipeline_stage_returns_expected_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_a = generate_text(1, 400)
    text_b = generate_text(2, 400)
    texts = [
        text_a,
        text_a,
        f"{text_b}\n{text_a}",
        text_a.replace("\n", " "),
        generate_text(3, 9000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, "en", "large" if i == 4 else None, len(text or ""))
        for i, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    input_df = docs_df = with_conflicting_columns(spark.createDataFrame(rows, schema))

    expected_ids = [[0, 1, 2, 3, 4], [0, 2, 3, 4], [0, 2, 4], [0, 0, 2, 2, 0, 2, 4]]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected_ids):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes and sorted(
            row.doc_id for row in output_rows
        ) == sorted(ids)
        assert_conflicting_columns_preserved(output_rows)
    assert {(row.text, row.n_chars) for row in output_rows if row.doc_id == 2} == {
        (text_b, len(text_b))
    }
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert pieces_df.select("doc_id", "copy").distinct().count() == 7
