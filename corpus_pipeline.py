"""Build training sequences from raw documents: quality filtering, deduplication, source mixing and packing.

Each stage takes the Spark session, the output of the previous stage, and the directory of the
input tables. All stages except the last preserve their input columns, regardless of column names.
Every stage processes full texts without truncation and returns an empty result for empty input.

Run it with `spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.llm.jobs import SOURCE_WEIGHTS, read_table
from dishledger.llm.lines import remove_repeated_lines
from dishledger.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from dishledger.llm.near_duplicates import drop_near_duplicates
from dishledger.llm.packing import pack_documents
from dishledger.llm.quality import filter_by_quality
from dishledger.llm.words import WORD_PATTERN
from dishledger.session import build_session
from dishledger.storage.scratch import (
    materialize,
    scratch_scope,
    create_temporary_folder,
)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules calibrated on the `labels` table.

    Null and empty texts are dropped as too short. Each row is evaluated on its own text, with or without an id, so
    duplicate rows get the same result. A null `lang` is a separate stratum, and a value exactly at a threshold passes.
    """
    return filter_by_quality(docs, read_table(spark, input_dir, "labels"))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, update `n_chars`, and drop documents that lose all their words.

    The occurrence in the document with the smallest id is kept. Null and empty texts and rows without an id
    pass through unchanged, and rows with the same id and text do not count as duplicates of each other.
    """
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    is_unchanged = F.col("n_removed_lines") == 0
    overrides = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = F.when(is_unchanged, F.col("rest.n_chars")).otherwise(
            F.length("text")
        )
    columns = [
        overrides.get(name, F.col("rest")[name]).alias(name) for name in docs.columns
    ]
    return cleaned.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)).select(
        columns
    )


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts never match, and rows without an id are all kept. Rows with the same id and text are
    deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    Null and empty texts have size 0, and the null source sorts last. Every row counts towards its
    source's size. Rows that share an id, or have none, are sampled equally often within their source.
    """
    sizes = compute_document_sizes(docs)
    return apply_mix(
        docs, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and pack the chunks into sequences.

    A null or empty text yields only the end-of-document token. Every row is packed, null ids first, and `copy`
    distinguishes rows that share an id.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_class),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, input_dir, "documents")
    for _, stage in STAGES:
        stage_output_dir = create_temporary_folder(spark)
        with scratch_scope():
            docs = materialize(stage(spark, docs, input_dir), stage_output_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents and labels into training sequences."
    )
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.input_folder).write.parquet(arguments.output_folder)
