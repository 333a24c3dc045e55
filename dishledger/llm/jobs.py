"""Predefined jobs, one per operator, that read `documents`, `labels`, `pages` and `embeddings` from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.llm.extraction import extract_main_text
from dishledger.llm.lines import remove_repeated_lines
from dishledger.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    with_copies,
)
from dishledger.llm.near_duplicates import cluster_near_duplicates
from dishledger.llm.neighbours import find_nearest_neighbours
from dishledger.llm.packing import pack_documents
from dishledger.llm.quality import SIGNALS, calibrate, with_signals, with_quality_flags
from dishledger.llm.scoring import score_documents
from dishledger.llm.substrings import remove_repeated_passages
from dishledger.llm.warc import list_pages, read_archives, write_archives
from dishledger.llm.words import split_words
from dishledger.session import configure
from dishledger.storage.scratch import materialize, create_temporary_folder

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a folder."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a word model and an attention model, with a 1/7 holdout."""
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 7 = 2")
    scores_df = score_documents(read_table(spark, folder, "documents"), ~is_held_out)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing three-line spans that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


DOCUMENTS_WITHOUT_REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER w AS last,
           [line, lead(line) OVER w, lead(line, 2) OVER w] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW w AS (PARTITION BY doc_id ORDER BY number)
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number
    FROM (
        FROM windows WHERE last IS NOT NULL QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
    )
), rebuilt AS (
    SELECT doc_id, count(removed.number) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed.number IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id"
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents, and report word counts and a digest of the kept words."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


REPEATED_PASSAGE_REPORT_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
), windows AS (
    SELECT doc_id, number, string_agg(word, ' ') OVER w AS content FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER w = 13
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, number + 12)) AS number
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
)
SELECT doc_id, count(word) AS n_words, count(removed.number) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (removed.number IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
"""


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings, using every hundredth embedding as a query."""
    embeddings_df = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.filter("vec_id % 100 = 0"), embeddings_df
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = extract_main_text(read_table(spark, folder, "pages"))
    return texts_df.selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS bigint) AS n_chars",
        "n_shared_lines",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    sizes_df = compute_document_sizes(read_table(spark, folder, "documents"))
    mixed_df = with_copies(
        sizes_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS))
    )
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each chunk's position and a checksum of its token ids."""
    return pack_documents(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the fixed rules and those calibrated on `labels`."""
    signals_df = materialize(
        with_signals(read_table(spark, folder, "documents")).select(
            "doc_id", "lang", *SIGNALS
        )
    )
    flagged_df = with_quality_flags(
        signals_df, calibrate(signals_df, read_table(spark, folder, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return flagged_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read the archives back and list their pages."""
    archives_path = f"{create_temporary_folder(spark)}/archives"
    write_archives(read_table(spark, folder, "pages"), archives_path)
    return list_pages(read_archives(spark, archives_path))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes < 1000, NULL, nullif(max(page_id) OVER (PARTITION BY payload), page_id)) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
