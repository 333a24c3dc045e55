"""Near-duplicate document clustering, using BagMinHash LSH banding and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishledger.llm.bagminhash import (
    band_keys,
    paired_similarity,
    build_shingle_bags,
    compute_signatures,
    similarity_matrix,
)
from dishledger.llm.frames import annotate, get_shuffle_partitions, temp_column_name
from dishledger.llm.workers import split_batches, ship_library
from dishledger.operators.components import connected_components
from dishledger.operators.lookup import lookup
from dishledger.storage.scratch import (
    materialize,
    scratch_scope,
    create_temporary_folder,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the weighted Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.

    With the default bands, the false negative rate is 1 in 190,000 at similarity 0.8 and 1 in 160 million at 0.85.
    Buckets are compared in blocks of about `block_bytes` of text, with each text counting as at least 2 kB.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    block_bytes: int = 2**19


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the smallest id in each document's connected component of near-duplicates.

    Words are compared without normalization. A text with no words matches nothing, and a row with a null
    id has no cluster. Rows that share an id count as one document, which can match on any of their texts.
    """
    return annotate(
        documents,
        _find_duplicates(documents, config),
        {"node": "doc_id"},
        lambda matched: {"class_id": F.coalesce(matched["root"], F.col("doc_id"))},
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows with the smallest id in their cluster (see `cluster_near_duplicates`), and rows with a null id.

    Rows with the same id and text are deduplicated deterministically.
    """
    temp_col = temp_column_name(documents)
    duplicates = _find_duplicates(documents, config).select(
        F.col("node").alias(temp_col)
    )
    return _drop_duplicate_rows(documents).join(
        duplicates, F.col("doc_id") == F.col(temp_col), "left_anti"
    )


def _drop_duplicate_rows(documents: DataFrame) -> DataFrame:
    """Deduplicate by id and text, comparing texts only for repeated ids. Spark also applies the rank limit pre-shuffle."""
    temp_col = temp_column_name(documents)
    repeated_ids = materialize(
        documents.groupBy(F.col("doc_id").alias(temp_col))
        .count()
        .filter("count > 1")
        .select(temp_col)
    )
    unique_rows, candidates = (
        documents.join(repeated_ids, F.col("doc_id") == F.col(temp_col), how)
        for how in ("anti", "semi")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text").orderBy(F.xxhash64(temp_col))
    )
    ranked = candidates.withColumn(temp_col, F.struct("*").cast("string")).withColumn(
        temp_col, row_number
    )
    return unique_rows.union(ranked.filter(F.col(temp_col) == 1).drop(temp_col))


def _find_duplicates(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each duplicate document (`node`) to the smallest id in its cluster (`root`), omitting the roots themselves.

    Exact duplicates are merged first. Each bucket member is then compared with the bucket's smallest id,
    which resolves a duplicate group of any size with one comparison per member. Only buckets that still
    span multiple clusters are compared exhaustively, so no pair that shares a band is missed.
    """
    ship_library(documents.sparkSession)
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS bigint) AS node", "text"
    )
    output_dir = create_temporary_folder(documents.sparkSession)
    with scratch_scope():
        bucketed = materialize(_compute_lsh_buckets(texts, config))
        canonical_ids = (
            bucketed.groupBy("digest")
            .agg(F.min("node").alias("other"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        exact_duplicates = lookup(
            bucketed.select("node", "digest"),
            canonical_ids.drop("n"),
            ["digest"],
            "inner",
        )
        exact_duplicates = materialize(exact_duplicates.filter("node != other"))
        deduplicated = bucketed.dropDuplicates(["node", "digest"]).join(
            exact_duplicates, ["node", "digest"], "left_anti"
        )
        members = materialize(_bucket_members(deduplicated))
        candidate_ids = members.selectExpr(
            "explode(array(node, other)) AS node"
        ).distinct()
        texts = materialize(texts.join(candidate_ids, "node", "left_semi").distinct())

        edges = _verify_pairs(members.select("node", "other").distinct(), texts, config)
        clusters = connected_components(
            edges.union(exact_duplicates.select("node", "other"))
        )
        merged_roots = connected_components(
            _link_clusters(members, clusters, texts, config)
        )
        remapped = lookup(clusters, merged_roots.toDF("root", "new_root"), ["root"])
        return materialize(
            remapped.selectExpr("node", "coalesce(new_root, root) AS root").union(
                merged_roots
            ),
            output_dir,
        )


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            bags = build_shingle_bags(batch["text"], config.shingle_words)
            keys = band_keys(
                compute_signatures(bags, config.bands * config.band_rows), config.bands
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * config.bands, keys.ravel()
            )
            yield batch.drop_columns("text").append_column("buckets", buckets).filter(
                bags.totals > 0
            )

    with_digests = texts.selectExpr(
        "node",
        "unhex(sha2(text, 224)) AS digest",
        "octet_length(text) AS bytes",
        "text",
    )
    return with_digests.mapInArrow(
        add_buckets, "node long, digest binary, bytes int, buckets array<long>"
    )


def _bucket_members(bucketed: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's smallest id as `other`, excluding self-pairs."""
    members = bucketed.selectExpr("node", "bytes", "explode(buckets) AS bucket")
    representatives = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("other"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return lookup(members, representatives.drop("n"), ["bucket"], "inner").filter(
        "node != other"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(split_batches(batches, "text"), "other_text"):
            bags = (
                build_shingle_bags(batch[column], config.shingle_words)
                for column in ("text", "other_text")
            )
            yield batch.select(["node", "other"]).filter(
                paired_similarity(*bags) >= config.threshold
            )

    with_texts = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return with_texts.mapInArrow(verify, "node long, other long")


def _link_clusters(
    members: DataFrame, clusters: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between the roots of clusters that have matching members in the same bucket.

    Every cross-cluster pair has a member outside the bucket's largest cluster, so only blocks of those
    members are compared with blocks of all members. Each pair of blocks (a tile) is processed
    independently and returns only the edges needed to connect its clusters.
    """
    members = members.join(clusters, "node", "left").selectExpr(
        "bucket",
        "node",
        "coalesce(root, node) AS root",
        "greatest(bytes, 2048) AS bytes",
    )
    members = materialize(members)
    multi_cluster_buckets = (
        members.groupBy("bucket", "root")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(bytes, root)).root AS largest"),
            F.expr(
                f"ceil((sum(bytes) - max(bytes)) / {config.block_bytes}) AS outsider_blocks"
            ),
            F.expr(f"ceil(sum(bytes) / {config.block_bytes}) AS blocks"),
        )
        .filter("outsider_blocks > 0")
    )
    tile_assignments_sql = """
        concat(
            transform(sequence(0, outsider_blocks - 1),
                i -> struct(i AS row, pmod(xxhash64(node), blocks) AS column, false AS asks)),
            transform(IF(root = largest, array(), sequence(0, blocks - 1)),
                j -> struct(pmod(xxhash64(node), outsider_blocks) AS row, j AS column, true AS asks)))"""
    candidates = lookup(members, multi_cluster_buckets, ["bucket"], "inner").join(
        texts, "node"
    )
    tiles = candidates.selectExpr(
        "bucket", f"inline({tile_assignments_sql})", "root", "text"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("asks", "descending")])
        roots = tile["root"].to_numpy()
        num_queries = int(tile["asks"].to_numpy().sum())
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        return _spanning_links(
            roots, similarity_matrix(bags, num_queries) >= config.threshold
        )

    tiles = tiles.repartition(
        get_shuffle_partitions(texts.sparkSession), "bucket", "row", "column"
    )
    return tiles.groupBy("bucket", "row", "column").applyInArrow(
        find_tile_edges, "node long, other long"
    )


def _spanning_links(roots: np.ndarray, is_similar: np.ndarray) -> pa.Table:
    """Link each root to the smallest root connected to it. `roots` labels the matrix's rows, then its columns."""
    root_ids, root_idx = np.unique(roots, return_inverse=True)
    labels = np.arange(len(root_ids))
    column_root_idx = root_idx[len(is_similar) :]
    for row_root_idx, matches in zip(root_idx, is_similar):
        merge_mask = np.zeros(len(root_ids), bool)
        merge_mask[labels[row_root_idx]] = merge_mask[
            labels[column_root_idx[matches]]
        ] = True
        labels[merge_mask[labels]] = merge_mask.argmax()
    return pa.table({"node": root_ids, "other": root_ids[labels]}).filter(
        root_ids != root_ids[labels]
    )
