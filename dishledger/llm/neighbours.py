"""Approximate nearest neighbour search by Euclidean distance, with recall calibrated before the search."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishledger.llm.frames import get_shuffle_partitions
from dishledger.llm.kmeans_tree import KMeansTree, find_nearest_allowed
from dishledger.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from dishledger.llm.workers import ship_library
from dishledger.operators.lookup import lookup
from dishledger.storage.scratch import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. The tree is fitted on at most `sample_rows` vectors, then every vector is assigned to a leaf.

    At most `calibration_queries` queries are answered by brute force to determine how many leaves must
    be visited to reach `recall`. Each task compares about `tile_rows` vectors with about as many queries.
    """

    neighbours: int = 10
    recall: float = 0.95
    branching: int = 16
    leaf_rows: int = 64
    sample_rows: int = 50_000
    calibration_queries: int = 256
    tile_rows: int = 4096
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score` (the distance).

    Both inputs need `vec_id` and `embedding`. A query never matches its own id, ties go to the smaller id, and
    all candidates are returned if there are too few. `leaf_visits` and `measured_recall` report the calibration.

    Rows with a null id are ignored, as are vectors that are null, all zeros, contain a null or non-finite
    component, or differ from the most common dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    vectors = _filter_valid_vectors(vectors)
    modal_dim = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if modal_dim is None:
        return _build_search_result(
            spark.createDataFrame([], _MATCH_SCHEMA), config, 0, 1.0
        )
    vectors, queries = (
        _deduplicate_by_id(df, modal_dim["size"])
        for df in (vectors, _filter_valid_vectors(queries))
    )
    vectors, queries = materialize(vectors), materialize(queries)

    sample = _to_matrix(_sample(vectors, config.sample_rows, config.seed)["vector"])
    tree = KMeansTree(sample, config.branching, config.leaf_rows, config.seed)
    broadcast_tree = spark.sparkContext.broadcast(tree)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", broadcast_tree.value.leaf_of(_to_matrix(batch["vector"]))
            )

    indexed = materialize(
        vectors.mapInArrow(assign_leaves, vectors.withColumn("leaf", F.lit(0)).schema)
    )
    counts = indexed.groupBy("leaf").count().toArrow()
    leaf_sizes = np.bincount(
        counts["leaf"].to_numpy(), counts["count"].to_numpy(), tree.leaves
    ).astype(np.int64)
    visits, recall = _calibrate(
        _sample(queries, config.calibration_queries, config.seed),
        indexed,
        tree,
        leaf_sizes,
        config,
    )
    return _build_search_result(
        _search_leaves(queries, indexed, broadcast_tree, leaf_sizes, visits, config),
        config,
        visits,
        recall,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr("CAST(vec_id AS bigint) AS id", "embedding AS vector").filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    return (
        df.filter(F.size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _sample(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Sample at most `max_rows` rows by id hash. Pre-filtering limits how many rows reach a single task."""
    fraction = (max_rows + 6 * math.sqrt(max_rows)) / max(df.count(), 1)
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(2**53)) / 2**53
    return (
        df.filter(sample_key < fraction)
        .orderBy(sample_key, "id")
        .limit(max_rows)
        .toArrow()
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Rank the matches and keep the top `k` per query. Spark also applies the rank limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _build_search_result(
    matches: DataFrame, config: SearchConfig, visits: int, recall: float
) -> DataFrame:
    ranked = _rank_top_k(matches, config.neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )
    return ranked.withColumns(
        {"leaf_visits": F.lit(visits), "measured_recall": F.lit(recall)}
    )


def _brute_force_knn(
    queries: pa.Table, vectors: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest vectors, restricted to the query's `leaves` if that column is present."""
    if not len(vectors):
        return
    points = _to_matrix(vectors["vector"])
    ids = vectors["id"].to_numpy()
    leaf_ids = vectors["leaf"].to_numpy()
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["id"].to_numpy()
        allowed = query_ids[:, None] != ids
        if "leaves" in batch.column_names:
            visited_leaves = batch["leaves"].flatten().to_numpy()
            visit_mask = np.zeros(
                (len(batch), max(leaf_ids.max(), visited_leaves.max()) + 1), bool
            )
            visit_mask[
                batch["leaves"].value_parent_indices().to_numpy(), visited_leaves
            ] = True
            allowed &= visit_mask[:, leaf_ids]
        candidates = np.flatnonzero(allowed.any(axis=0))
        if len(candidates):
            query_idx, point_idx, scores = find_nearest_allowed(
                _to_matrix(batch["vector"]),
                points[candidates],
                ids[candidates],
                allowed[:, candidates],
                k,
            )
            columns = [
                query_ids[query_idx],
                ids[candidates[point_idx]],
                leaf_ids[candidates[point_idx]],
                scores,
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "leaf", "score"])


def _calibrate(
    queries: pa.Table,
    indexed: DataFrame,
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    config: SearchConfig,
) -> tuple[int, float]:
    """Increase leaf visits until mean recall minus two standard errors meets the target. Return (visits, mean recall)."""
    if not len(queries):
        return 0, 1.0
    broadcast_queries = indexed.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), config.tile_rows):
                yield from _brute_force_knn(
                    broadcast_queries.value,
                    pa.table(batch.slice(start, config.tile_rows)),
                    config.neighbours,
                )

    ground_truth = _rank_top_k(
        indexed.mapInArrow(search_exact, _MATCH_SCHEMA), config.neighbours
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    true_leaf_ranks = []
    for query_id, query in zip(
        queries["id"].to_pylist(), _to_matrix(queries["vector"])
    ):
        if query_id in true_leaves:
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(
                    tree.best_bins(query, leaf_sizes, tree.leaves, 0), 1
                )
            }
            true_leaf_ranks.append(
                np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
            )
    visits = 1
    while True:
        recalls = np.array(
            [np.mean(ranks <= visits) for ranks in true_leaf_ranks] or [1.0]
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            config.recall, 1
        ):
            return visits, float(recalls.mean())
        visits = math.ceil(visits * 1.1)


def _search_leaves(
    queries: DataFrame,
    indexed: DataFrame,
    tree: Broadcast,
    leaf_sizes: np.ndarray,
    visits: int,
    config: SearchConfig,
) -> DataFrame:
    """Compare each query with the vectors in the leaves it visits.

    The leaves are concatenated and partitioned into equal-sized cells, which splits large leaves and
    merges small ones. Each query is routed once to every cell it needs. To handle skew, a cell with many
    queries is replicated across salt values (`lane`), so that no task gets more than one tile.
    """
    offsets = lengths_to_offsets(leaf_sizes)
    first_cell = offsets[:-1] // config.tile_rows
    last_cell = (offsets[1:] - 1) // config.tile_rows

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf_ids = batch["leaf"].to_numpy()
            id_hashes = mix64(batch["id"].to_numpy().view(np.uint64)).view(np.int64)
            yield batch.append_column(
                "cell",
                (offsets[leaf_ids] + id_hashes % leaf_sizes[leaf_ids])
                // config.tile_rows,
            )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(_to_matrix(batch["vector"])):
                leaves = np.sort(
                    tree.value.best_bins(
                        query, leaf_sizes, visits, config.neighbours + 1
                    )
                ).astype(np.int32)
                cells_per_leaf = last_cell[leaves] - first_cell[leaves] + 1
                cells = concat_ranges(first_cell[leaves], cells_per_leaf)
                run_starts = np.flatnonzero(run_start_mask(cells))
                leaves_by_cell = pa.ListArray.from_arrays(
                    np.append(run_starts, len(cells)), np.repeat(leaves, cells_per_leaf)
                )
                replicated = batch.take([row] * len(run_starts))
                yield replicated.append_column("cell", cells[run_starts]).append_column(
                    "leaves", leaves_by_cell
                )

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        matches = (
            _brute_force_knn(tile_queries, tile_vectors, config.neighbours)
            if len(tile_queries)
            else []
        )
        types = {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "leaf": pa.int32(),
            "score": pa.float64(),
        }
        return pa.Table.from_batches(matches, pa.schema(types))

    num_partitions = get_shuffle_partitions(queries.sparkSession)
    # Tree traversal costs far more than reading a query, so input file size must not determine parallelism.
    repartitioned = queries.repartition(num_partitions, "id")
    routed_queries = materialize(
        repartitioned.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, cell long, leaves array<int>"
        )
    )
    cell_vectors = indexed.mapInArrow(
        assign_cells, f"{indexed.schema.toDDL()}, cell long"
    )
    salt_counts = materialize(
        routed_queries.groupBy("cell").agg(
            F.ceil(F.count("*") / config.tile_rows).alias("lanes")
        )
    )
    query_side = lookup(routed_queries, salt_counts, ["cell"], "inner").withColumn(
        "lane", F.expr("pmod(xxhash64(id), lanes)")
    )
    vector_side = lookup(cell_vectors, salt_counts, ["cell"], "inner").withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    tile_key = ["cell", "lane"]
    query_side, vector_side = (
        df.drop("lanes").repartition(num_partitions, *tile_key).groupBy(tile_key)
        for df in (query_side, vector_side)
    )
    return query_side.cogroup(vector_side).applyInArrow(search_tile, _MATCH_SCHEMA)
