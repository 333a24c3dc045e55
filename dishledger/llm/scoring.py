"""Document scoring with language models trained on the corpus itself.

Both models treat a null text as empty, containing only the end token. Every row is scored and counted
independently, regardless of its id, and rows where `is_training` is null are excluded from training.
With no training rows, the probabilities come from smoothing alone.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.llm.attention import Architecture, AttentionModel, Windows
from dishledger.llm.frames import annotate
from dishledger.llm.subwords import ENCODING_BYTES, load_subwords, broadcast_tokenizer
from dishledger.llm.within_class import count_bigrams
from dishledger.llm.words import WordBatch, lengths_to_offsets, raw_bytes
from dishledger.llm.workers import split_batches, ship_library, text_chunks
from dishledger.storage.scratch import (
    materialize,
    scratch_scope,
    create_temporary_folder,
)

_SCORING_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for one training epoch, split into `rounds` shards with weights averaged across tasks after each.

    Every bigram is counted and gets its own probability. Bigrams with a frequency of at least 1 / `pair_rarity`
    are broadcast, so there are at most `pair_rarity` of them. The rest are joined, which gives the same scores.
    """

    rounds: int = 2
    batch_windows: int = 64
    learning_rate: float = 0.2
    pair_rarity: int = 2**22
    seed: int = 0


def compute_attention_scores(
    documents: DataFrame,
    is_training: Column,
    tokenizer_path: str | None = None,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_subwords` and `score` (log10 probability of the text and end token) per row.

    Texts are tokenized once and materialized to shared storage. Counting, training and scoring read that table
    without shuffling it. Only the model, whose size is bounded by the config, is collected and broadcast.
    The model stores the frequent bigrams, which keeps them out of the join that scores the rare ones.
    """
    spark = documents.sparkSession
    ship_library(spark)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    tokenizer = load_subwords(tokenizer_bc.value)
    id_type = tokenizer.id_type
    end_id = tokenizer.size

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", ENCODING_BYTES):
            ids = load_subwords(tokenizer_bc.value).encode(batch["text"], end_id)
            yield batch.drop_columns("text").append_column("ids", ids)

    texts = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        is_training.alias("trains"),
        "text",
    )
    output_dir = create_temporary_folder(spark)
    with scratch_scope():
        encoded = materialize(
            texts.mapInArrow(
                encode_partition, texts.drop("text").schema.add("ids", "binary")
            )
        )
        model, rare_bigrams = _train(
            encoded.where("trains"),
            id_type,
            [*tokenizer.spellings, b""],
            architecture,
            training,
        )
        return materialize(
            _score(encoded.drop("trains"), id_type, model, rare_bigrams), output_dir
        )


def _train(
    encoded: DataFrame,
    id_type: np.dtype,
    vocab: list[bytes],
    architecture: Architecture,
    training: TrainingConfig,
) -> tuple[AttentionModel, DataFrame]:
    """Train the model and return it with the counts of the rare bigrams it does not store."""
    bigrams = materialize(_pair_counts(encoded, id_type, len(vocab)))
    tokens, counts = (
        column.to_numpy() for column in bigrams.groupBy("token").sum("n").toArrow()
    )
    model = AttentionModel(
        np.bincount(tokens, counts, len(vocab)), vocab, architecture, training.seed
    )
    # Average each weight row's deltas across tasks, weighted by how many times each task updated the row.
    mean_delta = [
        F.expr(f"sum(change[{index}] * steps) / sum(steps)")
        for index in range(architecture.width)
    ]
    for round_idx in range(training.rounds):
        shard = encoded.where(
            f"pmod(xxhash64(doc_id, text_hash), {training.rounds}) = {round_idx}"
        )
        updates = (
            _compute_local_updates(shard, id_type, model, training)
            .groupBy("row")
            .agg(*mean_delta)
            .toArrow()
        )
        rows, *components = (column.to_numpy() for column in updates.columns)
        model.weights[rows] += np.column_stack(components)
    is_frequent = F.col("n") >= int(counts.sum()) / training.pair_rarity
    frequent = bigrams.where(is_frequent)
    rare = bigrams.where(~is_frequent)
    totals = _aggregate_class_counts(bigrams, model.token_class)
    rare_totals = _aggregate_class_counts(rare, model.token_class)
    model.within_class.learn_pairs(frequent.toArrow(), totals, rare_totals)
    return model, rare


def _pair_counts(encoded: DataFrame, id_type: np.dtype, filler: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", ENCODING_BYTES):
            yield count_bigrams(batch["ids"], id_type, filler)

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "previous long, token long, n long"
    )
    return partial_counts.groupBy("previous", "token").agg(F.sum("n").alias("n"))


def _aggregate_class_counts(bigrams: DataFrame, token_class: np.ndarray) -> pa.Table:
    """Count total and distinct bigrams per (previous token, class). Vocabulary size bounds the broadcast and result."""
    classes = pa.table(
        {"token": np.arange(len(token_class)), "token_class": token_class}
    )
    classified = bigrams.join(
        F.broadcast(bigrams.sparkSession.createDataFrame(classes)), "token"
    )
    totals = F.sum("n").alias("n"), F.count("*").alias("distinct")
    return classified.groupBy("previous", "token_class").agg(*totals).toArrow()


def _compute_local_updates(
    encoded: DataFrame,
    id_type: np.dtype,
    model: AttentionModel,
    training: TrainingConfig,
) -> DataFrame:
    """Return each task's weight deltas after one AdaGrad pass over its partition."""
    model_bc = encoded.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = copy.deepcopy(model_bc.value)
        rng = np.random.default_rng(training.seed)
        grad_sq_sums = np.full_like(local_model.weights, 0.01)
        steps = np.zeros(len(local_model.weights), np.int64)
        for batch in split_batches(batches, "ids"):
            windows = Windows(
                batch["ids"], id_type, local_model.filler, local_model.shape
            )
            for minibatch in windows.batches(training.batch_windows, rng):
                rows, gradient = local_model.gradient(minibatch)
                grad_sq_sums[rows] = updated_sums = (
                    grad_sq_sums.take(rows, axis=0) + gradient * gradient
                )
                update = training.learning_rate * gradient / np.sqrt(updated_sums)
                local_model.weights[rows] = (
                    local_model.weights.take(rows, axis=0) - update
                )
                steps[rows] += 1
        rows = np.flatnonzero(steps)
        deltas = (local_model.weights[rows] - model_bc.value.weights[rows]).ravel()
        delta_vectors = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * local_model.shape.width, deltas
        )
        yield pa.record_batch(
            {"row": rows, "steps": steps[rows], "change": delta_vectors}
        )

    return encoded.select("ids").mapInArrow(
        train_partition, "row long, steps long, change array<float>"
    )


def _score(
    encoded: DataFrame,
    id_type: np.dtype,
    model: AttentionModel,
    rare_bigrams: DataFrame,
) -> DataFrame:
    """Score each row with the broadcast model, then add the log-probability gains of its rare bigrams."""
    model_bc = encoded.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = model_bc.value
        for batch in split_batches(batches, "ids"):
            windows = Windows(
                batch["ids"], id_type, local_model.filler, local_model.shape
            )
            minibatch_results = [
                (log_probs.sum(axis=1), (keys >= 0).sum(axis=1), keys[keys >= 0])
                for log_probs, keys in map(
                    local_model.score, windows.batches(_SCORING_BATCH_WINDOWS)
                )
            ]
            window_log_probs, n_rare, rare_keys = map(
                np.concatenate, zip(*minibatch_results)
            )
            offsets = lengths_to_offsets(windows.counts)
            doc_log_probs = np.add.reduceat(window_log_probs, offsets[:-1])
            lengths = (
                pc.binary_length(batch["ids"]).to_numpy().astype(np.int64)
                // id_type.itemsize
            )
            scored = (
                batch.drop_columns("ids")
                .append_column("n_subwords", lengths)
                .append_column("logs", doc_log_probs)
            )
            yield scored.append_column(
                "rare",
                pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare)[offsets], rare_keys
                ),
            )

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(model_bc.value.within_class.log_gains, batches)

    score_schema = "n_subwords long, logs double, rare array<long>"
    partial_scores = encoded.mapInArrow(
        score_partition, f"{encoded.drop('ids').schema.toDDL()}, {score_schema}"
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    gains = rare_bigrams.mapInArrow(compute_gains, "pair long, gain double")
    rare_matches = partial_scores.select("row", F.explode("rare").alias("pair")).join(
        gains, "pair"
    )
    gains_by_row = rare_matches.groupBy("row").agg(F.sum("gain").alias("gain"))
    return partial_scores.join(gains_by_row, "row", "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_subwords",
        "(logs + coalesce(gain, 0)) / ln(10) AS score",
    )


def compute_unigram_scores(
    documents: DataFrame, is_training: Column, max_broadcast_words: int = 2**20
) -> DataFrame:
    """Score each row with an add-one smoothed unigram model.

    Returns `doc_id`, `text_hash`, `n_tokens`, `n_known`, `train_tokens` and `base_score`.
    Tokens are ASCII-lowercased words, identified by 64-bit hashes, plus one end token per text.
    All training words are counted. The counts of up to `max_broadcast_words` frequent words are
    broadcast, which removes all hot keys from the join that looks up the remaining counts.
    """
    spark = documents.sparkSession
    ship_library(spark)
    train_df = documents.where(is_training).select("text")
    output_dir = create_temporary_folder(spark)
    with scratch_scope():
        counts = (
            train_df.mapInArrow(_count_words, "word long, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        counts, n_docs = materialize(counts), train_df.count()
        log2_bins = (
            counts.groupBy(F.floor(F.log2("n")))
            .agg(F.min("n"), F.count("*"), F.sum("n"))
            .collect()
        )
        total_tokens, vocab_size, min_broadcast_count = n_docs, 0, math.inf
        for _, min_count, n_words, occurrences in sorted(log2_bins, reverse=True):
            total_tokens, vocab_size = total_tokens + occurrences, vocab_size + n_words
            min_broadcast_count = (
                min_count if vocab_size <= max_broadcast_words else min_broadcast_count
            )
        denominator = total_tokens + vocab_size + (n_docs > 0) + 1

        partial_scores = _score_frequent_words(
            documents, counts.where(F.col("n") >= min_broadcast_count)
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare = partial_scores.select("row", F.explode("rare").alias("word")).join(
            counts, "word"
        )
        rare_scores = rare.groupBy("row").agg(
            F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs")
        )
        scores = partial_scores.join(rare_scores, "row", "left").selectExpr(
            "doc_id",
            "text_hash",
            "n_words + 1 AS n_tokens",
            f"n_frequent + coalesce(known, 0) + {int(n_docs > 0)} AS n_known",
            f"{total_tokens}L AS train_tokens",
            f"frequent_logs + coalesce(logs, 0) + log10({n_docs + 1}) - n_tokens * log10({denominator}) AS base_score",
        )
        return materialize(scores, output_dir)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 2**25):
        texts = batch["text"]
        hashes = np.concatenate(
            [
                WordBatch(pc.ascii_lower(texts[chunk])).hashes
                for chunk in text_chunks(texts)
            ]
        )
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"word": unique_hashes.view(np.int64), "n": counts})


def _score_frequent_words(
    documents: DataFrame, frequent_counts: DataFrame
) -> DataFrame:
    """Sum log10(count + 1) over each row's frequent words, and return the hashes of its other words as `rare`."""
    counts_bc = documents.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_counts.toArrow()]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(counts_bc.value[0])
        log_counts = np.append(np.log10(counts_bc.value[1] + 1), 0)
        for batch in split_batches(batches, "text"):
            words = WordBatch(pc.ascii_lower(batch["text"]))
            indices = vocab_index.get_indexer(words.hashes.view(np.int64))
            n_rare = words.count_per_text(indices < 0)
            log_sums = np.bincount(
                words.text_index, log_counts[indices], len(batch)
            ).astype(float)
            rare_words = pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), words.hashes[indices < 0].view(np.int64)
            )
            columns = [
                batch["doc_id"],
                batch["text_hash"],
                words.counts,
                words.counts - n_rare,
                log_sums,
                rare_words,
            ]
            yield pa.record_batch(
                columns,
                [
                    "doc_id",
                    "text_hash",
                    "n_words",
                    "n_frequent",
                    "frequent_logs",
                    "rare",
                ],
            )

    return documents.selectExpr(
        "CAST(doc_id AS bigint)", "xxhash64(text) AS text_hash", "text"
    ).mapInArrow(
        score_partition,
        "doc_id long, text_hash long, n_words long, n_frequent long, frequent_logs double, rare array<long>",
    )


def score_documents(
    documents: DataFrame, is_training: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Join the results of `compute_unigram_scores` and `compute_attention_scores` for each row."""
    join_keys = ["doc_id", "text_hash"]
    attention_scores = compute_attention_scores(
        documents, is_training, tokenizer_path
    ).dropDuplicates(join_keys)
    return annotate(
        compute_unigram_scores(documents, is_training),
        attention_scores,
        dict(zip(join_keys, join_keys)),
        lambda matched: {
            "score": matched["score"],
            "n_subwords": matched["n_subwords"],
        },
    ).drop("text_hash")
