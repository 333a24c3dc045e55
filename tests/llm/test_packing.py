"""Tests that split selection matches exhaustive search and sequence packing is lossless."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
from tokenizers import Tokenizer

from dishledger.llm.packing import PackingConfig, find_optimal_splits, pack_documents
from dishledger.llm.subwords import DEFAULT_TOKENIZER_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def load_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def compute_packing_cost(
    splits: list[int], penalties: dict[int, int], max_length: int
) -> float:
    return sum(
        max_length - (b - a) + penalties[b] if b - a <= max_length else np.inf
        for a, b in pairwise(splits)
    )


def test_optimal_splits_minimize_packing_cost():
    rng = random.Random(0)
    for _ in range(200):
        positions = np.cumsum(
            [0, *rng.choices(range(1, 8), k=rng.randrange(1, 11))]
        ).tolist()
        penalties = {position: rng.choice([0, 2, 15]) for position in positions}
        candidates = (
            subset
            for count in range(len(positions))
            for subset in combinations(positions[1:-1], count)
        )
        min_cost = min(
            compute_packing_cost([0, *subset, positions[-1]], penalties, 10)
            for subset in candidates
        )
        splits = find_optimal_splits(positions, list(penalties.values()), 10)
        assert (splits[0], splits[-1], compute_packing_cost(splits, penalties, 10)) == (
            0,
            positions[-1],
            min_cost,
        )


def test_packing_round_trips_all_rows_in_order_regardless_of_partitioning(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 30_000),
                *(generate_text(i, 7 * i) for i in range(40)),
            ],
            -5,
        )
    ]
    rows += [(20, generate_text(99, 200))] * 60 + [(None, "no id"), (None, None)]
    config = PackingConfig(length=256, shard_bytes=10_000)
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces, pieces_from_sorted_input = (
        pack_documents(df, packing=config).orderBy("sequence_id", "offset").collect()
        for df in (docs_df.coalesce(1), docs_df.orderBy("text").coalesce(1))
    )
    assert pieces == pieces_from_sorted_input

    sequence_lengths = Counter()
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        ids = tokens_by_doc[piece.doc_id, piece.copy, piece.doc_tokens]
        assert (piece.offset, piece.start, 4 * piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(ids),
            len(piece.ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    assert max(sequence_lengths.values()) == 256
    doc_ids = [-99 if piece.doc_id is None else piece.doc_id for piece in pieces]
    assert doc_ids == sorted(doc_ids)
    tokenizer = load_tokenizer()
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in rows
    ]
    assert Counter(
        (key[0], tuple(ids)) for key, ids in tokens_by_doc.items()
    ) == Counter(expected)
    assert all(
        len(ids) == doc_tokens for (_, _, doc_tokens), ids in tokens_by_doc.items()
    )


def test_sequences_end_at_sentence_boundaries_with_little_padding(spark):
    pieces = pack_documents(
        make_documents_df(spark, [(i, generate_text(i, 30 * i)) for i in range(90)])
    ).collect()
    tokenizer = load_tokenizer()
    non_final_pieces = [
        piece for piece in pieces if piece.start + piece.length < piece.doc_tokens
    ]
    last_chars = {
        tokenizer.decode(np.frombuffer(piece.ids, "<u4").tolist())[-1]
        for piece in non_final_pieces
    }
    assert last_chars == {".", "\n"}
    assert sum(piece.length for piece in pieces) > 0.97 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
