"""Tests comparing substring deduplication with a brute-force index of all word n-grams."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dishledger.llm.parcels import compress_blocks, train_dictionary, decompress_blocks
from dishledger.llm.substrings import PartitioningConfig, remove_repeated_passages
from dishledger.llm.words import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def deduplicate_brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    def extract_ngrams(doc_id: int | None, text: str | None) -> list[tuple]:
        words = [] if doc_id is None else split_words(text)
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))

    def deduplicate_document(doc_id: int | None, text: str | None) -> tuple:
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        word_indices = iter(range(len(text or "")))
        cleaned_text = text and re.sub(
            rf"{WORD_PATTERN}[\x20\x09-\x0D]*",
            lambda match: match[0] * (next(word_indices) not in removed),
            text,
        )
        return doc_id, cleaned_text, len(split_words(text)), len(removed)

    return [deduplicate_document(*row) for row in rows]


@pytest.mark.parametrize(
    ("window", "partitioning"),
    [
        (13, PartitioningConfig()),
        (13, PartitioningConfig(bucket_windows=5000, hot_windows=300)),
        (2, PartitioningConfig()),
    ],
)
def test_removes_ngrams_seen_in_earlier_documents(spark, window, partitioning):
    rng = random.Random(2)
    passage = generate_text(0, 60).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "la " * 500,
        "la\n" * 13,
        "la " * 12,
        generate_text(1, 250_000),
    ]
    texts += [generate_text(i, 300, 2) for i in range(9)]
    for i in range(150):
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            passage[rng.randrange(20) : rng.randrange(25, 61)]
        )
        texts.append(
            f"{generate_text(100 + i, rng.randrange(9))} {excerpt} {generate_text(300 + i, rng.randrange(9))}"
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[-1],
        (rows[-2][0], generate_text(7, 80)),
        (None, " ".join(passage)),
        (600, f"{generate_text(8, 20)} " * 2),
    ]

    result = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows)), window, partitioning
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_words, row.n_removed) for row in result
    )
    expected = Counter(deduplicate_brute_force(rows, window))
    assert [row[0] for row in (actual - expected) + (expected - actual)] == []
    assert_conflicting_columns_preserved(result)


def make_kmer_batch(strings: list[bytes]) -> pa.RecordBatch:
    random_ints = np.random.default_rng(0).integers(-(2**63), 2**63, len(strings))
    int_columns = dict.fromkeys(
        ["variant", "start", "length"], random_ints.astype(np.int32)
    )
    return pa.record_batch(
        {
            "doc_id": random_ints,
            **int_columns,
            "words": pa.array(strings, pa.large_binary()),
        }
    )


@pytest.mark.parametrize("buckets", [1, 7, 1000])
@pytest.mark.parametrize("examples", [0, 1, 200])
def test_block_compression_round_trips(buckets, examples):
    strings = [
        " ".join(split_words(text)).encode()
        for text in [*(generate_text(i, 18) for i in range(200)), *EDGE_CASE_TEXTS]
    ]
    kmers = make_kmer_batch(strings)
    bucket_ids = np.arange(len(strings)) % buckets
    dictionary = train_dictionary(strings[:examples])
    blocks = pa.table(compress_blocks(kmers, bucket_ids, dictionary))
    assert blocks["bucket"].to_pylist() == sorted(set(bucket_ids))
    assert decompress_blocks(blocks, dictionary) == kmers.take(
        np.argsort(bucket_ids, kind="stable")
    )
    assert decompress_blocks(blocks[:1], dictionary) == kmers.filter(bucket_ids == 0)


def test_single_row_blocks_are_smaller_than_uncompressed_rows():
    strings = [" ".join(generate_text(i, 18).split()).encode() for i in range(3000)]
    kmers = make_kmer_batch(strings[2000:])
    assert (
        compress_blocks(
            kmers, np.arange(len(kmers)), train_dictionary(strings[:2000])
        ).nbytes
        < kmers.nbytes
    )
