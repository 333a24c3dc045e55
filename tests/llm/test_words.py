"""Test word splitting and subword tokenization against a reference regex and the tokenizers library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dishledger.llm.subwords import DEFAULT_TOKENIZER_FILE, SubwordTokenizer
from dishledger.llm.words import WordBatch
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words

TEXTS = st.lists(
    st.none() | st.text() | st.text("ab 's.1é\n\t\x00\x1c\x85  　"),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def encoders() -> tuple[SubwordTokenizer, Tokenizer]:
    tokenizer_json = Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return SubwordTokenizer(tokenizer_json), reference_tokenizer


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
@example(
    [
        *EDGE_CASE_TEXTS,
        "a a\x00 12345678 123456789 12345678abcdefgh abcdefgh12345678 "
        + "x" * 19_999
        + "y",
    ]
)
def test_words_match_reference_regex_without_hash_collisions(texts):
    words = WordBatch(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes)))
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(TEXTS)
@example([*EDGE_CASE_TEXTS, generate_text(1, 500), " " * 50_000 + "end"])
def test_subword_ids_match_tokenizers_library(encoders, texts):
    tokenizer, reference_tokenizer = encoders
    encoded = tokenizer.encode(pa.array(texts, pa.string()), end_id=1).to_pylist()
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert [
        np.frombuffer(ids, tokenizer.id_type).tolist() for ids in encoded
    ] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
                encoding="utf-8"
            )
        )
