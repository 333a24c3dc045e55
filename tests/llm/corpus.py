"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.llm.words import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "no break  and　　 wide \x85 spaces ",
    "ÉCOLE École 日本語 😀 \x00 zero\x1f",
    "x" * 20_000,
    "\n\nlines\r\n\n  indented <|endoftext|> it's 1,234.5  \n",
]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_ variant spans gaps node root row rest whole_row place draw size a.b`c".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random lowercase words, grouped into sentences and lines."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            "abcdefghij"[int(digit)] for digit in str(rng.randrange(vocab_size))
        )

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0]
        for _ in range(num_words)
    ).strip()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {tuple(row[name] for name in CONFLICTING_COLUMNS) for row in rows} == {
        tuple(CONFLICTING_COLUMNS)
    }
