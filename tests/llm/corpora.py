"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00 \x1c\x85\xa0",
    "İSTANBUL ſß ǅ 𝔘nicode 😀 J̌ 中文。",
    "a" * 700,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_sorted_docs(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(random_words(rng, n_words, vocabulary))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def read_sample_column(data_dir, table: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by `doc_id`."""
    columns = pq.read_table(data_dir / f"{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))
