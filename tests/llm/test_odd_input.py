"""Contract tests for all operators: nulls, duplicates, long texts, column name collisions and empty tables."""

import random

import pytest

from deedwatch.llm.decontamination import with_benchmark_hits
from deedwatch.llm.language_model import train_language_model, with_perplexity
from deedwatch.llm.near_dedup import with_duplicate_classes
from deedwatch.llm.quality import with_quality
from deedwatch.llm.secret_scan import with_secrets
from deedwatch.llm.sharding import with_shards
from deedwatch.llm.substring_dedup import without_repeated_words
from deedwatch.llm.suffix_dedup import without_repeated_bytes
from deedwatch.llm.toxicity import train_toxicity_model, with_toxicity
from tests.builders import to_multiset
from tests.llm.corpora import random_text

# The password is a dummy test value.
DUPLICATE_TEXT = f"{random_text(random.Random(1), 60)} password=made-up"
LONG_TEXT = random_text(random.Random(2), 120_000, vocabulary=10**6)
ROWS = [
    (1, None),
    (2, ""),
    (3, DUPLICATE_TEXT),
    (3, DUPLICATE_TEXT),
    (3, "same id"),
    (None, "no id"),
    (None, None),
    (4, LONG_TEXT),
]

# Names chosen to collide with the operators' intermediate columns.
PASSTHROUGH_COLUMNS = [
    "row_id",
    "text_hash",
    "document",
    "words",
    "count",
    "size",
    "group",
    "digest",
    "node",
    "_salt",
    "a.b",
]


def _benchmark(docs):
    return docs.sparkSession.createDataFrame(
        [(7, "NO ID"), (None, None), (8, "")], "item_id long, text string"
    )


def _labels(docs):
    return docs.sparkSession.createDataFrame(
        [(1, 0), (2, None), (None, 1), (4, 0), (4, 0)], "doc_id long, toxic int"
    )


# Each entry is (operator, result column to check, expected values for ROWS).
OPERATORS = {
    "decontamination": (
        lambda docs: with_benchmark_hits(docs, _benchmark(docs)),
        "n_hit",
        [0, 0, 0, 0, 0, 2, 0, 0],
    ),
    "words": (without_repeated_words, "n_removed", [0, 0, 61, 61, 0, 0, 0, 0]),
    "bytes": (
        without_repeated_bytes,
        "n_removed",
        [0, 0, len(DUPLICATE_TEXT), len(DUPLICATE_TEXT), 0, 0, 0, 0],
    ),
    "classes": (with_duplicate_classes, "class_id", [1, 1, 3, 3, 3, None, 1, 4]),
    "secrets": (
        with_secrets,
        "redacted",
        [text and text.replace("made-up", "[REDACTED]") for _, text in ROWS],
    ),
    "toxicity": (
        lambda docs: with_toxicity(docs, train_toxicity_model(docs, _labels(docs))),
        "toxicity",
        [0.0] * 8,
    ),
    "quality": (
        lambda docs: with_quality(docs)[0],
        "n_words",
        [0, 0, 61, 61, 2, 2, 0, 120_000],
    ),
    "shards": (lambda docs: with_shards(docs, 2), "shard", [0, 0, 0, 0, 0, 0, 0, 1]),
    "perplexity": (
        lambda docs: with_perplexity(docs, train_language_model(docs)),
        "n_tokens",
        [1, 1, 62, 62, 3, 3, 1, 120_001],
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns_and_handles_empty_input(spark, name):
    operator, result_column, expected = OPERATORS[name]
    extra_columns = [*PASSTHROUGH_COLUMNS, result_column]
    schema = ", ".join(
        [
            "doc_id long, text string",
            *(f"`{column}` string" for column in extra_columns),
        ]
    )
    result_df = operator(
        spark.createDataFrame(
            [(*row, None, *extra_columns[1:]) for row in ROWS], schema
        )
    )

    assert len(set(result_df.columns)) == len(result_df.columns)
    result_rows = result_df.select(
        "doc_id", "text", *(f"`{column}`" for column in extra_columns)
    ).collect()
    assert to_multiset(result_rows) == to_multiset(
        (*row, None, *PASSTHROUGH_COLUMNS[1:], value)
        for row, value in zip(ROWS, expected)
    )

    empty_result_df = operator(spark.createDataFrame([], schema))
    assert (empty_result_df.collect(), empty_result_df.dtypes) == ([], result_df.dtypes)
