"""All texts, insults and passwords in this module are synthetic test data."""

import random

import pytest

from corpus_pipeline import STAGES, run
from deedwatch.llm.queries import pack_with_word_tokenizer
from tests.builders import to_multiset, collect_sorted_rows
from tests.llm.corpora import replace_random_words, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return the input data directory and the texts expected in the packed output, keyed by doc_id."""
    rng = random.Random(6)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [random_text(rng, 150) for _ in range(40)]
    benchmark_text = random_text(rng, 20)
    toxic_texts = [f"{random_text(rng, 30)}. You blorfer." for _ in range(15)]
    texts = [
        *clean_texts,
        "my password = made-up",
        *toxic_texts,
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 1),
        f"{benchmark_text} and more",
    ]
    tables = {
        "documents": (
            [
                (doc_id, text, "en", "web", len(text))
                for doc_id, text in enumerate(texts)
            ],
            SCHEMA,
        ),
        "labels": (
            [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, benchmark_text)], "item_id long, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), dict(enumerate([*clean_texts, "my password = [REDACTED]"]))


def test_pipeline_packs_only_clean_deduplicated_and_redacted_texts(spark, corpus):
    data_dir, expected_texts = corpus
    expected_df = pack_with_word_tokenizer(
        spark.createDataFrame(list(expected_texts.items()), "doc_id long, text string")
    )
    assert collect_sorted_rows(
        run(spark, data_dir), "doc_id", "start", "ids"
    ) == collect_sorted_rows(expected_df, "doc_id", "start", "ids")


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, corpus, name, stage
):
    def make_row(doc_id, text, n_chars=None):
        return doc_id, text, None, None, n_chars, "mine", "mine", "mine", "mine"

    schema = (
        f"{SCHEMA}, toxicity string, contaminated string, secrets string, row string"
    )
    distinct_rows = [
        make_row(1, None),
        make_row(None, "no id"),
        make_row(3, "twice"),
        make_row(4, random_text(random.Random(1), 50_000)),
    ]
    rows = [
        *distinct_rows,
        make_row(2, ""),
        make_row(3, "twice"),
        make_row(5, "token=made-up", 13),
    ]
    result_df = stage(spark, spark.createDataFrame(rows, schema), corpus[0])
    if name == "packing":
        assert collect_sorted_rows(result_df.filter("start = 0"), "doc_id") == [
            None,
            1,
            2,
            3,
            3,
            4,
            5,
        ]
    else:
        expected_by_stage = {
            "near_dedup": [*distinct_rows, rows[-1]],
            "secret_scan": [*rows[:-1], make_row(5, "token=[REDACTED]", 16)],
        }
        assert to_multiset(result_df.collect()) == to_multiset(
            expected_by_stage.get(name, rows)
        )
    empty_result_df = stage(spark, spark.createDataFrame([], schema), corpus[0])
    assert (empty_result_df.collect(), empty_result_df.dtypes) == ([], result_df.dtypes)
