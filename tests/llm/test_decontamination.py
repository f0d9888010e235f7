import math
import random
import re

import pytest

from deedwatch.llm.corpus import split_words
from deedwatch.llm.decontamination import with_benchmark_hits
from tests.builders import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted_docs,
    random_text,
)


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def occurrences(words, item_words, shingle, containment):
    """Find matching spans by brute force, comparing every benchmark item window with every document window."""
    window_size = min(len(item_words), 10)
    shingle_size = min(window_size, shingle)
    offsets = range(window_size - shingle_size + 1)
    return {
        (doc_start, doc_start + window_size)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0)
        for doc_start in range(len(words) - window_size + 1)
        if sum(
            words[doc_start + i : doc_start + i + shingle_size]
            == item_words[item_start + i : item_start + i + shingle_size]
            for i in offsets
        )
        >= math.ceil(containment * len(offsets))
    }


@pytest.mark.parametrize(
    "shingle, containment, max_broadcast", [(5, 1.0, 10_000), (2, 0.75, 0)]
)
def test_hits_match_brute_force_reference(
    spark, as_if_large, shingle, containment, max_broadcast
):
    rng = random.Random(8)
    long_text = random_text(rng, 25)
    short_text = "What is É?"
    repetitive_text = random_text(rng, 14, vocabulary=2)
    items = [
        (10, long_text),
        (9, long_text),
        (9, long_text),
        (2, short_text),
        (3, "one"),
        (None, repetitive_text),
        (5, "?!"),
        (6, None),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(rng, 5)} {long_text.upper().replace(' ', ', ')} {random_text(rng, 5)}",
        " ".join(long_text.split()[:9]),
        " ".join(long_text.split()[-10:]),
        " ".join(reversed(long_text.split())),
        *(replace_random_words(rng, long_text, n_edits) for n_edits in (1, 2, 4)),
        "so WHAT-is_É, what is é, what is",
        *(random_text(rng, 300, vocabulary=2) for _ in range(3)),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    options = {
        "shingle": shingle,
        "containment": containment,
        "max_broadcast_values": max_broadcast,
    }
    for row in collect_sorted_docs(
        with_benchmark_hits(documents(spark, texts), benchmark, **options)
    ):
        words = reference_tokenize(row.text)
        hits_by_item = {
            item_id: occurrences(words, reference_tokenize(text), shingle, containment)
            for item_id, text in items
        }
        hits = sorted(set().union(*hits_by_item.values()))
        assert (row.n_words, row.hits, row.contaminated) == (
            len(words),
            hits,
            bool(hits),
        )
        assert row.n_hit == len({position for hit in hits for position in range(*hit)})
        assert row.item_ids == sorted(
            str(item_id)
            for item_id in hits_by_item
            if hits_by_item[item_id] and item_id is not None
        )


def test_empty_benchmark_flags_no_documents(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert (
        not with_benchmark_hits(documents(spark, ["some words"]), benchmark)
        .first()
        .contaminated
    )


def test_tokenization_avoids_regexp_extract_all(spark, written_plans):
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    result_df = with_benchmark_hits(
        documents(spark, ["Some words, and more"]), benchmark
    )
    assert not any(
        "regexp_extract_all" in plan
        for plan in [*written_plans, get_physical_plan(result_df)]
    )
    assert result_df.select("n_words", "n_hit").first() == (4, 2)


def test_tokenization_distinguishes_delimiters_from_word_characters(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{char}A{char}{char}b{char}"
            for char in map(chr, [*range(256), 0x2028, 0x1F600])
        ),
    ]
    rows = [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    result_rows = with_benchmark_hits(
        docs.withColumn("spaced", split_words(docs.text)), benchmark
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        words = reference_tokenize(row.text)
        assert (row.n_words, row.contaminated) == (len(words), words == ["a", "b"])
        assert row.spaced == (
            None if row.text is None else re.findall(r"[^ \t-\r]+", row.text)
        )
