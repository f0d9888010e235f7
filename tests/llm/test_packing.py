import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedwatch.llm.packing import (
    TOKEN_DTYPE,
    best_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from deedwatch.llm.queries import sequence_packing
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([1, 15, 16, 17]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, lengths = case
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [used for used in bin_sizes if used + length <= capacity]:
            bin_sizes.remove(max(candidates))
        bin_sizes.append(max(candidates, default=0) + length)
    sequence_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(sequence_ids, lengths)) == sorted(bin_sizes)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunks_reconstruct_documents_and_pack_contiguously(
    spark, small_batches, name, by_word
):
    rng = random.Random(7)
    fuzzed_texts = [
        "".join(rng.choices("aZs'.,!?:;|é́Σ1 \n\xa0", k=200)) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        "it's<|endoftext|>. x",
        "a " * 63,
        "a " * 64,
        random_text(rng, 30_000),
    ]
    chunks = pack_documents(
        documents(spark, texts),
        tokenizer_file(name),
        end_id=1,
        capacity=64,
        by_word=by_word,
    ).collect()

    tokens_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for chunk in sorted(chunks):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id]) and chunk.length == min(
            chunk.doc_tokens - chunk.start, 64
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, TOKEN_DTYPE).tolist()
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    encode = Tokenizer.from_file(tokenizer_file(name)).encode
    assert [*tokens_by_doc.values()] == [
        [*encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 64


def test_sequence_ids_are_unique_across_pools_in_a_partition(spark):
    texts = ["a " * 1_100_000] * 3
    chunks_df = pack_documents(
        documents(spark, texts).coalesce(1),
        tokenizer_file(),
        end_id=1,
        by_word=True,
        pool_tokens=1,
    )
    sizes = collect_sorted_rows(
        chunks_df.groupBy("sequence_id").sum("length"), "sum(length)"
    )
    assert (sum(sizes), max(sizes)) == (3 * 1_100_001, 2048)


def test_packing_handles_edge_case_rows_and_ignores_extra_columns(spark):
    rows = [(None, "a", 9), (1, None, 9), (2, "a b", None), (2, "a b", None)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, length int"
    ).coalesce(1)
    chunks_df = pack_documents(docs_df, tokenizer_file(), end_id=1, by_word=True)
    assert collect_sorted_rows(chunks_df, "offset", "doc_id", "length") == [
        (0, 2, 3),
        (3, 2, 3),
        (6, None, 2),
        (8, 1, 1),
    ]
    assert pack_documents(docs_df.limit(0), tokenizer_file(), end_id=1).collect() == []
    assert collect_sorted_rows(
        pack_documents(
            docs_df.filter("text IS NULL"), tokenizer_file(), end_id=1, by_word=True
        ),
        "length",
    ) == [1]


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs_df = documents(spark, ["a " * 5, "a " * 3, "a " * 4, "a"]).coalesce(1)
    chunks_df = pack_documents(docs_df, tokenizer_file(), end_id=1, capacity=8)
    a_id = Tokenizer.from_file(tokenizer_file()).token_to_id("a</w>")
    rows = (
        build_padded_sequences(chunks_df, pad_id=7, capacity=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (row.offsets, np.frombuffer(row.ids, TOKEN_DTYPE).tolist()) for row in rows
    ] == [
        ([0, 6], [a_id, a_id, a_id, a_id, a_id, 1, a_id, 1]),
        ([0], [a_id, a_id, a_id, a_id, 1, 7, 7, 7]),
        ([0], [a_id, a_id, a_id, 1]),
    ]


def test_sample_corpus_packs_with_under_one_percent_padding(spark, samples):
    chunks = sequence_packing(spark, str(samples / "sf0.01")).collect()
    assert sum(chunk.length for chunk in chunks) > 0.99 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )
