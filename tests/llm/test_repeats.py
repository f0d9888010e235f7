import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedwatch.llm.fm_index import FMIndex, WaveletTree
from deedwatch.llm.substring_dedup import without_repeated_words
from deedwatch.llm.suffix_dedup import without_repeated_bytes
from deedwatch.llm.suffix_sort import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted_docs,
    random_text,
)

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def reference_repeat_mask(sequences, window):
    """Return a boolean mask per sequence marking the symbols covered by a window that occurs more than once."""
    counts = Counter(
        sequence[start : start + window]
        for sequence in sequences
        for start in range(len(sequence) - window + 1)
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for start in range(len(sequence) - window + 1):
            if counts[sequence[start : start + window]] > 1:
                mask[start : start + window] = [True] * window
    return masks


def mask_to_spans(mask):
    runs = (
        list(run)
        for covered, run in groupby(range(len(mask)), mask.__getitem__)
        if covered
    )
    return [(run[0], run[-1] + 1) for run in runs]


def overlapping_texts():
    rng = random.Random(5)
    base_text = random_text(rng, 150)
    shared_passage = random_text(rng, 28)
    halves = random_text(rng, 30), random_text(rng, 30)
    return [
        *EDGE_CASE_TEXTS,
        *[base_text] * 3,
        base_text.replace(" ", "\n \t"),
        *(replace_random_words(rng, base_text, n_edits) for n_edits in range(1, 9)),
        *(
            f"{random_text(rng, 20)} {shared_passage} {random_text(rng, 20)}"
            for _ in range(12)
        ),
        *(random_text(rng, 90, vocabulary=2) for _ in range(4)),
        *(
            " ".join([random_text(rng, period)] * (40 // period + 1))
            for period in (1, 2, 3, 7, 20, 36)
        ),
        *halves,
        " ".join(halves),
        "é" * 100 + "è",
        "é" * 100 + "ê",
        "x" * 200,
        "y" * 201,
    ]


@pytest.mark.parametrize(
    "window, limits",
    [(35, {}), (6, {"max_passages_per_anchor": 2, "shard_bytes": 999}), (1, {})],
)
def test_word_dedup_matches_brute_force_reference(spark, small_batches, window, limits):
    texts = overlapping_texts()
    tokenized_texts = [tuple(re.findall(r"[^ \t-\r]+", text or "")) for text in texts]
    rows = collect_sorted_docs(
        without_repeated_words(documents(spark, texts), window=window, **limits)
    )
    for row, doc_words, mask in zip(
        rows,
        tokenized_texts,
        reference_repeat_mask(tokenized_texts, window),
        strict=True,
    ):
        assert (row.n_words, row.n_removed, row.removed) == (
            len(doc_words),
            sum(mask),
            mask_to_spans(mask),
        )
        assert re.findall(r"[^ \t-\r]+", row.kept_text) == [
            word for word, is_removed in zip(doc_words, mask) if not is_removed
        ]


@pytest.mark.parametrize(
    "window, limits", [(200, {}), (200, {"max_passages_per_anchor": 2}), (13, {})]
)
def test_byte_dedup_matches_brute_force_reference(spark, as_if_large, window, limits):
    texts = overlapping_texts()
    encoded_texts = [(text or "").encode() for text in texts]
    rows = collect_sorted_docs(
        without_repeated_bytes(documents(spark, texts), window=window, **limits)
    )
    for row, doc_bytes, mask in zip(
        rows, encoded_texts, reference_repeat_mask(encoded_texts, window), strict=True
    ):
        assert (row.n_bytes, row.n_removed, row.removed) == (
            len(doc_bytes),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(doc_bytes, mask) if not is_removed
        )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from([0, 0, 1, 70_000]), max_size=300), st.integers(1, 400))
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth):
    suffix_array = build_suffix_array(np.array(symbols, np.int64), depth).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    assert (
        prefixes := [symbols[start : start + depth] for start in suffix_array]
    ) == sorted(prefixes)


def test_suffix_array_is_sorted_after_successive_bucket_refinements():
    rng = random.Random(3)
    base_text = random_text(rng, 400)
    text = " ".join(replace_random_words(rng, base_text, 6) for _ in range(60)).encode()
    prefixes = [
        text[start : start + 200]
        for start in build_suffix_array(np.frombuffer(text, np.uint8), 200).tolist()
    ]
    assert prefixes == sorted(prefixes)


def test_wavelet_tree_rank_is_exact_and_size_is_near_entropy():
    sequence = np.minimum(np.random.default_rng(1).zipf(1.5, 20_000), 4000)
    tree = WaveletTree(sequence)
    positions = np.arange(0, 20_001, 100)
    symbols = sequence[: len(positions)]
    expected_ranks = [
        (sequence[:position] == symbol).sum()
        for symbol, position in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions[None]).tolist() == [expected_ranks]
    probabilities = np.unique_counts(sequence).counts / len(sequence)
    assert (
        tree.n_bits / len(sequence)
        < -(probabilities * np.log2(probabilities)).sum() + 2
        < np.log2(4000)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("123", min_size=1, max_size=25), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_matching_statistics_find_longest_suffixes_meeting_min_count(texts, min_count):
    concatenated = "".join(texts)
    symbols = np.array(list(map(int, concatenated)))
    ends = np.arange(1, len(concatenated) + 1)
    index = FMIndex(symbols, np.cumsum([0, *map(len, texts)]))
    counts = Counter(
        text[start:end]
        for text in texts
        for end in range(len(text) + 1)
        for start in range(end)
    )
    expected = [
        sum(counts[concatenated[start:end]] >= min_count for start in range(end))
        for end in ends
    ]
    assert (
        index.matching_statistics(
            symbols, 0 * ends, ends, np.full(len(ends), min_count)
        ).tolist()
        == expected
    )
