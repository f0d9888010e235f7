import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from deedwatch.llm import exchange
from deedwatch.llm.arrays import mix
from deedwatch.llm.near_dedup import with_duplicate_classes, remove_near_duplicates
from deedwatch.llm.weighted_minhash import band_keys
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_sorted_docs,
    random_text,
)


def brute_force_clusters(texts):
    tokenized = [tuple(text.split()) for text in texts]
    shingle_counts = [
        Counter(words[i : i + 5] for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    doc_freqs = Counter(shingle for counts in shingle_counts for shingle in counts)
    n_docs = len(texts)
    vectors = [
        Counter(
            {
                shingle: (1 + math.log(tf))
                * (1 + math.log(n_docs / doc_freqs[shingle], n_docs))
                for shingle, tf in counts.items()
            }
        )
        for counts in shingle_counts
    ]
    labels = list(range(n_docs))
    for left, right in combinations(range(n_docs), 2):
        if (vectors[left] & vectors[right]).total() >= 0.8 * (
            vectors[left] | vectors[right]
        ).total():
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize("tile_shingles, fan_out", [(500_000, 512), (1500, 3)])
def test_duplicate_classes_match_brute_force_connected_components(
    spark, small_batches, monkeypatch, tile_shingles, fan_out
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 10_000)
    rng = random.Random(2)
    base = random_text(rng, 300)
    boilerplate = random_text(rng, 120)
    chain = [random_text(rng, 200)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        *(replace_random_words(rng, base, rng.randrange(1, 9)) for _ in range(40)),
        *(f"{boilerplate} {random_text(rng, rng.randrange(3, 40))}" for _ in range(25)),
        *chain,
        *[chain[3]] * 5,
        *(random_text(rng, 80) for _ in range(30)),
        *["two words", "two  words", "two other words", "", " "],
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    rows = collect_sorted_docs(
        with_duplicate_classes(documents(spark, texts), tile_shingles=tile_shingles)
    )
    assert [(row.class_id, row.class_size) for row in rows] == [
        (label, expected.count(label)) for label in expected
    ]
    assert expected[texts.index(chain[0])] == expected[texts.index(chain[-1])]


def test_keeps_one_row_per_duplicate_class(spark, as_if_large):
    rng = random.Random(4)
    text = random_text(rng, 200)
    other_text = random_text(rng, 50)
    near_duplicate = replace_random_words(rng, text, 1).upper().replace(" ", ", ")
    rows = [
        (None, text, "a"),
        (7, text, "b"),
        (5, near_duplicate, "c"),
        (8, other_text, "d"),
        (8, other_text, "d"),
        (None, "alone", "e"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    assert collect_sorted_rows(remove_near_duplicates(docs), "digest", "doc_id") == [
        ("c", 5),
        ("d", 8),
        ("e", None),
    ]


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    weights = (
        np.random.default_rng(6).lognormal(0.5, spread, (2, 300)).astype(np.float32)
    )
    keys = np.tile(mix(np.arange(300, dtype=np.uint64)), 2)
    left_bands, right_bands = band_keys(
        keys, weights.ravel(), np.array([0, 300, 600]), n_bands=3000, band_size=1
    )
    assert (left_bands == right_bands).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
