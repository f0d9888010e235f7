import math
import random
import re
from collections import Counter, defaultdict

import pytest

from deedwatch.llm import exchange, language_model
from deedwatch.llm.hash_counts import Counts
from deedwatch.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    train_language_model,
    with_perplexity,
)
from deedwatch.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted_docs

START, END = 0, 1


def ngrams(text, order):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    padded = [*[START] * (order - 1), *words, END]
    return [tuple(padded[i : i + order]) for i in range(len(words) + 1)]


class ReferenceModel:
    """Pure-Python reference implementation of the interpolated modified Kneser-Ney model."""

    def __init__(self, texts, order):
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs, estimates = Counter(counts.values()), [0]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k
                    - (k + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[n] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        next_token_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        lower_order_prob = self.chance(ngram[1:])
        if not next_token_counts:
            return lower_order_prob
        count = next_token_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(freq, 3)] for freq in next_token_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_token_counts.values())


def zipf_texts(seed, n_texts):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(60)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    "order, max_mapped", [(3, 10**9), (3, 0), (1, 10**9), (5, 10**9)]
)
def test_mapped_and_shuffled_scoring_match_reference_model(
    spark, small_batches, monkeypatch, order, max_mapped
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 512 if max_mapped else 4)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)
    train_texts = [*zipf_texts(1, 80), *EDGE_CASE_TEXTS]
    docs_with_duplicates = documents(spark, train_texts).union(
        documents(spark, train_texts[:5])
    )
    model = train_language_model(
        docs_with_duplicates, order=order, max_mapped_ngrams=max_mapped
    )
    reference = ReferenceModel(train_texts + train_texts[:5], order)
    counts = Counter(
        token for text in train_texts + train_texts[:5] for token in ngrams(text, 1)
    )
    assert model.n_training_tokens == counts.total()

    texts = [*train_texts[-12:], *zipf_texts(2, 10), "never seen"]
    for row in with_perplexity(
        documents(spark, texts), model, max_mapped_ngrams=max_mapped
    ).collect():
        token_counts = [counts[token] for token in ngrams(row.text, 1)]
        laplace_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        score = sum(
            math.log10(reference.chance(ngram)) for ngram in ngrams(row.text, order)
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (row.unigram_score, row.score) == pytest.approx((laplace_score, score))
        assert row.perplexity == pytest.approx(0.1 ** (score / len(token_counts)))


def test_ngram_shared_by_adjacent_blocks_is_shuffled_once(spark, monkeypatch):
    shuffled_key_counts = []
    original_store = language_model._stored

    def count_and_store(runs, table):
        shuffled_key_counts.append(
            sum(len(Counts.unpacked(run).keys) for run in runs.toArrow()["run"])
        )
        return original_store(runs, table)

    text = " ".join(f"w{i}" for i in range(2000))
    monkeypatch.setattr(language_model, "_stored", count_and_store)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", len(text) + 1)
    train_language_model(documents(spark, [text] * 3).coalesce(1))
    assert shuffled_key_counts == [2002] * 3


def test_counts_merge_correctly_across_empty_duplicate_and_skewed_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 300)
    texts = [
        *zipf_texts(4, 20),
        *["again " * 200] * 5,
        *EDGE_CASE_TEXTS,
        *[None, ""] * 200,
    ] * 2
    docs = spark.createDataFrame(
        [(None, text) for text in texts], "doc_id long, text string"
    ).coalesce(1)
    reference = ReferenceModel(texts, 3)
    rows = with_perplexity(docs, train_language_model(docs)).collect()
    scores = [
        sum(math.log10(reference.chance(ngram)) for ngram in ngrams(text, 3))
        for text in texts
    ]
    assert [row.score for row in rows] == pytest.approx(scores)


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel(zipf_texts(1, 80), 3)
    for context in (START, START), ("w1", "w1"), ("never", "w2"):
        assert sum(
            reference.chance((*context, token))
            for token in [*reference.followers[()], "?"]
        ) == pytest.approx(1)


def test_saved_model_can_be_reloaded_but_not_overwritten(spark, tmp_path):
    docs = documents(spark, zipf_texts(3, 5))
    model_dir = str(tmp_path / "my model")
    scores = collect_sorted_docs(
        with_perplexity(docs, train_language_model(docs, model_dir, order=2))
    )
    assert (
        collect_sorted_docs(with_perplexity(docs, LanguageModel.load(spark, model_dir)))
        == scores
    )
    with pytest.raises(FileExistsError):
        train_language_model(docs, model_dir)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(documents(spark, []))
    assert with_perplexity(documents(spark, ["a b"]), model).first()[2:] == (
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, samples):
    held_out = (
        language_model_scores(spark, str(samples / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )
