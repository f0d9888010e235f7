import random
import re
from collections import Counter

import pytest

from deedwatch.llm.quality import ABSTAIN, BAD, GOOD, fit_label_model, with_quality
from deedwatch.llm.queries import read_table
from tests.builders import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_column,
)


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (4, 5, 6, 10)),
        *(f"a b c d e {random_text(rng, count)} a b c d e" for count in (39, 40)),
        *(
            "".join(rng.choices(["a ", "b ", "\n", "\r\n", " ", "#|"], k=150))
            for _ in range(30)
        ),
        random_text(rng, 2000, vocabulary=6),
    ]
    for row in with_quality(documents(spark, texts))[0].collect():
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert metrics == reference_quality_metrics(row.text or "")
        assert not (row.base_failed and row.kept)


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(4)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.8, "d": 0.7, "coin": 0.5}

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        )
        return tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)

    model = fit_label_model(
        list(accuracies),
        Counter(map(simulate_votes, rng.choices([GOOD, BAD], [7, 3], k=20_000))),
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert {rule: model.accuracy(rule) for rule in accuracies} == pytest.approx(
        accuracies, abs=0.02
    )


def test_label_model_outperforms_rule_conjunction_on_unseen_labels(spark, samples):
    labels = read_sample_column(samples / "sf0.1", "labels", "quality")
    scored_df, _ = with_quality(
        read_table(spark, str(samples / "sf0.1"), "documents").repartition(8)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(scored_df))
    rows = [
        row
        for row in scored_df.where("NOT base_failed").drop("text").collect()
        if row.doc_id in labels
    ]
    n_correct = sum(row.kept == labels[row.doc_id] for row in rows)
    assert n_correct > max(
        0.95 * len(rows),
        sum((BAD not in tuple(row.votes)) == labels[row.doc_id] for row in rows),
    )
