"""All texts and insults in this module are synthetic test data."""

import math
import random

import pytest

from deedwatch.llm.queries import toxicity_scores
from deedwatch.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from tests.llm.corpora import (
    documents,
    collect_sorted_docs,
    random_text,
    read_sample_column,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(300):
        sentences = [
            random_text(rng, 8, vocabulary=300) for _ in range(rng.randrange(1, 12))
        ]
        if doc_id % 5 == 0:
            sentences[rng.randrange(len(sentences))] += rng.choice(
                [" blorfer", " blorfing", " blorfed"]
            )
        texts.append(". ".join(sentences))
    labels_df = spark.range(300).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    return documents(spark, texts), labels_df


def test_model_trained_on_document_labels_locates_toxic_sentence_in_long_text(
    spark, labelled
):
    rng = random.Random(2)
    clean_text = ". ".join(random_text(rng, 8, vocabulary=300) for _ in range(2000))
    texts = [clean_text, f"İ 😀 é. {clean_text}! You BLORFEST one?\nFine.", None]
    clean, toxic, empty = collect_sorted_docs(
        with_toxicity(documents(spark, texts), train_toxicity_model(*labelled))
    )
    assert empty.toxicity <= clean.toxicity < 0.5 < toxic.toxicity
    assert [toxic.text[span.start : span.end] for span in toxic.offending] == [
        "You BLORFEST one"
    ]
    assert clean.offending == empty.offending == []


def test_noisy_or_combines_sentence_and_leak_probabilities(spark):
    model = ToxicityModel(
        leak=math.log(0.1 / 0.9), bias=math.log(0.2 / 0.8), features=[], weights=[]
    )
    rows = collect_sorted_docs(
        with_toxicity(documents(spark, ["", "...", "a, b", "a. b!\n\nc"]), model)
    )
    assert [row.toxicity for row in rows] == pytest.approx(
        [1 - 0.9 * 0.8**n for n in (0, 0, 1, 3)]
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    bounded_model = train_toxicity_model(
        docs_df, labels_df, max_documents=100, max_bytes=20_000
    )
    repartitioned_dfs = docs_df.repartition(7), labels_df.repartition(3)
    assert (
        train_toxicity_model(*repartitioned_dfs, max_documents=100, max_bytes=20_000)
        == bounded_model
    )
    assert (
        bounded_model
        != train_toxicity_model(docs_df, labels_df, max_documents=100)
        != train_toxicity_model(docs_df, labels_df)
    )


def test_held_out_recall_and_precision_exceed_thresholds(spark, samples):
    labels = read_sample_column(samples / "sf0.1", "labels", "toxic")
    rows = toxicity_scores(spark, str(samples / "sf0.1")).filter("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) > 0.95
        and true_positives / (true_positives + pairs.count((0, 1))) > 0.9
    )
