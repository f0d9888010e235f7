"""Score toxicity with multiple-instance learning.

Labels apply to documents, but toxicity occurs in individual sentences. Each sentence gets a logistic score from its
words, and a document is toxic if any of its sentences is (noisy-or). Training on the document labels learns the
sentence scores, which locate the toxic content regardless of how much non-toxic text surrounds it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.functions.strict_json import evaluate_once
from deedwatch.llm.arrays import (
    Words,
    byte_mask,
    representative_indices,
    mix,
    owners,
    find_in_sorted,
    to_struct_lists,
    run_bounds,
    text_chunk_slices,
)
from deedwatch.llm.corpus import (
    CHUNK_BYTES,
    text_or_empty,
    with_arrow_columns,
    split_words,
)
from deedwatch.sources.workspace import ship_library

# A word's features are the word itself and its prefixes of these byte lengths, which its inflected forms share.
STEM_BYTES = range(4, 9)

# Feature selection thresholds: minimum toxic document count, and minimum lift over non-toxic documents.
_MIN_TOXIC_DOCUMENTS, _MIN_LIFT = 2, 4

_STEPS, _STEP_SIZE = 400, 0.3
_NON_TOXIC_LOG_ODDS = -8.0
_SCORES_SCHEMA = (
    "toxicity double, offending array<struct<start long, end long, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model parameters, in log odds.

    `leak` accounts for toxic documents with no toxic sentence. A sentence's log odds are `bias` plus the `weights` of
    the features it contains. `features` holds the feature hashes in ascending order.
    """

    leak: float
    bias: float
    features: Sequence[int]
    weights: Sequence[float]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 16_000,
    max_bytes: int = 128 * 2**20,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Train the model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Training runs in a single task on a deterministic random sample: at most `max_documents` labels, whose texts are
    loaded whole until `max_bytes` is reached. This also bounds the model size. `penalty` is the L1 penalty on the log
    likelihood for low-confidence features. Null ids and labels are dropped. Texts are deduplicated by label and
    minimum trigram hash, so duplicates do not count as independent evidence. Without toxic examples, the model scores
    everything as non-toxic.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled = docs.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    trigrams = F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 3)))
    tokenised = labelled.withColumn("words", evaluate_once(split_words(F.col("text"))))
    sample = (
        tokenised.groupBy(F.array_min(trigrams), "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, remaining_bytes = [], max_bytes
        for batch in batches:
            for rows in text_chunk_slices(batch["text"], min(CHUNK_BYTES, max_bytes)):
                if remaining_bytes > 0:
                    chunks.append(batch[rows])
                    remaining_bytes -= chunks[-1].nbytes
        if any(chunk["toxic"].true_count for chunk in chunks):
            yield pa.RecordBatch.from_pylist([vars(_fit(chunks, penalty))])

    ship_library(docs.sparkSession)
    single_partition = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"))
    model_params = single_partition.mapInArrow(
        fit_partition,
        "leak double, bias double, features array<long>, weights array<double>",
    )
    return next(
        (ToxicityModel(*row) for row in model_params.collect()),
        ToxicityModel(-np.inf, -np.inf, [], []),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Add `toxicity`, from 0 to 1, and `offending`: the `start`, `end` and `score` of each flagged sentence.

    Sentences scoring at least `threshold` are flagged. If only the document reaches it, the highest-scoring sentence
    is flagged. Offsets are in code points. Scores depend only on the text. Null texts and texts without words get the
    model's leak probability. See the package docstring for other edge cases.
    """
    features = np.array(model.features, np.int64)
    weights = np.array(model.weights)

    def score_batch(texts: pa.Array) -> list:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.occurrences(features)
        log_odds = model.bias + np.bincount(
            sentence_idx, weights[feature_idx], len(sentences.document)
        )
        non_toxic_nll = np.logaddexp(0, log_odds)
        toxicity = -np.expm1(
            -np.logaddexp(0, model.leak)
            - np.bincount(sentences.document, non_toxic_nll, len(texts))
        )

        scores = -np.expm1(-non_toxic_nll)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.document, scores)
        cutoffs = np.where(
            toxicity >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = np.flatnonzero(
            (scores >= cutoffs[sentences.document]) & (log_odds > model.bias)
        )
        start, end = sentences.places(flagged)
        bounds = np.searchsorted(sentences.document[flagged], np.arange(len(texts) + 1))
        return [
            toxicity,
            to_struct_lists(bounds, start=start, end=end, score=scores[flagged]),
        ]

    return with_arrow_columns(
        docs, score_batch, _SCORES_SCHEMA, F.make_valid_utf8(text_or_empty())
    )


class _Sentences:
    """A batch of texts split into sentences at line breaks and sentence-ending punctuation."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words.plain(texts)
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(
                words.starts, np.flatnonzero(byte_mask(words.text.data, b".!?\n"))
            )
        ] = True
        is_sentence_start[words.bounds] = True
        self._bounds = np.flatnonzero(is_sentence_start)
        self.document = np.searchsorted(words.bounds, self._bounds[:-1], "right") - 1

        # Compute features once per distinct word. Stems longer than the word are encoded as 0.
        self._spelling, codes = pd.factorize(words.codes())
        representatives = representative_indices(self._spelling, len(codes))
        starts = words.starts[representatives]
        lengths = (words.ends - words.starts)[representatives]
        stems = (
            mix(words.text.numbers_at(starts, size)) * (lengths >= size)
            for size in STEM_BYTES
        )
        self.features = np.stack([codes, *stems], axis=1).view(np.int64)

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of the sorted `features`."""
        is_match, match_idx = find_in_sorted(features, self.features)
        feature_idx = np.zeros(is_match.shape, np.int64)
        feature_idx[is_match] = match_idx
        matched_words = np.flatnonzero(is_match.any(axis=1)[self._spelling])
        row, column = np.nonzero(is_match[self._spelling[matched_words]])
        return (
            owners(self._bounds)[matched_words[row]],
            feature_idx[self._spelling[matched_words[row]], column],
        )

    def document_counts(self, features: np.ndarray) -> np.ndarray:
        """Return the document frequency of each of the sorted `features`."""
        sentence_idx, feature_idx = self.occurrences(features)
        pairs = np.sort(feature_idx << 32 | self.document[sentence_idx])
        return np.bincount(pairs[run_bounds(pairs)[:-1]] >> 32, minlength=len(features))

    def places(self, sentence_idx: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the given sentences within their texts, in code points."""
        words = self._words
        first_word = self._bounds[sentence_idx]
        last_word = self._bounds[sentence_idx + 1] - 1
        byte_offsets = np.stack(
            [
                words.text.bounds[self.document[sentence_idx]],
                words.starts[first_word],
                words.ends[last_word],
            ]
        )
        continuation_bytes = np.flatnonzero(words.text.data >> 6 == 0b10)
        char_offsets = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        return char_offsets[1:] - char_offsets[0]


def _select_features(
    sample: Sequence[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the features that are substantially more frequent in toxic than in non-toxic documents.

    For each feature, also return the log odds that a document containing it is toxic, and the confidence that the
    association is not due to chance: its likelihood ratio, corrected for the number of features tested.
    """
    toxic_texts = [chunk["text"].filter(chunk["toxic"]) for chunk in sample]
    features = np.setdiff1d(
        np.concatenate(
            [np.unique(_Sentences(texts).features) for texts in toxic_texts]
        ),
        [0],
    )
    n_toxic = sum(_Sentences(texts).document_counts(features) for texts in toxic_texts)
    features, n_toxic = (
        features[n_toxic >= _MIN_TOXIC_DOCUMENTS],
        n_toxic[n_toxic >= _MIN_TOXIC_DOCUMENTS],
    )
    n_non_toxic = (
        sum(_Sentences(chunk["text"]).document_counts(features) for chunk in sample)
        - n_toxic
    )

    base_rate = (sum(map(len, toxic_texts)) + 1) / (sum(map(len, sample)) + 2)
    toxic_rate = (n_toxic + 1) / (n_toxic + n_non_toxic + 2)
    log_likelihood_ratio = n_toxic * np.log(
        toxic_rate / base_rate
    ) + n_non_toxic * np.log((1 - toxic_rate) / (1 - base_rate))
    confidence = np.exp(
        -np.logaddexp(0, np.log1p(len(features)) - log_likelihood_ratio)
    )
    is_selected = n_toxic * (1 - base_rate) >= _MIN_LIFT * n_non_toxic * base_rate
    return (
        features[is_selected],
        np.log(toxic_rate / (1 - toxic_rate))[is_selected],
        confidence[is_selected],
    )


def _fit(sample: Sequence[pa.RecordBatch], penalty: float) -> ToxicityModel:
    """Maximise the penalised likelihood of the labels with Adam, constraining the weights to be non-negative.

    Under noisy-or, one toxic feature explains away the others in a document, leaving them no gradient. High-confidence
    features therefore start with high weights and are not penalised, so only non-toxic documents can lower them.
    """
    features, log_odds, confidence = _select_features(sample)
    doc_idx_chunks, occurrences, n_texts = [], [], 0
    for chunk in sample:
        sentences = _Sentences(chunk["text"])
        sentence_idx, feature_idx = sentences.occurrences(features)
        occurrences.append((sentence_idx + sum(map(len, doc_idx_chunks)), feature_idx))
        doc_idx_chunks.append(sentences.document + n_texts)
        n_texts += len(chunk)
    is_toxic = np.concatenate(
        [chunk["toxic"].to_numpy(zero_copy_only=False) for chunk in sample]
    )

    # Sentences with no selected feature all have the same score, so keep only their count per document.
    sentence_idx, feature_idx = np.concatenate(occurrences, axis=1)
    active_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    n_featureless = np.bincount(
        np.delete(np.concatenate(doc_idx_chunks), active_sentences), minlength=n_texts
    )
    doc_idx = np.concatenate(doc_idx_chunks)[active_sentences]

    def compute_gradient(leak: float, bias: float, weights: np.ndarray) -> np.ndarray:
        non_toxic_nll = np.logaddexp(
            0,
            np.r_[
                leak,
                bias,
                bias
                + np.bincount(
                    sentence_idx, weights[feature_idx], len(active_sentences)
                ),
            ],
        )
        doc_nll = (
            non_toxic_nll[0]
            + non_toxic_nll[1] * n_featureless
            + np.bincount(doc_idx, non_toxic_nll[2:], n_texts)
        )
        doc_grad = is_toxic / -np.expm1(-doc_nll) - 1
        scores = -np.expm1(-non_toxic_nll)
        sentence_grad = doc_grad[doc_idx] * scores[2:]
        weight_grad = np.bincount(
            feature_idx, sentence_grad[sentence_idx], len(features)
        ) - penalty * (1 - confidence)
        return np.r_[
            scores[0] * doc_grad.sum(),
            scores[1] * (doc_grad * n_featureless).sum() + sentence_grad.sum(),
            weight_grad,
        ]

    params = np.r_[
        _NON_TOXIC_LOG_ODDS,
        _NON_TOXIC_LOG_ODDS,
        confidence * (log_odds - _NON_TOXIC_LOG_ODDS),
    ]
    first_moment, second_moment = np.zeros((2, len(params)))
    # Adam takes full steps even on tiny gradients. That suits the two biases, but the weights need a larger epsilon.
    epsilon = np.r_[1e-3, 1e-3, np.full(len(features), 0.5)]
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[0], params[1], params[2:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        params += (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + epsilon)
        )
        params[2:] = np.maximum(params[2:], 0)
    is_nonzero = params[2:] > 0
    return ToxicityModel(
        params[0], params[1], features[is_nonzero], params[2:][is_nonzero]
    )
