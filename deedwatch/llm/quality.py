"""Score text quality using weak supervision. All per-document processing runs in the JVM.

Each heuristic rule (labelling function) votes good or bad, or abstains. No ground-truth labels are needed: each
rule's reliability is estimated from the agreement between rules (Dawid and Skene, 1979). Documents are then filtered
on their posterior probability of being good, so a single unreliable rule cannot reject one.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    join_on_row_key,
    select_keyed_texts,
    split_words,
)
from deedwatch.sources.workspace import materialise

GOOD, ABSTAIN, BAD = VOTES = 1, 0, -1
REPEAT_WINDOW = 5

# The model is fitted on one count per vote combination, and there are at most 3**MAX_RULES combinations.
MAX_RULES = 12

# Prior pseudo-counts for every rule: one row per class (good, bad) and one column per value in VOTES.
_PRIOR_VOTES = np.array([[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]])
_MAX_STEPS, _SETTLED = 500, 1e-7


def vote(*, good: Column, bad: Column) -> Column:
    """Build a rule's vote expression. The rule abstains when each condition is false or null."""
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return rules over the `text_signals` columns, suitable for prose in any language with space-delimited words."""

    def ratio(numerator: str, denominator: str = "n_words") -> Column:
        return F.try_divide(numerator, denominator)

    def vote_by_threshold(value: Column, good_max: float, bad_above: float) -> Column:
        return vote(good=value <= good_max, bad=value > bad_above)

    mean_word_length = ratio("word_chars")
    words_per_sentence = F.col("n_words") / (F.col("n_stops") + 1)
    return {
        "symbols": vote_by_threshold(ratio("n_symbols"), 0.02, 0.1),
        "punctuation": vote_by_threshold(
            ratio("n_punctuation", "word_chars"), 0.12, 0.18
        ),
        "letterless_words": vote_by_threshold(ratio("n_letterless"), 0.05, 0.2),
        "function_words": vote(
            good=ratio("n_short_words") >= 0.15, bad=ratio("n_short_words") < 0.05
        ),
        "capitals": vote_by_threshold(ratio("n_shouted"), 0.05, 0.3),
        "piled_marks": vote_by_threshold(ratio("n_piled_marks"), 0.02, 0.1),
        "repeated_lines": vote_by_threshold(ratio("n_dup_lines", "n_lines"), 0.1, 0.3),
        "repeated_phrases": vote_by_threshold(ratio("n_repeat_words"), 0.05, 0.15),
        "stutter": vote_by_threshold(ratio("n_stutters"), 0.05, 0.2),
        "word_length": vote(
            good=mean_word_length.between(4, 7), bad=~mean_word_length.between(3, 10)
        ),
        "sentences": vote(
            good=(F.col("n_stops") > 0) & (words_per_sentence <= 30),
            bad=words_per_sentence > 50,
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the prior probability of a good document, and P(vote | class) for each rule."""

    good_share: float
    chances: Mapping[str, Mapping[int, Mapping[int, float]]]

    def accuracy(self, rule: str) -> float:
        """Return the rule's estimated accuracy when it does not abstain."""
        priors = {GOOD: self.good_share, BAD: 1 - self.good_share}
        vote_probs = self.chances[rule]
        p_correct = sum(
            prior * vote_probs[label][label] for label, prior in priors.items()
        )
        return p_correct / sum(
            prior * (1 - vote_probs[label][ABSTAIN]) for label, prior in priors.items()
        )

    def evidence(self, rule: str, vote_value: int) -> float:
        """Return a vote's log-likelihood ratio: its contribution to the log odds that the document is good."""
        return math.log(
            self.chances[rule][GOOD][vote_value] / self.chances[rule][BAD][vote_value]
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its struct of votes."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule in self.chances:
            log_odds += F.coalesce(
                *(
                    F.when(votes[rule] == vote_value, self.evidence(rule, vote_value))
                    for vote_value in VOTES
                )
            )
        return 1 / (1 + F.exp(-log_odds))


def with_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    *,
    min_probability: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> tuple[DataFrame, LabelModel]:
    """Add the `text_signals` columns, `votes`, `quality`, `base_failed` and `kept`; also return the fitted model.

    `base_failed` flags texts with fewer than `min_words` words (including empty and null texts) or with more than
    `max_repeat_percent` of their words in repeated n-grams. The rest are kept if `quality`, their probability
    of being good, is at least `min_probability`. The model is fitted on all documents. Rows with the same id and
    text count once in the fit and get the same result. See the package docstring for other edge cases.
    """
    rules = rules or default_rules()
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote")
    votes = F.struct(*(rule.alias(name) for name, rule in rules.items()))
    votes_df = materialise(
        text_signals(select_keyed_texts(docs)).distinct()
    ).withColumn("votes", votes)
    model = fit_label_model(
        list(rules), dict(votes_df.groupBy("votes").count().collect())
    )

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = votes_df.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    return (
        join_on_row_key(
            docs,
            scored.withColumn(
                "kept", ~base_failed & (F.col("quality") >= min_probability)
            ),
        ),
        model,
    )


def text_signals(texts: DataFrame) -> DataFrame:
    """Compute the quality signals used by the rules over each full text. No shuffle is required."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenised = texts.withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_punctuation": F.regexp_count(text, F.lit(r"\p{Punct}")),
        "n_letterless": F.size(words) - F.regexp_count(text, F.lit(r"\p{L}\S*")),
        "n_short_words": F.regexp_count(text, F.lit(r"\s\p{L}{1,3}(?!\p{L})")),
        "n_shouted": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        "n_piled_marks": F.regexp_count(text, F.lit("[!?#*$%&|]{2,}")),
        "n_stops": F.regexp_count(text, F.lit(r"\.(?!\S)")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i + 1))
        ),
        "n_repeat_words": _words_in_repeated_windows(words),
    }
    return tokenised.select(
        *ROW_KEY, *(signal.cast("long").alias(name) for name, signal in signals.items())
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is referenced in higher-order functions."""
    return F.transform(F.array(value), func)[0]


def _keep_duplicates(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort an array and keep the elements that match an adjacent element according to `is_match`."""

    def filter_adjacent_matches(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: is_match(x, F.get(sorted_items, i - 1))
            | is_match(x, F.get(sorted_items, i + 1)),
        )

    return _evaluate_once(F.sort_array(items), filter_adjacent_matches)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words in repeated n-grams. Sorting truncated hashes finds candidates; only those are compared as text."""

    def decode_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        phrase = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        packed_keys = F.transform(
            hashes,
            lambda ngram_hash, start: F.shiftleft(ngram_hash, 32).bitwiseOR(start),
        )
        candidates = _keep_duplicates(
            packed_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        )
        repeated = _keep_duplicates(
            F.transform(candidates, decode_ngram), lambda a, b: a.phrase == b.phrase
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            _evaluate_once(F.sort_array(repeated.start), count_covered_words),
        ).otherwise(0)

    n_windows = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(words, 1 + offset, n_windows) for offset in range(REPEAT_WINDOW))
    )
    return _evaluate_once(
        F.transform(windows, lambda window: F.xxhash64(window)), count_repeated_words
    )


def fit_label_model(
    rules: Sequence[str], counts: Mapping[Sequence[int], int]
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document count of each vote combination.

    Initialisation is a soft version of all-must-pass filtering: each BAD vote halves the probability of being good.
    """
    combinations = sorted(counts)
    doc_counts = np.array([counts[votes] for votes in combinations], float)
    vote_matrix = (
        np.array([[*map(VOTES.index, votes)] for votes in combinations], int)
        .reshape(-1, len(rules))
        .T
    )
    posterior = 0.5 ** (vote_matrix == VOTES.index(BAD)).sum(axis=0)
    for _ in range(_MAX_STEPS):
        expected_counts = doc_counts * posterior, doc_counts * (1 - posterior)
        good_prior = (expected_counts[0].sum() + 1) / (doc_counts.sum() + 2)
        vote_counts = [
            [
                np.bincount(rule_votes, weights, len(VOTES))
                for weights in expected_counts
            ]
            for rule_votes in vote_matrix
        ] + _PRIOR_VOTES
        vote_probs = vote_counts / vote_counts.sum(axis=2, keepdims=True)

        odds = (
            good_prior
            / (1 - good_prior)
            * np.take_along_axis(
                vote_probs[:, 0] / vote_probs[:, 1], vote_matrix, 1
            ).prod(axis=0)
        )
        prev_posterior = posterior
        posterior = odds / (1 + odds)
        if np.allclose(posterior, prev_posterior, rtol=0, atol=_SETTLED):
            break
    probs_by_class = (
        {GOOD: dict(zip(VOTES, good)), BAD: dict(zip(VOTES, bad))}
        for good, bad in vote_probs.tolist()
    )
    return LabelModel(float(good_prior), dict(zip(rules, probs_by_class)))
