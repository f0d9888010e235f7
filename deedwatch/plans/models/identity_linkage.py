"""Record linkage of owner numbers that refer to the same person across the two registers.

No labelled pairs are available, so this uses Fellegi-Sunter (1969) probabilistic record linkage: each
candidate pair has a pattern of binary features, and expectation maximisation (EM) separates the patterns
into matches and non-matches.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedwatch.operators.compare import two_way_diff
from deedwatch.operators.drift import OWNERSHIP_KEY, filter_ownership_rows
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.similarity import find_near_pairs
from deedwatch.plans.drift.analysis import RIGHT_KEY, split_unmatched_numbers
from deedwatch.plans.ownership.reported import get_current_reported_owners
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise

PAIR_KEY = ["reported_nr", "master_nr"]
MAX_EDIT_DISTANCE = 2

# Prior probability of each feature given a match and a non-match (m and u probabilities). The priors carry
# the weight of PRIOR_PAIRS observations: they identify the two classes, and the data determines the rest.
MATCH_FEATURES = {
    "closely_tied": (0.9, 0.01),
    "one_unlisted": (0.8, 0.1),
    "one_confined": (0.95, 0.5),
    "classes_conflict": (0.01, 0.3),
}
PRIOR_PAIRS = 50
PRIOR_MATCH_RATE = 0.1
EM_STEPS = 200


def _normalise_nr(nr_col: str) -> Column:
    """Strip surrounding whitespace and leading zeros, which spreadsheets may add or remove."""
    return F.nullif(F.regexp_replace(nr_col, r"\A[\s0]+|\s+\z", ""), F.lit(""))


def _pair_by_disputed_rights(missing: DataFrame, extra: DataFrame) -> DataFrame:
    """Pair missing and extra numbers, using their exact set of disputed rights as the blocking key (`block`).

    Co-owners renumbered together are indistinguishable, so their block is reported as a group and paired by rank
    instead of cross joined. A block is `balanced` if both sides are the same size.
    """

    def rank_within_block(df: DataFrame, nr_col: str) -> DataFrame:
        block_aggs = F.bit_xor(F.xxhash64(*RIGHT_KEY)).alias("block"), F.count_distinct(
            "unit_id"
        ).alias("n_units")
        # Window partition size is bounded by the number of owners of a single right.
        block_window = Window.partitionBy("block")
        rank_cols = {
            "rank": F.row_number().over(block_window.orderBy(nr_col)) - 1,
            "size": F.count("*").over(block_window),
        }
        return materialise(df.groupBy(nr_col).agg(*block_aggs).withColumns(rank_cols))

    def pair_by_rank(df: DataFrame, other: DataFrame) -> DataFrame:
        other_sizes = other.filter("rank = 0").select(
            "block", F.col("size").alias("other_size")
        )
        wrapped_ranks = df.join(other_sizes, "block").withColumn(
            "rank", F.col("rank") % F.col("other_size")
        )
        block_stats = F.greatest("size", "other_size").alias("block_size"), F.expr(
            "size = other_size AS balanced"
        )
        return wrapped_ranks.join(
            other.drop("n_units", "size"), ["block", "rank"]
        ).select(*PAIR_KEY, "n_units", "block", *block_stats)

    reported = rank_within_block(missing, "reported_nr")
    master = rank_within_block(extra, "master_nr")
    return pair_by_rank(reported, master).unionByName(pair_by_rank(master, reported))


def generate_candidate_pairs(differences: DataFrame) -> DataFrame:
    """Pair missing and extra numbers of the same right, counting the units where they co-occur as `n_units`.

    Two numbers are paired if they are similar strings, are the right's only unmatched numbers, or share the same
    set of disputed rights. This avoids a Cartesian product for rights with many disputed owners.
    """
    missing, extra = split_unmatched_numbers(differences)

    def get_sole_numbers(df: DataFrame, nr_col: str) -> DataFrame:
        return (
            df.groupBy(RIGHT_KEY)
            .agg(F.min(nr_col).alias(nr_col), F.count("*").alias("n"))
            .filter("n = 1")
            .drop("n")
        )

    def join_on_normalised_nr(
        df: DataFrame, nr_col: str, other: DataFrame, other_nr_col: str
    ) -> DataFrame:
        lookup = other.groupBy(
            *RIGHT_KEY, _normalise_nr(other_nr_col).alias("bare")
        ).agg(F.min(other_nr_col).alias(other_nr_col))
        return (
            df.withColumn("bare", _normalise_nr(nr_col))
            .join(lookup, [*RIGHT_KEY, "bare"])
            .drop("bare")
        )

    one_to_one_pairs = get_sole_numbers(missing, "reported_nr").join(
        get_sole_numbers(extra, "master_nr"), RIGHT_KEY
    )
    fuzzy_pairs = find_near_pairs(
        missing, extra, RIGHT_KEY, *PAIR_KEY, MAX_EDIT_DISTANCE
    ).drop("edit_distance")
    pair_counts = (
        one_to_one_pairs.unionByName(fuzzy_pairs)
        .unionByName(join_on_normalised_nr(missing, "reported_nr", extra, "master_nr"))
        .unionByName(join_on_normalised_nr(extra, "master_nr", missing, "reported_nr"))
        .groupBy(PAIR_KEY)
        .agg(F.count_distinct("unit_id").alias("n_units"))
    )
    candidates = _pair_by_disputed_rights(missing, extra).unionByName(
        pair_counts, allowMissingColumns=True
    )
    return candidates.groupBy(PAIR_KEY).agg(
        *(F.max(name).alias(name) for name in candidates.drop(*PAIR_KEY).columns)
    )


def with_match_features(
    pairs: DataFrame, reported: DataFrame, master: DataFrame, identities: DataFrame
) -> DataFrame:
    """Add the `MATCH_FEATURES` columns to candidate pairs, plus `tie`, the likely reason the numbers differ.

    A number is `confined` if it appears as an owner in only one register. Tie types are mutually exclusive, so
    they form one feature: as separate features, the absence of one would offset the presence of another.
    """
    occurrences = (
        reported.selectExpr("nr", "true AS in_source")
        .unionByName(master.selectExpr("nr", "false AS in_source"))
        .unionByName(identities, allowMissingColumns=True)
    )
    profile = F.struct(
        (F.min("in_source") == F.max("in_source")).alias("confined"),
        F.collect_set("person_class").alias("classes"),
    )
    profiles = materialise(occurrences.groupBy("nr").agg(profile))
    for nr_col, profile_col in zip(PAIR_KEY, ("a", "b")):
        pairs = skewed_lookup_join(
            pairs, profiles.toDF(nr_col, profile_col), [nr_col], stage=True
        )
    either_unlisted = (F.array_size("a.classes") == 0) | (
        F.array_size("b.classes") == 0
    )
    replaced_across_units = (F.col("n_units") > 1) & ~F.col("balanced").eqNullSafe(
        False
    )
    tie_type = (
        F.when(
            _normalise_nr("reported_nr") == _normalise_nr("master_nr"), "reformatted"
        )
        .when(F.levenshtein(*PAIR_KEY, MAX_EDIT_DISTANCE) >= 0, "mistyped")
        .when(
            replaced_across_units & F.col("a.confined") & F.col("b.confined"),
            "replaced_throughout",
        )
    )
    return pairs.select(
        *PAIR_KEY,
        "n_units",
        "block",
        "block_size",
        tie_type.alias("tie"),
        tie_type.isNotNull().alias("closely_tied"),
        either_unlisted.alias("one_unlisted"),
        (F.col("a.confined") | F.col("b.confined")).alias("one_confined"),
        (~either_unlisted & ~F.arrays_overlap("a.classes", "b.classes")).alias(
            "classes_conflict"
        ),
    )


def fit_weights(patterns: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit match weights to feature pattern counts with EM. Match log odds are `intercept + pattern @ weights`."""
    prior_rates = np.array(list(MATCH_FEATURES.values())).T
    prior_sizes = PRIOR_PAIRS * np.array([PRIOR_MATCH_RATE, 1 - PRIOR_MATCH_RATE])
    rates, class_sizes = prior_rates, prior_sizes
    for _ in range(EM_STEPS):
        class_intercepts = np.log(class_sizes) + np.log1p(-rates).sum(axis=1)
        feature_logits = np.log(rates) - np.log1p(-rates)
        intercept = class_intercepts[0] - class_intercepts[1]
        weights = feature_logits[0] - feature_logits[1]
        match_probs = 1 / (1 + np.exp(-intercept - patterns @ weights))
        expected_counts = np.stack([match_probs, 1 - match_probs]) * counts
        rates = (expected_counts @ patterns + PRIOR_PAIRS * prior_rates) / (
            expected_counts.sum(axis=1)[:, None] + PRIOR_PAIRS
        )
        class_sizes = expected_counts.sum(axis=1) + prior_sizes
    return float(intercept), weights


def owner_identity_linkage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    threshold: float = 0.9
) -> DataFrame:
    """Estimate the probability that each candidate pair of reported and master numbers refers to the same person.

    Drift between numbers flagged `same_person` needs an identifier correction rather than an ownership change.
    Writes and returns `owner_links`.
    """
    store = Store(spark, data_dir, store_dir)
    reported = materialise(get_current_reported_owners(store).select(OWNERSHIP_KEY))
    master = filter_ownership_rows(store.read("master_owners"))
    candidates = materialise(
        generate_candidate_pairs(
            materialise(two_way_diff(reported, master, OWNERSHIP_KEY))
        )
    )
    pairs = materialise(
        with_match_features(
            candidates, reported, master, store.read("person_identities")
        )
    )

    # Safe to collect: at most one row per feature combination, regardless of the number of pairs.
    pattern_counts = np.array(
        pairs.groupBy(*MATCH_FEATURES).count().collect(), dtype=float
    ).reshape(-1, len(MATCH_FEATURES) + 1)
    intercept, weights = fit_weights(pattern_counts[:, :-1], pattern_counts[:, -1])
    log_odds = sum(
        (
            F.col(feature).cast("double") * weight
            for feature, weight in zip(MATCH_FEATURES, weights.tolist())
        ),
        intercept,
    )
    links = pairs.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
    with store.transaction() as transaction:
        transaction.replace(
            "owner_links",
            links.withColumn("same_person", F.col("probability") >= threshold),
        )
    return store.read("owner_links")
