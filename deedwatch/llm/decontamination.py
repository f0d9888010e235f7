"""Detect benchmark contamination with a prefix-filtered set similarity join that runs entirely in the JVM.

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains `needed`
of a window's n shingles must contain at least one from any subset of n - needed + 1. Only that many, the rarest
in the corpus, are joined to the documents, and the few resulting candidates are verified word by word.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedwatch.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    staging,
    text_or_empty,
    split_words,
)
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.sources.workspace import materialise

# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
    max_broadcast_values: int = 2_000_000,
) -> DataFrame:
    """Annotate each document with its overlap with the items (`item_id`, `text`) in `benchmark`.

    Matching ignores ASCII punctuation and ASCII case. Each item is split into sliding windows of `window` words;
    a shorter item with at least one word forms a single window. A window matches a document span of equal length
    if at least the fraction `containment` of its shingles appear at the same offsets; 1.0 requires identical words.

    Adds `n_words`, `hits` (`start` and `end` word offsets of each match), `n_hit` (number of words covered by hits),
    `item_ids` (sorted strings) and `contaminated`. Empty or null text has no words. Duplicate items count once, and
    items with a null id produce hits but are omitted from `item_ids`. See the package docstring for other edge cases.

    Uncontaminated text is not shuffled as long as the counts of benchmark shingles, candidate documents and hits
    are each at most `max_broadcast_values`. Any side above that threshold falls back to a shuffle join.
    """
    if not (0 < containment <= 1 and window > 0 and shingle > 0):
        raise ValueError(
            "window and shingle must be positive, and containment above 0 and at most 1"
        )

    def broadcast_if_small(
        staged_df: DataFrame, values_per_row: Column = F.lit(1)
    ) -> DataFrame:
        should_broadcast = (
            staged_df.agg(F.zeroifnull(F.sum(values_per_row))).first()[0]
            <= max_broadcast_values
        )
        return F.broadcast(staged_df) if should_broadcast else staged_df

    texts_df = select_keyed_texts(docs)
    with staging(docs.sparkSession) as materialise_result:
        windows_df = materialise(_item_windows(benchmark, window))
        window_shingles_df = materialise(
            _window_shingles(windows_df, shingle, containment)
        )
        tokens_df = broadcast_if_small(window_shingles_df.select("token").distinct())
        doc_shingles_df = materialise(
            _text_shingles(texts_df, window_shingles_df, shingle).join(
                tokens_df, "token"
            )
        )
        joined_df = skewed_lookup_join(
            doc_shingles_df,
            materialise(_select_prefix_shingles(window_shingles_df, doc_shingles_df)),
            ["token"],
            "inner",
        )
        candidates_df = materialise(_filter_within_bounds(joined_df))
        candidate_texts_df = texts_df.join(
            broadcast_if_small(candidates_df.select(ROW_KEY)), ROW_KEY, "left_semi"
        )
        hits_df = materialise_result(
            _aggregate_hits_per_document(
                materialise(_verify_candidates(candidates_df, candidate_texts_df)),
                windows_df,
            )
        )
    counted_df = docs.withColumn(
        "n_words", F.size(split_words(text_or_empty(), _SEPARATORS)).cast("long")
    )
    return join_on_row_key(
        counted_df, broadcast_if_small(hits_df, F.size("hits") + F.size("item_ids"))
    ).withColumns(
        {
            "hits": F.coalesce("hits", F.array()),
            "n_hit": F.zeroifnull("n_hit"),
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.col("hits").isNotNull(),
        }
    )


def _normalized_words() -> Column:
    return split_words(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase), _SEPARATORS
    ).alias("words")


def _shingle_hash(start_col: str, max_width: int) -> Column:
    """Hash the `width` words beginning at the offset in `start_col`."""
    words = (
        F.when(F.col("width") > i, F.get("words", F.col(start_col) + i))
        for i in range(max_width)
    )
    return F.xxhash64("width", *words).alias("token")


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), _normalized_words()
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrase = F.array_join(F.slice("words", "start", window), " ")
    return (
        items_df.withColumn("start", F.explode(starts))
        .select("item_id", phrase.alias("phrase"))
        .distinct()
    )


def _window_shingles(
    windows_df: DataFrame, shingle: int, containment: float
) -> DataFrame:
    """Return one row per distinct window and shingle offset, with the number of shingles required for a match."""
    return (
        windows_df.select("phrase")
        .distinct()
        .withColumn("words", F.split("phrase", " "))
        .withColumn("length", F.size("words"))
        .withColumn("width", F.least("length", F.lit(shingle)))
        .withColumn("n_shingles", F.col("length") - F.col("width") + 1)
        .withColumn("needed", F.ceil(F.round(F.col("n_shingles") * containment, 9)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1)))
        .select(
            "phrase",
            "length",
            "width",
            "n_shingles",
            "needed",
            "offset",
            _shingle_hash("offset", shingle),
        )
    )


def _text_shingles(
    texts_df: DataFrame, window_shingles_df: DataFrame, shingle: int
) -> DataFrame:
    """Generate all document shingles for each shingle width used by the benchmark."""
    widths = window_shingles_df.agg(F.collect_set("width")).first()[0]
    # Use posexplode_outer: with posexplode, the optimizer infers a filter that would tokenize every text again.
    return (
        texts_df.select(*ROW_KEY, _normalized_words())
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("width", F.explode(F.lit(widths or [shingle])))
        .select(
            *ROW_KEY,
            "position",
            F.size("words").alias("n_words"),
            _shingle_hash("position", shingle),
        )
    )


def _select_prefix_shingles(
    window_shingles_df: DataFrame, doc_shingles_df: DataFrame
) -> DataFrame:
    """Select each window's prefix: just enough of its rarest shingles that every match must contain one."""
    frequencies_df = skewed_lookup_join(
        window_shingles_df,
        materialise(doc_shingles_df.groupBy("token").count()),
        ["token"],
    )
    by_frequency = Window.partitionBy("phrase").orderBy(
        F.zeroifnull("count"), "token", "offset"
    )
    ranked_df = frequencies_df.withColumn("rank", F.row_number().over(by_frequency))
    prefix_df = ranked_df.filter(
        (F.col("rank") <= F.col("n_shingles") - F.col("needed") + 1)
        & (F.col("count") > 0)
    )
    return prefix_df.select("token", "offset", "phrase", "length", "width", "needed")


def _filter_within_bounds(joined_df: DataFrame) -> DataFrame:
    """Collect the candidate windows that fit within each document when aligned on the matched shingle."""
    start = F.col("position") - F.col("offset")
    max_start = F.col("n_words") - F.col("length")
    candidate = F.struct(start.alias("start"), "phrase", "length", "width", "needed")
    in_bounds_df = joined_df.filter((max_start >= 0) & start.between(0, max_start))
    return in_bounds_df.groupBy(*ROW_KEY).agg(
        F.collect_set(candidate).alias("candidates")
    )


def _verify_candidates(candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Keep candidates whose document span matches enough of the window's shingles, comparing words, not hashes."""
    spans_df = (
        texts_df.join(candidates_df, ROW_KEY)
        .select(*ROW_KEY, "candidates", _normalized_words())
        .select(*ROW_KEY, "words", F.inline("candidates"))
        .withColumns(
            {
                "words": F.slice("words", F.col("start") + 1, "length"),
                "wanted": F.split("phrase", " "),
            }
        )
    )
    offsets = F.sequence(F.lit(1), F.col("length") - F.col("width") + 1)
    matched_offsets = F.filter(
        offsets,
        lambda offset: F.slice("words", offset, "width")
        == F.slice("wanted", offset, "width"),
    )
    hit = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    return spans_df.filter(F.size(matched_offsets) >= F.col("needed")).select(
        *ROW_KEY, "phrase", hit.alias("hit")
    )


def _aggregate_hits_per_document(
    matches_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    phrases_df = matches_df.select(*ROW_KEY, "phrase").distinct()
    items_df = skewed_lookup_join(
        phrases_df, windows_df, ["phrase"], "inner", stage=True
    )
    hit_positions = F.array_distinct(
        F.flatten(F.transform("hits", lambda hit: F.sequence(hit.start, hit.end - 1)))
    )
    return (
        matches_df.unionByName(items_df, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("hit")).alias("hits"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", F.size(hit_positions).cast("long"))
    )
