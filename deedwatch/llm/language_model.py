"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Spark counts every n-gram in the training texts without pruning, one order at a time from highest to lowest.
Each order is stored as sorted arrays of 64-bit hashes that workers memory-map.

Kneser-Ney needs the number of *distinct* words before and after each n-gram, which cannot be derived from hashes.
However, an (n+1)-gram that occurs c times is counted exactly once if each occurrence has weight 1/c. Every order is
therefore counted from the text itself, with c looked up in the table of the next higher order.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.llm.arrays import (
    Words,
    mix,
    lengths_to_offsets,
    concat_ranges,
    text_chunk_slices,
)
from deedwatch.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    group_by_shard,
    select_keyed_texts,
    compute_partition_count,
    staging,
    text_or_empty,
    with_arrow_columns,
)
from deedwatch.llm.exchange import BLOCK_BYTES, RUNS_SCHEMA, TextBlocks, Exchange
from deedwatch.llm.hash_counts import Counts
from deedwatch.llm.hash_tables import HashTable
from deedwatch.sources.files import Files
from deedwatch.sources.workspace import new_scratch_path, materialise, ship_library

# N-gram table columns: the raw count; the adjusted count (below the highest order, the number of distinct preceding
# words); and, for the n-gram as a context, the sum of its followers' adjusted counts and how many are 1, 2 and 3+.
COUNT, ADJUSTED, FOLLOWERS = 0, 1, slice(2, 6)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Every worker memory-maps models of up to this many n-grams (about 14 GB). Larger models use shuffle-based lookups.
MAX_MAPPED_NGRAMS = 2_000_000_000

# Each task pre-aggregates this many blocks together, so shared n-grams are shuffled only once. It processes one slice
# of the hash range at a time, so it needs no more memory than aggregating a single whole block would.
BLOCKS_PER_SUM, _SLICE_BITS = 3, 4

_START, _END = mix(np.array([1, 2], np.uint64))
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"

_Lookup = Callable[[int], np.ndarray]


@dataclass(frozen=True)
class NgramOrderStats:
    """Summary statistics for one n-gram order. `followers` describes the empty context, used for unigrams."""

    n_occurrences: int
    followers: Sequence[int]
    discounts: Sequence[float]

    @property
    def n_distinct(self) -> int:
        return sum(self.followers[1:])


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a model stored in a shared `folder`. Only this metadata passes through the driver."""

    folder: str
    order: int
    n_shards: int
    levels: dict[int, NgramOrderStats]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that `train_language_model` saved to `folder`."""
        metadata = json.loads(Files(spark).read_text(f"{folder}/model.json"))
        levels = {
            int(n): NgramOrderStats(**stats) for n, stats in metadata["levels"].items()
        }
        return cls(
            Files(spark).qualified(folder),
            metadata["order"],
            metadata["n_shards"],
            levels,
        )

    @property
    def n_training_tokens(self) -> int:
        return self.levels[1].n_occurrences

    def table(self, n: int) -> HashTable:
        return HashTable(
            f"{self.folder}/{n}-grams",
            self.n_shards,
            2 if n == self.order else FOLLOWERS.stop,
        )

    def fits_workers(self, max_mapped_ngrams: int) -> bool:
        n_ngrams = sum(stats.n_distinct for stats in self.levels.values())
        return (
            not self.levels
            or self.table(self.order).is_mounted
            and n_ngrams <= max_mapped_ngrams
        )


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    max_mapped_ngrams: int = MAX_MAPPED_NGRAMS,
) -> LanguageModel:
    """Train a model of the given `order` on `docs` and save it to a new `folder`, by default in shared scratch space.

    Tokens are whitespace-separated words with ASCII letters lowercased, plus one end token per text; an empty or null
    text has only the end token. Duplicate rows are counted each time. Empty input produces a model that treats every
    token as unknown and scores every text 0.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    files = Files(docs.sparkSession)
    folder = files.qualified(folder or new_scratch_path(spark, "language-model"))
    if files.exists(folder):
        raise FileExistsError(folder)
    ship_library(spark)
    n_bytes = docs.agg(
        F.zeroifnull(F.sum(F.octet_length(text_or_empty()) + 1))
    ).first()[0]
    model = LanguageModel(
        folder, order, compute_partition_count(spark, n_bytes, BLOCK_BYTES), {}
    )
    for n in range(order, 0, -1):
        with staging(spark):
            stats = _stored(
                _count_ngrams(docs, model, n, model.fits_workers(max_mapped_ngrams)),
                model.table(n),
            )
        model = replace(model, levels={n: stats, **model.levels})
    files.publish_text(f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def with_perplexity(
    docs: DataFrame, model: LanguageModel, *, max_mapped_ngrams: int = MAX_MAPPED_NGRAMS
) -> DataFrame:
    """Add `n_tokens`, `n_known` (tokens seen in training), `score` (the text's log10 probability) and `perplexity`.

    As a baseline, `unigram_score` is the log10 probability under add-one smoothing of the token counts. An empty
    or null text has only the end token. Other edge cases are handled as described in the package documentation.

    If the model's folder is mounted and it has at most `max_mapped_ngrams`, workers memory-map the whole model and
    avoid a shuffle. Otherwise, n-grams are shuffled to tasks that each open one shard. Both paths give the same scores.
    """
    orders = range(1, model.order + 1)
    if model.fits_workers(max_mapped_ngrams):
        tables = {n: model.table(n) for n in orders}

        def score_texts(texts: pa.Array) -> list[np.ndarray]:
            tokens = _TokenSequence(texts)
            return list(
                _scores(
                    model, tokens, lambda n: tables[n].find(tokens.keys(n))
                ).values()
            )

        scored_df = with_arrow_columns(
            docs, score_texts, _SCORES_SCHEMA, text_or_empty(), chunk_bytes=BLOCK_BYTES
        )
    else:

        def score_block(
            block: pa.RecordBatch, tokens: _TokenSequence, lookup: _Lookup
        ) -> pa.Table:
            return pa.table(
                {name: block[name] for name in ROW_KEY} | _scores(model, tokens, lookup)
            )

        scored_df = join_on_row_key(
            docs,
            _map_with_shuffled_lookups(
                docs,
                model,
                orders,
                score_block,
                f"row_id long, text_hash long, {_SCORES_SCHEMA}",
            ),
        )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


class _TokenSequence:
    """Concatenated tokenised texts, each wrapped in a start marker (not counted as a token) and an end token."""

    def __init__(self, texts: pa.Array):
        # Tokenise in chunks, since tokenisation needs several times the memory of the resulting codes.
        chunks = (
            Words(pc.ascii_lower(texts[rows]))
            for rows in text_chunk_slices(texts, BLOCK_BYTES // BLOCKS_PER_SUM)
        )
        n_words, codes = map(
            np.concatenate,
            zip(*((np.diff(words.bounds), words.codes()) for words in chunks)),
        )
        offsets = lengths_to_offsets(n_words + 2)
        self.starts = offsets[:-1]
        self._codes = np.full(offsets[-1], _END)
        self._codes[self.starts] = _START
        self._codes[concat_ranges(self.starts + 1, n_words)] = codes

    @cached_property
    def is_token(self) -> np.ndarray:
        return self._codes != _START

    def keys(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position. Texts are left-padded with start markers."""
        keys = self._codes
        for _ in range(n - 1):
            keys = mix(np.roll(keys, 1)) + self._codes
            keys[self.starts] = _START
        return keys

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the tokens of each text."""
        return np.add.reduceat(np.where(self.is_token, values, 0), self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for every position in that text."""
        return np.repeat(values, np.diff(self.starts, append=len(self._codes)))


class _NgramOccurrences:
    """A block's n-grams, one per position. `higher_order_counts` has (n+1)-gram counts, or is None at the top order."""

    def __init__(
        self,
        keys: np.ndarray,
        weights: np.ndarray,
        higher_order_counts: np.ndarray | None,
    ):
        self.keys, self._weights = keys, weights
        self._above = (
            None
            if higher_order_counts is None
            else higher_order_counts.astype(
                np.min_scalar_type(higher_order_counts.max())
            )
        )

    def columns(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the contributions of the n-grams at `positions` to each column of their table."""
        yield (weights := self._weights[positions])
        if self._above is None:
            yield weights
            return
        counts = self._above[:, COUNT]
        next_positions = (positions + 1) % len(self.keys)
        yield weights / np.maximum(counts[positions], 1)
        follower_weights = self._weights[next_positions] / np.maximum(
            counts[next_positions], 1
        )
        adjusted = self._above[:, ADJUSTED][next_positions]
        for metric in adjusted, adjusted == 1, adjusted == 2, adjusted > 2:
            yield follower_weights * metric


def _sum_block_counts(blocks: Sequence[_NgramOccurrences]) -> Iterator[Counts]:
    """Sum counts across blocks, one hash slice at a time. A slice skewed by a hot key is summed in smaller chunks."""

    def aggregate(
        selected_blocks: Sequence[_NgramOccurrences], positions: Sequence[np.ndarray]
    ) -> Counts:
        keys = np.concatenate(
            [
                block.keys[block_positions]
                for block, block_positions in zip(selected_blocks, positions)
            ]
        )
        return Counts.summed(
            keys,
            map(
                np.concatenate,
                zip(*map(_NgramOccurrences.columns, selected_blocks, positions)),
            ),
        )

    max_slice_size = max(len(block.keys) for block in blocks) // 2
    for slice_id in range(2**_SLICE_BITS):
        masks = [block.keys >> (64 - _SLICE_BITS) == slice_id for block in blocks]
        if sum(map(np.count_nonzero, masks)) <= max_slice_size:
            yield aggregate(blocks, [np.flatnonzero(mask) for mask in masks])
        else:
            for block, mask in zip(blocks, masks):
                yield from (
                    aggregate([block], [chunk])
                    for chunk in np.array_split(np.flatnonzero(mask), len(blocks))
                )


def _count_ngrams(
    docs: DataFrame, model: LanguageModel, n: int, use_mmap: bool
) -> DataFrame:
    """Count the n-grams of order `n`, and return per-shard runs with partial sums of their table columns."""
    exchange = Exchange.to(model.n_shards)

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        higher_order_table = model.table(n + 1)

        def extract_ngrams(texts: pa.Array) -> _NgramOccurrences:
            tokens = _TokenSequence(texts)
            higher_order_counts = (
                None
                if n == model.order
                else higher_order_table.find(tokens.keys(n + 1), FOLLOWERS.start)
            )
            return _NgramOccurrences(
                tokens.keys(n), tokens.is_token, higher_order_counts
            )

        blocks = (
            batch["text"][rows]
            for batch in batches
            for rows in text_chunk_slices(batch["text"], BLOCK_BYTES)
        )
        partial_counts = map(
            _sum_block_counts, batched(map(extract_ngrams, blocks), BLOCKS_PER_SUM)
        )
        return map(exchange.runs, chain.from_iterable(partial_counts))

    def count_block(
        block: pa.RecordBatch, tokens: _TokenSequence, lookup: _Lookup
    ) -> pa.Table:
        weights = tokens.is_token * tokens.spread(block["count"].to_numpy())
        ngrams = _NgramOccurrences(
            tokens.keys(n), weights, lookup(n + 1)[:, : FOLLOWERS.start]
        )
        return pa.table(
            exchange.runs(
                Counts.summed(ngrams.keys, ngrams.columns(np.arange(len(weights))))
            )
        )

    if use_mmap:
        return exchange.delivered(
            docs.select(text_or_empty().alias("text")).mapInArrow(
                count_texts, RUNS_SCHEMA
            )
        )
    return exchange.delivered(
        _map_with_shuffled_lookups(docs, model, [n + 1], count_block, RUNS_SCHEMA)
    )


def _stored(runs: DataFrame, table: HashTable) -> NgramOrderStats:
    """Merge and write every shard, then aggregate the tasks' counts of counts into statistics for this order."""

    def write_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = Counts.merged(run for batch in batches for run in batch["run"])
        rows, n_keys = table.write_shard(shard_key[0].as_py(), counts)
        yield pa.record_batch(
            {"count": rows[:, COUNT], "adjusted": rows[:, ADJUSTED], "n_keys": n_keys}
        )

    # Add an empty run per shard so that shards without keys still get a file and a missing file is always an error.
    empty_run = Counts(np.empty(0, np.uint64), [np.empty(0)] * table.width).packed()
    empty_runs_df = runs.sparkSession.range(table.n_shards).select(
        F.col("id").cast("int"), F.lit(empty_run)
    )
    shards = group_by_shard(runs.select("shard", "run").union(empty_runs_df))
    shard_stats_df = shards.applyInArrow(
        write_shard, "count long, adjusted long, n_keys long"
    )

    adjusted = F.col("adjusted")
    metrics = (
        F.col("count"),
        adjusted,
        adjusted > 2,
        *(adjusted == count for count in (1, 2, 3, 4)),
    )
    totals_df = materialise(shard_stats_df).agg(
        *(
            F.zeroifnull(F.sum(F.col("n_keys") * metric.cast("long")))
            for metric in metrics
        )
    )
    n_occurrences, adjusted_total, n_three_plus, *counts_of_counts = totals_df.first()
    return NgramOrderStats(
        n_occurrences,
        [adjusted_total, *counts_of_counts[:2], n_three_plus],
        _estimate_discounts(counts_of_counts),
    )


def _estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with adjusted counts of 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    base_discount = counts_of_counts[0] / (
        counts_of_counts[0] + 2 * counts_of_counts[1]
    )
    discounts = [
        count
        - (count + 1)
        * base_discount
        * counts_of_counts[count]
        / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _scores(
    model: LanguageModel, tokens: _TokenSequence, lookup: _Lookup
) -> dict[str, np.ndarray]:
    """Score each text, interpolating upwards from a uniform distribution over the vocabulary plus an unknown token."""
    unigram_stats = model.levels[1]
    probability = 1 / (unigram_stats.n_distinct + 1)
    context = np.array([unigram_stats.followers])
    for n in range(1, model.order + 1):
        discounts = np.array([0, *model.levels[n].discounts])
        context_total = np.roll(context[:, 0], 1)
        backoff_mass = np.roll(context @ discounts, 1)
        rows = lookup(n)
        discounted_counts = (
            rows[:, ADJUSTED] - discounts[np.minimum(rows[:, ADJUSTED], 3)]
        )
        probability = np.where(
            context_total > 0,
            (discounted_counts + backoff_mass * probability)
            / np.maximum(context_total, 1),
            probability,
        )
        context = rows[:, FOLLOWERS]
        if n == 1:
            n_known = tokens.sums(rows[:, COUNT] > 0)
            unigram_score = tokens.sums(
                np.log10(
                    (rows[:, COUNT] + 1)
                    / (unigram_stats.n_occurrences + unigram_stats.n_distinct + 1)
                )
            )
    score = tokens.sums(np.log10(probability))
    return {
        "n_tokens": tokens.sums(1),
        "n_known": n_known,
        "unigram_score": unigram_score,
        "score": score,
    }


def _map_with_shuffled_lookups(
    docs: DataFrame,
    model: LanguageModel,
    orders: Sequence[int],
    func: Callable[[pa.RecordBatch, _TokenSequence, _Lookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to blocks of deduplicated rows and their `count`, with n-gram lookups prefetched from the shards."""
    blocks = TextBlocks(select_keyed_texts(docs).groupBy(*ROW_KEY, "text").count())

    def fetch_counts(n: int) -> DataFrame:
        def respond(shard: int, request: Counts) -> Counts:
            return Counts(request.keys, [*model.table(n).find(request.keys).T])

        def build_request(block: pa.RecordBatch) -> Counts:
            return Counts.summed(_TokenSequence(block["text"]).keys(n), [])

        return blocks.ask(
            Exchange.to(model.n_shards), build_request, respond
        ).withColumn("n", F.lit(n))

    def process_block(block: pa.RecordBatch, replies: pa.Table) -> pa.Table:
        def lookup(n: int) -> np.ndarray:
            counts = Counts.united(replies.filter(pc.field("n") == n)["run"])
            return np.stack(counts.values, axis=1).astype(np.int64)[
                np.searchsorted(counts.keys, tokens.keys(n))
            ]

        return func(block, tokens := _TokenSequence(block["text"]), lookup)

    return blocks.apply(
        reduce(DataFrame.union, map(fetch_counts, orders)), process_block, schema
    )
