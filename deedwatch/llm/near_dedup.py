"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

1. Exact duplicates are collapsed into one *node*, so each distinct text is processed only once.
2. The document frequency of each shingle is computed and sent back to the blocks of nodes that share it.
3. Signatures are computed by consistent weighted sampling, and nodes with an identical band share an LSH *bucket*.
   A node is pruned if too much of its weight is in shingles unique to it, since it cannot reach the threshold.
4. Candidates are verified by exact weighted Jaccard similarity. The members of a bucket are first compared with
   its pivot (the most typical member), which connects a cluster of any size with one comparison per member. Only
   members outside the bucket's largest class are then compared with the rest of it, in tiles of bounded size.

The duplicate classes are exactly the connected components of similar pairs that share a bucket. No bucket is capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.llm.arrays import (
    TextBuffer,
    Words,
    to_binary_array,
    mix,
    lengths_to_offsets,
    find_in_sorted,
    concat_ranges,
    run_bounds,
    window_hashes,
)
from deedwatch.llm.corpus import staging, text_or_empty
from deedwatch.llm.exchange import MAX_BLOCK_ROWS, TextBlocks, Exchange
from deedwatch.llm.hash_counts import Counts
from deedwatch.llm.weighted_minhash import band_keys
from deedwatch.operators.graph import find_component_roots, relabel
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.sources.workspace import materialise

# Weights are stored as float32, so a similarity within this tolerance of the threshold counts as a match.
_ROUNDING_TOLERANCE = 1e-6

# Fixed per-node cost, measured in shingles, that is added when sizing tiles.
_NODE_OVERHEAD = 100

_VECTORS_SCHEMA = "node long, total double, rarity double, size long, shingles binary, weights binary, bands array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A shingle is `shingle` consecutive words, lowercased and stripped of ASCII punctuation; a shorter text is a single
    shingle. In a corpus of N documents, a shingle with term frequency tf and document frequency df has weight
    (1 + ln tf) * (1 + log(N / df) / log N). Boilerplate is thus down-weighted by at most half at any corpus size.
    With the default bands, a pair at the threshold shares a bucket with a probability of 0.9996.
    """

    shingle: int = 5
    threshold: float = 0.8
    n_bands: int = 20
    band_size: int = 5

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and min(self.shingle, self.n_bands, self.band_size) > 0
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive"
            )


def with_duplicate_classes(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Add `class_id`, the lowest `doc_id` in a document's duplicate class, and `class_size`, the class's row count.

    A document with no duplicates is a singleton class. Texts without words, including empty and null, form one class.
    `class_id` is null if every id in the class is null. See the package docstring for other edge cases.

    A task compares two sets of about `tile_shingles` shingles at a time. This setting does not affect the result.
    """
    with staging(docs.sparkSession) as persist:
        classes = persist(
            _find_duplicate_classes(docs, likeness, tile_shingles).select(
                "digest", "class_id", "class_size"
            )
        )
    keyed_docs = docs.drop("class_id", "class_size").select(
        F.struct("*").alias("document"), _text_digest()
    )
    return skewed_lookup_join(
        keyed_docs, classes, ["digest"], dealt_by=["document.doc_id"]
    ).select("document.*", "class_id", "class_size")


def remove_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Keep exactly one unmodified row per class of `with_duplicate_classes`, choosing the lowest `doc_id`."""
    with staging(docs.sparkSession) as persist:
        duplicate_digests = persist(
            _find_duplicate_classes(docs, likeness, tile_shingles)
            .where(~F.col("leads"))
            .select("digest")
        )
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        _text_digest(),
        _doc_id_sort_key("doc_id").alias("seniority"),
    )
    distinct_docs = keyed_docs.groupBy("digest").agg(
        F.min_by("document", "seniority").alias("document")
    )
    return distinct_docs.join(duplicate_digests, "digest", "left_anti").select(
        "document.*"
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _doc_id_sort_key(id_col: str, *tie_breakers: str) -> Column:
    return F.struct(F.col(id_col).isNull(), id_col, *tie_breakers)


def _find_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return one row per distinct text: `digest`, `class_id`, `class_size` and `leads` (true for the canonical text)."""
    with staging(docs.sparkSession) as persist:
        texts = TextBlocks(_distinct_texts(docs))
        vectors = persist(_build_vectors(texts, likeness))
        nodes = persist(texts.rows.select("node", "digest", "first_id", "n_copies"))
    find_edges = partial(
        _find_similar_edges,
        vectors=vectors,
        threshold=likeness.threshold,
        tile_shingles=tile_shingles,
    )

    members = _bucket_members(vectors)
    pivot_groups = (
        members.select(F.col("pivot").alias("group"), "node", "size")
        .distinct()
        .withColumn("root", F.col("node"))
    )
    pivot_edges = find_edges(
        pivot_groups.withColumn("probes", F.col("node") == F.col("group"))
    )
    roots = find_component_roots(pivot_edges)
    second_pass_roots = find_component_roots(
        find_edges(_find_unresolved_buckets(members, roots))
    )

    labelled_nodes = relabel(nodes.withColumn("root", F.col("node")), "root", roots)
    labelled_nodes = materialise(
        relabel(labelled_nodes, "root", second_pass_roots, stage=True)
    )
    classes = labelled_nodes.groupBy("root").agg(
        F.min("first_id").alias("class_id"),
        F.sum("n_copies").alias("class_size"),
        F.min_by("node", _doc_id_sort_key("first_id", "digest")).alias("leader"),
    )
    return skewed_lookup_join(labelled_nodes, classes, ["root"], "inner").withColumn(
        "leads", F.col("node") == F.col("leader")
    )


def _distinct_texts(docs: DataFrame) -> DataFrame:
    by_text = docs.select(
        "doc_id", _text_digest(), F.make_valid_utf8(text_or_empty()).alias("text")
    ).groupBy("digest", "text")
    return by_text.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
    )


def _build_vectors(texts: TextBlocks, likeness: SimilarityConfig) -> DataFrame:
    """Return the shared shingles, their weights and the LSH bands of each node that could have a near duplicate."""

    def count_block_frequencies(nodes: pa.RecordBatch) -> Counts:
        shingles, row_idx, _ = _count_shingles(nodes, likeness.shingle)
        bounds = run_bounds(shingles)
        doc_freqs = np.add.reduceat(nodes["n_copies"].to_numpy()[row_idx], bounds[:-1])
        return Counts(shingles[bounds[:-1]], [np.diff(bounds), doc_freqs])

    def filter_shared_shingles(shard: int, totals: Counts) -> Counts:
        n_nodes, doc_freqs = totals.values
        return Counts(totals.keys, [doc_freqs]).part(n_nodes > 1)

    n_documents = texts.rows.agg(F.sum("n_copies")).first()[0]
    frequencies = texts.ask(
        Exchange.to(texts.count), count_block_frequencies, filter_shared_shingles
    )
    return texts.apply(
        frequencies,
        partial(_compute_signatures, n_documents=n_documents, likeness=likeness),
        _VECTORS_SCHEMA,
    )


def _count_shingles(
    nodes: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs, sorted by hash, and their term frequencies."""
    words = Words.plain(nodes["text"])
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, 1)
    padded_bounds = lengths_to_offsets(n_shingles + shingle_size - 1)
    codes = np.zeros(padded_bounds[-1], np.uint64)
    codes[concat_ranges(padded_bounds[:-1], n_words)] = words.codes()

    # Replace the low bits of the hash with the row index so that a single sort orders the pairs.
    row_mask = np.uint64(MAX_BLOCK_ROWS - 1)
    pairs = (
        mix(
            window_hashes(codes, shingle_size)[
                concat_ranges(padded_bounds[:-1], n_shingles)
            ]
        )
        & ~row_mask
    )
    pairs |= np.repeat(np.arange(len(nodes), dtype=np.uint64), n_shingles)
    pairs.sort()
    bounds = run_bounds(pairs)
    pairs = pairs[bounds[:-1]]
    return pairs & ~row_mask, (pairs & row_mask).astype(np.int16), np.diff(bounds)


def _compute_signatures(
    nodes: pa.RecordBatch,
    replies: pa.Table,
    n_documents: int,
    likeness: SimilarityConfig,
) -> pa.Table:
    shingles, row_idx, term_freqs = _count_shingles(nodes, likeness.shingle)
    shared_counts = Counts.united(replies["run"])
    is_shared, match_idx = find_in_sorted(shared_counts.keys, shingles)
    doc_freqs = nodes["n_copies"].to_numpy()[row_idx]
    doc_freqs[is_shared] = shared_counts.values[0][match_idx]
    idf = 1 + np.log(n_documents / doc_freqs) / np.log(max(n_documents, 2))
    weights = ((1 + np.log(term_freqs)) * idf).astype(np.float32)

    total_weights = np.bincount(row_idx, weights)
    n_shingles = np.bincount(row_idx)
    is_candidate = (
        np.bincount(row_idx, weights * is_shared)
        >= (likeness.threshold - _ROUNDING_TOLERANCE) * total_weights
    )
    candidate_idx = np.flatnonzero(is_candidate[row_idx])
    candidate_idx = candidate_idx[np.argsort(row_idx[candidate_idx], kind="stable")]
    bounds = lengths_to_offsets(n_shingles[is_candidate])
    bands = band_keys(
        shingles[candidate_idx],
        weights[candidate_idx],
        bounds,
        likeness.n_bands,
        likeness.band_size,
    ).view(np.int64)

    # Shingles unique to a node never appear in an intersection, so they only count towards its total weight.
    shared_idx = candidate_idx[is_shared[candidate_idx]]
    n_shared = np.bincount(row_idx[shared_idx], minlength=len(nodes))[is_candidate]
    return pa.table(
        {
            "node": nodes["node"].filter(is_candidate),
            "total": total_weights[is_candidate],
            "rarity": (np.bincount(row_idx, idf) / n_shingles)[is_candidate],
            "size": n_shared + _NODE_OVERHEAD,
            "shingles": to_binary_array(
                shingles[shared_idx], lengths_to_offsets(n_shared)
            ),
            "weights": to_binary_array(
                weights[shared_idx], lengths_to_offsets(n_shared)
            ),
            "bands": pa.FixedSizeListArray.from_arrays(
                bands.ravel(), likeness.n_bands
            ).cast(pa.list_(pa.int64())),
        }
    )


def _bucket_members(vectors: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket, with its `pivot`: the member with the lowest mean IDF."""
    members = vectors.select(
        "node", "rarity", "size", F.explode("bands").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min_by("node", "rarity").alias("pivot"), F.count("*").alias("n")
    )
    candidate_buckets = materialise(buckets.where("n > 1").drop("n"))
    return materialise(
        skewed_lookup_join(
            members.drop("rarity"), candidate_buckets, ["bucket"], "inner"
        )
    )


def _find_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple classes, marking those outside the largest as probes."""
    labelled_members = materialise(
        relabel(members.withColumn("root", F.col("node")), "root", roots)
    )
    class_counts = labelled_members.groupBy("bucket", "root").count()
    buckets = class_counts.groupBy("bucket").agg(
        F.max_by("root", "count").alias("largest"), F.count("*").alias("n")
    )
    unresolved = skewed_lookup_join(
        labelled_members, materialise(buckets.where("n > 1")), ["bucket"], "inner"
    )
    is_probe = F.col("root") != F.col("largest")
    return unresolved.select(
        F.col("bucket").alias("group"), "node", "size", "root", is_probe.alias("probes")
    )


def _find_similar_edges(
    groups: DataFrame, *, vectors: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Compare nodes flagged as `probes` with their whole `group`, and return edges between the `root`s of matches.

    A group's probes and members are hash-partitioned separately. A tile pairs a probe partition with a member partition.
    """

    def count_partitions(size: Column) -> Column:
        return F.ceil(F.sum(size) / tile_shingles)

    def build_tiles(probe_parts: Column, member_parts: Column) -> Column:
        def build_tile_row(probe_part: Column) -> Column:
            return F.transform(
                member_parts,
                lambda member_part: F.struct(
                    probe_part.alias("probe"), member_part.alias("member")
                ),
            )

        return F.flatten(F.transform(probe_parts, build_tile_row))

    groups = materialise(groups)
    partition_counts = groups.groupBy("group").agg(
        count_partitions(F.when(F.col("probes"), F.col("size"))).alias("n_probe_parts"),
        count_partitions(F.col("size")).alias("n_member_parts"),
    )
    probe_part_id, member_part_id = (
        F.pmod(F.xxhash64("node"), n) for n in ("n_probe_parts", "n_member_parts")
    )
    all_probe_parts, all_member_parts = (
        F.sequence(F.lit(0), F.col(n) - 1) for n in ("n_probe_parts", "n_member_parts")
    )
    member_tiles = build_tiles(all_probe_parts, F.array(member_part_id))
    probe_and_member_tiles = F.array_union(
        member_tiles, build_tiles(F.array(probe_part_id), all_member_parts)
    )
    exploded = skewed_lookup_join(
        groups, materialise(partition_counts), ["group"], "inner"
    ).withColumn(
        "tile",
        F.explode(
            F.when(F.col("probes"), probe_and_member_tiles).otherwise(member_tiles)
        ),
    )
    is_probe = F.col("probes") & (F.col("tile.probe") == probe_part_id)
    is_member = F.col("tile.member") == member_part_id
    assignments = exploded.select(
        "group",
        "tile",
        "node",
        "root",
        is_probe.alias("is_probe"),
        is_member.alias("is_member"),
    )
    node_struct = F.struct(
        "root", "is_probe", "is_member", "total", "shingles", "weights"
    )
    by_tile = (
        assignments.join(vectors, "node")
        .repartition("group", "tile")
        .groupBy("group", "tile")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {
                edge
                for tile in batch["nodes"]
                for edge in _find_edges_in_tile(
                    tile.values, threshold - _ROUNDING_TOLERANCE
                )
            }
            yield pa.record_batch(
                list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["low", "high"]
            )

    tiles = by_tile.agg(F.collect_list(node_struct).alias("nodes")).select("nodes")
    return materialise(tiles.mapInArrow(verify_candidates, "low long, high long"))


def _find_edges_in_tile(
    tile: pa.StructArray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to connect the similar nodes in a tile, skipping pairs that are already connected."""
    *scalar_cols, shingles_col, weights_col = tile.flatten()
    roots, is_probe, is_member, total_weights = (
        column.to_numpy(zero_copy_only=False, writable=True) for column in scalar_cols
    )
    shingle_ids, unique_shingles = pd.factorize(
        TextBuffer(shingles_col).data.view(np.uint64)
    )
    weight_buffer = TextBuffer(weights_col)
    weights = weight_buffer.data.view(np.float32)
    bounds = weight_buffer.bounds // np.float32().itemsize
    sizes = np.diff(bounds)
    max_overlap = np.add.reduceat(weights, bounds[:-1], dtype=np.float64)
    probe_vector = np.zeros(len(unique_shingles), np.float32)

    for probe in np.flatnonzero(is_probe):
        # Minimum intersection weight for the weighted Jaccard similarity to reach the threshold.
        min_overlap = (
            (total_weights + total_weights[probe]) * threshold / (1 + threshold)
        )
        candidates = np.flatnonzero(
            is_member
            & (roots != roots[probe])
            & (np.minimum(max_overlap, max_overlap[probe]) >= min_overlap)
        )
        if not len(candidates):
            continue
        probe_slice = slice(bounds[probe], bounds[probe + 1])
        candidate_idx = concat_ranges(bounds[candidates], sizes[candidates])
        probe_vector[shingle_ids[probe_slice]] = weights[probe_slice]
        overlap = np.minimum(
            probe_vector[shingle_ids[candidate_idx]], weights[candidate_idx]
        )
        probe_vector[shingle_ids[probe_slice]] = 0
        matches = candidates[
            np.add.reduceat(
                overlap, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.float64
            )
            >= min_overlap[candidates]
        ]
        yield from ((roots[probe], match_root) for match_root in set(roots[matches]))
        roots[np.isin(roots, roots[matches])] = roots[probe]
