"""Root resolution and connected components in a logarithmic number of iterations.

Each iteration is materialised to shared scratch storage. This truncates the lineage and limits recomputation
after an executor failure to that executor's share of one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.sizing import is_broadcastable
from deedwatch.sources.workspace import materialise

# Hops per iteration when a broadcast join avoids the shuffle. Three hops quadruple the distance a link spans.
BROADCAST_HOPS = 3


def resolve_roots(links: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    """Resolve each link's `target` to its root by pointer jumping, summing the `totals` columns along the path.

    `links` must have one row per `node` and no cycles. A root is a target that does not appear as a node. Each
    iteration at least doubles the distance that unresolved links span. Resolved links are not written again.
    """
    hop_updates = {
        "target": F.coalesce("next.target", "target"),
        "arrived": F.coalesce("next.arrived", F.lit(True)),
        **{name: F.col(name) + F.zeroifnull(F.col("next")[name]) for name in totals},
    }
    unresolved = all_links = materialise(links.withColumn("arrived", F.lit(False)))
    resolved = all_links.limit(0)
    while True:
        next_hops = all_links.select(
            F.col("node").alias("target"),
            F.struct("target", "arrived", *totals).alias("next"),
        )
        for _ in range(BROADCAST_HOPS if is_broadcastable(next_hops) else 1):
            unresolved = (
                skewed_lookup_join(unresolved, next_hops, ["target"])
                .withColumns(hop_updates)
                .drop("next")
            )
        updated = materialise(unresolved)
        all_links = resolved.unionByName(updated)
        resolved = all_links.filter("arrived")
        unresolved = updated.filter(~F.col("arrived"))
        if unresolved.isEmpty():
            return resolved.select(links.columns)


def connected_components(pairs: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Group members that are transitively connected by shared links. Null links create no edges.

    Returns one row per member with `group_id`, the smallest member of its component, and the component's
    `n_members` and `n_links`. Each member is connected only to the smallest member of each of its links, so a
    link with n members produces n edges rather than n squared.
    """
    pairs = materialise(pairs.select(member_col, link_col).distinct())
    linked = pairs.filter(F.col(link_col).isNotNull())
    hubs = linked.groupBy(link_col).agg(F.min(member_col).alias("low"))
    edges = skewed_lookup_join(linked, hubs, [link_col], "inner").select(
        "low", F.col(member_col).alias("high")
    )

    # Attribute each link to its smallest member so that it is counted once.
    members = (
        hubs.select(F.col("low").alias(member_col), link_col)
        .unionByName(pairs.select(member_col), allowMissingColumns=True)
        .groupBy(member_col)
        .agg(F.count(link_col).alias("n_links"))
    )
    labelled = materialise(
        relabel(
            members.withColumn("group_id", F.col(member_col)),
            "group_id",
            find_component_roots(edges),
        )
    )
    sizes = labelled.groupBy("group_id").agg(
        F.count("*").alias("n_members"), F.sum("n_links").alias("n_links")
    )
    return skewed_lookup_join(
        labelled.select(member_col, "group_id"), sizes, ["group_id"], "inner"
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its root (`target`), the smallest node in its component.

    `edges` is undirected, with endpoints in `low` and `high` in either order.
    Each iteration attaches every node to its smallest lower-valued neighbour and contracts the resulting trees
    into their roots. A childless root is attached in the next iteration, so every two iterations at least halve
    the node count.
    """
    edges, all_roots = _normalise_edges(edges), None
    while all_roots is None or not edges.isEmpty():
        roots = resolve_roots(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("target"))
        )
        all_roots = (
            roots
            if all_roots is None
            else materialise(relabel(all_roots, "target", roots).unionByName(roots))
        )
        edges = _normalise_edges(
            relabel(relabel(edges, "low", roots), "high", roots, stage=True)
        )
    return all_roots


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("low", "high").alias("low"), F.greatest("low", "high").alias(
        "high"
    )
    return materialise(
        edges.filter(F.col("low") != F.col("high")).select(*endpoints).distinct()
    )


def relabel(
    df: DataFrame, column: str, roots: DataFrame, stage: bool = False
) -> DataFrame:
    """Replace each value of `column` that matches a `node` in `roots` with that node's `target`."""
    labels = roots.select(F.col("node").alias(column), F.col("target").alias("_root"))
    labelled = skewed_lookup_join(df, labels, [column], stage=stage)
    return labelled.withColumn(column, F.coalesce("_root", column)).select(df.columns)
