"""Profile the paths and types in a column of JSON objects, one nesting level at a time inside the JVM.

A query plan cannot recurse to an unknown depth, so each pass explodes a fixed number of levels. The rare
containers nested more deeply need additional passes.

Each payload is counted once per path, however many values it has there. One row per payload and path would be
larger than the input, so consecutive payloads are grouped into a `block`, and the 64-bit bitmask `texts` records
which of them contain the path.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.functions.strict_json import with_json_value
from deedwatch.operators.sizing import spread
from deedwatch.sources.workspace import materialise

LEVELS_PER_PASS = 7
_TEXTS_PER_BLOCK = 64

# Maps Spark type name prefixes to JSON types. All other types are numbers.
_JSON_TYPE_NAMES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}


def profile_json(
    df: DataFrame, json_col: str, seen_at_col: str
) -> tuple[DataFrame, DataFrame]:
    """Compute the value count, payload count and earliest `seen_at_col` for each path and JSON type.

    Paths look like `$.owners[].person`. Also returns the rows that could not be profiled because `json_col` is
    not a well-formed JSON object or exceeds Spark's limit of 1,000 nesting levels.
    """
    non_null = df.filter(F.col(json_col).isNotNull())
    # Assign IDs before any shuffle so that they are deterministic across task retries.
    numbered = non_null.select(
        F.monotonically_increasing_id(), seen_at_col, json_col
    ).toDF("text_no", "seen_at", "text")
    blocks = numbered.selectExpr(
        f"text_no DIV {_TEXTS_PER_BLOCK} AS block",
        f"shiftleft(1L, int(text_no % {_TEXTS_PER_BLOCK})) AS texts",
        "seen_at",
        "text",
    )
    roots = (
        _with_root(spread(blocks, "block"), "text")
        .filter("node IS NOT NULL")
        .drop("text")
    )
    passes = [_flatten_nodes(roots.selectExpr("*", "1L AS n_values", "'$' AS path"))]
    while not (remaining := passes[-1].filter("rest IS NOT NULL")).isEmpty():
        passes.append(
            _flatten_nodes(
                remaining.withColumn("node", F.parse_json("rest")).drop("rest")
            )
        )

    path_stats = reduce(DataFrame.unionByName, passes).filter(
        "kind IS NOT NULL AND path != '$'"
    )
    # Each pass emits a path and type once per block, but keys containing dots can repeat a path in another pass.
    if len(passes) > 1:
        path_stats = _aggregate_per_block(path_stats)
    profile = path_stats.groupBy(
        F.col("path").alias("json_path"), F.col("kind").alias("json_type")
    ).agg(
        F.sum("n_values").alias("n_values"),
        F.sum(F.bit_count("texts")).alias("n_payloads"),
        F.min("seen_at").alias("first_seen"),
    )
    return profile, _with_root(spread(non_null), json_col).filter(
        "node IS NULL"
    ).select(df.columns)


def _with_root(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into the variant column `node`, which is null unless the value is a JSON object."""
    return with_json_value(
        df,
        "node",
        F.when(F.col(json_col).rlike(r"\A\s*\{"), F.col(json_col)),
        "variant",
    )


def _aggregate_per_block(nodes: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate each block's rows by `path`, `kind` and `extra_keys`."""
    return nodes.groupBy("block", "path", "kind", *extra_keys).agg(
        F.bit_or("texts").alias("texts"),
        F.sum("n_values").alias("n_values"),
        F.min("seen_at").alias("seen_at"),
    )


def _flatten_nodes(nodes: DataFrame) -> DataFrame:
    """Count each `node` and its descendants by block, `path` and `kind`.

    Values beyond this pass's depth limit are kept as JSON in `rest`.
    """
    children = nodes.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
    # Inferring a container's schema traverses all of it, so derive its type from its first child in an extra row.
    container_kind = F.nvl2("key", F.lit("OBJ"), F.lit("ARR"))
    kind = F.coalesce(
        "kind",
        F.nvl2("pos", container_kind, F.left(F.schema_of_variant("node"), F.lit(3))),
    )
    child_flags = F.when(F.col("pos") == 0, F.lit([False, True])).otherwise(
        F.array(F.col("pos").isNotNull())
    )
    is_child = F.col("is_child")
    path_segment = F.coalesce(F.concat(F.lit("."), "key"), F.lit("[]"))

    nodes = nodes.withColumn("kind", F.lit(None).cast("string"))
    for _ in range(LEVELS_PER_PASS):
        nodes = (
            nodes.lateralJoin(children)
            .withColumn("is_child", F.explode(child_flags))
            .select(
                "block",
                "texts",
                "n_values",
                "seen_at",
                F.when(is_child, F.concat("path", path_segment))
                .otherwise(F.col("path"))
                .alias("path"),
                F.when(is_child, F.col("value")).alias("node"),
                F.when(~is_child, kind).alias("kind"),
            )
        )
    type_names = (
        F.when(F.col("kind") == prefix, name)
        for prefix, name in _JSON_TYPE_NAMES.items()
    )
    typed_nodes = nodes.withColumn(
        "kind", F.coalesce(*type_names, F.when(F.col("kind").isNotNull(), "number"))
    )
    return materialise(
        _aggregate_per_block(typed_nodes, F.to_json("node").alias("rest"))
    )
