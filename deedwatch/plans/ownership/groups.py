"""Connected components of units, linked by shared owners or lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.operators.drift import filter_ownership_rows
from deedwatch.operators.graph import connected_components
from deedwatch.plans.feed.copies import every_copy
from deedwatch.sources.store import Store


def co_ownership_groups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group the master register's units that are transitively connected through shared owners.

    A correction to one owner affects only the units of one group, so groups can be checked and patched
    independently. The group ID is its lowest unit ID.
    """
    ownerships = filter_ownership_rows(
        Store(spark, data_dir, store_dir).read("master_owners")
    ).filter("unit_id IS NOT NULL")
    edges = ownerships.select("unit_id", F.nullif("nr", F.lit("")).alias("nr"))
    return connected_components(edges, "unit_id", "nr").selectExpr(
        "unit_id", "group_id", "n_members AS group_units"
    )


def unit_lineage_groups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group units related through splits and mergers into lineages.

    Units are linked if they have ever shared a source `tax_unit_id`. The lineage ID is its lowest unit ID.
    """
    edges = (
        every_copy(Store(spark, data_dir, store_dir))
        .select("unit_id", "tax_unit_id")
        .dropna()
    )
    return connected_components(edges, "unit_id", "tax_unit_id").selectExpr(
        "unit_id",
        "group_id AS lineage_id",
        "n_members AS n_units",
        "n_links AS n_tax_units",
    )
