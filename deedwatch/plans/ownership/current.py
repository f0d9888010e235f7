"""Current owners and buildings, as reported by the active documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import FREEHOLD, SERIAL_NO
from deedwatch.operators.joins import lookup_join, skewed_lookup_join
from deedwatch.operators.payloads import (
    PARCEL_SCHEMA,
    filter_active_documents,
    get_active_entries,
    owner_entries,
    with_parsed_payload,
)
from deedwatch.plans.ownership.reported import get_current_reported_owners
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise

_BUILDINGS_SCHEMA = """
    property struct<buildings array<struct<building_no string, dwellings array<struct<dwelling_no string>>>>>
"""


def owners_normalised(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the owners of all active documents into rows of unit, number, ownership level and identifier type.

    Excludes owners who are flagged as unknown, have no number or have an unknown ownership level.
    """
    return (
        owner_entries(Store(spark, data_dir, store_dir).read("unit_documents"))
        .drop("municipality")
        .distinct()
    )


def owner_exclusions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarise the records excluded from the drift comparison, per unit and reason.

    `n_entries` counts the excluded owner entries, and is 0 when the document lists no owners.
    """
    reason = F.coalesce(
        "no_entries",
        "owner.flaw",
        F.when(F.col("owner.id_kind") == SERIAL_NO, SERIAL_NO),
    )
    return (
        get_active_entries(Store(spark, data_dir, store_dir).read("unit_documents"))
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .groupBy("unit_id", "reason")
        .agg(F.count_if(F.col("no_entries").isNull()).alias("n_entries"))
    )


def owner_portfolios(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarise each reported owner's portfolio: unit counts by right type and the municipality with most units.

    Aggregates in stages (unit, municipality, owner) to mitigate skew, so that an owner with millions of units is
    spread across many tasks.
    """
    owners = get_current_reported_owners(Store(spark, data_dir, store_dir))
    per_unit = owners.groupBy("nr", "municipality", "unit_id").agg(
        F.bool_or(F.col("level_code") == FREEHOLD).alias("freehold"),
        F.bool_or(F.col("level_code") > FREEHOLD).alias("leased"),
    )
    per_municipality = per_unit.groupBy("nr", "municipality").agg(
        F.count("*").alias("units"),
        F.count_if("freehold").alias("freehold"),
        F.count_if("leased").alias("leased"),
    )
    sort_key = F.when(
        F.col("municipality").isNotNull(), F.struct(-F.col("units"), "municipality")
    )
    return per_municipality.groupBy("nr").agg(
        F.sum("units").alias("n_units"),
        F.sum("freehold").alias("freehold_units"),
        F.sum("leased").alias("leased_units"),
        F.count("municipality").alias("n_municipalities"),
        F.min_by("municipality", sort_key).alias("main_municipality"),
    )


def dwellings_flatten(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten active units into one row per building and dwelling; a building without dwellings gets one row."""
    documents = with_parsed_payload(
        filter_active_documents(
            Store(spark, data_dir, store_dir).read("unit_documents")
        ),
        _BUILDINGS_SCHEMA,
    )
    buildings = documents.select(
        "unit_id",
        "municipality",
        F.posexplode("content.property.buildings").alias("building_pos", "building"),
    )
    return buildings.select(
        "*", F.posexplode_outer("building.dwellings").alias("dwelling_pos", "dwelling")
    ).select(
        "unit_id",
        "building_pos",
        "dwelling_pos",
        "municipality",
        "building.building_no",
        "dwelling.dwelling_no",
    )


def duplicate_parcels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find active units that reference the same parcel, with the parcel's unit count and lowest unit ID.

    Imported documents are a fallback for units with no other document. Municipality, farm and holding numbers are
    required; lease and section are compared with null-safe equality.
    """

    def extract_parcels(documents: DataFrame) -> DataFrame:
        parsed = with_parsed_payload(
            filter_active_documents(documents).select("unit_id", "payload"),
            f"property struct<{PARCEL_SCHEMA}>",
        )
        return parsed.select("unit_id", "content.property.parcel")

    store = Store(spark, data_dir, store_dir)
    unit_parcels = extract_parcels(documents := store.read("unit_documents"))
    if store.has("imported_documents"):
        imported = materialise(extract_parcels(store.read("imported_documents")))
        unit_parcels = unit_parcels.union(
            lookup_join(imported, documents.select("unit_id"), ["unit_id"], "left_anti")
        )
    valid_units = materialise(unit_parcels).dropna(
        subset=["parcel.municipality", "parcel.farm_no", "parcel.holding_no"]
    )
    parcel_counts = valid_units.groupBy("parcel").agg(
        F.count("*").alias("n_units"), F.min("unit_id").alias("first_unit_id")
    )
    duplicates = skewed_lookup_join(
        valid_units,
        materialise(parcel_counts.filter("n_units > 1")),
        ["parcel"],
        "inner",
    )
    return duplicates.select("unit_id", "parcel.*", "n_units", "first_unit_id")
