"""Unit payload schemas, parsing and owner extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.domain import DELETED, ID_KINDS, LEVEL_CODES, SERIAL_NO
from deedwatch.functions.strict_json import (
    evaluate_once,
    cast_fields,
    with_json_fields,
    with_json_object,
)
from deedwatch.operators.sizing import spread

_PERSON_SCHEMA = """person struct<
    national_id string, temp_id string, org_id string, serial_no string, unknown_owner boolean>"""

PARCEL_SCHEMA = "parcel struct<municipality string, farm_no bigint, holding_no bigint, lease_no bigint, section_no bigint>"

PAYLOAD_SCHEMA = f"""
    identifier struct<tax_unit_id bigint, unit_id bigint>,
    event_id string,
    owner_missing boolean,
    wealth struct<asset_type string>,
    property struct<
        {PARCEL_SCHEMA},
        buildings array<struct<
            building_no string, unit_id bigint, dwellings array<struct<dwelling_no string, unit_id bigint>>>>>,
    owners array<struct<
        {_PERSON_SCHEMA},
        is_registered boolean,
        ownership struct<
            level string,
            share struct<numerator bigint, denominator bigint>,
            deed struct<transfer_date string, registered_date string, transfer_type string>>>>
"""

# Subset of the payload schema that identifies owners and their ownership levels.
_ENTRY_SCHEMA = f"{_PERSON_SCHEMA}, ownership struct<level string>"
OWNERS_SCHEMA = f"owners array<struct<{_ENTRY_SCHEMA}>>"

# The source sends this flag as either a boolean or a string.
_READERS = {"unknown_owner": "try_cast({leaf} AS string) = 'true'"}


def with_parsed_payload(df: DataFrame, schema: str) -> DataFrame:
    """Parse `payload` into `content` using `schema`. The result is null unless it is a well-formed JSON object.

    Pass the subset of `PAYLOAD_SCHEMA` that the job needs; only declared fields are converted.
    """
    return with_json_object(spread(df), "content", F.col("payload"), schema, _READERS)


def explode_entries(df: DataFrame, schema: str = _ENTRY_SCHEMA) -> DataFrame:
    """Explode the payload's `owners` array into one row per `entry`, parsed using `schema`.

    A payload without entries yields one row, with a null `entry` and the reason in `no_entries`.
    """
    parsed = with_json_fields(
        spread(df), "content", F.col("payload"), f"owners array<struct<{schema}>>"
    )
    empty_reason = (
        F.when(F.col("payload").isNull(), "no_payload")
        .when(F.col("content").isNull(), "unreadable")
        .when(F.col("content.owners").isNull(), "no_owner_list")
        .when(F.array_size("content.owners") == 0, "no_owners")
    )
    return (
        parsed.withColumn("no_entries", empty_reason)
        .withColumn("entry", F.explode_outer("content.owners"))
        .select(
            *df.columns,
            "no_entries",
            cast_fields("entry", schema, _READERS).alias("entry"),
        )
    )


def filter_active_documents(documents: DataFrame) -> DataFrame:
    """Exclude deleted documents. Due and failed documents stay active, using their last payload."""
    return documents.filter(F.col("status") != DELETED)


def level_code(level: Column) -> Column:
    """Map an ownership level to its master register code, or null if the level is unknown."""
    return F.coalesce(
        *(F.when(level == name, code) for name, code in LEVEL_CODES.items())
    )


def read_owner(entry: Column) -> Column:
    """Convert an `owners` entry to a (nr, level_code, id_kind, flaw) struct. `flaw` is null for valid owners."""
    person = entry["person"]
    owner_id = F.coalesce(*(person[kind] for kind in ID_KINDS))
    id_kind = F.coalesce(*(F.when(person[kind].isNotNull(), kind) for kind in ID_KINDS))
    code = level_code(entry["ownership"]["level"])
    error = (
        F.when(person["unknown_owner"], "unknown_owner")
        .when(owner_id.isNull(), "no_identifier")
        .when(code.isNull(), "unknown_level")
    )
    return F.struct(
        owner_id.alias("nr"),
        code.alias("level_code"),
        id_kind.alias("id_kind"),
        error.alias("flaw"),
    )


def get_active_entries(documents: DataFrame) -> DataFrame:
    """Explode the owner entries of active documents and add the `owner` struct from `read_owner`."""
    return explode_entries(filter_active_documents(documents)).withColumn(
        "owner", evaluate_once(read_owner(F.col("entry")))
    )


def owner_entries(documents: DataFrame) -> DataFrame:
    """Return one row per valid owner entry in the active documents, including duplicates."""
    valid_entries = get_active_entries(documents).filter("owner.flaw IS NULL")
    return valid_entries.select(
        "unit_id", "municipality", "owner.nr", "owner.level_code", "owner.id_kind"
    )


def get_reported_owners(documents: DataFrame) -> DataFrame:
    """Return the `owner_entries` that are expected to appear in the master register."""
    return owner_entries(documents).filter(F.col("id_kind") != SERIAL_NO)


def get_owner_versions(payloads: DataFrame) -> DataFrame:
    """Return the valid `owners` of each fetched payload that contains an owners array, even an empty one."""
    parsed = with_json_fields(
        spread(payloads), "content", F.col("payload"), OWNERS_SCHEMA
    )
    owners = F.transform(
        cast_fields("content", OWNERS_SCHEMA, _READERS)["owners"], read_owner
    )
    valid_owners = F.filter(owners, lambda owner: owner["flaw"].isNull())
    return parsed.filter("content.owners IS NOT NULL").select(
        "unit_id", "seq", "event_id", valid_owners.alias("owners")
    )
