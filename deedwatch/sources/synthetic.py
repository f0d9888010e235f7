"""Synthetic events and payloads for testing the sync without access to personal data.

Every value is derived from the sequence number alone, so any range can be generated reproducibly and in parallel.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.domain import CHANGED, NEW, REMOVED
from deedwatch.functions.text import name_based_uuid
from deedwatch.functions.times import timestamp_ntz_literal

# Available event type distributions. A synthetic feed cycles through the selected list.
EVENT_TYPE_MIXES = {
    "balanced": [REMOVED, NEW, CHANGED],
    "new_heavy": [NEW] * 7 + [CHANGED] * 2 + [REMOVED],
    "delete_heavy": [NEW] + [CHANGED] * 3 + [REMOVED] * 6,
}
ASSET_TYPES = ["primary_home", "second_home", "commercial"]

# Synthetic IDs are offset well above the range of real IDs.
TAX_UNIT_OFFSET = 700_000_000_000
UNIT_OFFSET = 900_000_000_000
FIRST_DAY = datetime(2022, 1, 1)


def _round_robin(values: Sequence[str]) -> Column:
    return F.get(F.lit(list(values)), F.pmod("seq", len(values)).cast("int"))


def _deterministic_int(salt: str, min_value: int, max_value: int) -> Column:
    return F.pmod(F.xxhash64("seq", F.lit(salt)), max_value - min_value + 1) + min_value


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def synthetic_events(seqs_df: DataFrame, mix: str = "balanced") -> DataFrame:
    """Add the remaining event columns for each `seq`. Events have unique unit IDs and are one second apart."""
    if mix not in EVENT_TYPE_MIXES:
        raise ValueError(f"mix must be one of {', '.join(EVENT_TYPE_MIXES)}")
    seq = F.col("seq")
    return seqs_df.select(
        "*",
        name_based_uuid(F.format_string("synthetic-event-%d", seq)).alias("event_id"),
        (seq + TAX_UNIT_OFFSET).alias("tax_unit_id"),
        (seq + UNIT_OFFSET).alias("unit_id"),
        (timestamp_ntz_literal(FIRST_DAY) + F.make_dt_interval(secs=seq)).alias(
            "registered_at"
        ),
        _round_robin(EVENT_TYPE_MIXES[mix]).alias("event_type"),
        _deterministic_int("municipality", 3001, 3350)
        .cast("string")
        .alias("municipality"),
    )


def synthetic_payload() -> Column:
    """Build the JSON payload for an event: one building with one dwelling, wholly owned by one person."""
    unit_id = F.col("unit_id")
    registered_date = F.col("registered_at").cast("date")
    dwelling = _named_struct(
        dwelling_no=F.format_string("H%04d", _deterministic_int("dwelling", 1, 9999)),
        unit_id=unit_id,
    )
    building = _named_struct(
        building_no=F.format_string("B-%d", "seq"),
        unit_id=unit_id,
        dwellings=F.array(dwelling),
    )
    parcel = _named_struct(
        municipality=F.col("municipality"),
        farm_no=_deterministic_int("farm", 1, 500),
        holding_no=_deterministic_int("holding", 1, 1000),
    )
    deed = _named_struct(
        transfer_date=F.date_sub(
            registered_date, _deterministic_int("days", 1, 30).cast("int")
        ),
        registered_date=registered_date,
        transfer_type=F.lit("sale"),
    )
    # These national IDs start with day 00, so they cannot collide with real ones.
    owner = _named_struct(
        person=_named_struct(
            national_id=F.format_string(
                "%011d", _deterministic_int("owner", 0, 999_999_999)
            )
        ),
        is_registered=F.lit(True),
        ownership=_named_struct(
            level=F.lit("eiendomsrett"),
            share=_named_struct(numerator=F.lit(1), denominator=F.lit(1)),
            deed=deed,
        ),
    )
    payload = _named_struct(
        identifier=F.struct("tax_unit_id", "unit_id"),
        event_id=F.col("event_id"),
        owner_missing=F.lit(False),
        wealth=_named_struct(asset_type=_round_robin(ASSET_TYPES)),
        property=_named_struct(parcel=parcel, buildings=F.array(building)),
        owners=F.array(owner),
    )
    return F.to_json(payload)
