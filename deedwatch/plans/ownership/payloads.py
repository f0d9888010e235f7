"""Parse fetched payloads into typed columns and profile their observed schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.operators.json_profile import profile_json
from deedwatch.operators.payloads import PAYLOAD_SCHEMA, with_parsed_payload
from deedwatch.sources.store import Store


def payload_decode(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the fetched JSON into the typed, nested table `decoded_payloads`.

    Payloads that are not JSON objects are written to `quarantined_payloads` with their raw text. Returns the main
    fields of every payload; these are null if the payload could not be parsed.
    """
    store = Store(spark, data_dir, store_dir)
    payloads = store.read("unit_payloads")
    is_readable = F.col("content").isNotNull()
    decoded = with_parsed_payload(payloads, PAYLOAD_SCHEMA).withColumn(
        "payload", F.when(~is_readable, F.col("payload"))
    )
    with store.transaction() as transaction:
        transaction.split(
            decoded,
            F.when(is_readable, "decoded_payloads").otherwise("quarantined_payloads"),
            decoded_payloads=decoded.drop("payload").columns,
            quarantined_payloads=payloads.columns,
        )
    written = store.read("decoded_payloads").unionByName(
        store.read("quarantined_payloads"), allowMissingColumns=True
    )
    return written.select(
        "event_id",
        "unit_id",
        is_readable.alias("readable"),
        "content.identifier.tax_unit_id",
        "content.property.parcel.*",
        "content.wealth.asset_type",
        "content.owner_missing",
        F.array_size("content.property.buildings").alias("n_buildings"),
        F.array_size("content.owners").alias("n_owners"),
    )


def payload_schema_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every JSON path and type in the fetched payloads, with its frequency and first-seen time.

    The other jobs ignore unknown fields, so use this profile to detect schema drift in the source.
    Payloads that cannot be profiled are written to `unprofiled_payloads`.
    """
    store = Store(spark, data_dir, store_dir)
    profile, unprofiled = profile_json(
        store.read("unit_payloads"), "payload", "fetched_at"
    )
    with store.transaction() as transaction:
        transaction.replace("unprofiled_payloads", unprofiled)
    return profile
