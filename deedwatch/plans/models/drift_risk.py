"""Model that predicts which documents are likely to drift from the master register."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import FREEHOLD, SERIAL_NO, SYNCED
from deedwatch.functions.text import full_match
from deedwatch.operators.payloads import OWNERS_SCHEMA, read_owner, with_parsed_payload
from deedwatch.plans.drift.refresh import get_current_drift
from deedwatch.plans.models.classifier import train_and_score
from deedwatch.sources.store import Store

# One in this many units is held out of training for evaluation.
HOLDOUT_MODULUS = 5


def _build_features() -> dict[str, Column]:
    """Build document-level features: asset type, municipality, comparable owner count and data quality flags."""

    def any_owner(condition) -> Column:
        return F.coalesce(F.exists("owners", condition), F.lit(False)).cast("double")

    comparable_owners = F.filter(
        "owners", lambda owner: owner["flaw"].isNull() & (owner["id_kind"] != SERIAL_NO)
    )
    return {
        "asset_type": F.coalesce("content.wealth.asset_type", F.lit("")),
        "municipality": F.coalesce("municipality", F.lit("")),
        "log_owners": F.log1p(F.zeroifnull(F.array_size(comparable_owners))),
        "no_owner_list": F.col("owners").isNull().cast("double"),
        "stale_payload": (
            ~F.col("content.event_id").eqNullSafe(F.col("event_id"))
        ).cast("double"),
        "unknown_owner": any_owner(lambda owner: owner["flaw"] == "unknown_owner"),
        "no_identifier": any_owner(lambda owner: owner["flaw"] == "no_identifier"),
        "unknown_level": any_owner(lambda owner: owner["flaw"] == "unknown_level"),
        "odd_number": any_owner(
            lambda owner: (owner["id_kind"] != SERIAL_NO)
            & ~full_match(owner["nr"], "[0-9]+")
        ),
        "temporary_id": any_owner(lambda owner: owner["id_kind"] == "temp_id"),
        "leased": any_owner(lambda owner: owner["level_code"] > FREEHOLD),
    }


def drift_risk_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score each synced document with the probability (`risk`) that it differs from the master register.

    Features depend only on the document, so the saved model `drift_risk_model` can prioritise manual checks
    when the master register is unavailable. Holdout metrics are written to `drift_risk_quality`.
    """
    store = Store(spark, data_dir, store_dir)
    synced_documents = store.read("unit_documents").filter(F.col("status") == SYNCED)
    features = _build_features()
    unit_features = (
        with_parsed_payload(
            synced_documents,
            f"event_id string, wealth struct<asset_type string>, {OWNERS_SCHEMA}",
        )
        .withColumn("owners", F.transform("content.owners", read_owner))
        .withColumns(features)
        .select(
            "unit_id",
            (F.col("unit_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            *features,
        )
    )
    drifted_units = (
        get_current_drift(store)
        .select("unit_id")
        .distinct()
        .withColumn("label", F.lit(True))
    )
    examples = unit_features.join(drifted_units, "unit_id", "left").fillna(
        {"label": False}
    )
    scores = train_and_score(store, "drift_risk", examples, list(features))
    return scores.selectExpr(
        "unit_id", "held_out", "label AS drifted", "chance AS risk"
    )
