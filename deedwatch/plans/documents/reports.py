"""Document reports: key lookups, status summaries and ledger reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedwatch.domain import DELETED, REMOVED, STATUSES
from deedwatch.operators.documents import get_latest_events
from deedwatch.operators.joins import prefilter_if_large
from deedwatch.operators.payloads import with_parsed_payload
from deedwatch.sources.store import Store


def document_lookup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    units_of: str = "document_patches"
) -> DataFrame:
    """Look up the document and a payload summary for each unit in the table `units_of`.

    Defaults to the units that operators are about to patch. Units without a document are included.
    """
    store = Store(spark, data_dir, store_dir)
    units = store.read(units_of).select("unit_id").dropna().distinct()
    joined = units.join(
        prefilter_if_large(store.read("unit_documents"), units, "unit_id"),
        "unit_id",
        "left",
    )
    return with_parsed_payload(
        joined, "wealth struct<asset_type string>, owners array<struct<>>"
    ).select(
        "unit_id",
        F.col("status").isNotNull().alias("has_document"),
        "seq",
        "event_type",
        "status",
        "remark",
        "updated_at",
        "content.wealth.asset_type",
        F.array_size("content.owners").alias("owner_entries"),
    )


def document_status_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return document counts and the oldest update time per status, always including the four known statuses."""
    documents = Store(spark, data_dir, store_dir).read("unit_documents")
    known_statuses = spark.tvf.explode(F.lit(list(STATUSES))).toDF("status")
    return (
        documents.unionByName(known_statuses, allowMissingColumns=True)
        .groupBy("status")
        .agg(
            F.count("unit_id").alias("n_documents"),
            F.count("payload").alias("with_payload"),
            F.min("updated_at").alias("oldest_updated_at"),
        )
    )


def oldest_documents_by_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    count: int = 100
) -> DataFrame:
    """List the `count` least recently updated documents per status, as work queues.

    Spark applies the limit in each task before the shuffle, which avoids a full sort per status. For a `count`
    above 1000, raise `spark.sql.optimizer.windowGroupLimitThreshold` to keep this optimisation.
    """
    documents = Store(spark, data_dir, store_dir).read("unit_documents")
    queue_pos = F.row_number().over(
        Window.partitionBy("status").orderBy("updated_at", "unit_id")
    )
    ranked = documents.select(
        "status",
        queue_pos.alias("queue_pos"),
        "unit_id",
        "event_id",
        "remark",
        "updated_at",
    )
    return ranked.filter(F.col("queue_pos") <= count)


def ledger_document_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the units whose stored document differs from the result of replaying the ledger."""
    store = Store(spark, data_dir, store_dir)
    ledger = store.read("event_ledger").select("unit_id", "seq", "event_type")
    expected = get_latest_events(ledger).withColumnRenamed("seq", "ledger_seq")
    stored = store.read("unit_documents").selectExpr(
        "unit_id", "seq AS document_seq", "status"
    )
    ledger_seq = F.col("ledger_seq")
    document_seq = F.col("document_seq")
    problem = (
        F.when(document_seq.isNull(), "no_document")
        .when(ledger_seq.isNull(), "no_event")
        .when(document_seq < ledger_seq, "behind")
        .when(document_seq > ledger_seq, "ahead")
        .when(
            (F.col("status") == DELETED) != (F.col("event_type") == REMOVED),
            "status_conflict",
        )
    )
    return (
        expected.join(stored, "unit_id", "full")
        .select("unit_id", problem.alias("problem"), ledger_seq, document_seq, "status")
        .filter("problem IS NOT NULL")
    )
