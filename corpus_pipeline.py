"""Pipeline that turns raw documents into packed training sequences using five `deedwatch.llm` stages.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the other tables.
All stages except the last preserve the input columns, including any extra ones. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.llm.corpus import staging
from deedwatch.llm.decontamination import with_benchmark_hits
from deedwatch.llm.near_dedup import remove_near_duplicates
from deedwatch.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_with_word_tokenizer,
    read_table,
    train_toxicity_on_split,
)
from deedwatch.llm.secret_scan import with_secrets
from deedwatch.llm.toxicity import with_toxicity


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so that output columns cannot overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Texts with no words are kept."""
    scored_df = with_toxicity(
        _wrap_in_struct(docs),
        train_toxicity_on_split(spark, sf_dir),
        threshold=TOXICITY_THRESHOLD,
    )
    return scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster. Texts with no words form one cluster."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Texts with no words are kept."""
    flagged_df = with_benchmark_hits(
        _wrap_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the affected rows. No rows are dropped, and null texts stay null."""
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    scanned_df = with_secrets(_wrap_in_struct(docs))
    return scanned_df.select(
        F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence, its token `ids` and their checksum."""
    return pack_with_word_tokenizer(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to the shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with staging(spark) as materialise_result:
        for _, stage in cleaning_stages:
            with staging(spark) as materialise_stage:
                docs = materialise_stage(stage(spark, docs, sf_dir))
        return materialise_result(final_stage(spark, docs, sf_dir))
