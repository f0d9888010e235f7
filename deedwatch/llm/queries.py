"""Queries that run each operator on the full tables in a data directory and report one row per document or chunk.

Reports contain counts and digests instead of text, so that runs can be compared cheaply. The directory contains
`documents.parquet` (doc_id, text, lang, source, n_chars), `benchmark.parquet` (item_id, text) and `labels.parquet`
(doc_id, quality, toxic).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.llm.corpus import text_or_empty, split_words
from deedwatch.llm.decontamination import with_benchmark_hits
from deedwatch.llm.language_model import train_language_model, with_perplexity
from deedwatch.llm.near_dedup import with_duplicate_classes
from deedwatch.llm.packing import pack_documents
from deedwatch.llm.quality import with_quality
from deedwatch.llm.secret_scan import SECRET_PATTERNS, with_secrets
from deedwatch.llm.sharding import stored_size, with_shards
from deedwatch.llm.substring_dedup import without_repeated_words
from deedwatch.llm.suffix_dedup import without_repeated_bytes
from deedwatch.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from deedwatch.operators.sizing import spread
from deedwatch.sources.tables import landed_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.5
N_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(landed_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    return with_benchmark_hits(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word spans that occur more than once."""
    return without_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(split_words(F.col("kept_text")), " "), 256).alias(
            "kept_sha256"
        ),
    )


def pack_with_word_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` with the word tokenizer in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(
        docs, tokenizer_file, end_id=END_ID, capacity=SEQUENCE_LENGTH, by_word=True
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the 2048-token training sequences."""
    return pack_with_word_tokenizer(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's class of exact and near duplicates, identified by its lowest id (the document to keep)."""
    return with_duplicate_classes(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: a summary of strong pattern matches, and all spans including linked secrets.

    Strong findings span the whole match, so an assignment starts at its name. Linked findings span only the value.
    """

    def to_span(finding: Column) -> Column:
        start = F.when(finding.kind.isin(*strong_kinds), finding.match_start).otherwise(
            finding.start
        )
        rank = F.array_position(
            F.lit([pattern.name for pattern in SECRET_PATTERNS]), finding.kind
        )
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            finding.end.alias("end"),
            finding.kind.alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    strong_kinds = [pattern.name for pattern in SECRET_PATTERNS if not pattern.weak]
    scanned = with_secrets(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "secrets", F.sort_array(F.transform("secrets", to_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def train_toxicity_on_split(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels, holding out one of five folds."""
    training_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return train_toxicity_model(
        read_table(spark, data_dir, "documents"), training_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and the sentences flagged as toxic."""
    return with_toxicity(
        _read_documents(spark, data_dir),
        train_toxicity_on_split(spark, data_dir),
        threshold=TOXICITY_THRESHOLD,
    ).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality signals and whether it passes the quality filter."""
    scored, _ = with_quality(_read_documents(spark, data_dir))
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards. Adding shards takes a full reshard, so `grown_shard` is null."""
    return with_shards(_read_documents(spark, data_dir), N_SHARDS).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a trigram model trained on six of seven folds of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    return with_perplexity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_training_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte spans that occur more than once."""
    return without_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
