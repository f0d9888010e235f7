"""Lossless CSV export and import."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting. As in a database export, null is an empty field and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files, each with a header row."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv`, failing on a malformed record or a header that does not match `schema`."""
    # Spark fills empty fields with `nullValue` and then nulls every field that equals it. A random sentinel
    # therefore prevents quoted empty strings, and strings such as "NULL", from being parsed as null.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=uuid4().hex)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
