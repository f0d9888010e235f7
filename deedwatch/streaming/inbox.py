"""The input directory from which a stream reads a table's new rows.

Rows are added to a table as files in its landing directory or as store layers. Spark's file source processes files
by modification time, which may not match row order. New rows are therefore range-partitioned into ordered batches,
and each batch is moved into the stream's inbox only after the previous one has been processed.
"""

import math
from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.operators.joins import filter_to_batch_range
from deedwatch.operators.sizing import estimate_size_bytes
from deedwatch.session import get_shuffle_partitions
from deedwatch.sources.store import Store
from deedwatch.sources.tables import get_column_names

_SMALL_FILE_BYTES = 256 * 2**10
_LARGE_FILE_BYTES = 256 * 2**20


class Inbox:
    """A file source that feeds `columns` of `table` to the named stream, in batches ordered by `order_by`."""

    def __init__(
        self,
        store: Store,
        stream: str,
        table: str,
        order_by: str,
        columns: Sequence[str],
    ):
        self._store = store
        self._table = table
        self._order_by = order_by
        self._columns = columns
        self._folder = f"{store.root}/streams/{stream}/{table}"
        self._cut, self._files_taken, self._keys_taken = (
            f"{stream}.{table}.{suffix}" for suffix in ("cut", "files", "keys")
        )

    def rows(self) -> DataFrame:
        """Return a streaming DataFrame over the batches moved into the inbox."""
        schema = self._store.read(self._table).select(*self._columns).schema
        return self._store.spark.readStream.schema(schema).parquet(f"{self._folder}/*")

    def cut_news(self, min_batches: int) -> None:
        """Stage new rows as batches. All previously staged batches must already have been moved into the inbox.

        Only new files are read. Compaction rewrites old rows into new files, so already staged keys are excluded too.
        """
        store = self._store
        key = get_column_names(self._table)[0]
        metadata = store.describe(self._table)
        files = (
            store.spark.read.format("binaryFile")
            .load([*metadata.base, *metadata.layers])
            .drop("content")
        )
        if not store.has(self._files_taken):
            new_df = store.read(self._table)
        elif new_files := files.subtract(store.read(self._files_taken)).collect():
            new_df = store.spark.read.schema(metadata.schema).parquet(
                *(file.path for file in new_files)
            )
            new_df = new_df.join(
                filter_to_batch_range(store.read(self._keys_taken), new_df, key),
                key,
                "left_anti",
            )
        else:
            return
        with store.transaction() as transaction:
            transaction.replace(self._files_taken, files)
            transaction.append(self._keys_taken, new_df.select(key).distinct())
            transaction.export(
                self._cut,
                self._in_batches(new_df, min_batches)
                .write.partitionBy("batch")
                .parquet,
            )

    def hand_over_next(self) -> bool:
        """Move the next staged batch into the inbox. Return False if none is pending."""
        if not self._store.has(self._cut):
            return False
        staging_dir = self._store.folder(self._cut)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in self._store.files.names(f"{staging_dir}/batch=*")
        ]
        if batch_ids:
            self._store.files.move(
                f"{staging_dir}/batch={min(batch_ids)}",
                f"{self._folder}/{basename(staging_dir)}-{min(batch_ids)}",
            )
        return bool(batch_ids)

    def _in_batches(self, df: DataFrame, min_batches: int) -> DataFrame:
        """Range-partition `df` and add a `batch` column. Each batch gets one file per task its size can keep busy."""
        size_bytes = estimate_size_bytes(df)
        files_per_batch = min(
            size_bytes // (min_batches * _SMALL_FILE_BYTES) + 1,
            get_shuffle_partitions(df.sparkSession),
        )
        n_files = max(
            min_batches * files_per_batch, math.ceil(size_bytes / _LARGE_FILE_BYTES)
        )
        # Break ties by scan position so that partitions stay balanced even with many duplicates.
        partitioned = df.select(*self._columns).repartitionByRange(
            n_files, self._order_by, F.monotonically_increasing_id()
        )
        return partitioned.withColumn(
            "batch", F.floor(F.spark_partition_id() / files_per_batch)
        )
