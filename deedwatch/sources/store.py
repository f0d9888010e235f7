"""Versioned table storage for the local replica, with atomic multi-table commits.

Parquet directories cannot be updated in place, and a sync step must update several tables atomically. A job
therefore only writes new directories, then commits a small versioned manifest listing every table's directories.
Readers see the snapshot before or after the commit, and an aborted job leaves only orphaned directories.

A table is a base directory plus delta layers, so the cost of a commit scales with the change, not the table size.
Until a table's first commit, reads fall back to the landing table, which is never copied or modified.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedwatch.operators.sizing import is_broadcastable
from deedwatch.session import configure_session
from deedwatch.sources.buckets import read_bucketed, write_bucketed
from deedwatch.sources.files import Files
from deedwatch.sources.tables import TABLES_WITH_NON_NULL_KEY, SCHEMAS, landed_path
from deedwatch.sources.workspace import new_scratch_path

# A table's recent layers are compacted into one at this threshold, which keeps the file listing short.
MAX_LAYERS = 32


class CommitConflict(RuntimeError):
    """A concurrent writer modified the same table first. Nothing was committed, and the job can be retried."""


@dataclass(frozen=True)
class Table:
    """A table's storage metadata. Layers append rows or, if the table has a key, upsert and delete them.

    Layer compaction skips the first `n_settled` layers. If `n_buckets` is set, the base is bucketed by `bucket_by`.
    """

    schema: str
    base: list[str] = field(default_factory=list)
    layers: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    n_settled: int = 0
    bucket_by: str | None = None
    n_buckets: int = 0


class Store:
    """A snapshot of the local replica: the landing tables in `data_dir` plus the changes committed to `store_dir`.

    Without `store_dir`, changes are written to a new directory in the cluster's scratch space. The store opens
    at its latest version unless `version` specifies an earlier one.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        version: int | None = None,
    ):
        self.spark = configure_session(spark)
        self.files = Files(spark)
        self.data_dir = data_dir
        self._store_dir = store_dir
        self.tables: dict[str, Table] = {}
        self.marks: dict[str, Any] = {}
        self.version = 0
        if store_dir:
            self._move_to(self._newest_version() if version is None else version)

    @cached_property
    def root(self) -> str:
        """The root directory for everything the store writes."""
        return self._store_dir or new_scratch_path(self.spark, "store")

    def at(self, version: int) -> Store:
        """Return a snapshot of the store as of `version`."""
        return Store(self.spark, self.data_dir, self.root, version)

    def refresh(self) -> None:
        """Load the latest version to pick up commits from other writers."""
        self._move_to(self._newest_version())

    def has(self, name: str) -> bool:
        """Return whether `name` exists as a committed table or a landing table."""
        return name in self.tables or (
            name in SCHEMAS and self.files.exists(landed_path(self.data_dir, name))
        )

    def describe(self, name: str) -> Table:
        """Return a table's storage metadata."""
        if name in self.tables:
            return self.tables[name]
        if name not in SCHEMAS:
            raise LookupError(
                f"No job has written a table named {name!r} to this store"
            )
        return Table(SCHEMAS[name], [landed_path(self.data_dir, name)])

    def folder(self, name: str) -> str:
        """Return the directory of the latest export called `name`."""
        return self.describe(name).base[0]

    def read(self, name: str) -> DataFrame:
        """Read the table as of this version. Later commits do not affect the result."""
        table = self.describe(name)
        if table.n_buckets:
            base_df = read_bucketed(
                self.spark,
                table.base[0],
                table.schema,
                table.bucket_by,
                table.n_buckets,
            )
        else:
            base_df = self._scan(table.schema, table.base)
        if not table.layers:
            return base_df
        if not table.key:
            return base_df.unionByName(self.read_layers(table))
        changes_df = self._scan(table.schema, table.layers)
        # If the key spans all columns, a join would scan and shuffle large layers twice, along with the base.
        if (
            table.key == base_df.columns
            and not table.n_buckets
            and not is_broadcastable(changes_df)
        ):
            versioned_base_df = base_df.withColumns(
                {"_version": F.lit(0), "_deleted": F.lit(False)}
            )
            latest_df = _get_latest_changes(
                versioned_base_df.unionByName(self._changes(table)), table.key
            )
            return latest_df.filter(~F.col("_deleted")).select(base_df.columns)
        # Only plain (not null-safe) equality allows a bucketed join and lets later joins reuse its partitioning.
        join_on = (
            table.key
            if name in TABLES_WITH_NON_NULL_KEY
            else [base_df[key].eqNullSafe(changes_df[key]) for key in table.key]
        )
        upserts_df = (
            self.read_layers(table).filter(~F.col("_deleted")).select(base_df.columns)
        )
        return (
            base_df.join(changes_df, join_on, "left_anti").unionByName(upserts_df)
            if table.base
            else upserts_df
        )

    def read_layers(self, table: Table) -> DataFrame:
        """Return all rows in a table's layers or, for a keyed table, the latest change per key."""
        if not table.key:
            return self._scan(table.schema, table.layers)
        changes_df = self._changes(table)
        return (
            changes_df
            if len(table.layers) == 1
            else _get_latest_changes(changes_df, table.key)
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes and commit them on exit, provided the block and all its writes succeed.

        Other jobs may commit concurrently, as long as they modify different tables.
        """
        with ThreadPoolExecutor(thread_name_prefix="store-write") as pool:
            transaction = Transaction(self, pool)
            yield transaction
            transaction.wait()
        self._publish(transaction)

    def create_if_missing(self, **schemas: str) -> None:
        """Create an empty table with the given DDL schema for each name that does not exist yet."""
        if missing := [name for name in schemas if not self.has(name)]:
            with self.transaction() as transaction:
                for name in missing:
                    transaction.clear(name, schemas[name])

    def _scan(self, schema: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _changes(self, table: Table) -> DataFrame:
        return self._scan(
            f"{table.schema}, _version bigint, _deleted boolean", table.layers
        )

    def _publish(self, transaction: Transaction) -> None:
        def get_write_set_state() -> list:
            return [
                *map(self.tables.get, transaction.tables),
                *map(self.marks.get, transaction.marks),
            ]

        initial_state = get_write_set_state()
        while get_write_set_state() == initial_state:
            tables, marks = (
                self.tables | transaction.tables,
                self.marks | transaction.marks,
            )
            manifest = {
                "tables": {name: asdict(table) for name, table in tables.items()},
                "marks": marks,
            }
            try:
                self.files.publish_text(
                    self._commit_path(self.version + 1), json.dumps(manifest, indent=1)
                )
            except FileExistsError:
                self.refresh()
            else:
                self.version, self.tables, self.marks = self.version + 1, tables, marks
                return
        raise CommitConflict(
            f"Another job has changed some of {[*transaction.tables, *transaction.marks]}"
        )

    def _move_to(self, version: int) -> None:
        if version != self.version:
            manifest = json.loads(self.files.read_text(self._commit_path(version)))
            self.tables = {
                name: Table(**table) for name, table in manifest["tables"].items()
            }
            self.version, self.marks = version, manifest["marks"]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing every commit."""
        version, step = self.version, 1
        while step:
            if self.files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Transaction:
    """The changes staged for a single commit.

    Writes start immediately. Those that return a future run concurrently, and the future resolves to the written
    rows, read back from the new directory so that later steps avoid recomputing them. `store` continues to read
    the snapshot from before the transaction.
    """

    def __init__(self, store: Store, pool: ThreadPoolExecutor):
        self.store = store
        self.tables: dict[str, Table] = {}
        self.marks: dict[str, Any] = {}
        self._pool = pool
        self._writes: list[Future] = []

    def replace(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Overwrite the table with `df`."""
        folder = self._new_folder(name)
        self.tables[name] = Table(_nullable_schema_ddl(df), [folder])
        return self._write(df, folder)

    def replace_bucketed(
        self, name: str, df: DataFrame, key: str, n_buckets: int
    ) -> None:
        """Overwrite the table with `df`, bucketed by `key`."""
        folder = self._new_folder(name)
        self.tables[name] = Table(
            _nullable_schema_ddl(df), [folder], bucket_by=key, n_buckets=n_buckets
        )
        self._start(lambda: write_bucketed(df, folder, key, n_buckets))

    def read_bucketed(self, name: str) -> DataFrame:
        """Wait for pending writes, then read a table written by `replace_bucketed` in this transaction."""
        self.wait()
        table = self.tables[name]
        return read_bucketed(
            self.store.spark,
            table.base[0],
            table.schema,
            table.bucket_by,
            table.n_buckets,
        )

    def split(
        self, df: DataFrame, target_table: Column, **columns_by_table: Sequence[str]
    ) -> None:
        """Overwrite several tables in one pass, routing rows by `target_table`. Each table gets its listed columns."""
        folder = self._new_folder("-".join(columns_by_table))
        df.withColumn("part", target_table).write.partitionBy("part").parquet(folder)
        for name, columns in columns_by_table.items():
            partition_paths = filter(self.store.files.exists, [f"{folder}/part={name}"])
            self.tables[name] = Table(
                _nullable_schema_ddl(df.select(*columns)), list(partition_paths)
            )

    def clear(self, name: str, schema: str | None = None) -> None:
        """Truncate the table or create it empty. It keeps its schema unless another DDL `schema` is given."""
        self.tables[name] = Table(schema or self.store.describe(name).schema)

    def keep_as(self, name: str, source: str) -> None:
        """Create `name` as a zero-copy clone of the current contents of `source`."""
        self.tables[name] = self.store.describe(source)

    def append(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Append `df`. Columns outside the table's schema are only visible in the returned DataFrame."""
        return self._add_layer(name, self._table(name, df), df, key=[])

    def insert_missing(
        self, name: str, df: DataFrame, key: Sequence[str]
    ) -> Future[DataFrame]:
        """Append only the rows whose key is not yet in the table, so that reruns are idempotent."""
        if self.store.has(name):
            df = df.join(self.store.read(name), list(key), "left_anti")
        return self.append(name, df)

    def merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        deletes: DataFrame | str | None = None,
    ) -> Future[DataFrame]:
        """Upsert `df` and delete the keys in `deletes`. Keys must be unique across both inputs.

        If both come from one computation, pass all rows in `df` and set `deletes` to a boolean flag column's name.
        """
        layer_df = df.withColumn("_deleted", F.lit(False))
        if isinstance(deletes, str):
            layer_df = df.withColumnRenamed(deletes, "_deleted")
            df = df.drop(deletes)
        elif deletes is not None:
            tombstones_df = deletes.select(*key, F.lit(True).alias("_deleted"))
            layer_df = layer_df.unionByName(tombstones_df, allowMissingColumns=True)
        layer_df = layer_df.withColumn(
            "_version", F.lit(self.store.version + 1).cast("bigint")
        )
        return self._add_layer(name, self._table(name, df), layer_df, list(key))

    def merge_like(self, name: str, source: str) -> None:
        """Apply the layer just merged into `source` to `name` without copying it. It must have the target's columns."""
        source_table = self.tables[source]
        self._list_layer(
            name, self.store.describe(name), source_table.layers[-1], source_table.key
        )

    def export(self, name: str, write_fn: Callable[[str], None]) -> Future[str]:
        """Call `write_fn` to write a new directory, in any format, that replaces the previous export."""
        folder = self._new_folder(name)
        self.tables[name] = Table(schema="", base=[folder])

        def write_export() -> str:
            write_fn(folder)
            return folder

        return self._start(write_export)

    def mark(self, name: str, value: Any) -> None:
        """Record a job's progress as a small JSON value that is committed atomically with the tables."""
        self.marks[name] = value

    def wait(self) -> None:
        """Block until all writes complete, and raise the exception of the first that failed."""
        for future in self._writes:
            future.result()

    def _table(self, name: str, df: DataFrame) -> Table:
        return (
            self.store.describe(name)
            if self.store.has(name)
            else Table(_nullable_schema_ddl(df))
        )

    def _add_layer(
        self, name: str, table: Table, layer_df: DataFrame, key: list[str]
    ) -> Future[DataFrame]:
        folder = self._new_folder(name)
        self._list_layer(name, table, folder, key)
        return self._write(layer_df, folder)

    def _list_layer(self, name: str, table: Table, folder: str, key: list[str]) -> None:
        if name in self.tables:
            raise ValueError(f"{name} was already changed in this transaction")
        if table.layers and table.key != key:
            raise ValueError(
                f"{name} has changes keyed by {table.key}; compact it before keying by {key}"
            )
        if len(table.layers) - table.n_settled >= MAX_LAYERS:
            table = self._folded(name, table)
        self.tables[name] = replace(table, layers=[*table.layers, folder], key=key)

    def _folded(self, name: str, table: Table) -> Table:
        compacted_layers = table.layers[: table.n_settled]
        recent_layers = table.layers[table.n_settled :]
        layers = [*compacted_layers, self._new_folder(name)]
        self._write(
            self.store.read_layers(replace(table, layers=recent_layers)), layers[-1]
        )
        # Append-only layers do not shrink when recompacted, so exclude them from later layer compactions.
        return replace(table, layers=layers, n_settled=0 if table.key else len(layers))

    def _new_folder(self, name: str) -> str:
        return f"{self.store.root}/tables/{name}/{self.store.version + 1:012d}-{uuid4().hex}"

    def _write(self, df: DataFrame, folder: str) -> Future[DataFrame]:
        def write_and_read_back() -> DataFrame:
            df.write.parquet(folder)
            return self.store.spark.read.schema(df.schema).parquet(folder)

        return self._start(write_and_read_back)

    def _start(self, write_fn: Callable[[], Any]) -> Future:
        self._writes.append(
            self._pool.submit(inheritable_thread_target(self.store.spark)(write_fn))
        )
        return self._writes[-1]


def _get_latest_changes(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    # A key has at most one row per layer, so there are no ties on version.
    latest_version = F.max("_version").over(Window.partitionBy(*key))
    return (
        changes_df.withColumn("_newest", latest_version)
        .filter("_version = _newest")
        .drop("_newest")
    )


def _nullable_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
