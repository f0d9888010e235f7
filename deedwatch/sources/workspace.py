"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from deedwatch.sources.files import Files

_scratch_paths: ContextVar[list[str]] = ContextVar("passing_stages")
_shipped_app_ids: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    return f"{shared_root(spark)}/deedwatch-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialise(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using `spark` if given.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    _scratch_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that `materialise` wrote within the block, to limit disk usage in long jobs.

    Yields a variant of `materialise` for tables that must outlive the block, such as its result.
    """
    outer_paths = _scratch_paths.get([])
    inner_paths = []

    def materialise_in_outer_scope(df: DataFrame) -> DataFrame:
        materialised_df = materialise(df)
        outer_paths.append(inner_paths.pop())
        return materialised_df

    token = _scratch_paths.set(inner_paths)
    try:
        yield materialise_in_outer_scope
    finally:
        _scratch_paths.reset(token)
        for path in inner_paths:
            Files(spark).remove_folder(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that it need not be installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    archive = BytesIO()
    # A package running from an archive was submitted with --py-files, so the executors already have it.
    if package_dir.is_dir():
        with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, 'library')}.zip"
        Files(spark).write_bytes(path, archive.getvalue())
        sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)
