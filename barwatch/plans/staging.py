"""Staging of intermediate results in shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from barwatch import settings
from barwatch.functions.columns import named
from barwatch.sources.files import locate, read_parquet

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A local session without the setting gets a temporary folder. On a cluster no folder of one
    machine would do, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(settings.CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not settings.is_local(spark):
            raise RuntimeError(
                f"set {settings.CHECKPOINT_DIR} to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage, for results that are read multiple times.

    Rows are written as Parquet, so readers can prune columns and row groups. Row order is not
    preserved. The files are deleted when the enclosing :func:`scratch_space` or the application
    exits. A DataFrame that is already staged is returned unchanged.
    """
    return df if df in _row_counts else stage_and_measure(df)[0]


def stage_and_measure(df: DataFrame, /, **aggregates: str) -> tuple[DataFrame, dict]:
    """:func:`stage` the rows and collect small aggregate metrics in the same job."""
    spark = df.sparkSession
    observation = Observation()
    staging_dir = make_unique_path(spark, "stage")
    observed = df.observe(observation, *named(staged_rows="count(*)", **aggregates))
    renamed = observed.toDF(*(f"c{position}" for position in range(len(df.columns))))
    renamed.write.format("parquet").save(staging_dir)
    if (scratch_dirs := _scratch_folders.get()) is not None:
        scratch_dirs.append(staging_dir)
    else:
        fs, path = locate(spark, staging_dir)
        fs.deleteOnExit(path)
    staged = read_parquet(spark, staging_dir, renamed.schema).toDF(*df.columns)
    metrics = observation.get
    _row_counts[staged] = metrics.pop("staged_rows")
    return staged, metrics


def row_count(df: DataFrame) -> int:
    """Return the row count, without running a job if ``df`` is staged."""
    return _row_counts[df] if df in _row_counts else df.count()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the block on exit, e.g. after each streaming micro-batch."""
    scratch_dirs: list[str] = []
    token = _scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for staging_dir in scratch_dirs:
            fs, path = locate(spark, staging_dir)
            fs.delete(path, True)
