"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quitanda.sources.files import PARQUET_CODEC, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_releases", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Only local sessions may leave it unset. They fall back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = Path(tempfile.gettempdir(), f"quitanda-{uuid4().hex}")
    sc.setCheckpointDir(TemporaryFolder(spark, f"file://{temp_dir}").qualified())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/quitanda-{purpose}-{uuid4().hex}"


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Can decorate any job that returns a stored result."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def _write_scratch(rows: DataFrame, stack: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    temp_dir = TemporaryFolder(spark, path)
    if stack:
        stack.callback(temp_dir.release)
    rows.write.mode("append").parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss. It also gives the planner accurate size statistics,
    so the data is broadcast only when it is small. The table is deleted when the enclosing
    ``releasing_scratch`` exits, or on application exit if there is none.
    """
    return _write_scratch(rows, _cleanup_stack.get())


@contextmanager
def materialised(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialise``, but scoped to a ``with`` block. Use for large tables that no result reads afterwards."""
    with ExitStack() as stack:
        yield _write_scratch(rows, stack)


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Cache DataFrames within a ``with`` block. Unlike a scratch table, a cache preserves partitioning."""
    with ExitStack() as stack:
        for df in tables:
            stack.callback(df.persist().unpersist)
        yield


def materialise_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise a DataFrame and collect aggregate metrics during the write to avoid a second pass."""
    observation = Observation()
    df = materialise(
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in aggregates.items()),
        )
    )
    return df, observation.get
