"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siteledger.sources.files import make_temporary_folder, remove_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("scratch tables")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder accessible to all executors. It is deleted when the application exits."""
    return make_temporary_folder(
        spark, _get_shared_folder(spark), f"siteledger-{purpose}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives downstream joins an actual size instead of an estimate.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "stage")
    frame.write.parquet(f"{folder}/rows")
    materialized = spark.read.schema(frame.schema).parquet(f"{folder}/rows")
    _scratch_folders[materialized] = folder
    _scoped_tables.get([]).append(materialized)
    return materialized


def release(materialized: DataFrame) -> None:
    """Delete the scratch table backing a `materialize` result, which must not be read again.

    This lets a loop keep only two tables at a time. It is a no-op for any other DataFrame.
    """
    if folder := _scratch_folders.pop(materialized, None):
        remove_temporary_folder(materialized.sparkSession, folder)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, `release` every table that the current thread materialized within the scope.

    Yields a function that materializes a DataFrame in the enclosing scope, so it outlives this one.
    """
    outer_tables = _scoped_tables.get([])
    inner_tables = []

    def materialize_in_outer_scope(frame: DataFrame) -> DataFrame:
        materialized = materialize(frame)
        outer_tables.append(inner_tables.pop())
        return materialized

    token = _scoped_tables.set(inner_tables)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_tables.reset(token)
        for materialized in inner_tables:
            release(materialized)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and compute aggregate ``metrics`` over its rows in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_columns)), observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(frame, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
