"""Intermediate tables materialized to shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from tunelink.filesystem import Location
from tunelink.session import default_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Clean up shuffle files after a write; otherwise they take up disk space until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

# Applied to a DataFrame that will be read more than once; returns the same rows.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only a local session may leave it unset, in which case the system temp directory is used.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession, lasting: bool = False) -> str:
    """Create an empty directory under the checkpoint directory and return its path.

    It is deleted when the application ends or, unless ``lasting`` is set, when the enclosing
    ``scratch_scope`` exits.
    """
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/tunelink-{uuid4().hex}"
    location = Location(spark, path)
    location.create_temporary()
    if not lasting and (scope := _SCOPE.get()):
        scope.callback(location.remove_if_own)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Useful in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(
    table: DataFrame, reader: SparkSession | None = None, lasting: bool = False
) -> DataFrame:
    """Eagerly write ``table`` to a scratch directory and return a DataFrame that reads it back.

    Use it for results that are read more than once and to truncate lineage in loops. Unlike a
    cache, the data survives executor loss, and the planner knows its actual size when choosing a
    join strategy. The result belongs to the ``reader`` session, which defaults to the table's own.
    """
    spark = reader or table.sparkSession
    scratch_dir = create_scratch_dir(spark, lasting)
    with default_settings(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Dictionary encoding would slow the write and make Spark underestimate the broadcast size.
        table.write.option("parquet.enable.dictionary", False).parquet(
            f"{scratch_dir}/rows"
        )
    materialized = spark.read.schema(table.schema).parquet(f"{scratch_dir}/rows")
    _MATERIALIZED_DIRS[materialized] = scratch_dir
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        Location(table.sparkSession, _MATERIALIZED_DIRS.pop(table)).remove_if_own()


def materialize_with_metrics(
    table: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``table`` and compute ``aggregates`` over all rows in the same pass."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(aggregates))]
    metrics = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    materialized = materialize(table.observe(observation, *metrics))
    values = observation.get
    return materialized, [values[name] for name in names]


def materialize_with_count(
    table: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize ``table`` and count the rows that satisfy ``condition`` in the same pass."""
    materialized, (row_count,) = materialize_with_metrics(
        table, count_if(lit(condition))
    )
    return materialized, row_count


@contextmanager
def disk_cache() -> Iterator[Materializer]:
    """Yield a function that persists DataFrames to executor disks until the block exits.

    Unlike ``materialize``, it writes nothing to shared storage. That suits parsed files, since
    partitions lost with an executor can simply be parsed again.
    """
    with ExitStack() as stack:

        def persist(table: DataFrame) -> DataFrame:
            stack.callback(table.unpersist)
            return table.persist(StorageLevel.DISK_ONLY)

        yield persist
