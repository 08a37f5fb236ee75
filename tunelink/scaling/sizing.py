"""Tuning heuristics based on data size. They affect performance only, never results."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, coalesce, lit, octet_length

from tunelink.filesystem import Location

SMALL_INPUT_BYTES = 8 << 20

_SPREAD_BYTES_PER_CORE = 32 << 20
_MAX_FILES_TO_MEASURE = 64
_ROW_OVERHEAD_BYTES = 128
_ELEMENT_OVERHEAD_BYTES = 16
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    partition_counts = (
        int(spark.conf.get(name, None) or 1) for name in _PARTITION_SETTINGS
    )
    return max(*partition_counts, spark.sparkContext.defaultParallelism)


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is too small for skew handling to be worthwhile."""
    return _estimate_input_bytes(df, _MAX_FILES_TO_MEASURE) < SMALL_INPUT_BYTES


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Spark sizes tasks by bytes, so a table that is small on disk but expensive per row would run on
    a single core. Larger tables already have splits for every core and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_files = min(num_cores - 1, _MAX_FILES_TO_MEASURE)
    if _estimate_input_bytes(df, max_files) < num_cores * _SPREAD_BYTES_PER_CORE:
        return df.repartition(num_cores, *columns)
    return df


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size from its strings and arrays, erring on the high side."""
    size = lit(_ROW_OVERHEAD_BYTES)
    for name, dtype in df.dtypes:
        if dtype in ("string", "array<string>"):
            text = (
                name
                if dtype == "string"
                else array_join(name, " " * _ELEMENT_OVERHEAD_BYTES)
            )
            size += coalesce(octet_length(text), lit(0))
        elif dtype.startswith("array"):
            size += coalesce(array_size(name), lit(0)) * _ELEMENT_OVERHEAD_BYTES
    return size


def _estimate_input_bytes(df: DataFrame, max_files: int) -> float:
    """Return the total input file size, or infinity for no files or more than ``max_files``."""
    # Count the files in the JVM, since fetching a huge table's file names would take minutes.
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= max_files:
        return math.inf
    return sum(Location.of_uri(df.sparkSession, file).size() for file in files)
