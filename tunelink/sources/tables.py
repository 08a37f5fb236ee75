"""Parquet I/O: read input tables from a data folder and write outputs as full overwrites."""

from collections.abc import Callable, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tunelink.filesystem import Location
from tunelink.scaling.sizing import spread


class DataFolder:
    """A folder that holds each input table as a Parquet file or folder named ``<table>.parquet``.

    Tables are loaded lazily, so the folder only needs to contain the tables that a query reads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def path_of(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(table_name))

    @cached_property
    def stored_records(self) -> DataFrame:
        return self.read("input_records")

    @cached_property
    def records(self) -> DataFrame:
        """The input records, partitioned across all cores for expensive text processing."""
        return spread(self.stored_records, "line_no")

    @cached_property
    def lookup(self) -> DataFrame:
        return self.read("lookup_keys")

    @cached_property
    def catalogue(self) -> DataFrame:
        return self.read("song_catalogue")

    @cached_property
    def answers(self) -> DataFrame:
        return self.read("known_answers")

    @cached_property
    def changes(self) -> DataFrame:
        return self.read("catalogue_changes")

    @cached_property
    def delivery_lines(self) -> DataFrame:
        return self.read("delivery_lines")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """If ``path`` does not exist, call ``write_fn`` on a staging path and rename it to ``path``.

    This ensures that ``path`` never holds partial output, even after an interrupted run.
    """
    target = Location(spark, path)
    if not target.exists():
        staging_path = f"{path.rstrip('/')}.draft-{uuid4().hex}"
        write_fn(staging_path)
        Location(spark, staging_path).rename_to(target)


def write_partitioned(
    df: DataFrame, column: str, values: Sequence[str], path: str
) -> DataFrame:
    """Write the partitions ``<path>/<column>=<value>`` in a single pass and return the full table.

    Existing output is overwritten. A value with no rows gets an empty partition, so that readers
    can distinguish "no data" from "not written yet".
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(column).parquet(path)
    for value in values:
        partition_path = f"{path}/{column}={value}"
        if not Location(spark, partition_path).exists():
            df.drop(column).limit(0).write.parquet(partition_path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
