"""Parquet streaming sources and the shared runner for all streaming jobs."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tunelink.filesystem import Location
from tunelink.scaling.scratch import scratch_scope
from tunelink.scaling.sizing import get_parallelism
from tunelink.session import default_settings

BATCH_BYTES_PER_TASK = 128 << 20

RECORD_SCHEMA = """line_no bigint, unique_input_record_identifier string, input_title string,
    input_writers string, input_performers string, sender string, reported_at timestamp_ntz"""
ANSWER_SCHEMA = """unique_input_record_identifier string, input_title string, lookup_key string,
    input_writers string, input_performers string, database_song_code string,
    database_song_title string, database_song_writers string"""
CHANGE_SCHEMA = """change_no bigint, changed_at timestamp_ntz, change_type string,
    database_song_code string, database_song_title string, database_song_writers string,
    merged_into_code string"""

# These jobs accept arbitrarily late data, so state never expires and is kept on disk in RocksDB.
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_QUERY_START_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single Parquet file, as a stream.

    A backlog is processed in size-limited micro-batches, so a restart replays at most one of them.
    """
    if Location(spark, path).is_file():
        # Spark only streams from directories and globs, so convert the file path to a glob.
        parent_dir, _, file_name = Location(spark, path).uri.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * get_parallelism(spark)
        )
    # By default, Spark ignores files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run a streaming query that calls ``write_batch`` with each micro-batch and its name.

    Returns once all available files are processed. If ``every`` is a trigger interval such as
    "1 minute", the query keeps polling for new files instead. Progress is checkpointed under
    ``output_dir``. An interrupted batch is replayed with the same name, which lets a
    ``StoredTable`` commit it exactly once.
    """
    spark = stream_df.sparkSession
    cores = spark.sparkContext.defaultParallelism

    def process_batch(df: DataFrame, batch_id: int) -> None:
        has_idle_cores = df.rdd.getNumPartitions() < cores
        with scratch_scope():
            write_batch(
                df.repartition(cores) if has_idle_cores else df, f"batch-{batch_id}"
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
    )
    settings = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    with _QUERY_START_LOCK:
        if spark.conf.get(_STATE_PROVIDER_KEY, None) is None:
            settings.update(_ROCKSDB_STATE_SETTINGS)
        # The query copies the session config when it starts.
        with default_settings(spark, settings):
            query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
