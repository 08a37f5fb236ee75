"""Tests that streams match their SQL equivalents regardless of arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import SimulatedFailure, make_arrow_table
from tunelink.scaling.scratch import materialize
from tunelink.streaming.runner import RECORD_SCHEMA, read_parquet_stream, run_stream

STREAMED_TABLES = ("input_records", "known_answers", "catalogue_changes")


def write_stream_file(data_dir, table_name, file_name, rows):
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / file_name)


def test_batches_are_named_and_do_not_leak_scratch_tables_or_config(spark, tmp_path):
    for number in range(2):
        write_stream_file(tmp_path, "input_records", f"file{number}", [(number, "r1")])
    original_conf = spark.conf.getAll
    scratch_files = {}

    def record_scratch_file(batch_df, batch_name):
        scratch_files[batch_name] = Path.from_uri(materialize(batch_df).inputFiles()[0])
        assert scratch_files[batch_name].exists()

    path = f"{tmp_path}/input_records.parquet"
    records = read_parquet_stream(spark, path, RECORD_SCHEMA, files_per_batch=1)
    run_stream(records, record_scratch_file, f"{tmp_path}/output")
    assert list(scratch_files) == ["batch-0", "batch-1"]
    assert not any(file.exists() for file in scratch_files.values())
    assert spark.conf.getAll == original_conf


def test_stream_with_trigger_interval_waits_for_new_files(spark, tmp_path):
    write_stream_file(tmp_path, "input_records", "first", [(1, "r1")])
    line_numbers = []

    def add_file_then_fail(batch_df, _batch_name):
        line_numbers.extend(row.line_no for row in batch_df.collect())
        if len(line_numbers) > 1:
            raise SimulatedFailure("stopped by the test")
        write_stream_file(tmp_path, "input_records", "second", [(2, "r2")])

    records = read_parquet_stream(
        spark, f"{tmp_path}/input_records.parquet", RECORD_SCHEMA
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(records, add_file_then_fail, f"{tmp_path}/output", every="1 second")
    assert line_numbers == [1, 2]
