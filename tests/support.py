"""Helpers for building small tables and comparing results."""

from contextlib import contextmanager
from functools import cache
from pathlib import Path
from threading import Event, Thread

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import from_arrow_schema

from tunelink import layouts
from tunelink.scaling.totals import create_local_dataframe

_NON_STRING_TYPES = {
    "line_no": pa.int64(),
    "line_id": pa.int64(),
    "change_no": pa.int64(),
    "reported_at": pa.timestamp("us"),
    "changed_at": pa.timestamp("us"),
}
COLUMNS = {
    "input_records": ("line_no", *layouts.RECORDS.columns, "sender", "reported_at"),
    "lookup_keys": layouts.LOOKUP.columns,
    "song_catalogue": layouts.CATALOGUE.columns,
    "known_answers": layouts.ANSWERS.columns,
    "catalogue_changes": (
        "change_no",
        "changed_at",
        "change_type",
        *layouts.CATALOGUE.columns,
        "merged_into_code",
    ),
    "delivery_lines": ("line_id", "file_kind", "file_name", "line_text"),
}


class SimulatedFailure(Exception):
    """Simulates a failure that interrupts a job."""


def make_arrow_table(name, rows):
    """Build the named input table in Arrow from tuples, which may omit trailing nulls."""
    schema = pa.schema(
        (column, _NON_STRING_TYPES.get(column, pa.string())) for column in COLUMNS[name]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_input_df(spark, name, rows):
    """Like ``make_arrow_table``, but return a DataFrame."""
    table = make_arrow_table(name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_df(spark, schema, rows):
    return create_local_dataframe(spark, rows, schema)


def write_lines(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir):
    """Return the lines of each TSV part file in a Spark output directory, in file name order."""
    return [
        file.read_text("utf-8").splitlines()
        for file in sorted(output_dir.glob("part-*"))
    ]


def write_tables(data_dir, **rows):
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def answer(record_id, key=None, code=None, title=None):
    return (record_id, title, key, None, None, code)


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert rows match in any order, counting duplicates; floats use a 1e-9 relative tolerance."""

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    assert sort_rows(actual) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in sort_rows(expected)
    ]


def evaluate_column_function(spark, function, *columns):
    """Apply a column function to lists of strings, one list per argument."""
    table = pa.table(
        {f"c{n}": pa.array(values, pa.string()) for n, values in enumerate(columns)}
    )
    rows = spark.createDataFrame(table).select(function(*table.column_names)).collect()
    return [value for (value,) in rows]


@cache
def edit_distance(one, other):
    """Compute Levenshtein distance recursively. Only suitable for short strings."""
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts row reads."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read():
        read_counter.add(1)
        return True

    return df.where(udf(count_read, "boolean").asNondeterministic()()), read_counter


@contextmanager
def losing_shuffles(spark):
    """Simulate losing the worker that holds all shuffle files partway through each job.

    As after an executor loss, output from completed tasks is combined with output from tasks that
    read recomputed input. Asserts that at least one stage was actually retried.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    disrupted_stage_by_job, stop_event = {}, Event()

    def inject_worker_loss():
        while not stop_event.wait(0.02):
            for job_id in (
                set(tracker.getActiveJobsIds()) - disrupted_stage_by_job.keys()
            ):
                stage_ids = list(tracker.getJobInfo(job_id).stageIds)
                final_stage = tracker.getStageInfo(max(stage_ids))
                if len(stage_ids) > 1 and final_stage and final_stage.numCompletedTasks:
                    context.dagScheduler().workerRemoved(
                        "local", host, "lost by the test"
                    )
                    disrupted_stage_by_job[job_id] = max(stage_ids)

    injector_thread = Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    stages = map(tracker.getStageInfo, disrupted_stage_by_job.values())
    assert any(stage and stage.currentAttemptId for stage in stages)
