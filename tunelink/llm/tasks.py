"""Helpers for running vectorised Python functions over a DataFrame in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import starmap
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelink.filesystem import Location
from tunelink.scaling.scratch import create_scratch_dir

CHUNK_BYTES = 512 << 10
# When counts are pre-aggregated per chunk, larger chunks shuffle fewer rows.
COUNT_CHUNK_BYTES = 2 << 20

_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20
_PACKAGE = __name__.partition(".")[0]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()

Values = np.ndarray | pa.Array | pa.ChunkedArray | Sequence
Columns = Iterable[Values]


def prepare_executors(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code on its executors.

    Caps the Arrow batch size unless the session already sets a limit. Default-sized batches hold
    tens of megabytes of text, and each task keeps several copies outside the JVM heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _SHIP_LOCK:
        if spark.sparkContext not in _SHIPPED_CONTEXTS:
            _ship_package(spark)
            _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, so it does not have to be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, module.read_bytes())
    archive_file = Location(
        spark, f"{create_scratch_dir(spark, lasting=True)}/{_PACKAGE}-modules.zip"
    )
    archive_file.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_file.uri)


def _iter_modules(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry


def text_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 binary, treating null as an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple]:
    """Rechunk record batches into ``(texts, *extra_cols)`` tuples of about ``chunk_bytes``.

    The first column must hold UTF-8 bytes. A text is never split across chunks.
    """
    pending, remaining_bytes = [], chunk_bytes

    def build_chunk() -> tuple:
        encoded, *extra_cols = pa.concat_batches(pending).columns
        return [
            raw.decode("utf-8", "replace") for raw in encoded.to_pylist()
        ], *extra_cols

    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[0]).to_numpy() + _ROW_BYTES
            )
            pending.append(batch[: cumulative_bytes.searchsorted(remaining_bytes) + 1])
            batch = batch[len(pending[-1]) :]
            remaining_bytes = remaining_bytes - cumulative_bytes[len(pending[-1]) - 1]
            if remaining_bytes <= 0:
                yield build_chunk()
                pending, remaining_bytes = [], chunk_bytes
    if pending:
        yield build_chunk()


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from array-like columns, casting them to the types in ``schema``."""

    def to_arrow_array(column: Values, data_type: pa.DataType) -> pa.Array:
        values = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    arrays = [
        to_arrow_array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_text_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    output_schema: str,
    text: Column | str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``output_schema`` columns from ``func(texts, *extra_cols)``, one value per text.

    Requires no shuffle, and columns not passed to ``func`` stay in the JVM. Existing columns with
    the same name as an output column are replaced.
    """
    prepare_executors(df.sparkSession)
    schema = arrow_schema(output_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(
            [pa.record_batch(list(columns), [""] * len(columns))], chunk_bytes
        )
        results = [
            record_batch(func(*chunk), schema).to_struct_array() for chunk in chunks
        ]
        return pa.concat_arrays(results)

    struct_col = arrow_udf(process_batch, StructType.fromDDL(output_schema))(
        text_bytes(text), *extra_cols
    )
    return df.withColumns({name: struct_col[name] for name in schema.names})


def map_texts(
    df: DataFrame,
    func: Callable[..., Columns],
    output_schema: str,
    text: Column | str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func(texts, *extra_cols)`` to each chunk, producing any number of rows per text."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return starmap(func, iter_text_chunks(batches, chunk_bytes))

    input_df = df.select(text_bytes(text), *extra_cols)
    column_names = (f"argument_{idx}" for idx in range(len(input_df.columns)))
    return map_batches(input_df.toDF(*column_names), process_batches, output_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields array-like columns instead of record batches."""
    prepare_executors(df.sparkSession)
    schema = arrow_schema(output_schema)
    return df.mapInArrow(
        lambda batches: (record_batch(columns, schema) for columns in func(batches)),
        output_schema,
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Columns],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    prepare_executors(df.sparkSession)
    schema = arrow_schema(output_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([record_batch(func(group), schema)])

    return df.groupBy(*keys).applyInArrow(process_group, output_schema)
