"""Read and write TSV files with a header row, using Spark's CSV data source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
)
from pyspark.sql.types import StructField, StructType

from tunelink.layouts import Layout, require_columns
from tunelink.scaling.totals import create_local_dataframe

_TSV_OPTIONS = {"sep": "\t", "header": True}
# Spark's CSV writer trims leading and trailing whitespace by default.
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_tsv(
    spark: SparkSession,
    path: str,
    layout: Layout,
    infer_types: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read the ``layout`` columns from a TSV file or folder as trimmed strings.

    All files must have the same header. Columns are matched by header name, ignoring order and
    case. Extra columns are dropped and empty values are read as null. A missing column raises
    ``MissingColumnsError``.

    ``infer_types`` applies Spark's schema inference first. This takes an extra pass and strips
    leading zeros from numeric codes, so use it only for compatibility with systems that do so.

    ``numbered`` adds a ``line_no`` column that orders rows by file name, then position in the file.
    """
    reader = spark.read.options(**_TSV_OPTIONS, inferSchema=infer_types)
    raw_df = reader.csv(path)
    require_columns(raw_df, layout.required_headers, path)
    files = sorted(raw_df.inputFiles())
    if len(files) > 1:
        # Spark applies one file's header to all files; validate each header so a mismatch fails.
        raw_df = reader.schema(_restore_blank_headers(raw_df.schema)).csv(
            path, enforceSchema=False
        )
    trimmed_columns = [
        trim(raw_df[layout.positions.get(name, name)].cast("string")).alias(name)
        for name in layout.columns
    ]
    if not numbered:
        return layout.as_loaded(raw_df.select(*trimmed_columns))
    numbered_df = raw_df.select(
        *trimmed_columns,
        input_file_name().alias("file"),
        input_file_block_start().alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    if len(files) > 1:
        file_index_df = create_local_dataframe(
            spark, enumerate(files), "file_no int, file string"
        )
        numbered_df = numbered_df.join(file_index_df, "file", "left")
    else:
        numbered_df = numbered_df.withColumn("file_no", lit(0))
    line_no = struct("file_no", "split", "row").alias("line_no")
    return layout.as_loaded(numbered_df.select(line_no, *layout.columns))


def write_tsv(
    df: DataFrame, path: str, order_by: Sequence[str] = (), single_file: bool = False
) -> DataFrame:
    """Overwrite ``path`` with a folder of TSV files and return the written data.

    Rows are sorted by the ``order_by`` columns, which are dropped from the output. The sort order
    holds across files in file name order. ``single_file`` writes all rows in one task, so it is
    only suitable for small results.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        sort_fn = df.sortWithinPartitions if single_file else df.orderBy
        df = sort_fn(*order_by).drop(*order_by)
    df.write.mode("overwrite").options(**_TSV_OPTIONS, **_KEEP_WHITESPACE_OPTIONS).csv(
        path
    )
    return df.sparkSession.read.schema(df.schema).options(**_TSV_OPTIONS).csv(path)


def _restore_blank_headers(schema: StructType) -> StructType:
    """Replace Spark's auto-generated ``_c<index>`` column names with the original blank headers."""
    return StructType(
        [
            StructField(
                "" if field.name == f"_c{index}" else field.name, field.dataType
            )
            for index, field in enumerate(schema)
        ]
    )
