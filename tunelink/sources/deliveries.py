"""Read and validate deliveries: batches of TSV files, each with its own header.

Files are loaded into a table of raw lines with ``file_kind``, ``file_name``, ``line_id`` and
``line_text``. Headers are extracted by an aggregation and joined back, so a file is never collected
into a single task, however large it is.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from tunelink.functions.cells import cell_value, is_blank_line, split_cells
from tunelink.layouts import LAYOUTS, Layout
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.ranking import with_running_totals
from tunelink.scaling.scratch import materialize

FILE_KEY_COLUMNS = ("file_kind", "file_name")


def read_lines(spark: SparkSession, input_dir: str, file_kind: str) -> DataFrame:
    """Read the files in a directory as raw lines; ``line_id`` starts at 1 in each file."""
    lines = spark.read.text(input_dir).select(
        lit(file_kind).alias("file_kind"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line_text"),
    )
    numbered = with_running_totals(
        lines, ["split", "row"], {"line_id": lit(1)}, per=["file_name"]
    )
    return numbered.select("line_id", *FILE_KEY_COLUMNS, "line_text")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's lowercase ``header``, ``missing`` columns and ``accepted`` flag.

    The header is the first non-blank line; ``header_line`` is its line ID. The result is
    materialized so Spark knows whether it can be broadcast, which avoids shuffling the lines.
    """
    first_line = F.min(when(~_is_blank(), struct("line_id", "line_text")))
    header_cells = split_cells(regexp_replace("first.line_text", r"\A\x{FEFF}", ""))
    column_names = transform(header_cells, lambda cell: lower(cell_value(cell)))
    required_headers = coalesce(
        *(
            when(col("file_kind") == kind, lit(layout.required_headers))
            for kind, layout in LAYOUTS.items()
        )
    )
    return materialize(
        lines.groupBy(*FILE_KEY_COLUMNS)
        .agg(first_line.alias("first"))
        .select(
            *FILE_KEY_COLUMNS,
            col("first.line_id").alias("header_line"),
            coalesce(column_names, array()).alias("header"),
        )
        .withColumn("missing", array_except(required_headers, "header"))
        .withColumn("accepted", array_size("missing").eqNullSafe(0))
    )


def get_rejected_files(headers: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with their ``missing`` columns."""
    return headers.filter(~col("accepted")).select(*FILE_KEY_COLUMNS, "missing")


def parse_files(lines: DataFrame, headers: DataFrame, layout: Layout) -> DataFrame:
    """Parse the accepted files of the layout's kind into its columns, one row per data line."""
    matches_kind = col("file_kind") == layout.kind

    def get_column_index(name: str) -> Column:
        if name in layout.positions:
            return lit(layout.positions[name])
        return array_position("header", name) - 1

    column_indices = array(*map(get_column_index, layout.columns)).cast("array<int>")
    accepted = headers.filter(matches_kind & col("accepted")).withColumn(
        "places", column_indices
    )
    values = (
        cell_value(get("cells", col("places")[index])).alias(name)
        for index, name in enumerate(layout.columns)
    )
    rows = _get_data_lines(lines.filter(matches_kind), accepted).select(
        "line_id", "file_name", *values
    )
    return layout.as_loaded(rows)


def validate_files(lines: DataFrame) -> DataFrame:
    """Check each file for its required columns and count its malformed lines."""
    cell_count_diff = when(
        _is_data_line(), size(split_cells("line_text")) - size("header")
    )
    return (
        lookup_join(lines, extract_file_headers(lines), *FILE_KEY_COLUMNS)
        .withColumn("surplus", cell_count_diff)
        .groupBy(
            *FILE_KEY_COLUMNS,
            "accepted",
            array_size("missing").alias("missing_columns"),
        )
        .agg(
            count_if(_is_blank()).alias("blank_lines"),
            count("surplus").alias("data_lines"),
            count_if(col("surplus") < 0).alias("short_lines"),
            count_if(col("surplus") > 0).alias("long_lines"),
        )
    )


def find_lossy_type_inference(lines: DataFrame) -> DataFrame:
    """Find columns that schema inference would read as integers and count the altered cells."""
    text = col("text")
    int_value = when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), text.try_cast("bigint"))
    indexed_cells = posexplode(F.slice("cells", 1, size("header"))).alias(
        "place", "cell"
    )
    cells = (
        _get_data_lines(lines, extract_file_headers(lines))
        .select(*FILE_KEY_COLUMNS, indexed_cells)
        .filter(~col("cell").isin("", '""'))
        .select(
            *FILE_KEY_COLUMNS,
            (col("place") + 1).alias("column_no"),
            cell_value("cell").alias("text"),
        )
        .withColumn("number", int_value)
    )
    # Map non-numeric cells to null so they collapse into one group per column before the shuffle.
    numeric_text = when(col("number").isNotNull(), text).alias("text")
    changed_count = when(text != col("number").cast("string"), col("count")).otherwise(
        0
    )
    return (
        cells.groupBy(*FILE_KEY_COLUMNS, "column_no", "number", numeric_text)
        .count()
        .groupBy(*FILE_KEY_COLUMNS, "column_no")
        .agg(
            every(col("number").isNotNull()).alias("numeric"),
            F.sum("count").alias("cells"),
            F.sum(changed_count).alias("changed_cells"),
            count("*").alias("distinct_texts"),
            count_distinct("number").alias("distinct_numbers"),
        )
        .filter("numeric")
        .drop("numeric")
    )


def _is_blank() -> Column:
    return is_blank_line("line_text")


def _is_data_line() -> Column:
    return ~_is_blank() & (col("line_id") > col("header_line"))


def _get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data lines of the files in ``headers``, split into raw ``cells``."""
    with_headers = lookup_join(lines, headers, *FILE_KEY_COLUMNS, how="inner")
    return with_headers.filter(_is_data_line()).withColumn(
        "cells", split_cells("line_text")
    )
