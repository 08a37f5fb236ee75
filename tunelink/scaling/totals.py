"""Aggregation helpers shared by reports, such as grand totals and rows for empty groups."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SET_DIGEST_COLUMNS = ("size", "fingerprint", "second_fingerprint")


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over the whole DataFrame as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def set_digest_aggregates(column: str) -> list[Column]:
    """Return the ``SET_DIGEST_COLUMNS`` aggregates for a group of distinct values.

    They identify the set by its size and a 128-bit fingerprint.
    """
    digest = count("*"), bit_xor(xxhash64(column)), bit_xor(xxhash64(lit(1), column))
    return [
        aggregate.alias(name) for aggregate, name in zip(digest, SET_DIGEST_COLUMNS)
    ]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_empty_groups(df: DataFrame, **groups: Iterable) -> DataFrame:
    """Add a null-padded row per listed group, so that a later aggregation includes empty groups."""
    placeholders = create_local_dataframe(
        df.sparkSession, zip(*groups.values()), df.select(*groups).schema
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def get_mode_per_group(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Return each group's mode of ``column``, its ``frequency`` and the group size as ``rows``.

    Ties go to the smallest value. Unlike ``mode``, this never holds a group's values in one task.
    """
    top_entry = F.min(F.struct((-col("count")).alias("rarity"), column))
    return (
        df.groupBy(*group_cols, column)
        .count()
        .groupBy(*group_cols)
        .agg(
            top_entry[column].alias(column),
            (-top_entry["rarity"]).alias("frequency"),
            F.sum("count").alias("rows"),
        )
    )
