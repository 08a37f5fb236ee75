"""Top-N rows per group and running totals, without shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from tunelink.scaling.joins import lookup_join
from tunelink.scaling.scratch import materialize
from tunelink.scaling.sizing import get_parallelism

Columns = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame, per: Columns, order: Columns, n: int, rank: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``rank`` if given.

    Spark applies a small row number limit within each task before the shuffle, so even a huge
    group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    top_rows = rows.withColumn("_rank", row_number).filter(col("_rank") <= n)
    return top_rows.withColumnRenamed("_rank", rank) if rank else top_rows.drop("_rank")


def first_rows(
    rows: DataFrame, per: Sequence[str], order: Columns, for_join: bool = False
) -> DataFrame:
    """Return the first row of each group.

    ``for_join`` leaves the rows partitioned and sorted by ``per`` alone, so a join on those
    columns needs no further shuffle or sort.
    """
    # Sorting by a hash is faster than sorting by strings with a common prefix, such as IDs.
    return top_n_per_group(rows, per if for_join else [xxhash64(*per), *per], order, 1)


def top_ties_per_group(
    rows: DataFrame, per: Sequence[str], sort_key: Column
) -> DataFrame:
    """Return all rows tied for the minimum ``sort_key`` in each group."""
    with_sort_key = materialize(rows.withColumn("_level", sort_key))
    group_mins = with_sort_key.groupBy(*per).agg(F.min("_level").alias("_level"))
    return lookup_join(with_sort_key, group_mins, *per, "_level", how="left_semi").drop(
        "_level"
    )


def with_running_totals(
    rows: DataFrame,
    order: Columns,
    amounts: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named amount.

    The running total of 1 is a row number. ``order`` must have no ties. The rows are range
    partitioned and each partition is summed independently, so only one subtotal per partition goes
    through a window over the whole table or group. The partitions are materialized first, so that
    subtotals and rows use the same boundaries even if tasks are retried.
    """
    num_partitions = get_parallelism(rows.sparkSession)
    partitioned = materialize(
        rows.repartitionByRange(num_partitions, *per, *order).withColumns(
            {"_slice": spark_partition_id(), **amounts}
        )
    )
    offset_window = (
        Window.partitionBy(*per)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*per, "_slice").agg(
        *(
            F.sum(F.sum(name)).over(offset_window).alias(f"_carried_{name}")
            for name in amounts
        )
    )
    if not per:
        offsets = broadcast(offsets)  # one row per partition
    running_window = (
        Window.partitionBy(*per, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = partitioned.repartitionById(num_partitions, "_slice").withColumns(
        {name: F.sum(name).over(running_window) for name in amounts}
    )
    return lookup_join(local_totals, offsets, *per, "_slice").select(
        *rows.columns,
        *(
            (col(name) + coalesce(f"_carried_{name}", lit(0))).alias(name)
            for name in amounts
        ),
    )
