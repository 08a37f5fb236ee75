"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    xxhash64,
)

from tunelink.functions.columns import single_bit
from tunelink.scaling.scratch import materialize, materialize_with_metrics
from tunelink.scaling.sizing import get_parallelism, estimate_row_bytes

BROADCAST_THRESHOLD_BYTES = 64 << 20
PAIRS_PER_TASK = 200_000
ROWS_PER_TASK = 500_000
MOST_HOT_KEYS = 10_000
SCREEN_WORDS = 1 << 20

_CELLS_PER_TASK = 8
_SAMPLE_INTERVAL = 50

RowIdentity = Sequence[Column | str]


def lookup_join(
    rows: DataFrame, lookup: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup``, which has one or a few rows per key, to ``rows``, which may have any number.

    The join is null-safe, so null keys match each other. The null-safe comparison also forces both
    sides to shuffle directly before the join, even if ``lookup`` was just grouped by the same key.
    Adaptive query execution (AQE) needs that shuffle to split a skewed partition across tasks.
    """
    aliases = {name: f"_fact_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def sparse_lookup_join(
    rows: DataFrame, lookup: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` in which few rows match, skipping the shuffle for most unmatched rows.

    Both sides are read twice, so they should be materialized.
    """
    candidates, unmatched = split_by_key_filter(rows, lookup, *key)
    joined = lookup_join(candidates, lookup, *key, how=how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_key_filter(
    rows: DataFrame, lookup: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them.

    The keys of ``lookup`` are hashed into a bitmap of bounded size (a single-hash Bloom filter), so
    key types must be the same on both sides. The fuller the bitmap, the more false positives the
    first result contains.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 6), lit(SCREEN_WORDS)).alias("_word")
    bitmap = materialize(
        lookup.groupBy(word_index).agg(bit_or(single_bit(key_hash)).alias("_bits"))
    )
    probed = rows.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(single_bit(key_hash)) != 0
    return tuple(
        probed.filter(condition).select(*rows.columns)
        for condition in (is_set, ~is_set)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join on ``df``.

    Spark estimates exploded data at its size before the explode, and might otherwise broadcast it.
    """
    return df.hint("merge")


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, and broadcast it only if it is below the size threshold."""
    materialized, (size,) = materialize_with_metrics(df, F.sum(estimate_row_bytes(df)))
    return (
        broadcast(materialized)
        if (size or 0) < BROADCAST_THRESHOLD_BYTES
        else disable_broadcast(materialized)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_row: RowIdentity,
    right_row: RowIdentity,
    how: str = "inner",
    weight: Column | int = 1,
) -> DataFrame:
    """Run an inner or left join, salting keys that are skewed on either or both sides.

    AQE detects skew by input bytes, so it misses keys whose cost comes from join fan-out, and it
    cannot split the right side of a left join. Here each hot key is spread over a grid of salts:
    its left rows are hashed to grid rows by ``left_row`` and its right rows to grid columns by
    ``right_row``, so every pair is joined in exactly one cell. The result is the same as for an
    unsalted join.

    Detecting hot keys takes an extra scan of the right side and of a sample of the left. An empty
    ``left_row`` means the left side has one row per key, which skips the sampling. ``weight`` is
    the number of matches that each right row represents.
    """
    spark = left.sparkSession
    key_sizes = _estimate_key_sizes(left, right, key, left_row, lit(weight))
    observation = Observation()
    total_load = F.sum(col("_left") + greatest("_right", "_partners")).alias("load")
    hot_keys = _plan_salt_grids(
        key_sizes.observe(observation, total_load), key
    ).toArrow()
    if not hot_keys.num_rows:
        return left.join(disable_broadcast(right), key, how)
    num_partitions = max(
        get_parallelism(spark), int(observation.get["load"]) // ROWS_PER_TASK
    )
    salt_grids = broadcast(
        spark.createDataFrame(hot_keys)
    )  # at most MOST_HOT_KEYS rows
    salted_key = [key, "_row", "_column"]

    def salt_side(
        df: DataFrame, row_id: RowIdentity, hash_axis: str, every: str
    ) -> DataFrame:
        salted = _place(
            lookup_join(df, salt_grids, key), [key, *row_id], hash_axis, every
        )
        # An explicit partition count stops AQE from coalescing cells that are small in bytes.
        return salted.repartition(num_partitions, *salted_key)

    salted_left = salt_side(left, left_row, "_row", "_column")
    salted_right = salt_side(right, right_row, "_column", "_row")
    salted_right = salted_right.drop("_rows", "_columns").withColumn("_met", lit(True))
    # A key with several grid columns always matches, so empty cells must not emit unmatched rows.
    return (
        salted_left.join(disable_broadcast(salted_right), salted_key, how)
        .filter(col("_met") | (col("_columns") == 1))
        .drop("_row", "_rows", "_column", "_columns", "_met")
    )


def _estimate_key_sizes(
    left: DataFrame, right: DataFrame, key: str, left_row: RowIdentity, weight: Column
) -> DataFrame:
    """Count rows per key: ``_left`` (estimated), ``_right`` (exact), ``_partners`` (weighted)."""
    size_cols = ("_left", "_right", "_partners")
    counts = right.filter(col(key).isNotNull()).select(key, lit(0), lit(1), weight)
    if left_row:
        # Unlike ``sample``, a filter is pushed down below the computation of the join key.
        sampled = left.filter(
            F.hash(xxhash64(*left_row)).between(0, 2**32 // _SAMPLE_INTERVAL)
        )
        counts = counts.union(
            sampled.select(key, lit(_SAMPLE_INTERVAL), lit(0), lit(0))
        )
    totals = (
        greatest(F.sum(name), lit(1)).cast("double").alias(name) for name in size_cols
    )
    return counts.toDF(key, *size_cols).groupBy(key).agg(*totals)


def _plan_salt_grids(key_sizes: DataFrame, key: str) -> DataFrame:
    """Return the keys with the most join pairs, each with the grid that minimizes replication.

    A key cut off by the limit has less than ``1 / MOST_HOT_KEYS`` of all pairs, and is joined
    without salting.
    """
    num_pairs = col("_left") * col("_partners")
    max_cells = _CELLS_PER_TASK * get_parallelism(key_sizes.sparkSession)
    num_cells = least(ceil(num_pairs / PAIRS_PER_TASK), lit(max_cells))
    grid_rows = least(ceil(sqrt(num_cells * col("_left") / col("_right"))), num_cells)
    grid_columns = ceil(least(num_cells / grid_rows, "_right"))
    return (
        key_sizes.filter(num_pairs > PAIRS_PER_TASK)
        .hint(
            "rebalance"
        )  # a sort may scan its input twice, so shuffle the few hot keys first
        .orderBy(num_pairs.desc())
        .limit(MOST_HOT_KEYS)
        .select(key, grid_rows.alias("_rows"), grid_columns.alias("_columns"))
    )


def _place(df: DataFrame, hashed: RowIdentity, hash_axis: str, every: str) -> DataFrame:
    """Hash each row to one salt on ``hash_axis`` and replicate it along the ``every`` axis."""
    return df.fillna(1, ["_rows", "_columns"]).select(
        "*",
        pmod(xxhash64(*hashed), f"{hash_axis}s").alias(hash_axis),
        explode(sequence(lit(0), col(f"{every}s") - 1)).alias(every),
    )
