"""Approximate aggregations that shuffle mergeable sketches instead of the underlying rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tunelink.functions.columns import single_bit
from tunelink.operators.cleaning import get_known_keys, trim_records, with_title_key
from tunelink.operators.matching import has_song
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.scratch import materialize_with_count
from tunelink.scaling.totals import total, with_empty_groups

# 2**14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# Five keys per 64-bit word and five bits per key give a false positive rate of about 0.8%.
KEYS_PER_WORD = 5
BITS_PER_KEY = 5

_SKETCH_MERGE_GROUPS = 256


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct title keys and identifiers, per sender and overall."""
    metrics = {"distinct_keys": "lookup_key", "distinct_identifiers": "record_id"}

    def build_sketch(column: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        value_hash = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS)

    grain = explode(lit(["sender", "total"]))
    sketches = (
        with_title_key(trim_records(records), key="lookup_key")
        .groupBy("sender")
        .agg(
            count("*").alias("records"),
            *(build_sketch(c).alias(name) for name, c in metrics.items()),
        )
        .withColumn("grain", grain)
        .withColumn("sender", when(col("grain") == "sender", col("sender")))
    )
    estimates = (
        coalesce(hll_sketch_estimate(hll_union_agg(name, True)), lit(0)).alias(name)
        for name in metrics
    )
    return (
        with_empty_groups(sketches, grain=["total"])
        .groupBy("grain", "sender")
        .agg(total("records").alias("records"), *estimates)
    )


def estimate_hot_keys(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all title keys that account for at least ``min_share`` of the records with a title.

    Builds a frequent-items sketch per task in a single pass, then merges in two stages so that no
    task receives every sketch. Keys below half of ``min_share`` are never returned. Frequencies
    are never underestimated, and are overestimated by at most a tenth of ``min_share``.
    """
    max_items_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    keyed = with_title_key(
        records.filter(col("input_title").isNotNull()), key="lookup_key"
    )
    merge_group = pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS))
    return (
        keyed.withColumn("merger", merge_group)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(lookup_key, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would yield one.
        .groupBy(col("rows") > 0)
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("total_records"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_records"
        )
        .toDF("lookup_key", "estimated_records", "total_records")
        .filter(col("estimated_records") >= 0.9 * min_share * col("total_records"))
    )


def estimate_score_percentiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of writer score and title distance among each sender's candidates."""
    fractions = [percent / 100 for percent in percentiles]
    estimates = (
        percentile_approx(column, fractions, PERCENTILE_ACCURACY)
        for column in ("similarity", "distance")
    )
    points = arrays_zip(lit(list(percentiles)), *estimates)
    return (
        scored.filter(has_song())
        .groupBy("sender")
        .agg(count("*").alias("rows"), points.alias("points"))
        .select("sender", "rows", inline("points"))
        .toDF("sender", "candidates", "pct", "similarity", "distance")
        .select("sender", "pct", "candidates", "similarity", "distance")
    )


def build_key_bloom_filter(lookup: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of known keys as a table of 64-bit words (3.2 bytes per key).

    Each key sets its bits in a single word, so the filter is built by an aggregation and probed by
    a join, and never has to fit in memory on a single node.
    """
    key_hashes = get_known_keys(lookup).select(xxhash64("lookup_key").alias("digest"))
    key_hashes, num_keys = materialize_with_count(key_hashes)
    num_words = lit(num_keys // KEYS_PER_WORD + 1).cast("long")
    return (
        key_hashes.groupBy(pmod("digest", num_words).alias("word_no"))
        .agg(bit_or(_bloom_bitmask(col("digest"))).alias("bits"))
        .withColumn("words", num_words)
    )


def probe_key_bloom_filter(keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known`` by testing ``lookup_key`` against the filter, with no false negatives."""
    first_row = bloom_filter.select("words").first()
    key_hash = xxhash64("lookup_key")
    probes = keys.withColumn(
        "word_no", pmod(key_hash, lit(first_row.words if first_row else 1))
    )
    missing_bits = _bloom_bitmask(key_hash).bitwiseAND(bitwise_not("bits"))
    return lookup_join(
        probes, bloom_filter.select("word_no", "bits"), "word_no"
    ).select(
        *keys.columns, coalesce(missing_bits == 0, lit(False)).alias("maybe_known")
    )


def _bloom_bitmask(key_hash: Column) -> Column:
    bits = (single_bit(F.hash(key_hash, lit(seed))) for seed in range(BITS_PER_KEY))
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
