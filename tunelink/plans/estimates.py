"""Approximate queries with stated error bounds, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tunelink.operators import rescue, sketches
from tunelink.operators.cleaning import count_records_per_key
from tunelink.plans.inputs import QueryInputs
from tunelink.scaling.scratch import create_scratch_dir
from tunelink.sources.tables import overwrite_table


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct title key and record ID counts per sender and overall, to within 5%."""
    return sketches.estimate_distinct_counts(QueryInputs(spark, data_dir).records)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate writer score and title distance quantiles for each sender's candidates."""
    return sketches.estimate_score_percentiles(QueryInputs(spark, data_dir).scored)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title keys frequent enough to cause data skew in matching, with estimated counts."""
    return sketches.estimate_hot_keys(QueryInputs(spark, data_dir).records)


def approx_similar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys with high trigram similarity to an unknown key; a few may be missed."""
    inputs = QueryInputs(spark, data_dir)
    return rescue.similar_keys(
        rescue.unknown_keys(inputs.records, inputs.lookup), inputs.lookup
    )


def approx_key_prefilter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Check title keys against a Bloom filter of the lookup keys, with no false negatives.

    The filter is saved as ``key_summary``. If ``saved_dir`` is set, it is loaded from there instead.
    """
    inputs = QueryInputs(spark, data_dir)
    if saved_dir:
        bloom_filter = spark.read.parquet(f"{saved_dir}/key_summary")
    else:
        path = f"{output_dir or create_scratch_dir(spark)}/key_summary"
        bloom_filter = overwrite_table(
            sketches.build_key_bloom_filter(inputs.lookup), path
        )
    return sketches.probe_key_bloom_filter(
        count_records_per_key(inputs.records), bloom_filter
    )
