"""Queries for validating, loading and matching delivered files."""

from pyspark.sql import DataFrame, SparkSession

from tunelink import layouts
from tunelink.jobs.deliveries import load_files, match_new_files
from tunelink.plans.inputs import QueryInputs
from tunelink.scaling.scratch import create_scratch_dir
from tunelink.sources.deliveries import find_lossy_type_inference, validate_files


def _load(
    spark: SparkSession, data_dir: str, layout: layouts.Layout, output_dir: str | None
) -> DataFrame:
    lines = QueryInputs(spark, data_dir).delivery_lines
    return load_files(lines, layout, output_dir or create_scratch_dir(spark))


def load_record_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered record files, in any column order, into one table of trimmed strings."""
    return _load(spark, data_dir, layouts.RECORDS, output_dir)


def load_lookup_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered lookup files into one table, renaming the code and writer columns."""
    return _load(spark, data_dir, layouts.LOOKUP, output_dir)


def load_catalogue_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered catalogue files into one table, preserving leading zeros in codes."""
    return _load(spark, data_dir, layouts.CATALOGUE, output_dir)


def load_answer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered answer files, reading the song code from the unnamed sixth column."""
    return _load(spark, data_dir, layouts.ANSWERS, output_dir)


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered file for its required columns and count its malformed lines."""
    return validate_files(QueryInputs(spark, data_dir).delivery_lines)


def numeric_inference_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that schema inference would read as integers, and the resulting data loss."""
    return find_lossy_type_inference(QueryInputs(spark, data_dir).delivery_lines)


def match_new_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match record files not fully processed by earlier runs into a persistent match table."""
    inputs = QueryInputs(spark, data_dir)
    return match_new_files(
        inputs.delivery_lines, inputs.index, output_dir or create_scratch_dir(spark)
    )
