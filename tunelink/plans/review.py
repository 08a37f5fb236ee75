"""Queries that build work lists for manual review of matches."""

from pyspark.sql import DataFrame, SparkSession

from tunelink.jobs.routing import route_matches
from tunelink.operators import review
from tunelink.plans.inputs import QueryInputs
from tunelink.scaling.scratch import create_scratch_dir


def tied_best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs tied for a record's best match on writer similarity and title distance."""
    inputs = QueryInputs(spark, data_dir)
    return review.tied_songs(inputs.records, inputs.index)


def match_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each match to automatic acceptance, manual review or the unmatched output."""
    inputs = QueryInputs(spark, data_dir)
    return route_matches(
        inputs.records, inputs.index, output_dir or create_scratch_dir(spark)
    )


def review_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three distinct songs for each record ID."""
    inputs = QueryInputs(spark, data_dir)
    return review.build_shortlists(inputs.records, inputs.index)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of unlabelled matches, stratified by sender and outcome."""
    inputs = QueryInputs(spark, data_dir)
    return review.draw_stratified_sample(inputs.matches, inputs.answers)
