"""Reports on match outcomes, song usage and writer usage."""

from pyspark.sql import DataFrame, SparkSession

from tunelink.operators import reports
from tunelink.plans.inputs import QueryInputs


def match_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match outcomes by sender and month, with sender subtotals and a grand total."""
    return reports.build_outcome_report(QueryInputs(spark, data_dir).matches)


def unknown_key_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank title keys missing from the lookup by the number of records they would resolve."""
    return reports.rank_unknown_keys(QueryInputs(spark, data_dir).matches)


def song_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched records per song and month, and rank the songs within each month."""
    return reports.compute_song_usage(QueryInputs(spark, data_dir).matches)


def writer_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage per writer, splitting each match equally among the song's credited writers."""
    return reports.compute_writer_shares(QueryInputs(spark, data_dir).matches)


def writer_credit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writers reported by senders but not credited in the song's catalogue entry."""
    return reports.find_credit_gaps(QueryInputs(spark, data_dir).matches)
