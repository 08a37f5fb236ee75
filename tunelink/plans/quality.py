"""Data quality queries that validate, profile and audit the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tunelink.jobs.routing import quarantine_records
from tunelink.operators import evaluation, quality
from tunelink.operators.cleaning import trim_records
from tunelink.plans.inputs import QueryInputs
from tunelink.scaling.scratch import create_scratch_dir
from tunelink.scaling.sizing import spread

PROFILED_TABLES = ("input_records", "lookup_keys", "song_catalogue", "known_answers")


def record_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records that cannot be matched reliably and return them with the reason."""
    records = QueryInputs(spark, data_dir).records
    quarantined = quarantine_records(records, output_dir or create_scratch_dir(spark))
    return trim_records(quarantined).select(
        "line_no", "record_id", "input_title", "reason"
    )


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank, padded and non-ASCII values in each text column of the four inputs."""
    inputs = QueryInputs(spark, data_dir)
    return quality.profile_columns(
        {name: spread(inputs.read(name)) for name in PROFILED_TABLES}
    )


def unrepaired_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-ASCII characters left after text repair, to identify missing repair rules."""
    return quality.count_unrepaired_characters(QueryInputs(spark, data_dir).records)


def repeated_identifier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate record IDs; matching keeps only one record per ID."""
    return quality.audit_duplicate_identifiers(
        QueryInputs(spark, data_dir).stored_records
    )


def song_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lookup and catalogue for orphaned, unreachable, conflicting and colliding codes."""
    inputs = QueryInputs(spark, data_dir)
    return quality.audit_song_codes(inputs.lookup, inputs.catalogue)


def known_answer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit known answers for duplicates, conflicts, missing records and uncatalogued songs."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.audit_answers(
        inputs.answers, inputs.stored_records, inputs.catalogue
    )
