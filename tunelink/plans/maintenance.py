"""Maintenance queries for the lookup and catalogue tables."""

from pyspark.sql import DataFrame, SparkSession

from tunelink.jobs import maintenance
from tunelink.operators import changes
from tunelink.plans.inputs import QueryInputs
from tunelink.scaling.scratch import create_scratch_dir


def lookup_usage_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge confirmed matches into the lookup's usage counts as a single batch."""
    inputs = QueryInputs(spark, data_dir)
    path = f"{output_dir or create_scratch_dir(spark)}/lookup_usage"
    batch_id = maintenance.compute_batch_id(inputs.stored_records)
    return maintenance.merge_usage(inputs.lookup, inputs.matches, batch_id, path)


def lookup_alias_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the title keys of labelled records into the lookup so they match in future runs."""
    inputs = QueryInputs(spark, data_dir)
    path = f"{output_dir or create_scratch_dir(spark)}/lookup_aliases"
    return maintenance.upsert_aliases(
        inputs.lookup, inputs.labelled, inputs.catalogue, path
    )


def lookup_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the lookup by appending missing keys derived from catalogue titles."""
    inputs = QueryInputs(spark, data_dir)
    path = f"{output_dir or create_scratch_dir(spark)}/lookup"
    return maintenance.backfill_lookup(inputs.lookup, inputs.catalogue, path)


def catalogue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the catalogue: inserts, updates, deletes and song code merges."""
    inputs = QueryInputs(spark, data_dir)
    path = f"{output_dir or create_scratch_dir(spark)}/catalogue"
    return maintenance.upsert_catalogue(inputs.catalogue, inputs.changes, path)


def rematch_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record IDs whose matched song changes after the change log is applied."""
    inputs = QueryInputs(spark, data_dir)
    updated_catalogue = changes.apply_catalogue_changes(
        inputs.catalogue, inputs.changes
    )
    return changes.find_changed_matches(
        inputs.records, inputs.lookup, inputs.catalogue, updated_catalogue
    )


def merged_code_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merge chain to its final song code so existing matches can be redirected."""
    inputs = QueryInputs(spark, data_dir)
    return changes.resolve_merged_codes(inputs.catalogue, inputs.changes)


def redirected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose song has since been merged, each with its final song code."""
    inputs = QueryInputs(spark, data_dir)
    return changes.redirect_matches(inputs.matches, inputs.catalogue, inputs.changes)
