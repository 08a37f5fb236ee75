"""Queries that evaluate match quality and compare alternative matching rules."""

from pyspark.sql import DataFrame, SparkSession

from tunelink.operators import evaluation, tuning
from tunelink.plans.inputs import QueryInputs


def match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per sender against the known answers."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.compute_accuracy_by_sender(
        inputs.labelled_matches, inputs.answers
    )


def match_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incorrect or missed match by the stage that eliminated the correct song."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.classify_match_errors(
        inputs.labelled_keyed, inputs.index, inputs.catalogue
    )


def similarity_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve over writer scores, for choosing a threshold."""
    return evaluation.compute_threshold_curve(
        QueryInputs(spark, data_dir).labelled_matches
    )


def right_song_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@k from the rank of the correct song among each record's candidates."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.compute_recall_at_k(inputs.labelled_keyed, inputs.index)


def ranking_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard ranking with title-first, case-insensitive and usage-based rankings."""
    inputs = QueryInputs(spark, data_dir)
    return tuning.compare_rankings(inputs.labelled_keyed, inputs.index, inputs.lookup)


def key_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each title-cleaning step affects agreement between computed and known keys."""
    return tuning.ablate_key_steps(QueryInputs(spark, data_dir).answers)


def key_length_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between candidate volume and recall for shorter title keys."""
    inputs = QueryInputs(spark, data_dir)
    return tuning.evaluate_key_lengths(inputs.records, inputs.lookup, inputs.answers)


def lookup_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that gain or lose a lookup key match because of the digit repair."""
    inputs = QueryInputs(spark, data_dir)
    return tuning.measure_digit_repair_impact(inputs.records, inputs.lookup)


def key_block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, titles and candidates per title key to find the most expensive blocks."""
    inputs = QueryInputs(spark, data_dir)
    return tuning.compute_block_sizes(inputs.records, inputs.lookup, inputs.catalogue)
