"""Queries for the end-to-end matching pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from tunelink.operators import cleaning, comparison, reports
from tunelink.operators.cleaning import SONG_COLUMNS
from tunelink.plans.inputs import QueryInputs
from tunelink.scaling.scratch import materialize

_CANDIDATE_COLUMNS = ("lookup_key", *SONG_COLUMNS)
_SCORE_COLUMNS = ("similarity", "distance")


def text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incorrectly decoded accents in each record's title, writers and performers."""
    return cleaning.repair_record_text(QueryInputs(spark, data_dir).records)


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's title key, the join key for the lookup table."""
    keyed = cleaning.with_title_key(QueryInputs(spark, data_dir).records)
    return keyed.select("line_no", "my_lookup_key")


def record_writer_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's writer names for comparison and count them."""
    return cleaning.clean_record_writers(QueryInputs(spark, data_dir).records)


def lookup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore letters in the lookup table that were exported as digits."""
    return cleaning.repair_lookup(QueryInputs(spark, data_dir).lookup)


def catalogue_writer_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the catalogue by writer name chunk, with the song count for each chunk."""
    chunks = materialize(
        cleaning.get_song_chunks(QueryInputs(spark, data_dir).catalogue)
    )
    return cleaning.with_chunk_frequency(chunks)


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate songs for each record's key; unmatched records get null song columns."""
    return QueryInputs(spark, data_dir).scored.select(
        "line_no", "record_id", *_CANDIDATE_COLUMNS
    )


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate with its writer similarity and title edit distance."""
    return QueryInputs(spark, data_dir).scored.select(
        "line_no", "record_id", *_CANDIDATE_COLUMNS, *_SCORE_COLUMNS
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best match per record ID, ranked by writer similarity, then title distance."""
    matches = QueryInputs(spark, data_dir).matches
    return matches.select(
        "record_id", "line_no", *_CANDIDATE_COLUMNS, *_SCORE_COLUMNS, "outcome"
    )


def matches_in_input_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the matches in input order so they can be aligned with the source rows."""
    inputs = QueryInputs(spark, data_dir)
    return reports.number_in_input_order(inputs.matches, inputs.stored_records)


def match_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best match per record ID in input order, with its computed and known keys."""
    inputs = QueryInputs(spark, data_dir)
    return comparison.match_and_compare(
        inputs.records, inputs.lookup, inputs.catalogue, inputs.answers
    )


def match_evaluation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each match's computed key and song agree with each of its known answers."""
    inputs = QueryInputs(spark, data_dir)
    return comparison.evaluation_flags(inputs.matches, inputs.answers)
