"""Queries for duplicate songs, writer spelling variants and unregistered songs."""

from pyspark.sql import DataFrame, SparkSession

from tunelink.operators import duplicates
from tunelink.operators.spellings import find_spelling_variants
from tunelink.plans.inputs import QueryInputs


def duplicate_song_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate song pairs by shared lookup key and writer overlap."""
    inputs = QueryInputs(spark, data_dir)
    return duplicates.duplicate_pairs(inputs.lookup, inputs.catalogue)


def duplicate_song_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster song codes into the connected components of the duplicate pairs."""
    inputs = QueryInputs(spark, data_dir)
    return duplicates.cluster_duplicate_songs(inputs.lookup, inputs.catalogue)


def writer_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: catalogue writer names one edit apart that share a co-writer."""
    return find_spelling_variants(QueryInputs(spark, data_dir).catalogue)


def new_song_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records with unknown keys into proposed songs by similar keys and shared writers."""
    return duplicates.propose_new_songs(QueryInputs(spark, data_dir).matches)
