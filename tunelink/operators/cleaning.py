"""Normalize the records, lookup, catalogue and known answers for comparison.

Every function accepts a table in its delivered or loaded layout, and is safe to apply twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    trim,
    when,
)

from tunelink import layouts
from tunelink.functions.codes import repair_digits, usage_number
from tunelink.functions.columns import with_column_once
from tunelink.functions.text import repair_text
from tunelink.functions.titles import KEY_STEPS
from tunelink.functions.writers import clean_writers, writer_chunks, writer_names
from tunelink.layouts import CATALOGUE_COLUMNS, IDENTIFIER, REPORTED_COLUMNS
from tunelink.scaling.joins import lookup_join

SONG_COLUMNS = ("song_code", "song_title", "song_writers")


def with_title_key(
    df: DataFrame,
    title_column: str = "input_title",
    key: str = "my_lookup_key",
    skipped_step: Column | None = None,
) -> DataFrame:
    """Add a title key derived from ``title_column``. Null titles give null keys; keys may be empty.

    ``skipped_step`` holds the number of the normalization step to skip for each row.
    """
    layouts.require_columns(df, [title_column], "the table")
    source_column = title_column
    for step in KEY_STEPS:
        result = step.apply(source_column)
        if skipped_step is not None:
            result = when(skipped_step == step.number, col(source_column)).otherwise(
                result
            )
        df = df.withColumn(key, result)
        source_column = key
    return with_column_once(df, key, col(key))


def trim_records(records: DataFrame) -> DataFrame:
    """Trim spaces from the reported columns and add the trimmed identifier as ``record_id``."""
    trimmed = {name: trim(name) for name in REPORTED_COLUMNS}
    return records.withColumns({"record_id": trim(IDENTIFIER), **trimmed})


def get_identified_records(records: DataFrame) -> DataFrame:
    """Return the trimmed records with a non-null identifier. An empty identifier is valid."""
    return trim_records(records.filter(col(IDENTIFIER).isNotNull()))


def get_keyed_records(records: DataFrame) -> DataFrame:
    """Return the identified records with their title key as ``lookup_key``."""
    return with_title_key(get_identified_records(records), key="lookup_key")


def count_records_per_key(records: DataFrame) -> DataFrame:
    """Count the ``records`` per title key, including those without an identifier."""
    with_title = records.filter(col("input_title").isNotNull())
    keyed = with_title_key(with_title, key="lookup_key")
    return keyed.groupBy("lookup_key").agg(count("*").alias("records"))


def repair_record_text(records: DataFrame) -> DataFrame:
    """Return each record's ``title``, ``writers`` and ``performers`` with mojibake repaired."""
    repaired = (
        repair_text(name).alias(name.removeprefix("input_"))
        for name in REPORTED_COLUMNS
    )
    return trim_records(records).select("line_no", *repaired)


def with_clean_writers(records: DataFrame) -> DataFrame:
    """Add ``clean_writers`` to trimmed records."""
    return records.withColumn("clean_writers", clean_writers("input_writers"))


def clean_record_writers(records: DataFrame) -> DataFrame:
    """Return each record's writers, cleaned for chunk matching, and the number of writer names."""
    cleaned = with_clean_writers(trim_records(records)).select(
        "line_no", "clean_writers"
    )
    name_count = array_size(writer_names("clean_writers"))
    return cleaned.withColumn("name_count", coalesce(name_count, lit(0)))


def repair_lookup(lookup: DataFrame) -> DataFrame:
    """Trim the lookup columns and restore letters replaced by digits in the keys and writers."""
    return layouts.LOOKUP.as_loaded(lookup).select(
        repair_digits(trim("lookup_key")).alias("lookup_key"),
        trim("lookup_song_code").alias("lookup_song_code"),
        repair_digits(trim("lookup_writers")).alias("lookup_writers"),
        trim("usage_count").alias("usage_count"),
    )


def get_lookup_entries(lookup: DataFrame) -> DataFrame:
    """Return the repaired lookup rows that have a key, with the nullable code as ``song_code``."""
    keyed = lookup.filter(col("lookup_key").isNotNull())
    return repair_lookup(keyed).withColumnRenamed("lookup_song_code", "song_code")


def get_known_keys(lookup: DataFrame) -> DataFrame:
    """Return the distinct keys of the repaired lookup."""
    return get_lookup_entries(lookup).select("lookup_key").distinct()


def get_lookup_pairs(lookup: DataFrame) -> DataFrame:
    """Return one row per repaired lookup key and code, with its maximum valid ``usage_count``."""
    max_usage = coalesce(F.max(usage_number("usage_count")), lit(0))
    return (
        get_lookup_entries(lookup)
        .filter(col("song_code").isNotNull())
        .groupBy("lookup_key", "song_code")
        .agg(max_usage.alias("usage_count"))
    )


def get_song_rows(catalogue: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the catalogue rows with a non-null code, trimmed and renamed to ``SONG_COLUMNS``."""
    columns = (
        trim(old).alias(new) for old, new in zip(CATALOGUE_COLUMNS, SONG_COLUMNS)
    )
    return catalogue.filter(col("database_song_code").isNotNull()).select(
        *columns, *extra_columns
    )


def get_song_codes(catalogue: DataFrame) -> DataFrame:
    """Return the distinct song codes in the catalogue."""
    return get_song_rows(catalogue).select("song_code").distinct()


def get_song_chunks(catalogue: DataFrame) -> DataFrame:
    """Return one row per song and writer ``chunk``, across all of the song's catalogue rows."""
    chunk = explode(writer_chunks("song_writers")).alias("chunk")
    return get_song_rows(catalogue).select("song_code", chunk).distinct()


def with_chunk_frequency(chunks: DataFrame) -> DataFrame:
    """Add each chunk's song count, ``songs_with_chunk``, to the output of ``get_song_chunks``."""
    frequency = chunks.groupBy("chunk").agg(count("*").alias("songs_with_chunk"))
    return lookup_join(chunks, frequency, "chunk")


def clean_answers(answers: DataFrame) -> DataFrame:
    """Return identified answers as trimmed ``record_id``, ``lookup_key_given`` and ``known_code``."""
    return (
        layouts.ANSWERS.as_delivered(answers)
        .filter(col(IDENTIFIER).isNotNull())
        .select(
            trim(IDENTIFIER).alias("record_id"),
            trim("lookup_key").alias("lookup_key_given"),
            trim("database_song_code").alias("known_code"),
        )
    )
