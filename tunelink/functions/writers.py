"""Tokenization and similarity scoring for writer lists.

Senders use the format ``First Last,First Last``; the catalogue uses ``LAST F/LAST F``. The two are
intentionally normalized differently: reported writers are uppercased and stripped of punctuation,
while catalogue chunks (name tokens) keep their case and punctuation. A chunk such as ``O'BREL``
therefore never matches.
"""

from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    contains,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    trim,
    upper,
    when,
)

from tunelink.functions.columns import column_function
from tunelink.functions.text import repair_text

# Writer score weights. For example, 21398 encodes 2 matched chunks, 13 matched letters and
# 98, the base score of 99 minus one unmatched chunk.
BASE_SCORE = 99
MATCHED_CHUNK_SCORE = 10000
MATCHED_LETTER_SCORE = 100
UNMATCHED_CHUNK_SCORE = -1
UNKNOWN_WRITERS_SCORE = 0


def _split_distinct(text: Column, separator: str) -> Column:
    return array_remove(array_distinct(split(text, separator)), "")


@column_function
def clean_writers(reported: Column) -> Column:
    """Repair and uppercase reported writers for matching, keeping only A-Z, spaces and commas."""
    return regexp_replace(upper(repair_text(reported)), f"[^{ascii_uppercase} ,]", "")


@column_function
def writer_names(cleaned: Column) -> Column:
    """Split cleaned writers on commas into distinct names with normalized whitespace."""
    return _split_distinct(regexp_replace(trim(cleaned), " +", " "), " ?, ?")


@column_function
def writer_words(cleaned: Column) -> Column:
    """Split cleaned writers into distinct words."""
    return _split_distinct(cleaned, "[ ,]")


@column_function
def writer_chunks(credited: Column) -> Column:
    """Extract distinct name tokens from catalogue writers, excluding initials."""
    return array_distinct(
        regexp_extract_all(repair_text(credited), lit("[^-/ ]{2,}"), 0)
    )


@column_function
def writer_credits(credited: Column) -> Column:
    """Split catalogue writers on slashes into distinct uppercase names."""
    return _split_distinct(trim(upper(repair_text(credited))), " */ *")


@column_function
def writer_similarity(cleaned: Column, chunks: Column) -> Column:
    """Score a song's writer chunks against a record's cleaned writers.

    Chunks are matched as substrings, including inside longer words. Scores rank by most matched
    chunks, then by total matched length, then by fewest unmatched chunks.
    """
    matched_chunks = F.filter(chunks, lambda chunk: contains(cleaned, chunk))
    match_score = aggregate(
        matched_chunks,
        lit(0),
        lambda acc, chunk: acc
        + length(chunk) * MATCHED_LETTER_SCORE
        + (MATCHED_CHUNK_SCORE - UNMATCHED_CHUNK_SCORE),
    )
    score = match_score + size(chunks) * UNMATCHED_CHUNK_SCORE + BASE_SCORE
    return when(cleaned.isNull() | chunks.isNull(), UNKNOWN_WRITERS_SCORE).otherwise(
        score
    )


@column_function
def name_words(writers: Column) -> Column:
    """Extract distinct words of three or more letters from reported or catalogue writers.

    Both sources are normalized the same way, so mixed case and apostrophes do not prevent a match.
    """
    normalized = regexp_replace(
        upper(repair_text(writers)), f"[^-{ascii_uppercase} ,;/.&]", ""
    )
    return array_distinct(regexp_extract_all(normalized, lit("[A-Z]{3,}"), 0))


@column_function
def performing_acts(performers: Column) -> Column:
    """Split performers on commas into distinct uppercase acts, preserving digits and all scripts."""
    return _split_distinct(trim(upper(repair_text(performers))), " *, *")
