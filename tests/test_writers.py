"""Tests for cleaning, tokenizing and scoring writers. Names and mojibake samples are synthetic."""

from tests.support import evaluate_column_function
from tunelink.functions import writers

EXPECTED_SCORES = {
    ("John Smith,Robinson James", "JOHN SMITH"): 20999,
    ("John Smith,Robinson James", "ROBINSON JAMES"): 21399,
    ("John Smith,Robinson James", "ROBINSON JAMES/ANNA"): 21398,
    # Chunks are deduplicated and can match as substrings.
    ("Smithson", "SMITH/SMITH"): 10599,
    ("Julie AubÃ©", "AUBE J"): 10499,
    # Catalogue chunks keep their case and punctuation, so these do not match.
    ("Julie Aube", "AUBÃ© J"): 98,
    ("Tam O'Brel", "O'BREL T"): 98,
    ("Ann Lee", "ann lee"): 97,
    ("A", "NO/PE/NADA"): 96,
    ("X", "/".join(f"N{number}" for number in range(120))): -21,
    # An empty chunk list scores higher than null writers.
    ("X", "A B"): 99,
    ("X", ""): 99,
    (None, "AB"): 0,
    ("AB", None): 0,
}


def test_writer_similarity(spark):
    def score(reported, credited):
        cleaned = writers.clean_writers(reported)
        chunks = writers.writer_chunks(credited)
        return writers.writer_similarity(cleaned, chunks)

    assert (
        dict(
            zip(
                EXPECTED_SCORES,
                evaluate_column_function(spark, score, *zip(*EXPECTED_SCORES)),
            )
        )
        == EXPECTED_SCORES
    )


def test_clean_writers_returns_only_uppercase_letters_spaces_and_commas(spark):
    reported = ["Ann Lee,Jo  Weiß", "J. O'Brel; NoÃ«l 3", "Иван", None]
    cleaned = ["ANN LEE,JO  WEISS", "J OBREL NOEL ", "", None]
    assert evaluate_column_function(spark, writers.clean_writers, reported) == cleaned


def test_writer_names_and_words_drop_duplicates_and_empty_strings(spark):
    cleaned = [" ANN  LEE , ANN LEE,,JO LEE ", "", None]
    assert evaluate_column_function(spark, writers.writer_names, cleaned) == [
        ["ANN LEE", "JO LEE"],
        [],
        None,
    ]
    assert evaluate_column_function(spark, writers.writer_words, cleaned) == [
        ["ANN", "LEE", "JO"],
        [],
        None,
    ]


def test_writer_chunks_exclude_initials(spark):
    credited = ["O'BREL T/VOSK-MAIR J/VOSK A", "Ã© 🎵/B", None]
    chunks = [["O'BREL", "VOSK", "MAIR"], [], None]
    assert evaluate_column_function(spark, writers.writer_chunks, credited) == chunks


def test_writer_credits_are_uppercase_full_names(spark):
    credited = [" Vosk A / VOSK A//Mair-Lee J ", "/", None]
    assert evaluate_column_function(spark, writers.writer_credits, credited) == [
        ["VOSK A", "MAIR-LEE J"],
        [],
        None,
    ]


def test_name_words_match_across_reported_and_catalogue_formats(spark):
    words = evaluate_column_function(
        spark, writers.name_words, ["T. O'Brel,Jo Vosk", "O'BREL T/Vosk J"]
    )
    assert words == [["OBREL", "VOSK"], ["OBREL", "VOSK"]]
