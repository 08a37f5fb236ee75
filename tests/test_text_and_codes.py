"""Tests for mojibake and digit repair, short codes and score levels, using synthetic text."""

from itertools import product

from pyspark.sql.functions import col

from tests.support import evaluate_column_function, collect_rows, make_df
from tunelink.functions.codes import repair_digits, short_code, usage_number
from tunelink.functions.scores import level_distance, level_similarity, score_level
from tunelink.functions.text import MOJIBAKE_BY_LETTER, ngrams, repair_text


def to_mojibake(text):
    return text.encode("utf-8").decode("latin-1")


def test_repair_text_replaces_mojibake_with_ascii_letters(spark):
    corrupted = [to_mojibake("àäáéèıíöóüçğ"), to_mojibake("©«±"), "ä©«¨±¶³¼§"]
    assert evaluate_column_function(spark, repair_text, corrupted) == [
        "aaaeeiiooucg",
        "eei",
        "aeeeioouc",
    ]


def test_repair_text_preserves_other_text(spark):
    valid = ["plain", "é í e\u0301", "Ã ", "🎵", "", None]
    assert evaluate_column_function(spark, repair_text, valid) == valid


def test_repair_text_is_idempotent(spark):
    alphabet = sorted(set("".join(sum(MOJIBAKE_BY_LETTER.values(), ()))))
    repaired = evaluate_column_function(
        spark, repair_text, ["".join(chars) for chars in product(alphabet, repeat=3)]
    )
    assert evaluate_column_function(spark, repair_text, repaired) == repaired


def test_repair_digits_also_rewrites_valid_numbers(spark):
    values = ["DA04E", "2004", "030405060", "0107", None]
    assert evaluate_column_function(spark, repair_digits, values) == [
        "DANCE",
        "20NC",
        "PMNCREOC0",
        "0107",
        None,
    ]


def test_short_code_strips_single_leading_one_then_zeros(spark):
    codes = ["1000456", "0078", "11", "100", "0101", None]
    assert evaluate_column_function(spark, short_code, codes) == [
        "456",
        "78",
        "1",
        "",
        "101",
        None,
    ]


def test_usage_number_parses_only_plain_digits(spark):
    counts = [
        "000012",
        "9" * 18,
        "9" * 19,
        "n/a",
        "-1",
        "12.0",
        "1,204",
        "7\n",
        "",
        None,
    ]
    assert evaluate_column_function(spark, usage_number, counts) == [
        12,
        10**18 - 1,
        *[None] * 8,
    ]


def test_ngrams_are_distinct_and_empty_for_short_text(spark):
    trigrams = evaluate_column_function(
        spark, lambda name: ngrams(col(name), 3), ["ABABA", "AB", "", None]
    )
    assert trigrams == [["ABA", "BAB"], [], [], []]


def test_score_level_sorts_best_first_and_round_trips(spark):
    best_first = list(product([2**31 - 1, 10499, 0, -21], [0, 999, 2**31 - 1]))
    scores = make_df(spark, "similarity int, distance int", best_first[::-1])
    levels = scores.select(
        score_level("similarity", "distance").alias("level")
    ).orderBy("level")
    assert (
        collect_rows(levels.select(level_similarity("level"), level_distance("level")))
        == best_first
    )
