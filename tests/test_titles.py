"""Tests for title keys and title distance. The mojibake samples are synthetic."""

import random
import re

import pytest

from tests.support import evaluate_column_function, make_df
from tunelink import MissingColumnsError, with_title_key
from tunelink.functions.titles import plain_title, title_distance

EXPECTED_KEYS = {
    # Full titles.
    "Jekyll & Hyde": "JEKYL&HYDE",
    "Singing Om": "SINGINOM",
    "N'importe quel gars": "NIMPORTEQUELGAR",
    "Romeo And Juliet (Love Theme)": "ROMEO&JULIET",
    "Tooth Fairy": "TOOTHFAIRY",
    "Electric Blues / Old Fashioned Melody": "ELECTRICBLUESOLDFASHIONED",
    # Mojibake is repaired; correctly decoded accented letters are dropped.
    "CafÃ© del Mar": "CAFEDELMAR",
    "Café": "CAF",
    # Bracketed text is stripped up to the first closing bracket, even across lines.
    "Live [Remix] (feat. X)": "LIVE",
    "Nested (a (b) c)": "NESTEDC",
    "Open (unclosed": "OPENUNCLOSED",
    "Two (line\nnote) Words": "TWOWORD",
    "[a (b] c) d]e": "E",
    "(x)\tA Song": "SONG",
    # The -ing suffix is shortened to -in only in ASCII words.
    "King of the Ring": "KINOFRIN",
    "Singer": "SINGER",
    "éing ingé": "INGING",
    "𠀀ing ing𠀀 🎵ing": "INGINGIN",
    "ing-ing": "ININ",
    # Articles are stripped, some only at the start of the title.
    "The The Band": "BAND",
    "Bathe The Dog": "BATHEDOG",
    "THE DOG": "THEDOG",
    "A Day in a Life": "DAYINLIFE",
    "Give A Little": "GIVELITLE",
    "x a a y": "XAY",
    "Il Mondo": "MONDO",
    "Ein Tag": "TAG",
    "Un mundo de zurdos": "MUNDODEZURDO",
    "La Isla La Bonita": "ISLABONITA",
    "El Paso El Paso": "PASOELPASO",
    "La El Sol": "SOL",
    "El Un Sol": "UNSOL",
    "Das Boot": "BOOT",
    "St. Louis Blues": "LOUISBLUE",
    # Conjunctions.
    "Salt and Pepper": "SALT&PEPER",
    "Grand And Final": "GRAND&FINAL",
    "Rock 'n' Roll": "ROCK&ROL",
    "Rock n' Roll": "ROCK&ROL",
    # Suffixes and spelling variants.
    "Vive les": "VIVE",
    "Kiss": "KIS",
    "Cats\u0085": "CATS",
    "Symphony Part 2": "SYMPHONYPT2",
    "Realize": "REALISE",
    # Case, repeated letters and allowed characters.
    "straße": "STRASE",
    "Aaaa Uuuu Eeee Iiii Oooo": "AUEEEEIIIIOOOO",
    "Z Z Top": "ZZTOP",
    "ABBA BANDAA 1100": "ABABANDA1100",
    "Mr.\tTab ": "MRTAB",
    # Long titles are not truncated before normalization.
    "(" + "x" * 20_000 + ") Late Start": "LATESTART",
    # Titles that normalize to an empty key, and empty or null input.
    "(all gone)": "",
    "Песня": "",
    "": "",
    None: None,
}


def compute_title_keys(spark, titles):
    df = make_df(spark, "input_title string", [(title,) for title in titles])
    return dict(with_title_key(df).collect())


@pytest.fixture(scope="module")
def computed_keys(spark):
    return compute_title_keys(spark, EXPECTED_KEYS)


@pytest.mark.parametrize("title", EXPECTED_KEYS, ids=lambda title: repr(title)[:40])
def test_title_key(computed_keys, title):
    assert computed_keys[title] == EXPECTED_KEYS[title]


def test_keys_respect_max_length_and_allowed_characters(spark):
    rng = random.Random(1)
    titles = [
        "".join(rng.choices("aAsSßé🎵09&([)] \t\n'.", k=n % 80)) for n in range(800)
    ]
    assert all(
        re.fullmatch("[A-Z0-9&]{0,25}", key)
        for key in compute_title_keys(spark, titles).values()
    )


def test_with_title_key_accepts_custom_column_names(spark):
    df = make_df(spark, "plays int, name string", [(3, "Night Rains")])
    assert with_title_key(df, "name", "key").first().asDict() == {
        "plays": 3,
        "name": "Night Rains",
        "key": "NIGHTRAIN",
    }


def test_missing_title_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="input_title"):
        with_title_key(spark.range(1))


def test_title_distance_counts_code_points_and_is_case_sensitive(spark):
    left_titles = ["Jekyll & Hyde", "é🎵", "a" * 1200, "", None, "x"]
    right_titles = ["JEKYL HIDE", "e🎶", "b", "", "x", None]
    assert evaluate_column_function(
        spark, title_distance, left_titles, right_titles
    ) == [10, 2, 1200, 0, 999, 999]


def test_plain_title_uppercases_strips_annotations_and_keeps_non_latin_text(spark):
    titles = ["Don't Stop (Live)", "(Untitled)", "Песня 2 [demo", None]
    assert evaluate_column_function(spark, plain_title, titles) == [
        "DONT STOP",
        "UNTITLED",
        "ПЕСНЯ 2",
        None,
    ]
