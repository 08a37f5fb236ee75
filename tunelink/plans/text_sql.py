"""Text normalization rules as DuckDB expressions, for the reference SQL used in tests."""

import string

from tunelink.functions.codes import CORRUPTED_CODE_LETTERS
from tunelink.functions.text import MOJIBAKE_BY_LETTER
from tunelink.functions.titles import ARTICLES, CONJUNCTIONS, ENDINGS, SPELLINGS

_TRIM_RULE = (r"^[\x00-\x20]+|[\x00-\x20]+$", "")
# Without lookaround, a match consumes the delimiter before the next word, so this rule runs twice.
_ING_SUFFIX_RULE = (r"(^|[^\pL\pM\p{Nd}_])(\w*in)g($|[^\pL\pM\p{Nd}_])", r"\1\2\3")
_ANCHORS = {"anywhere": r"\Q{}\E", "start": r"^\Q{}\E", "end": r"\Q{}\E$"}

# (pattern, replacement) pairs for the regex-based title key steps, by step number.
_KEY_REPLACEMENTS = {
    1: [
        ("|".join(variants), letter) for letter, variants in MOJIBAKE_BY_LETTER.items()
    ],
    2: [(r"(?s)\(.*?\)", ""), _TRIM_RULE, (r"(?s)\[.*?\]", ""), _TRIM_RULE],
    3: [_ING_SUFFIX_RULE, _ING_SUFFIX_RULE],
    **{
        step: [
            (_ANCHORS[anchor].format(text), replacement)
            for text, replacement, anchor in rules
        ]
        for step, rules in {
            4: ARTICLES,
            5: CONJUNCTIONS,
            6: ENDINGS,
            7: SPELLINGS,
        }.items()
    },
    9: [
        (f"{letter}{letter}+", letter)
        for letter in string.ascii_uppercase
        if letter not in "EIO"
    ],
    10: [("[^A-Z0-9&]", "")],
    11: [("^(.{25}).+", r"\1")],
}


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    escaped_pattern = pattern.replace("'", "''")
    return f"regexp_replace({text}, '{escaped_pattern}', '{replacement}', 'g')"


def trimmed(text: str) -> str:
    return f"trim({text}, ' ')"


def repaired(text: str) -> str:
    for pattern, letter in _KEY_REPLACEMENTS[1]:
        text = _regexp_replace(text, pattern, letter)
    return text


def upper(text: str) -> str:
    """Uppercase ``text``, expanding sharp s first because DuckDB maps characters one-to-one."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def title_key(text: str, skipped_step: int | None = None) -> str:
    for step in range(1, 12):
        if step == 8:
            text = upper(text)
        elif step != skipped_step:
            for pattern, replacement in _KEY_REPLACEMENTS[step]:
                text = _regexp_replace(text, pattern, replacement)
    return text


def clean_writers(writers: str) -> str:
    return _regexp_replace(upper(repaired(writers)), "[^A-Z ,]", "")


def writer_names(cleaned: str) -> str:
    name = trimmed(_regexp_replace("piece", " +", " "))
    return f"list_distinct([{name} FOR piece IN string_split({cleaned}, ',') IF {name} <> ''])"


def writer_chunks(writers: str) -> str:
    tokens = f"regexp_split_to_array({repaired(writers)}, '[-/ ]')"
    return f"list_distinct([piece FOR piece IN {tokens} IF length(piece) >= 2])"


def writer_credits(writers: str) -> str:
    raw_credits = f"string_split({upper(repaired(writers))}, '/')"
    credit = trimmed("piece")
    return f"list_distinct([{credit} FOR piece IN {raw_credits} IF {credit} <> ''])"


def repaired_digits(text: str) -> str:
    for digits, letters in CORRUPTED_CODE_LETTERS.items():
        text = _regexp_replace(text, digits, letters)
    return text


def short_code(code: str) -> str:
    return f"ltrim(regexp_replace({code}, '^1', ''), '0')"


def edit_distance(left: str, right: str) -> str:
    """Build an expression for the Levenshtein distance in code points.

    DuckDB counts bytes, so non-ASCII strings are re-encoded with one byte per character. Characters
    that occur in only one string never match, so they share a placeholder code. That leaves room
    for 125 characters common to both strings.
    """

    def encode_ascii(text: str, placeholder_code: int) -> str:
        code = f"coalesce(list_position(shared, letter), {placeholder_code})"
        return f"coalesce(array_to_string([chr({code}) FOR letter IN {_split_characters(text)}], ''), '')"

    return f"""CASE
        WHEN {left} IS NULL OR {right} IS NULL THEN NULL
        WHEN strlen({left} || {right}) = length({left} || {right}) THEN levenshtein({left}, {right})
        ELSE [levenshtein({encode_ascii(left, 126)}, {encode_ascii(right, 127)})
              FOR shared IN [list_intersect({_split_characters(left)}, {_split_characters(right)})]][1]
        END::INT"""


def one_edit_apart(left: str, right: str) -> str:
    """Build a predicate that checks for an edit distance of exactly 1.

    Assumes strings of five or more characters, where a single edit leaves either the first two or
    the last two characters unchanged.
    """
    return f"""CASE WHEN left({left}, 2) = left({right}, 2) OR right({left}, 2) = right({right}, 2)
        THEN {edit_distance(left, right)} = 1 ELSE false END"""


def _split_characters(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s).')"
