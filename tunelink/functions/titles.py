"""Title key normalization steps and title edit distance.

A title key is a normalized title, with differences in brackets, articles, repeated letters,
punctuation and case removed. It is the blocking key: a record is only compared with the songs
listed under its key.
"""

import operator
import re
import string
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    levenshtein,
    lit,
    regexp_replace,
    replace,
    substring,
    trim,
    upper,
    when,
)

from tunelink.functions.columns import column_function
from tunelink.functions.text import repair_text

KEY_ALPHABET = string.ascii_uppercase + string.digits + "&"
KEY_LENGTH = 25
UNKNOWN_DISTANCE = 999


class Rewrite(NamedTuple):
    """A case-sensitive, single-pass replacement of literal text."""

    text: str
    replacement: str = ""
    at: Literal["anywhere", "start", "end"] = "anywhere"

    def matches(self, title: Column) -> Column:
        predicates = {
            "anywhere": title.contains,
            "start": title.startswith,
            "end": title.endswith,
        }
        return predicates[self.at](self.text)

    def apply(self, title: Column) -> Column:
        if self.at == "anywhere":
            return replace(title, lit(self.text), lit(self.replacement))
        template = r"\A{}" if self.at == "start" else r"{}\z"
        return regexp_replace(
            title, template.format(re.escape(self.text)), self.replacement
        )


# Stop words and spelling variants that lookup keys remove or normalize. Rewrites are applied in
# sequence, so their order is part of the key format.
ARTICLES = (
    Rewrite("The "),
    Rewrite(" the ", " "),
    Rewrite("A ", at="start"),
    Rewrite(" A ", " "),
    Rewrite(" a ", " "),
    Rewrite("Il ", at="start"),
    Rewrite("Ein ", at="start"),
    Rewrite("Un ", at="start"),
    Rewrite("La "),
    Rewrite("El ", at="start"),
    Rewrite("Das ", at="start"),
    Rewrite("St. "),
)
CONJUNCTIONS = (
    Rewrite(" and ", "&"),
    Rewrite("And ", "&"),
    Rewrite(" 'n' ", "&"),
    Rewrite(" n' ", "&"),
)
ENDINGS = (Rewrite(" les", at="end"), Rewrite("s", at="end"))
SPELLINGS = (Rewrite(" Part ", "PT"), Rewrite("lize", "lise"))

_BRACKETED_SPANS = (r"\([^)]*+\)", r"\[[^\]]*+\]")
_SPACE_AND_CONTROLS = "".join(map(chr, range(ord(" "), -1, -1)))
# Match the word boundary explicitly: \b treats accented letters differently across Java versions,
# and a lookbehind would see only half of the surrogate pair for a letter above U+FFFF.
_WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"
_ING_SUFFIX_PATTERN = rf"((?:\A|[^{_WORD_CHARACTERS}])\w*in)g(?![{_WORD_CHARACTERS}])"
# These two patterns enumerate their characters, which Java matches several times faster than ranges.
_REPEATED_LETTER_PATTERN = rf"([{re.sub('[EIO]', '', string.ascii_uppercase)}])(?=\1)"
_NON_KEY_CHARACTER_PATTERN = f"[^{KEY_ALPHABET}]"


def _make_rewriter(rewrites: Sequence[Rewrite]) -> Callable[..., Column]:
    @column_function
    def apply_rewrites(title: Column) -> Column:
        has_match = reduce(
            operator.or_, (rewrite.matches(title) for rewrite in rewrites)
        )
        rewritten = reduce(lambda text, rewrite: rewrite.apply(text), rewrites, title)
        return when(has_match, rewritten).otherwise(title)

    return apply_rewrites


def _strip(title: Column) -> Column:
    return btrim(title, lit(_SPACE_AND_CONTROLS))


@column_function
def _drop_brackets(title: Column) -> Column:
    stripped = title
    for pattern in _BRACKETED_SPANS:
        stripped = _strip(regexp_replace(stripped, pattern, ""))
    return when(title.contains(")") | title.contains("]"), stripped).otherwise(
        _strip(title)
    )


@column_function
def _shorten_ing(title: Column) -> Column:
    shortened = regexp_replace(title, _ING_SUFFIX_PATTERN, "$1")
    return when(title.contains("ing"), shortened).otherwise(title)


class KeyStep(NamedTuple):
    """A numbered step in the title key normalization pipeline.

    Most steps run a cheap check before applying, so they reference their input several times. A step
    therefore takes a column name, to avoid duplicating the previous step's expression.
    """

    number: int
    purpose: str
    apply: Callable[[str], Column]


KEY_STEPS = (
    KeyStep(1, "repair misread accents", repair_text),
    KeyStep(2, "drop bracketed text", _drop_brackets),
    KeyStep(3, "shorten -ing to -in", _shorten_ing),
    KeyStep(4, "drop articles", _make_rewriter(ARTICLES)),
    KeyStep(5, "write conjunctions as &", _make_rewriter(CONJUNCTIONS)),
    KeyStep(6, "drop plural endings", _make_rewriter(ENDINGS)),
    KeyStep(7, "unify spellings", _make_rewriter(SPELLINGS)),
    KeyStep(8, "upper-case", upper),
    KeyStep(
        9, "undouble letters", lambda t: regexp_replace(t, _REPEATED_LETTER_PATTERN, "")
    ),
    KeyStep(
        10,
        "keep A-Z, 0-9 and &",
        lambda t: regexp_replace(t, _NON_KEY_CHARACTER_PATTERN, ""),
    ),
    KeyStep(11, "cut to the key length", lambda t: substring(t, 1, KEY_LENGTH)),
)


@column_function
def title_distance(title: Column, other: Column) -> Column:
    """Return the case-sensitive edit distance in code points, or ``UNKNOWN_DISTANCE`` for a null title."""
    return coalesce(levenshtein(title, other), lit(UNKNOWN_DISTANCE))


@column_function
def plain_title(title: Column) -> Column:
    """Normalize a title to uppercase alphanumeric words, dropping bracketed qualifiers.

    Unlike the title key, this form is case-insensitive, keeps non-Latin scripts and is not truncated.
    """
    unbracketed = regexp_replace(
        repair_text(title), r"(?<=\S) *+[(\[][^)\]]*+[)\]]?", " "
    )
    return trim(regexp_replace(upper(unbracketed), r"[^\p{LD} ]", ""))
