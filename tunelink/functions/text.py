"""String helpers and repair of mojibake (text decoded with the wrong character set)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    length,
    lit,
    nullif,
    octet_length,
    replace,
    substring,
    transform,
    when,
)

from tunelink.functions.columns import column_function

# Mojibake from decoding UTF-8 accented letters as Latin-1, keyed by ASCII replacement.
# Order matters: a two-character sequence must precede the entry for its last character.
MOJIBAKE_BY_LETTER = {
    "a": ("ä", "Ã\u00a0", "Ã¤", "Ã¡"),
    "e": ("Ã©", "Â©", "©", "Â«", "«", "Ã¨", "¨"),
    "i": ("Ä±", "Â±", "±", "Ã\u00ad"),
    "o": ("Ã¶", "¶", "Ã³", "³"),
    "u": ("Ã¼", "¼"),
    "c": ("Ã§", "§"),
    "g": ("Ä\u009f",),
}


@column_function
def is_ascii(text: Column) -> Column:
    """Return whether the text is ASCII, i.e. every character is one byte in UTF-8."""
    return octet_length(text) == length(text)


@column_function
def repair_text(text: Column) -> Column:
    """Replace known mojibake sequences with lowercase ASCII letters.

    Most text is ASCII and skips the replacements entirely. The repair is idempotent.
    """
    repaired = text
    for letter, sequences in MOJIBAKE_BY_LETTER.items():
        for sequence in sequences:
            repaired = replace(repaired, lit(sequence), lit(letter))
    return when(is_ascii(text), text).otherwise(repaired)


@column_function
def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def ngrams(text: Column, n: int) -> Column:
    """Return the distinct character n-grams, or an empty array for text shorter than ``n``."""
    starts = F.sequence(lit(1), length(text) - (n - 1))
    grams = array_distinct(transform(starts, lambda start: substring(text, start, n)))
    return when(length(text) >= n, grams).otherwise(array().cast("array<string>"))
