"""Column expressions to normalize song codes, parse usage counts and repair lookup values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, when

from tunelink.functions.columns import column_function

# The lookup export writes these pairs of letters as digits.
CORRUPTED_CODE_LETTERS = {"03": "PM", "04": "NC", "05": "RE", "06": "OC"}


@column_function
def repair_digits(text: Column) -> Column:
    """Restore the letters that were exported as digits.

    Corrupted values are indistinguishable from valid numbers, so 2004 also becomes 20NC.
    """
    for digits, letters in CORRUPTED_CODE_LETTERS.items():
        text = replace(text, lit(digits), lit(letters))
    return text


@column_function
def short_code(code: Column) -> Column:
    """Convert a song code to the known-answers format: strip one leading 1, then leading zeros."""
    return regexp_replace(code, r"\A1?0*", "")


@column_function
def usage_number(text: Column) -> Column:
    """Parse a usage count as a bigint, returning null unless the text is 1 to 18 ASCII digits."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
