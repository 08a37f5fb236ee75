"""Column expressions for parsing TSV lines whose column count varies by file."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

from tunelink.functions.columns import column_function
from tunelink.functions.text import empty_as_null

# Possessive quantifiers keep the match iterative, so that long cells cannot overflow the stack.
_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


@column_function
def is_blank_line(line: Column) -> Column:
    """Return whether a line contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


@column_function
def split_cells(line: Column) -> Column:
    """Split a line on tabs outside quoted cells, preserving the quotes.

    A cell with malformed quoting is treated as plain text up to the next tab.
    """
    terminated = concat(line, lit("\t"))
    quote_aware_cells = regexp_extract_all(
        terminated, lit(rf"(?s)({_QUOTED_PATTERN}|[^\t]*+)\t"), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, "\t"))


@column_function
def cell_value(cell: Column) -> Column:
    """Unquote and unescape a cell, then trim spaces. An empty cell becomes null."""
    unquoted = regexp_replace(substring(cell, 2, length(cell) - 2), r'\\(["\\])', "$1")
    text = when(cell.rlike(rf"(?s)\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(cell)
    return trim(empty_as_null(text))
