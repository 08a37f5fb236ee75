"""Layouts and required columns for the four input types."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

IDENTIFIER = "unique_input_record_identifier"
REPORTED_COLUMNS = ("input_title", "input_writers", "input_performers")
CATALOGUE_COLUMNS = (
    "database_song_code",
    "database_song_title",
    "database_song_writers",
)

# Appended to answer columns on load to avoid name collisions with record columns.
ANSWER_SUFFIX = "_matched400"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has all required columns (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Layout:
    """The column layout of one input type.

    ``columns`` lists the source column names. ``renamed`` maps source names to loaded names for the
    columns that are renamed on load. Columns in ``positions`` are resolved by zero-based position,
    regardless of the file header.
    """

    kind: str
    columns: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    positions: Mapping[str, int] = field(default_factory=dict)

    @property
    def required_headers(self) -> list[str]:
        """The column names that must appear in a file's header."""
        return [name for name in self.columns if name not in self.positions]

    def as_loaded(self, df: DataFrame) -> DataFrame:
        """Rename columns from their source names to their loaded names."""
        return df.withColumnsRenamed(dict(self.renamed))

    def as_delivered(self, df: DataFrame) -> DataFrame:
        """Rename columns from their loaded names back to their source names."""
        return df.withColumnsRenamed({new: old for old, new in self.renamed.items()})

    def check(self, df: DataFrame) -> None:
        """Validate that ``df`` has every column, under either its source or its loaded name."""
        require_columns(self.as_delivered(df), self.columns, f"the {self.kind} table")


_ANSWER_COLUMNS = (
    IDENTIFIER,
    "input_title",
    "lookup_key",
    "input_writers",
    "input_performers",
    *CATALOGUE_COLUMNS,
)

RECORDS = Layout("records", (IDENTIFIER, *REPORTED_COLUMNS))
LOOKUP = Layout(
    "lookup",
    ("lookup_key", "database_song_code", "database_abb05v_writers", "usage_count"),
    renamed={
        "database_song_code": "lookup_song_code",
        "database_abb05v_writers": "lookup_writers",
    },
)
CATALOGUE = Layout("catalogue", CATALOGUE_COLUMNS)
ANSWERS = Layout(
    "answers",
    _ANSWER_COLUMNS,
    renamed={name: name + ANSWER_SUFFIX for name in _ANSWER_COLUMNS},
    positions={"database_song_code": 5},
)
LAYOUTS = {layout.kind: layout for layout in (RECORDS, LOOKUP, CATALOGUE, ANSWERS)}
