"""Input tables from a data folder and the intermediate DataFrames common to most queries."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelink.learning.splits import split_labels
from tunelink.operators.cleaning import get_keyed_records
from tunelink.operators.evaluation import get_labelled_records
from tunelink.operators.index import SongIndex
from tunelink.operators.matching import best_matches, score_candidates
from tunelink.scaling.scratch import materialize
from tunelink.scaling.sizing import spread
from tunelink.sources.tables import DataFolder


class QueryInputs(DataFolder):
    """Inputs for a single query. Each property's plan is built once, on first access."""

    @cached_property
    def index(self) -> SongIndex:
        """The catalogue indexed by lookup key."""
        return SongIndex.build(self.lookup, self.catalogue)

    @cached_property
    def scored(self) -> DataFrame:
        """Scored candidates for every record that has an ID."""
        return score_candidates(get_keyed_records(self.records), self.index)

    @cached_property
    def matches(self) -> DataFrame:
        """The best match for each record ID."""
        return best_matches(self.records, self.index)

    @cached_property
    def labelled(self) -> DataFrame:
        """Records whose known answers identify exactly one song, with its ``known_code``."""
        return spread(
            get_labelled_records(self.stored_records, self.answers), "line_no"
        )

    @cached_property
    def labelled_keyed(self) -> DataFrame:
        """Labelled records with title keys, deduplicated by keeping the lowest line number."""
        dedup_columns = (
            "record_id",
            "known_code",
            "lookup_key",
            "input_title",
            "input_writers",
        )
        deduplicated = (
            get_keyed_records(self.labelled)
            .groupBy(*dedup_columns)
            .agg(F.min("line_no").alias("line_no"))
        )
        return spread(materialize(deduplicated))

    @cached_property
    def labelled_matches(self) -> DataFrame:
        """The best match for each labelled record ID."""
        return best_matches(self.labelled, self.index)

    @cached_property
    def splits(self) -> DataFrame:
        """Labels split into training and test sets."""
        return materialize(split_labels(self.stored_records, self.answers))
