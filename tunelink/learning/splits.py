"""Train/test splitting of labelled records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tunelink.operators.evaluation import get_labelled_records
from tunelink.scaling.joins import lookup_join

TEST_SPLIT_MODULUS = 5


def split_labels(records: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each labelled identifier with ``known_code`` and ``split_name`` ("train" or "test").

    The split is keyed on the identifier's first line number, so it is stable when labels change.
    """
    is_test = F.min("line_no") % TEST_SPLIT_MODULUS == 0
    return (
        get_labelled_records(records, answers)
        .groupBy("record_id", "known_code")
        .agg(when(is_test, "test").otherwise("train").alias("split_name"))
    )


def with_split(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``known_code`` and ``split_name``; rows without a label get the "unlabelled" split."""
    return lookup_join(df, splits, "record_id").fillna({"split_name": "unlabelled"})
