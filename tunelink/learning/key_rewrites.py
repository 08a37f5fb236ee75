"""Find missing title rewrite rules by comparing computed keys with the given keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    least,
    length,
    lit,
    reverse,
    sequence,
    substr,
    substring,
    when,
)

from tunelink.operators.tuning import get_given_keys


def find_missing_rewrites(answers: DataFrame) -> DataFrame:
    """Strip the common prefix and suffix from mismatched key pairs and count each distinct difference.

    A difference with high ``support`` indicates a rule that the key provider applies but this library
    does not, such as dropping a leading "LOS".
    """
    computed = col("computed_key")
    given = col("given_key")
    prefix_length = col("head")
    suffix_length = col("tail")

    def reverse_remainder(key: Column) -> Column:
        return reverse(substr(key, prefix_length + 1))

    def extract_diff(key: Column) -> Column:
        return substring(
            key, prefix_length + 1, length(key) - prefix_length - suffix_length
        )

    diff_position = (
        when((prefix_length == 0) & (suffix_length == 0), "whole")
        .when(prefix_length == 0, "start")
        .when(suffix_length == 0, "end")
        .otherwise("inside")
    )
    return (
        get_given_keys(answers)
        .filter((computed != given) & (computed != "") & (given != ""))
        .select(computed, given)
        .distinct()
        .withColumn("head", _common_prefix_length(computed, given))
        .withColumn(
            "tail",
            _common_prefix_length(
                reverse_remainder(computed), reverse_remainder(given)
            ),
        )
        .groupBy(
            diff_position.alias("place"),
            extract_diff(computed).alias("computed_text"),
            extract_diff(given).alias("given_text"),
        )
        .agg(count("*").alias("support"))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    lengths = sequence(lit(0), least(length(left), length(right)))
    return array_max(
        F.filter(lengths, lambda n: right.startswith(substring(left, 1, n)))
    )
