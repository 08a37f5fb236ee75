"""Pack a candidate's similarity and distance into one long so Spark can use hash aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftleft, shiftright

from tunelink.functions.columns import column_function

_DISTANCE_BITS = 32


@column_function
def score_level(similarity: Column, distance: Column) -> Column:
    """Pack both scores into a key that sorts by similarity descending, then distance ascending."""
    return shiftleft(-similarity.cast("long"), _DISTANCE_BITS) + distance


@column_function
def level_similarity(level: Column) -> Column:
    """Unpack the similarity from a ``score_level`` value."""
    return -shiftright(level, _DISTANCE_BITS).cast("int")


@column_function
def level_distance(level: Column) -> Column:
    """Unpack the distance from a ``score_level`` value."""
    return pmod(level, lit(1 << _DISTANCE_BITS)).cast("int")
