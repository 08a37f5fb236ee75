"""General helpers for building column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    pmod,
    transform,
)


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function to also accept column names, like PySpark's built-in functions.

    When all arguments are names, the expression is cached per application. This is safe because
    expressions are immutable and not bound to a DataFrame, and worthwhile because building a large
    one takes hundreds of JVM calls.
    """

    @lru_cache
    def build_from_names(_context: SparkContext, *names: str) -> Column:
        return build(*map(col, names))

    @wraps(build)
    def wrapper(*columns: Column | str) -> Column:
        if all(isinstance(column, str) for column in columns):
            return build_from_names(SparkContext.getOrCreate(), *columns)
        return build(
            *(col(column) if isinstance(column, str) else column for column in columns)
        )

    return wrapper


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer would otherwise inline the expression into every downstream filter or join on the
    column. Wrapping the value in a generator (``explode``) acts as an optimization barrier.
    """
    return df.withColumn(name, explode(array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


@column_function
def single_bit(number: Column) -> Column:
    """Return a 64-bit mask with only the bit at position ``number`` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("long"), pmod(number, lit(64)))
