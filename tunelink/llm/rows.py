"""Corpus row lookup by a composite key of ID and text hash, since IDs may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def text_key(text_column: Column | str) -> Column:
    return xxhash64(text_column)


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str, how: str
) -> DataFrame:
    """Semi-join or anti-join ``docs`` with ``keys`` on ``id`` (null-safe) and ``text_key``."""
    same_id = docs[id_column].eqNullSafe(keys["id"])
    return docs.join(
        keys, same_id & (text_key(docs[text_column]) == keys["text_key"]), how
    )
