"""Model persistence, so that later batches of a corpus are scored exactly like the first."""

import io
from collections.abc import Callable
from dataclasses import fields
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tunelink.filesystem import Location
from tunelink.sources.tables import write_if_absent


class SavedAsArrays:
    """Serialization mixin for dataclasses of arrays, dicts of arrays and tuples of strings.

    Saved files contain no executable code.
    """

    def save(self, path: str) -> None:
        """Write the model to a new file on any file system the Spark session can access."""
        arrays, buffer = {}, io.BytesIO()
        for field in fields(self):
            value = getattr(self, field.name)
            parts = value if isinstance(value, dict) else {"": value}
            arrays |= {f"{field.name}:{key}": part for key, part in parts.items()}
        np.savez_compressed(buffer, **arrays)
        Location(SparkSession.active(), path).write_bytes(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. Raise ``ValueError`` if it is of a different type."""
        values = {}
        for entry, array in np.load(
            io.BytesIO(Location(spark, path).read_bytes())
        ).items():
            name, _, key = entry.partition(":")
            if key:
                values.setdefault(name, {})[key] = array
            else:
                values[name] = (
                    tuple(array.tolist()) if array.dtype.kind == "U" else array
                )
        if values.keys() != {field.name for field in fields(cls)}:
            raise ValueError(f"{path} does not hold a {cls.__name__}")
        return cls(**values)


def load_or_fit_model[Model](
    spark: SparkSession,
    path: str | None,
    model_class: type[Model],
    fit: Callable[[], Model],
) -> Model:
    """Load the model at ``path``, fitting and saving it first if it does not exist.

    If ``path`` is None, fit a new model without saving it.
    """
    if path is None:
        return fit()
    write_if_absent(spark, path, lambda staging_path: fit().save(staging_path))
    return model_class.load(spark, path)


def load_or_build_table(
    spark: SparkSession, path: str | None, build: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``load_or_fit_model``, but for a Parquet table."""
    if path is None:
        return build()
    write_if_absent(
        spark, path, lambda staging_path: build().write.parquet(staging_path)
    )
    return spark.read.parquet(path)
