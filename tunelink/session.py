"""Recommended Spark session configuration. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The queries share large generated classes, which are slow to recompile and warm up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unattended runs should not start a web server; the event log has the same metrics.
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "tunelink") -> SparkSession.Builder:
    """Return a session builder configured with ``SPARK_SETTINGS``.

    The master, memory and checkpoint directory are left to the cluster configuration.
    """
    return SparkSession.builder.appName(app_name).config(map=SPARK_SETTINGS)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
