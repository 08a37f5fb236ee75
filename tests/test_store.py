"""Tests for stored tables: appends, upserts, replayed batches and failed writes."""

import pytest

from tests.support import collect_rows, make_df
from tunelink.sources.tables import write_partitioned


@pytest.fixture
def plays(spark):
    return lambda *rows: make_df(spark, "song string, plays int", rows)


def test_write_partitioned_creates_and_overwrites_every_partition(
    spark, plays, tmp_path
):
    write_partitioned(plays(("a", 1), ("b", 2)), "song", ["a", "b"], str(tmp_path))
    assert collect_rows(
        write_partitioned(plays(("a", 3)), "song", ["a", "b"], str(tmp_path))
    ) == [("a", 3)]
    assert spark.read.parquet(f"{tmp_path}/song=b").isEmpty()
