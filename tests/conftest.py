import os
from itertools import count

import pytest

from tests.awkward import generate_edge_case_tables
from tests.learnable import generate_training_tables
from tests.support import write_lines, write_tables
from tunelink import layouts
from tunelink.operators import index
from tunelink.session import create_session_builder


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir):
    settings = {
        "spark.checkpoint.dir": str(shared_dir),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Deliberately not UTC, to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return (
        create_session_builder("tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.001 and sf0.01")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learnable"), **generate_training_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def delivered_files(tmp_path):
    """Write small records, lookup, catalogue and answers TSV files and return their paths."""
    lines = {
        "records": [
            "009\t Dancing Days \tAnn Lee\tThe Elks",
            '002\t"Tab\tTitle"\t\t',
            "\tDancing Days\tAnn Lee\t",
            "005\tDancing Days\tJo Vosk\t",
        ],
        "lookup": ["DA04INDAY\t0017\tLEE\t3", "DA04INDAY\t0018\tVOSK\tn/a"],
        "catalogue": ["0017\tDANCING DAYS\tLEE A", "0018\tDANCING DAYS\tVOSK J"],
        "answers": [
            "009\tDancing Days\tDANCINGDAY\tAnn Lee\tThe Elks\t17\tDANCING DAYS\tLEE A"
        ],
    }

    def build_header(layout):
        return "\t".join(
            "" if name in layout.positions else name for name in layout.columns
        )

    return [
        write_lines(tmp_path / f"{kind}.tsv", build_header(layout), *lines[kind])
        for kind, layout in layouts.LAYOUTS.items()
    ]


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def in_several_waves(spark, configure):
    """Give every post-shuffle stage more tasks than can run concurrently."""
    configure("spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
