"""Tests comparing the skew-resistant primitives with brute-force equivalents on random rows."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    edit_distance,
    get_final_plan,
    collect_rows,
    make_df,
)
from tunelink.filesystem import Location
from tunelink.scaling import joins, scratch, sizing
from tunelink.scaling.graphs import connected_components, resolve_pointer_chains
from tunelink.scaling.joins import lookup_join, salted_join
from tunelink.scaling.ranking import with_running_totals, top_ties_per_group
from tunelink.scaling.totals import get_mode_per_group


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_hot_keys", [1, 100])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how, most_hot_keys):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 3)
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", most_hot_keys)
    left_keys = Counter(
        {"both": 300, "left": 300, "right": 1, "alone": 300, None: 300, "cold": 1}
    )
    right_keys = Counter(
        {"both": 20, "left": 1, "right": 12, "unasked": 30, None: 30, "cold": 1}
    )
    left = make_df(spark, "one int, key string", list(enumerate(left_keys.elements())))
    right = make_df(
        spark, "other int, key string", list(enumerate(right_keys.elements()))
    )
    salted = salted_join(left, right, "key", ["one"], ["other"], how)
    assert Counter(collect_rows(salted)) == Counter(
        collect_rows(left.join(right, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 1000)
    left = make_df(
        spark, "one int, key string", [(number, "hot") for number in range(1000)]
    )
    pairs = salted_join(left, left.toDF("other", "key"), "key", ["one"], ["other"])
    partition_counts = dict(pairs.groupBy(spark_partition_id()).count().collect())
    assert sum(partition_counts.values()) == 1_000_000
    assert max(partition_counts.values()) < 500_000


def test_salted_join_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 100)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    num_partitions = 2 * sizing.get_parallelism(spark)
    right = spark.range(100 * num_partitions).withColumn("key", col("id") % 2)
    pairs = salted_join(spark.range(2).toDF("key"), right, "key", [], ["id"])
    assert pairs.rdd.getNumPartitions() == num_partitions


def test_lookup_join_with_aggregate_allows_aqe_skew_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 50_000, numPartitions=8).withColumn(
        "key", least("id", lit(100))
    )
    assert "skew=true" in get_final_plan(
        lookup_join(df, df.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_join_is_exact_with_saturated_bitmap(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    df = make_df(spark, "key string", [(None,), *((f"{n % 150}",) for n in range(200))])
    lookup = make_df(
        spark, "key string, fact int", [(None, 0), *((f"{n}", n) for n in range(40))]
    )
    result = joins.sparse_lookup_join(df, lookup, "key", how=how)
    assert Counter(collect_rows(result)) == Counter(
        collect_rows(lookup_join(df, lookup, "key", how=how))
    )


def test_key_filter_separates_unmatched_rows(spark):
    candidates, unmatched = joins.split_by_key_filter(
        spark.range(1000), spark.range(10), "id"
    )
    assert (candidates.count(), unmatched.count()) == (10, 990)


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.randint(-5, 9)) for n in range(500)
    ]
    df = make_df(
        spark, "side string, place int, amount int", rng.sample(rows, len(rows))
    )
    expected = []
    for side in ("a", "b", None):
        group = [row for row in reversed(rows) if row[0] == side]
        expected += [
            (*row, total) for row, total in zip(group, accumulate(r[2] for r in group))
        ]
    result = with_running_totals(
        df, [desc("place")], {"so_far": col("amount")}, per=["side"]
    )
    assert_same_rows(collect_rows(result), expected)


def test_top_ties_and_mode_per_group(spark):
    rows = [("a", 2), ("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 4), (None, 4)]
    df = make_df(spark, "side string, number int", rows)
    top_ties = top_ties_per_group(df, ["side"], col("number"))
    assert_same_rows(collect_rows(top_ties), [("a", 1), ("a", 1), (None, 3)])
    modes = get_mode_per_group(df, ["side"], "number")
    assert_same_rows(collect_rows(modes), [("a", 1, 2, 4), (None, 4, 2, 3)])


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((299, node) for node in range(200, 299)),
        (7, 7),
        (600, 600),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    components = connected_components(make_df(spark, "one int, other int", edges * 2))
    assert sorted(collect_rows(components)) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )


def test_pointer_chains_resolve_to_root_or_null_on_cycle(spark):
    chain = {node: node + 1 for node in range(37)}
    cyclic = {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
        **{n: n - 1 for n in range(104, 140)},
    }
    pointers = make_df(spark, "node int, target int", [*chain.items(), *cyclic.items()])
    expected = [(n, 37, 37 - n) for n in chain] + [(n, None, None) for n in cyclic]
    assert_same_rows(collect_rows(resolve_pointer_chains(pointers)), expected)


def test_materialize_writes_to_session_checkpoint_dir(spark, shared_dir):
    (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert Path.from_uri(file).is_relative_to(shared_dir)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_preexisting_directory_is_never_deleted(spark, tmp_path):
    with pytest.raises(OSError):
        Location(spark, str(tmp_path)).create_temporary()
    assert not Location(spark, str(tmp_path)).remove_if_own()
    assert tmp_path.exists()
