"""Tests for the output tables of the routing and maintenance jobs, including reruns."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_sql,
    make_df,
)
from tunelink.jobs.maintenance import compute_batch_id, merge_usage, upsert_catalogue
from tunelink.operators.review import DECISIONS
from tunelink.plans import maintenance_sql, quality, review, review_sql


def test_merge_usage_counts_each_batch_once(spark, tmp_path):
    lookup_rows = [("KIS", "1", None, "07"), ("KIS", "2", None, "n/a")]
    lookup = make_input_df(spark, "lookup_keys", lookup_rows)
    match_rows = [("KIS", "1", 10399), ("KIS", "1", 10399), ("KIS", "2", 98)]
    matches = make_df(
        spark, "lookup_key string, song_code string, similarity int", match_rows
    )
    for batch_id in ("monday", "tuesday", "monday"):
        usage_df = merge_usage(lookup, matches, batch_id, str(tmp_path))
    assert sorted(collect_rows(usage_df)) == [
        ("KIS", "1", 9, 2, 11),
        ("KIS", "2", 0, 0, 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/commit=*.tuesday").count() == 1


def test_batch_id_depends_on_content_but_not_row_order(spark):
    def get_batch_id(*rows):
        return compute_batch_id(make_input_df(spark, "input_records", rows))

    row_a, row_b = (1, "r1", "Kiss"), (2, None, None)
    assert (
        get_batch_id(row_a, row_b)
        == get_batch_id(row_b, row_a)
        != get_batch_id((1, "r1", "Miss"), row_b)
    )


def test_catalogue_upsert_handles_out_of_order_batches(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    catalogue = make_input_df(spark, "song_catalogue", tables["song_catalogue"])
    newest_first = sorted(
        tables["catalogue_changes"], key=lambda change: change[1], reverse=True
    )
    for batch in (newest_first[20:40], newest_first[:25], newest_first[35:]):
        changes = make_input_df(spark, "catalogue_changes", batch)
        songs = upsert_catalogue(catalogue, changes, str(tmp_path))
    assert_same_rows(
        collect_rows(songs), run_sql(maintenance_sql.CATALOGUE_UPSERT, awkward_dir)[1]
    )


def test_union_of_valid_and_quarantined_records_equals_input(
    spark, awkward_dir, tmp_path
):
    failed = quality.record_validation(spark, awkward_dir, str(tmp_path))
    valid = spark.read.parquet(f"{tmp_path}/records/status=valid")
    quarantined = spark.read.parquet(f"{tmp_path}/records/status=quarantined")
    assert quarantined.filter("reason is not null").count() == failed.count() > 0
    all_records = valid.union(quarantined).drop("reason")
    assert_same_rows(
        collect_rows(all_records), generate_edge_case_tables(seed=1)["input_records"]
    )


def test_matches_are_partitioned_by_decision(spark, awkward_dir, tmp_path):
    review.match_triage(spark, awkward_dir, str(tmp_path))
    routed_rows = [
        (*row, decision)
        for decision in DECISIONS
        for row in collect_rows(
            spark.read.parquet(f"{tmp_path}/matches/decision={decision}")
        )
    ]
    assert_same_rows(routed_rows, run_sql(review_sql.MATCH_TRIAGE, awkward_dir)[1])
