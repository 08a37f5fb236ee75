"""End-to-end matching tests over the four input tables, with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.awkward import generate_edge_case_tables
from tests.support import (
    answer,
    assert_same_rows,
    get_final_plan,
    make_input_df,
    collect_rows,
)
from tunelink import SongIndex, best_matches
from tunelink.operators import index as index_module
from tunelink.plans import matching

RECORDS = [
    (40, "r4", "Kiss", None),
    (10, " r1 ", " Jekyll & Hyde", "John Smith,Robinson James"),
    (20, "r2", "Tooth Fairy", "Ann Lee"),
    (30, "r3", "No Such Song", "X Y"),
    (50, None, "Kiss", "A B"),
    (60, "r5", None, "X Y"),
    (70, "", "Dance", "X Y"),
    (5, "r6", "Kiss", "X Y"),
    (80, "r6", "Tooth Fairy", "Bob Vosk"),
]
LOOKUP = [
    ("JEKYL&HYDE", "S1"),
    ("JEKYL&HYDE", "S2"),
    ("TOOTHFAIRY", "S3"),
    ("TOOTHFAIRY", "S9"),
    ("KIS", "S4"),
    (" KIS ", "S5"),
    ("DA04E", "S9"),
    (None, "S1"),
]
CATALOGUE = [
    ("S1", "JEKYLL & HYDE", "SMITH J"),
    ("S2", "JEKYLL", "SMITH J/ROBINSON J"),
    ("S3", "TOOTH FAIRY", "BOB B"),
    ("S4", "KISS", "A A"),
    ("S5", "KISSES", "B B"),
]
ANSWERS = [
    answer("r1", "JEKYL&HYDE"),
    answer("r1", "JEKYL&HYDE"),
    answer("r4", "KISS"),
    answer("never reported"),
]
NO_SONG = (None, None, None)
EXPECTED = [
    # Two matching writers outrank one regardless of title; a duplicate answer duplicates the row.
    ("r1", "Jekyll & Hyde", "JEKYL&HYDE", "JEKYL&HYDE", *CATALOGUE[1]),
    ("r1", "Jekyll & Hyde", "JEKYL&HYDE", "JEKYL&HYDE", *CATALOGUE[1]),
    # A song with non-matching writers outranks a code missing from the catalogue.
    ("r2", "Tooth Fairy", "TOOTHFAIRY", None, *CATALOGUE[2]),
    ("r3", "No Such Song", "NOSUCHSONG", None, *NO_SONG),
    # Without writers, the smallest title distance ranks first.
    ("r4", "Kiss", "KIS", "KISS", *CATALOGUE[3]),
    ("r5", None, None, None, *NO_SONG),
    ("", "Dance", "DANCE", None, *NO_SONG),
    # Records sharing an ID are deduplicated to the best match, which keeps its input position.
    ("r6", "Tooth Fairy", "TOOTHFAIRY", None, *CATALOGUE[2]),
]


@pytest.fixture
def tables(spark):
    return [
        make_input_df(spark, "input_records", RECORDS),
        make_input_df(spark, "lookup_keys", LOOKUP),
        make_input_df(spark, "song_catalogue", CATALOGUE),
        make_input_df(spark, "known_answers", ANSWERS),
    ]


def test_outcomes_and_scores(tables):
    records, lookup, catalogue, _ = tables
    matches = best_matches(records, SongIndex.build(lookup, catalogue))
    assert sorted(
        collect_rows(matches.select("record_id", "outcome", "similarity", "distance"))
    ) == [
        ("", "missing_song", 0, 999),
        ("r1", "confirmed", 21399, 12),
        ("r2", "title_only", 98, 8),
        ("r3", "unknown_key", 0, 999),
        ("r4", "title_only", 0, 3),
        ("r5", "no_title", 0, 999),
        ("r6", "confirmed", 10399, 8),
    ]


def test_best_matches_ignore_row_order_and_duplicates(spark):
    rows_by_table = generate_edge_case_tables(seed=2)

    def collect_matches(transform, num_partitions):
        records, lookup, catalogue = (
            make_input_df(spark, name, transform(rows_by_table[name])).repartition(
                num_partitions
            )
            for name in ("input_records", "lookup_keys", "song_catalogue")
        )
        return collect_rows(best_matches(records, SongIndex.build(lookup, catalogue)))

    assert_same_rows(
        collect_matches(lambda rows: rows[::-1] * 2, 7), collect_matches(list, 1)
    )


def test_single_pass_ranking_matches_sequential_score_filters(spark, awkward_dir):
    def filter_to_best_score(df, agg_func, score_col):
        best_scores = df.groupBy("record_id").agg(agg_func(score_col).alias(score_col))
        return df.join(best_scores, ["record_id", score_col])

    scored = matching.candidate_scores(spark, awkward_dir)
    remaining = filter_to_best_score(
        filter_to_best_score(scored, F.max, "similarity"), F.min, "distance"
    )
    remaining = set(remaining.select(scored.columns).collect())
    matches = matching.best_matches(spark, awkward_dir).select(scored.columns).collect()
    assert set(matches) <= remaining
    assert sorted(row.record_id for row in matches) == sorted(
        {row.record_id for row in remaining}
    )


def test_match_plan_avoids_python_udfs_and_prunes_columns(spark, small_dir):
    plan = get_final_plan(matching.best_matches(spark, small_dir))
    assert "Python" not in plan
    assert "input_performers" not in plan
    assert "IsNotNull(unique_input_record_identifier)" in plan
    assert "row_number(), 1, Partial" in plan


def test_index_is_broadcast_only_below_size_threshold(tables, monkeypatch):
    records, lookup, catalogue, _ = tables
    index = SongIndex.build(lookup, catalogue)
    assert "BroadcastHashJoin" in get_final_plan(best_matches(records, index))
    monkeypatch.setattr(index_module, "BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_final_plan(best_matches(records, index))


def test_filter_does_not_recompute_title_key(spark, small_dir):
    keys = matching.title_keys(spark, small_dir)
    filtered = keys.filter(col("my_lookup_key") != "")
    assert (
        get_final_plan(filtered).count("upper(")
        == get_final_plan(keys).count("upper(")
        == 1
    )
