"""Tests for the model-based queries, evaluated on held-out labels."""

import random
from math import ceil, log1p, prod, sqrt
from statistics import mean
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_sql,
    make_df,
)
from tunelink import SongIndex, best_matches, best_of_candidates
from tunelink.learning import blocking, ranking
from tunelink.learning.features import build_candidate_features

RECORDS_SCHEMA = "record_id string, input_title string, input_writers string"
SPLITS_SCHEMA = "record_id string, known_code string, split_name string"


@pytest.fixture(params=["learnable_dir", "medium_dir"])
def labelled_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(statement, data_dir):
    return run_sql(statement, data_dir)[1]


def recall(pairs, true_pairs):
    """Return the fraction of IDs in ``true_pairs`` with at least one true pair in ``pairs``."""
    return len(dict(set(pairs) & set(true_pairs))) / len(dict(true_pairs))


@pytest.fixture
def performed(spark):
    """Return records, lookup and catalogue; three records name the writer, five at most performers."""
    performers = ["U2", "Кино", "Elks,Owls", "U96", "Ария", "КИНО", "Bats, Owls", None]
    records = [
        (n, f"{n}", "Kiss", "Ann Lee" if n < 3 else None, performer)
        for n, performer in enumerate(performers)
    ]
    return (
        make_input_df(spark, "input_records", records),
        make_input_df(
            spark, "lookup_keys", [("KIS", "1", "LEE"), ("KIS", "1", "VOSK")]
        ),
        make_input_df(spark, "song_catalogue", [("1", "KISS", "LEE A")]),
    )


def test_features_use_every_distinct_performer_and_lookup_row(performed):
    rows = sorted(build_candidate_features(*performed).collect())
    assert [row.votes for row in rows] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert rows[0].lookup_names_found == 0.5


def test_features_are_stored_in_record_id_order_with_deduplicated_votes(
    spark, performed
):
    records = [
        (n, f"{n * 7 % 50:02}", "Kiss", "Ann Lee" * (n % 3), "Elks") for n in range(150)
    ]
    features = build_candidate_features(
        make_input_df(spark, "input_records", records), *performed[1:]
    )
    rows = features.select(input_file_name(), "record_id", "votes").collect()
    stored_rows = [row[1:] for row in sorted(rows, key=lambda row: row[0])]
    assert stored_rows == [(f"{n:02}", 49) for n in range(50)]


def test_fit_uses_separately_materialized_training_features(
    spark, performed, monkeypatch
):
    features = build_candidate_features(*performed)
    weighting_spy = Mock(wraps=ranking.weighed_features)
    monkeypatch.setattr(ranking, "weighed_features", weighting_spy)
    splits = make_df(spark, SPLITS_SCHEMA, [("0", "1", "train"), ("1", "1", "test")])
    ranking.fit_match_model(features, splits)
    (train_features,) = weighting_spy.call_args.args
    assert [row.record_id for row in train_features.collect()] == ["0"]
    assert set(train_features.inputFiles()).isdisjoint(features.inputFiles())


def test_blocking_uses_every_distinct_performer(performed):
    records, lookup, catalogue = performed
    index = SongIndex.build(lookup, catalogue)
    songs = blocking.build_song_attributes(
        catalogue, index, best_matches(records, index)
    )
    pairs = blocking.generate_candidate_pairs(
        blocking.build_record_attributes(records), songs, ["act"]
    )
    assert sorted(collect_rows(pairs)) == [(record_id, "1") for record_id in "01256"]


def test_learn_rules_does_not_materialize_blocking_keys(spark, performed, monkeypatch):
    materialized_columns = []
    materialize = blocking.materialize

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    records, lookup, catalogue = performed
    index = SongIndex.build(lookup, catalogue)
    songs = blocking.build_song_attributes(
        catalogue, index, best_matches(records, index)
    )
    splits = make_df(spark, SPLITS_SCHEMA, [("0", songs.first().known_code, "train")])
    monkeypatch.setattr(blocking, "materialize", materialize_spy)
    (step,) = blocking.learn_rules(
        blocking.build_record_attributes(records), songs, splits
    ).collect()
    assert (step.rule, step.candidate_pairs, step.train_recall) == ("writer", 3, 1.0)
    assert "block" not in materialized_columns


def test_song_keys_are_unchanged_when_task_row_limit_is_exceeded(spark, monkeypatch):
    base_schema = "song_code string, lookup_key string, letters string"
    rows = [(code, "KIS", "KISS", ["LEE"], []) for code in "1112"]
    songs = make_df(
        spark, f"{base_schema}, names array<string>, acts array<string>", rows
    )
    expected = collect_rows(blocking._build_song_keys(songs, blocking.BLOCKING_RULES))
    monkeypatch.setattr(blocking, "_SONG_ROWS_PER_TASK", 2)
    assert_same_rows(
        collect_rows(blocking._build_song_keys(songs, blocking.BLOCKING_RULES)),
        expected,
    )


def test_selects_best_match_from_caller_supplied_candidates(spark):
    records = [
        (1, "a", "Kiss", "X Y"),
        (2, " a", "Other", "Jo Vosk"),
        (3, "b", "Kiss"),
        (4, "c", "Kiss"),
    ]
    songs = [("1", "Kiss", "LEE A"), ("2", "Kiss", "VOSK J"), ("3", "Other", "VOSK J")]
    pairs = [
        ("a", "1"),
        ("a", "2"),
        ("a", "2"),
        ("b", "2"),
        ("b", "1"),
        ("c", "9"),
        ("d", "1"),
    ]
    matches = best_of_candidates(
        make_input_df(spark, "input_records", records),
        make_df(spark, "record_id string, song_code string", pairs),
        make_input_df(spark, "song_catalogue", songs),
    )
    actual = sorted(
        collect_rows(matches.select("record_id", "line_no", "song_code", "similarity"))
    )
    assert actual == [("a", 2, "2", 10499), ("b", 3, "1", 0), ("c", 4, None, 0)]
