"""Tests for TSV reading and writing, and the ``match_files`` job."""

from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import SimulatedFailure, collect_rows, make_df, write_lines
from tunelink import MissingColumnsError, layouts, match_files
from tunelink.jobs import match_files as job
from tunelink.operators import index
from tunelink.sources.tsv import read_tsv, write_tsv

CATALOGUE_HEADER = "\t".join(layouts.CATALOGUE.columns)
MATCHED_LINES = [
    "009\tDancing Days\tDANCINDAY\tDANCINGDAY\t0017\tDANCING DAYS\tLEE A",
    '002\t"Tab\tTitle"\tTABTITLE\t\t\t\t',
    "005\tDancing Days\tDANCINDAY\t\t0018\tDANCING DAYS\tVOSK J",
]


def test_columns_are_resolved_by_name_and_read_as_trimmed_strings(spark, tmp_path):
    header = (
        "\ufeffDATABASE_SONG_WRITERS\tnote\tdatabase_song_code\tdatabase_song_title"
    )
    path = write_lines(
        tmp_path / "songs", header, " LEE A \tx\t007\t  ", " \t", "\t\t12"
    )
    songs = read_tsv(spark, path, layouts.CATALOGUE)
    assert songs.columns == list(layouts.CATALOGUE.columns)
    assert collect_rows(songs) == [("007", "", "LEE A"), ("12", None, None)]


def test_optional_type_inference_strips_leading_zeros(spark, tmp_path):
    path = write_lines(tmp_path / "songs", CATALOGUE_HEADER, "007\tA\tB", "12\tC\tD")
    songs = read_tsv(spark, path, layouts.CATALOGUE, infer_types=True)
    assert collect_rows(songs) == [("7", "A", "B"), ("12", "C", "D")]


def test_lookup_and_answer_columns_are_renamed_on_read(spark, delivered_files):
    _, lookup_path, _, answers_path = delivered_files
    lookup = read_tsv(spark, lookup_path, layouts.LOOKUP)
    assert lookup.columns == [
        "lookup_key",
        "lookup_song_code",
        "lookup_writers",
        "usage_count",
    ]
    answers = read_tsv(spark, answers_path, layouts.ANSWERS)
    assert answers.columns == [
        name + layouts.ANSWER_SUFFIX for name in layouts.ANSWERS.columns
    ]
    assert answers.first().database_song_code_matched400 == "17"


def test_line_numbers_preserve_order_across_files_and_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "400")
    codes_by_file = {
        "a 1%.tsv": range(10),
        "b é.tsv": range(10, 400),
        "c.tsv": range(400, 450),
    }
    for file_name, codes in codes_by_file.items():
        write_lines(
            tmp_path / file_name, CATALOGUE_HEADER, *(f"{code}\tA\tB" for code in codes)
        )
    songs = read_tsv(spark, str(tmp_path), layouts.CATALOGUE, numbered=True).orderBy(
        "line_no"
    )
    assert [int(song.database_song_code) for song in songs.collect()] == list(
        range(450)
    )


def test_mismatched_headers_raise_instead_of_swapping_columns(spark, tmp_path):
    write_lines(tmp_path / "a", CATALOGUE_HEADER, "1\tA\tB")
    write_lines(tmp_path / "b", "\t".join(layouts.CATALOGUE.columns[::-1]), "B\tA\t2")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_tsv(spark, str(tmp_path), layouts.CATALOGUE).collect()


def test_special_characters_round_trip(spark, tmp_path):
    cells = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product('a \t"\\#é', repeat=size)
    ]
    rows = [
        (number, cell, "x", cell)
        for number, cell in enumerate([*cells, None, "y" * 50_000])
    ]
    df = make_df(spark, "number int, first string, middle string, last string", rows)
    written = write_tsv(
        df, str(tmp_path / "out"), order_by=["number"], single_file=True
    )
    assert collect_rows(written) == [row[1:] for row in rows]


def test_rerun_after_failure_does_not_use_stale_rows(
    spark, delivered_files, tmp_path, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(job, "write_tsv", Mock(side_effect=SimulatedFailure))
        match_files(spark, *delivered_files, str(tmp_path / "output"))
    write_lines(Path(delivered_files[2]), CATALOGUE_HEADER, "0017\tNEW TITLE\tLEE A")
    result = match_files(
        spark, *delivered_files, str(tmp_path / "output"), single_file=True
    )
    assert result.first().database_song_title == "NEW TITLE"


def test_missing_column_fails_job_before_writing(spark, delivered_files, tmp_path):
    delivered_files[2] = write_lines(tmp_path / "short", "database_song_code", "1")
    with pytest.raises(
        MissingColumnsError, match="database_song_title, database_song_writers"
    ):
        match_files(spark, *delivered_files, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_job_refuses_to_overwrite_inputs(spark, delivered_files, tmp_path):
    with pytest.raises(ValueError, match="would replace the input"):
        match_files(spark, *delivered_files, str(tmp_path))
