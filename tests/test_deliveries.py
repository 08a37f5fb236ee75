"""Tests for parsing delivery lines and matching them into a persistent table."""

import pytest

from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    make_input_df,
    collect_rows,
    write_lines,
)
from tunelink import SongIndex, layouts
from tunelink.functions.cells import cell_value, split_cells
from tunelink.jobs.deliveries import load_files
from tunelink.sources.deliveries import read_lines

HEADER = "\t".join(layouts.RECORDS.columns)
FILES = {
    "a": [HEADER, "r1\tKiss\tAnn Lee", "r2\tKiss\tAnn Lee", "\tNo Identifier"],
    "b": [
        "",
        "\ufeff" + HEADER.upper(),
        "r1\tUnknown",
        " \t",
        "r3\tKiss",
        "r3\tKiss\tAnn Lee",
    ],
    "c": ["input_title", "Kiss"],
}
EXPECTED_CURRENT_MATCHES = [
    ("r1", "b", 6, "UNKNOWN", None, "unknown_key"),
    ("r2", "a", 2, "KIS", "1", "confirmed"),
    ("r3", "b", 9, "KIS", "1", "confirmed"),
]


def make_delivery_lines(spark, file_names):
    lines = [("records", name, text) for name, texts in FILES.items() for text in texts]
    rows = [
        (line_id, *line) for line_id, line in enumerate(lines) if line[1] in file_names
    ]
    return make_input_df(spark, "delivery_lines", rows)


@pytest.fixture(scope="module")
def index(spark):
    return SongIndex.build(
        make_input_df(spark, "lookup_keys", [("KIS", "1")]),
        make_input_df(spark, "song_catalogue", [("1", "KISS", "LEE A")]),
    )


def test_splits_only_on_tabs_outside_quoted_cells(spark):
    lines = [
        "a\t\tb\t",
        '"a\tb"\tc',
        '"a\\"\t"\tb',
        'a"b\tc"',
        '"open\tx',
        '"a\\\\"\t"b"',
    ]
    assert evaluate_column_function(spark, split_cells, lines) == [
        ["a", "", "b", ""],
        ['"a\tb"', "c"],
        ['"a\\"\t"', "b"],
        ['a"b', 'c"'],
        ['"open', "x"],
        ['"a\\\\"', '"b"'],
    ]


def test_cell_value_unquotes_trims_and_converts_empty_to_null(spark):
    cells = [" 007 ", '" a\t"', '"a\\"b\\\\c\\n"', 'a\\"', "  ", '" "', '""', "", None]
    expected = ["007", "a\t", 'a"b\\c\\n', 'a\\"', "", "", None, None, None]
    assert evaluate_column_function(spark, cell_value, cells) == expected


def test_large_quoted_cell_is_not_truncated(spark):
    line = '"' + 'a\\"\t' * 50_000 + '"\tend'
    (cell,) = evaluate_column_function(
        spark, lambda column: cell_value(split_cells(column)[0]), [line]
    )
    assert cell == 'a"\t' * 50_000


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "200")
    line_counts = {"long": 300, "short": 2}
    for name, line_count in line_counts.items():
        write_lines(tmp_path / name, *(f"line {n + 1}" for n in range(line_count)))
    assert_same_rows(
        collect_rows(read_lines(spark, str(tmp_path), "records")),
        [
            (n + 1, "records", file, f"line {n + 1}")
            for file in line_counts
            for n in range(line_counts[file])
        ],
    )


def test_load_reports_rejected_files_and_overwrites_previous_load(spark, tmp_path):
    load_files(make_delivery_lines(spark, "b"), layouts.RECORDS, str(tmp_path))
    loaded = load_files(
        make_delivery_lines(spark, "ac"), layouts.RECORDS, str(tmp_path)
    )
    assert sorted(collect_rows(loaded)) == [
        (1, "a", "r1", "Kiss", "Ann Lee", None),
        (2, "a", "r2", "Kiss", "Ann Lee", None),
        (3, "a", None, "No Identifier", None, None),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/rejected_files")) == [
        ("records", "c", [layouts.IDENTIFIER, "input_writers", "input_performers"])
    ]
