"""Tests of join fan-out for hot keys, common writers and song codes with many rows."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_input_df,
    collect_rows,
    make_df,
)
from tunelink import SongIndex, best_matches, best_of_candidates
from tunelink.operators import (
    crowded,
    duplicates,
    index,
    matching,
    review,
    spellings,
)
from tunelink.scaling import joins


def encode_as_letters(number, first_letter):
    return "".join(chr(ord(first_letter) + int(digit)) for digit in f"{number:04}")


@pytest.fixture
def pairs_per_task(monkeypatch):
    """Spy on a module's salted joins, recording each join key and its row counts per partition."""
    join_stats = []

    def salted_join_spy(left, right, key, *args):
        pairs = joins.salted_join(left, right, key, *args)
        partition_counts = pairs.groupBy(spark_partition_id()).count().collect()
        join_stats.append((key, [count for _, count in partition_counts]))
        return pairs

    def install_spy(module):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
        return join_stats

    return install_spy


@pytest.mark.parametrize("size", [600, 1200])
def test_hot_key_pair_count_grows_linearly(spark, pairs_per_task, size):
    # All titles normalize to the empty key. Half the records misspell the title but have a writer.
    songs = [
        (f"{n}", encode_as_letters(n, "Б"), f"Q{encode_as_letters(n, 'A')}")
        for n in range(size)
    ]
    records = [
        (n, code, f"{title}Я", writer) if n % 2 else (n, code, title, None)
        for n, (code, title, writer) in enumerate(songs)
    ]
    song_index = SongIndex.build(
        make_input_df(spark, "lookup_keys", [("", code) for code, *_ in songs]),
        make_input_df(spark, "song_catalogue", songs),
    )
    join_stats = pairs_per_task(crowded)
    matches = best_matches(make_input_df(spark, "input_records", records), song_index)
    actual = collect_rows(matches.select("record_id", "song_code"))
    assert_same_rows(actual, [(code, code) for code, *_ in songs])
    assert 0 < sum(sum(counts) for _, counts in join_stats) <= size


def test_hot_record_id_avoids_cross_join_with_candidates(spark, pairs_per_task):
    songs = [
        (f"{n:03}", encode_as_letters(n, "A"), f"Q{encode_as_letters(n, 'A')}")
        for n in range(200)
    ]
    records = [
        (n, "", title + "X" * (n != 7), name)
        for n, (_, title, name) in enumerate(songs)
    ]
    records += [
        (200 + n, "nameless", encode_as_letters(n, "A") + "X" * (n != 9), "Z")
        for n in range(40)
    ]
    records += [(300 + n, "songless", "Kiss") for n in range(40)]
    records += [(400, "single", *songs[5][1:])]
    pairs = [
        (record_id, code)
        for record_id in ("", "nameless", "single")
        for code, *_ in songs
    ]
    pairs_per_task(crowded)
    join_stats = pairs_per_task(matching)
    matches = best_of_candidates(
        make_input_df(spark, "input_records", records),
        make_df(spark, "record_id string, song_code string", pairs),
        make_input_df(spark, "song_catalogue", songs),
    )
    assert_same_rows(
        collect_rows(matches.select("record_id", "line_no", "song_code")),
        [
            ("", 7, "007"),
            ("nameless", 209, "009"),
            ("songless", 300, None),
            ("single", 400, "005"),
        ],
    )
    assert sum(sum(counts) for _, counts in join_stats) < 200 * 200 / 4


@pytest.mark.parametrize(
    "module, operator, rows",
    [
        (index, index.listed_songs, 2 * 300 * 300 + 300),
        (duplicates, duplicates.duplicate_pairs, 1),
        (
            spellings,
            lambda _, catalogue: spellings.find_spelling_variants(catalogue),
            300 * 20 // 2,
        ),
    ],
    ids=["index", "duplicates", "spellings"],
)
def test_hot_song_code_is_distributed_across_partitions(
    spark, monkeypatch, pairs_per_task, module, operator, rows
):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 1000)
    lookup = [
        (f"KEY{encode_as_letters(n, 'A')}", code) for code in "12" for n in range(300)
    ]
    songs = [
        (code, "TITLE", f"NAME{encode_as_letters(n, 'A')}")
        for code in "12"
        for n in range(300)
    ]
    join_stats = pairs_per_task(module)
    result = operator(
        make_input_df(spark, "lookup_keys", lookup),
        make_input_df(spark, "song_catalogue", [*songs, ("1", "TITLE", "ONE MORE")]),
    )
    assert result.count() == rows
    large_joins = [
        counts
        for key, counts in join_stats
        if key == "song_code" and sum(counts) >= 300 * 300
    ]
    assert large_joins and all(max(counts) < sum(counts) / 3 for counts in large_joins)


def test_coincidentally_similar_names_are_not_paired(spark, monkeypatch):
    pair_counts = []
    one_edit_pairs = spellings.one_edit_pairs

    def one_edit_pairs_spy(*args):
        pairs = one_edit_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(spellings, "one_edit_pairs", one_edit_pairs_spy)
    songs = [
        (f"{n}", "TITLE", f"NAME{encode_as_letters(n, 'A')}/{n}") for n in range(100)
    ]
    catalogue = make_input_df(
        spark, "song_catalogue", [*songs, ("X", "TITLE", "NAMEAAAZ/0")]
    )
    assert collect_rows(spellings.find_spelling_variants(catalogue)) == [
        ("NAMEAAAA", "NAMEAAAZ", 1, 1, 1)
    ]
    assert sum(pair_counts) == 2


def test_spelling_variants_with_many_credits_and_frequent_cowriters(spark, monkeypatch):
    monkeypatch.setattr(spellings, "MOST_CREDITS_OF_ORDINARY_SONG", 3)
    monkeypatch.setattr(spellings, "COWRITERS_PER_TASK", 6)
    credits = ["VOSKA J/P/Q/R", "VOSKE J/P/Q", "VOSKI J/P/Q", "VOSK J/P", "VOSKU J/S"]
    songs = [(f"{n}", "TITLE", names) for n, names in enumerate(credits)]
    variants = spellings.find_spelling_variants(
        make_input_df(spark, "song_catalogue", songs)
    )
    expected = [("VOSK J", f"VOSK{letter} J", 1, 1, 1) for letter in "AEI"]
    expected += [
        (f"VOSK{left} J", f"VOSK{right} J", 1, 1, 2)
        for left, right in ("AE", "AI", "EI")
    ]
    assert_same_rows(collect_rows(variants), expected)


def test_song_text_columns_break_ties_but_are_shuffled_only_if_selected(spark):
    songs = [
        ("1", "KISX", None),
        ("1", "KISX", "B"),
        ("1", "KISX", "A"),
        ("1", "KISY", ""),
    ]
    song_index = SongIndex.build(
        make_input_df(spark, "lookup_keys", [("KIS", "1")]),
        make_input_df(spark, "song_catalogue", songs),
    )
    matches = best_matches(
        make_input_df(spark, "input_records", [(1, "r", "KISS")]), song_index
    )
    assert collect_rows(matches.select("song_title", "song_writers")) == [("KISX", "A")]
    plan_lines = get_final_plan(matches.select("record_id", "outcome")).splitlines()
    window_lines = [line for line in plan_lines if "Window" in line]
    assert window_lines and not any("song_writers" in line for line in window_lines)


def test_shortlists_sort_only_top_candidates_per_line(spark, monkeypatch):
    songs = [
        (f"{n:02}", "KISS" + "X" * (40 - n), name) for n in range(40) for name in "BA"
    ]
    song_index = SongIndex.build(
        make_input_df(spark, "lookup_keys", [("KIS", f"{n:02}") for n in range(41)]),
        make_input_df(spark, "song_catalogue", songs),
    )
    monkeypatch.setattr(review, "first_rows", Mock(wraps=review.first_rows))
    shortlists = review.build_shortlists(
        make_input_df(spark, "input_records", [(1, "r", "KISS")]), song_index
    )
    expected = [("r", n, f"{40 - n}", "KISS" + "X" * n, "A", 0, n) for n in (1, 2, 3)]
    assert_same_rows(collect_rows(shortlists), expected)
    assert review.first_rows.call_args.args[0].count() == 3


def test_index_join_input_excludes_redundant_writers_column(spark, monkeypatch):
    monkeypatch.setattr(index, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(index, "salted_join", Mock(wraps=joins.salted_join))
    song_index = SongIndex.build(
        make_input_df(spark, "lookup_keys", [("KIS", "1")]),
        make_input_df(spark, "song_catalogue", [("1", "KISS", "LEE A")]),
    )
    records = make_input_df(spark, "input_records", [(1, "r", "Kiss", "Ann Lee")])
    matches = best_matches(records, song_index)
    assert collect_rows(matches.select("clean_writers", "outcome")) == [
        ("ANN LEE", "confirmed")
    ]
    assert "clean_writers" not in index.salted_join.call_args.args[0].columns
