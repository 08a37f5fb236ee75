"""Approximate queries stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_rows, run_sql
from tunelink.operators.sketches import PERCENTILES
from tunelink.plans import estimates
from tunelink.plans.estimates_sql import (
    DISTINCT_COUNTS,
    RECORDS_PER_KEY,
    SCORES_BY_SENDER,
)
from tunelink.plans.rescue_sql import KNOWN_KEYS, UNKNOWN_KEYS


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    return lambda statement: run_sql(statement, data_dir)[1]


def test_distinct_counts_are_within_five_percent(spark, data_dir, exact):
    rows = collect_rows(estimates.approx_distinct_keys(spark, data_dir))
    expected = {
        (grain, sender): (
            num_records,
            *(pytest.approx(count, rel=0.05, abs=2) for count in counts),
        )
        for grain, sender, num_records, *counts in exact(DISTINCT_COUNTS)
    }
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


def test_finds_all_hot_keys_and_excludes_rare_keys(spark, data_dir, exact):
    counts = dict(exact(RECORDS_PER_KEY))
    expected_total = sum(counts.values())
    rows = collect_rows(estimates.approx_hot_keys(spark, data_dir))
    assert {key for key in counts if counts[key] >= 0.002 * expected_total} <= {
        row[0] for row in rows
    }
    for key, estimate, total in rows:
        assert total == expected_total
        assert counts[key] >= 0.001 * expected_total
        assert abs(estimate - counts[key]) <= 0.001 * expected_total


def test_percentile_rank_error_is_within_one_percent(spark, data_dir, exact):
    scores = {sender: columns for sender, *columns in exact(SCORES_BY_SENDER)}
    rows = collect_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows) == len(scores) * len(PERCENTILES)
    for sender, percentile, num_candidates, *quantiles in rows:
        for quantile, values in zip(quantiles, scores[sender], strict=True):
            assert num_candidates == len(values)
            assert quantile in values
            assert (
                100 * bisect_left(values, quantile) <= (percentile + 1) * num_candidates
            )
            assert (
                100 * bisect_right(values, quantile)
                >= (percentile - 1) * num_candidates
            )


def test_similar_keys_have_no_false_positives_and_high_recall(spark, data_dir, exact):
    def build_trigram_sets(statement):
        keys = (row[0] for row in exact(statement) if len(row[0]) >= 3)
        return {
            key: {key[start : start + 3] for start in range(len(key) - 2)}
            for key in keys
        }

    known_trigrams = build_trigram_sets(KNOWN_KEYS)
    true_pairs = {
        (unknown_key, known_key, jaccard)
        for unknown_key, left in build_trigram_sets(UNKNOWN_KEYS).items()
        for known_key, right in known_trigrams.items()
        if not left.isdisjoint(right)
        and (jaccard := len(left & right) / len(left | right)) >= 0.6
    }
    found_pairs = collect_rows(estimates.approx_similar_keys(spark, data_dir))
    assert len(set(found_pairs)) == len(found_pairs) >= 9 * len(true_pairs) // 10
    assert set(found_pairs) <= true_pairs


def test_saved_key_summary_is_compact_and_has_no_false_negatives(
    spark, data_dir, exact, tmp_path
):
    known_keys = {key for (key,) in exact(KNOWN_KEYS)}
    rows = collect_rows(estimates.approx_key_prefilter(spark, data_dir, str(tmp_path)))
    assert sorted(row[:2] for row in rows) == sorted(exact(RECORDS_PER_KEY))
    assert all(passes for key, _, passes in rows if key in known_keys)
    false_positive_flags = [passes for key, _, passes in rows if key not in known_keys]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5
    file_sizes = [
        file.stat().st_size for file in (tmp_path / "key_summary").glob("*.parquet")
    ]
    assert 0 < sum(file_sizes) <= 4 * len(known_keys) + 1024
