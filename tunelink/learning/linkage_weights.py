"""Unsupervised estimation of record linkage weights for each agreement feature.

Uses the Fellegi-Sunter model: candidates are a mixture of matches and non-matches, and the features
are conditionally independent within each class. Four binary features give at most sixteen agreement
patterns, whose counts are sufficient statistics for the fit. The candidates are therefore scanned
once rather than once per iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, replace, upper

from tunelink.operators.cleaning import get_keyed_records
from tunelink.operators.index import SongIndex, listed_songs
from tunelink.operators.matching import has_song, is_confirmed, score_candidates
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.totals import create_local_dataframe

ITERATIONS = 20
INITIAL_MATCH_SHARE = 0.5
INITIAL_M_RATE = 0.9
INITIAL_U_RATE = 0.1

_SCHEMA = "feature string, m_rate double, u_rate double, match_share double"


def _agreement_features() -> dict[str, Column]:
    def count_occurrences(column: str, character: str) -> Column:
        return length(column) - length(replace(column, lit(character)))

    return {
        "writers": is_confirmed(),
        "title": upper("input_title") == upper("song_title"),
        "count": count_occurrences("input_writers", ",")
        == count_occurrences("song_writers", "/"),
        "sole": col("sole_song"),
    }


def estimate_linkage_weights(
    records: DataFrame,
    lookup: DataFrame,
    catalogue: DataFrame,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Estimate each feature's agreement rate among matches (``m_rate``) and non-matches (``u_rate``)."""
    songs = listed_songs(lookup, catalogue).filter(has_song())
    is_only_song = (F.min("song_code") == F.max("song_code")).alias("sole_song")
    index = SongIndex(
        lookup_join(songs, songs.groupBy("lookup_key").agg(is_only_song), "lookup_key")
    )
    candidates = score_candidates(get_keyed_records(records), index)
    features = _agreement_features()
    pattern = (coalesce(feature, lit(False)) for feature in features.values())
    histogram = candidates.filter(has_song()).groupBy(*pattern).count().collect()
    pattern_counts = np.array(histogram, dtype=float).reshape(-1, len(features) + 1)
    m_rates, u_rates, match_share = _fit_mixture(
        pattern_counts[:, :-1], pattern_counts[:, -1], iterations
    )
    weights = [(*rates, match_share) for rates in zip(features, m_rates, u_rates)]
    return create_local_dataframe(records.sparkSession, weights, _SCHEMA)


def _fit_mixture(
    patterns: np.ndarray, counts: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the mixture to binary pattern counts using expectation-maximisation with add-one smoothing."""

    def compute_likelihood(rates: np.ndarray) -> np.ndarray:
        return np.where(patterns, rates, 1 - rates).prod(axis=1)

    def compute_smoothed_rates(weights: np.ndarray) -> np.ndarray:
        return (1 + weights @ patterns) / (2 + weights.sum())

    m_rates, u_rates = (
        np.full(patterns.shape[1], rate) for rate in (INITIAL_M_RATE, INITIAL_U_RATE)
    )
    match_share = INITIAL_MATCH_SHARE
    for _ in range(iterations):
        m_joint = match_share * compute_likelihood(m_rates)
        u_joint = (1 - match_share) * compute_likelihood(u_rates)
        expected_matches = counts * m_joint / (m_joint + u_joint)
        m_rates = compute_smoothed_rates(expected_matches)
        u_rates = compute_smoothed_rates(counts - expected_matches)
        match_share = (1 + expected_matches.sum()) / (2 + counts.sum())
    return m_rates, u_rates, match_share
