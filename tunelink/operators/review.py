"""Manual review of matches: ties, candidate shortlists, triage and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, sha2, when

from tunelink.operators.cleaning import SONG_COLUMNS, clean_answers, get_keyed_records
from tunelink.operators.index import SongIndex
from tunelink.operators.matching import (
    get_best_writer_candidates,
    has_song,
    is_confirmed,
    match_order,
    score_candidates,
    song_order,
    get_best_score_per_song,
    get_top_candidates,
)
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.ranking import first_rows, top_n_per_group
from tunelink.scaling.scratch import materialize

DECISIONS = ("accept", "review", "unmatched")


def tied_songs(records: DataFrame, index: SongIndex) -> DataFrame:
    """Return the top-scoring songs for each identifier where two or more are tied."""
    score_keys = ("record_id", "similarity", "distance")
    scores = materialize(
        get_best_score_per_song(
            get_best_writer_candidates(get_keyed_records(records), index, all_ties=True)
        )
    )
    score_counts = scores.groupBy(*score_keys).agg(
        count("song_code").alias("tied_songs")
    )
    best_scores = first_rows(
        score_counts, ["record_id"], [desc("similarity"), "distance"]
    )
    ties = best_scores.filter(col("tied_songs") >= 2)
    return lookup_join(scores.filter(has_song()), ties, *score_keys, how="inner")


def build_shortlists(records: DataFrame, index: SongIndex, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` distinct songs per identifier, with a 1-based ``song_rank``."""
    scored = get_top_candidates(get_keyed_records(records), index, top_n)
    distinct_songs = first_rows(scored, ["record_id", "song_code"], match_order())
    ranked = top_n_per_group(
        distinct_songs, ["record_id"], song_order(), top_n, "song_rank"
    )
    return ranked.select(
        "record_id", "song_rank", *SONG_COLUMNS, "similarity", "distance"
    )


def triage_matches(records: DataFrame, index: SongIndex) -> DataFrame:
    """Assign one of the ``DECISIONS`` to each identifier.

    A match is accepted if its writers confirm it and no other song scores as high. ``margin`` is
    the difference in similarity between the match and the next-best song.
    """
    # The top three cover the best match, the runner-up and any candidate with a null song code.
    scored = score_candidates(get_keyed_records(records), index, depth=3)
    top_songs = top_n_per_group(
        get_best_score_per_song(scored), ["record_id"], song_order(), 3, "place"
    )
    is_best = col("place") == 1
    top_scores = top_songs.groupBy("record_id").agg(
        F.max(when(is_best, col("song_code"))).alias("song_code"),
        F.max("similarity").alias("similarity"),
        F.max(when(~is_best & has_song(), col("similarity"))).alias("rival"),
    )
    margin = when(has_song(), col("similarity") - col("rival"))
    decision = (
        when(~has_song(), "unmatched")
        .when(is_confirmed() & (margin.isNull() | (margin > 0)), "accept")
        .otherwise("review")
    )
    return top_scores.select(
        "record_id",
        "song_code",
        "similarity",
        margin.alias("margin"),
        decision.alias("decision"),
    )


def draw_stratified_sample(
    matches: DataFrame, answers: DataFrame, size: int = 10
) -> DataFrame:
    """Sample up to ``size`` unlabelled matches from each (sender, outcome) stratum.

    Rows are selected by a hash of the identifier, so the sample is deterministic. ``weight`` is
    the number of matches that each sampled row represents.
    """
    stratum_keys = ("sender", "outcome")
    labelled_ids = clean_answers(answers).select("record_id").distinct()
    projected = matches.select("record_id", *stratum_keys, "song_code")
    unlabelled = materialize(
        lookup_join(projected, labelled_ids, "record_id", how="left_anti")
    )
    stratum_sizes = unlabelled.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    sampled = top_n_per_group(unlabelled, stratum_keys, [sha2("record_id", 256)], size)
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return lookup_join(sampled, stratum_sizes, *stratum_keys).withColumn(
        "weight", weight
    )
