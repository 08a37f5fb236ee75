"""Feature engineering for candidate songs. No feature uses the ground-truth labels.

The features capture signals that the rule-based score misses: catalogue names in mixed case or with
apostrophes, the lookup's own writer names, song usage counts, and performers on other records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    contains,
    count,
    count_distinct,
    explode_outer,
    greatest,
    least,
    lit,
    regexp_count,
    sort_array,
    try_divide,
    upper,
    when,
)

from tunelink.functions.codes import usage_number
from tunelink.functions.scores import score_level
from tunelink.functions.writers import name_words, performing_acts
from tunelink.operators.cleaning import get_keyed_records, get_lookup_entries
from tunelink.operators.index import SongIndex, listed_songs
from tunelink.operators.matching import has_song, score_candidates
from tunelink.scaling.joins import lookup_join, sparse_lookup_join
from tunelink.scaling.scratch import materialize, materialize_with_count
from tunelink.scaling.sizing import get_parallelism

# All features are in [0, 1]; higher values indicate a more likely match.
FEATURES = (
    "catalogue_names_found",
    "lookup_names_found",
    "reported_names_explained",
    "not_contradicted",
    "title_agrees",
    "rule_choice",
    "few_rivals",
    "overlap_share",
    "overlap_standing",
    "usage_share",
    "act_share",
    "act_standing",
)

_NAME_SOURCES = ("catalogue_names", "lookup_names")
# Minimum fraction of a song's writers that a record must match to vote for the (song, act) pair.
_MIN_VOTE_OVERLAP = 0.5
_PAIRS_PER_TASK = 500_000


def build_candidate_features(
    records: DataFrame, lookup: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Materialize the raw features of each (identifier, candidate song) pair."""
    index = _build_annotated_index(lookup, catalogue)
    writer_count = regexp_count("input_writers", lit("[,;/]")) + 1
    acts = performing_acts("input_performers")
    enriched = get_keyed_records(records).withColumns(
        {"acts": acts, "reported_names": writer_count}
    )
    scored = score_candidates(enriched, index)
    base_features = {
        "level": score_level("similarity", "distance"),
        **_pairwise_features(),
    }
    pairs, pair_count = materialize_with_count(
        scored.withColumns(
            {
                f"found_{source}": _count_matched_names(source)
                for source in _NAME_SOURCES
            }
        )
        .withColumns(base_features)
        .select(
            "record_id", "song_code", explode_outer("acts").alias("act"), *base_features
        )
    )

    def aggregate_best(*columns: str) -> list[Column]:
        return [
            (F.min if name == "level" else F.max)(name).alias(name) for name in columns
        ]

    # Both aggregations reuse one shuffle; range partitioning clusters rows by identifier on disk.
    pair_key = ("record_id", "song_code")
    num_partitions = max(
        get_parallelism(records.sparkSession), pair_count // _PAIRS_PER_TASK
    )
    pairs_with_votes = _with_act_votes(pairs).repartitionByRange(
        num_partitions, *pair_key
    )
    per_act = pairs_with_votes.groupBy(*pair_key, "act").agg(
        *aggregate_best(*base_features, "votes")
    )
    other_votes = coalesce("votes", lit(0)) - _is_act_vote().cast("long")
    per_pair = per_act.withColumns(
        {"overlap": _name_overlap(), "votes": other_votes}
    ).groupBy(*pair_key)
    raw_features = per_pair.agg(*aggregate_best(*base_features, "overlap", "votes"))
    return materialize(raw_features.sortWithinPartitions(*pair_key))


def weighed_features(evidence: DataFrame) -> DataFrame:
    """Compute each candidate song's ``FEATURES`` from its raw features and those of competing candidates.

    ``rule_choice`` is 1 for the songs with the best rule-based score. Identifiers are processed
    independently, so ``evidence`` may contain any subset of them.
    """
    record_stats = evidence.groupBy("record_id").agg(
        F.min("level").alias("best_level"),
        count("song_code").alias("songs"),
        # Sum as decimals so that the features are deterministic regardless of row order.
        F.sum(col("overlap").cast("decimal(7, 6)")).cast("double").alias("all_overlap"),
        F.sum(col("uses").cast("decimal(19, 0)")).cast("double").alias("all_uses"),
        F.sum("votes").alias("all_votes"),
        F.max("overlap").alias("best_overlap"),
        F.max("votes").alias("most_votes"),
    )
    overlap = col("overlap")
    votes = col("votes")
    smoothed_vote_total = col("all_votes") + 1
    relative_features = {
        "rule_choice": _indicator(col("level") == col("best_level")),
        "few_rivals": 1 / col("songs"),
        "overlap_share": _capped_ratio(overlap, col("all_overlap")),
        "overlap_standing": 1 + overlap - col("best_overlap"),
        "usage_share": _capped_ratio(col("uses"), col("all_uses")),
        "act_share": votes / smoothed_vote_total,
        "act_standing": 1 + (votes - col("most_votes")) / smoothed_vote_total,
    }
    features = lookup_join(
        evidence.filter(has_song()), record_stats, "record_id"
    ).withColumns(relative_features)
    return features.select("record_id", "song_code", *FEATURES)


def _build_annotated_index(lookup: DataFrame, catalogue: DataFrame) -> SongIndex:
    lookup_attributes = (
        get_lookup_entries(lookup)
        .filter(has_song())
        .withColumn("name", explode_outer(name_words("lookup_writers")))
        .groupBy("lookup_key", "song_code")
        .agg(
            F.max(usage_number("usage_count")).alias("usage_count"),
            sort_array(collect_set("name")).alias("lookup_names"),
        )
    )
    songs = listed_songs(lookup, catalogue)
    songs_with_names = songs.withColumn("catalogue_names", name_words("song_writers"))
    return SongIndex(
        lookup_join(songs_with_names, lookup_attributes, "lookup_key", "song_code")
    )


def _count_matched_names(names_column: str) -> Column:
    return array_size(
        F.filter(names_column, lambda name: contains("clean_writers", name))
    )


def _pairwise_features() -> dict[str, Column]:
    """Return the feature expressions that compare one record with one catalogue row."""
    match_counts = [col(f"found_{source}") for source in _NAME_SOURCES]
    name_counts = [array_size(source) for source in _NAME_SOURCES]
    has_full_names = col("clean_writers").contains(" ")
    writers_conflict = (
        has_full_names & (greatest(*name_counts) > 0) & (greatest(*match_counts) == 0)
    )
    return {
        "catalogue_names_found": _capped_ratio(match_counts[0], name_counts[0]),
        "lookup_names_found": _capped_ratio(match_counts[1], name_counts[1]),
        "reported_names_explained": _capped_ratio(
            greatest(*match_counts), col("reported_names")
        ),
        "not_contradicted": 1 - _indicator(writers_conflict),
        "title_agrees": _indicator(
            upper("input_title").startswith(upper("song_title"))
        ),
        "uses": has_song().cast("long") + coalesce("usage_count", lit(0)),
    }


def _with_act_votes(pairs: DataFrame) -> DataFrame:
    """Add the number of identifiers voting for each (song, act); set ``act`` to null if there are none."""
    vote_groups = pairs.filter(_is_act_vote()).groupBy("song_code", "act")
    vote_counts = materialize(
        vote_groups.agg(count_distinct("record_id").alias("votes"))
    )
    pairs_with_votes = sparse_lookup_join(pairs, vote_counts, "song_code", "act")
    return pairs_with_votes.withColumn(
        "act", when(col("votes").isNotNull(), col("act"))
    )


def _name_overlap() -> Column:
    return greatest("catalogue_names_found", "lookup_names_found")


def _is_act_vote() -> Column:
    return (_name_overlap() >= _MIN_VOTE_OVERLAP) & col("act").isNotNull()


def _indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def _capped_ratio(numerator: Column, denominator: Column) -> Column:
    return least(coalesce(try_divide(numerator, denominator), lit(0.0)), lit(1.0))
