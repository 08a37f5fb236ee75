"""Evaluate matches against the ground-truth answers.

A record ID is labelled if its answers specify exactly one song. Labels are joined before matching,
so that only labelled records are keyed and scored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
    struct,
    try_divide,
    when,
)

from tunelink.functions.codes import short_code
from tunelink.functions.text import empty_as_null
from tunelink.functions.writers import BASE_SCORE
from tunelink.operators.cleaning import (
    SONG_COLUMNS,
    clean_answers,
    get_identified_records,
    get_song_codes,
)
from tunelink.operators.comparison import is_right
from tunelink.operators.crowded import named_songs
from tunelink.operators.index import SongIndex
from tunelink.operators.matching import (
    get_best_writer_candidates,
    has_song,
    score_candidates,
    score_pruned_candidates,
    candidate_sort_key,
    with_scores,
)
from tunelink.scaling.joins import lookup_join, salted_join
from tunelink.scaling.scratch import materialize
from tunelink.scaling.sizing import spread


def labels(answers: DataFrame) -> DataFrame:
    """Return each labelled ``record_id`` with its ``known_code``."""
    return (
        clean_answers(answers)
        .filter(col("known_code") != "")
        .groupBy("record_id")
        .agg(
            F.min("known_code").alias("known_code"),
            F.max("known_code").alias("greatest_code"),
        )
        .filter(col("known_code") == col("greatest_code"))
        .drop("greatest_code")
    )


def get_labelled_records(records: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the records that have a label, with their ``known_code``."""
    return lookup_join(
        get_identified_records(records), labels(answers), "record_id", how="inner"
    )


def compute_accuracy_by_sender(
    labelled_matches: DataFrame, answers: DataFrame
) -> DataFrame:
    """Compute precision, recall and how many computed keys match the given keys, per sender."""
    given_keys = (
        clean_answers(answers)
        .filter(col("lookup_key_given").isNotNull())
        .select("record_id", col("lookup_key_given").alias("lookup_key"))
        .distinct()
        .withColumn("key_agreed", lit(True))
    )
    counts = (
        lookup_join(labelled_matches, given_keys, "record_id", "lookup_key")
        .groupBy("sender")
        .agg(
            count("*").alias("labelled"),
            count("song_code").alias("found"),
            count_if(is_right()).alias("correct"),
            count("key_agreed").alias("keys_agreed"),
        )
    )
    return counts.withColumns(
        {
            "precision_rate": try_divide("correct", "found"),
            "recall_rate": try_divide("correct", "labelled"),
        }
    )


def _get_best_correct_candidates(
    labelled_records: DataFrame, index: SongIndex
) -> DataFrame:
    """Return the best ``candidate_sort_key`` per record ID, generating only correct candidates."""

    def with_join_key(df: DataFrame, code: Column) -> DataFrame:
        return df.withColumn("address", struct("lookup_key", code.alias("code")))

    records = with_join_key(labelled_records, col("known_code"))
    songs = with_join_key(index.rows.filter(has_song()), short_code("song_code"))
    joined = salted_join(
        records, songs.drop("lookup_key"), "address", ["line_no"], SONG_COLUMNS
    )
    return (
        with_scores(joined)
        .groupBy("record_id")
        .agg(F.min(candidate_sort_key()).alias("best_right"))
    )


def classify_match_errors(
    labelled_records: DataFrame, index: SongIndex, catalogue: DataFrame
) -> DataFrame:
    """Classify each wrong or missed match by the first stage that eliminated the correct song."""
    best_candidates = (
        get_best_writer_candidates(labelled_records, index)
        .groupBy("record_id", "known_code")
        .agg(
            F.min(candidate_sort_key(trailing=("line_no", "lookup_key"))).alias(
                "winner"
            )
        )
        .join(
            _get_best_correct_candidates(labelled_records, index), "record_id", "left"
        )
    )
    catalogue_codes = get_song_codes(catalogue).select(
        "song_code", lit(False).alias("listed")
    )
    indexed_codes = index.rows.filter(has_song()).select(
        "song_code", lit(True).alias("listed")
    )
    code_coverage = (
        catalogue_codes.union(indexed_codes)
        .groupBy(short_code("song_code").alias("known_code"))
        .agg(F.max("listed").alias("listed"))
    )
    cause = (
        when(col("winner.lookup_key").isNull(), "no_title")
        .when(col("listed").isNull(), "not_in_catalogue")
        .when(~col("listed"), "not_in_lookup")
        .when(col("best_right").isNull(), "other_key")
        .when(col("best_right.shortfall") > col("winner.shortfall"), "writers")
        .when(col("best_right.distance") > col("winner.distance"), "distance")
        .otherwise("tie")
    )
    errors = best_candidates.filter(~is_right("winner.song_code"))
    return lookup_join(errors, code_coverage, "known_code").select(
        "record_id", "winner.song_code", "known_code", cause.alias("cause")
    )


def compute_threshold_curve(labelled_matches: DataFrame) -> DataFrame:
    """Compute precision and recall at each minimum writer similarity threshold."""
    # The windows run over this histogram, which has one row per score rather than per match.
    histogram = labelled_matches.groupBy(
        when(has_song(), col("similarity")).alias("threshold")
    ).agg(count("*").alias("matches"), count_if(is_right()).alias("right"))
    cumulative_window = Window.orderBy(desc_nulls_last("threshold"))
    accepted = F.sum("matches").over(cumulative_window)
    correct = F.sum("right").over(cumulative_window)
    return histogram.select(
        "threshold",
        accepted.alias("accepted"),
        correct.alias("correct"),
        (correct / accepted).alias("precision_rate"),
        (correct / F.sum("matches").over(Window.partitionBy())).alias("recall_rate"),
    ).filter(col("threshold").isNotNull())


def compute_recall_at_k(labelled_records: DataFrame, index: SongIndex) -> DataFrame:
    """Count record IDs by the rank of their correct song and compute recall@k for each rank.

    Rank 0 means the correct song is not a candidate. Ranks are computed by counting higher-ranked
    songs, which avoids sorting all songs for a record ID in one task. If a record matches a writer
    of the correct song, only other writer matches can outrank it, so only those are scored.
    """
    best_correct = _get_best_correct_candidates(labelled_records, index)
    records_to_rank = spread(
        materialize(
            lookup_join(labelled_records, best_correct, "record_id", how="inner")
        )
    )
    has_writer_match = -col("best_right.shortfall") > BASE_SCORE
    candidates = score_pruned_candidates(
        records_to_rank.filter(has_writer_match), index, named_songs
    ).unionByName(score_candidates(records_to_rank.filter(~has_writer_match), index))
    histogram = (
        candidates.filter(candidate_sort_key() <= col("best_right"))
        .unionByName(labelled_records.select("record_id"), allowMissingColumns=True)
        .groupBy("record_id")
        .agg(count_distinct("song_code").cast("int").alias("song_rank"))
        .groupBy("song_rank")
        .agg(count("*").alias("records"))
    )
    # The windows run over the histogram, which has one row per rank rather than per record ID.
    hits = when(col("song_rank") > 0, col("records"))
    cumulative_hits = F.sum(hits).over(Window.orderBy("song_rank"))
    total_records = F.sum("records").over(Window.partitionBy())
    return histogram.withColumn("recall_at_rank", cumulative_hits / total_records)


def audit_answers(
    answers: DataFrame, records: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Report duplicate or conflicting answers and unknown or ambiguous codes per record ID."""
    songs_per_code = (
        get_song_codes(catalogue)
        .groupBy(short_code("song_code").alias("known_code"))
        .agg(count("*").alias("songs"))
    )
    code = empty_as_null("known_code")
    audit = (
        lookup_join(clean_answers(answers), songs_per_code, "known_code")
        .groupBy("record_id")
        .agg(
            count("*").alias("answer_rows"),
            count_distinct(code).alias("distinct_codes"),
            count_distinct(empty_as_null("lookup_key_given")).alias("distinct_keys"),
            count_distinct(when(col("songs").isNull(), code)).alias(
                "codes_not_in_catalogue"
            ),
            count_distinct(when(col("songs") > 1, code)).alias("ambiguous_codes"),
        )
    )
    record_counts = (
        get_identified_records(records)
        .groupBy("record_id")
        .agg(count("*").alias("records"))
    )
    return audit.join(record_counts, "record_id", "left").select(
        "record_id",
        "answer_rows",
        "distinct_codes",
        "distinct_keys",
        col("records").isNotNull().alias("has_record"),
        "codes_not_in_catalogue",
        "ambiguous_codes",
    )
