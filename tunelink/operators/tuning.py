"""What-if analysis of the matching rules: ranking policies, key step ablation and key lengths."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    left,
    lit,
    min_by,
    struct,
    trim,
    upper,
    when,
)

from tunelink import layouts
from tunelink.functions.codes import repair_digits, short_code
from tunelink.functions.titles import title_distance
from tunelink.operators import crowded
from tunelink.operators.cleaning import (
    get_keyed_records,
    get_lookup_entries,
    get_lookup_pairs,
    count_records_per_key,
    with_title_key,
)
from tunelink.operators.comparison import is_right
from tunelink.operators.evaluation import get_labelled_records
from tunelink.operators.index import SongIndex, listed_songs
from tunelink.operators.matching import (
    has_song,
    score_pruned_candidates,
    candidate_sort_key,
)
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.ranking import first_rows, top_ties_per_group
from tunelink.scaling.scratch import materialize
from tunelink.scaling.totals import grand_total, total, with_empty_groups

# Upper-casing (8) and the key alphabet (10) define the key format, so they are never skipped.
OPTIONAL_KEY_STEPS = (1, 2, 3, 4, 5, 6, 7, 9, 11)
CANDIDATE_KEY_LENGTHS = (5, 10, 15, 20, 25)


def _build_policy_sort_keys() -> dict[str, Column]:
    """Build the candidate sort key for each ranking policy; the standard order breaks ties."""
    similarity_desc = -col("similarity")
    caseless_distance = title_distance(upper("input_title"), upper("song_title"))
    return {
        "standard": candidate_sort_key(),
        "title_first": candidate_sort_key(col("distance").alias("first")),
        "caseless": candidate_sort_key(similarity_desc, caseless_distance),
        "usage": candidate_sort_key(similarity_desc, -coalesce("usage_count", lit(0))),
    }


def _find_top_songs_per_policy(
    usage: DataFrame, questions: DataFrame, songs: DataFrame
) -> DataFrame:
    """Find the songs that rank first under any policy for each query on a hot key.

    No policy penalises a higher writer score. A top song therefore either matches the query's
    writers, or ranks first under that policy on baseline scores, which assume no writer match.
    """
    song_columns = [name for name in songs.columns if name != "lookup_key"]
    songs = materialize(
        lookup_join(songs, usage, "lookup_key", "song_code").fillna({"usage_count": 0})
    )

    def select_top_songs(pairs: DataFrame) -> DataFrame:
        scored = crowded.with_similarity(pairs).withColumn(
            "distance", title_distance("input_title", "song_title")
        )
        song = struct(*song_columns, "usage_count", "similarity")
        top_songs = array(
            *(min_by(song, sort_key) for sort_key in _build_policy_sort_keys().values())
        )
        per_query = scored.groupBy(*crowded.QUERY_COLUMNS).agg(
            array_distinct(top_songs).alias("picks")
        )
        return per_query.select(*crowded.QUERY_COLUMNS, inline("picks"))

    writer_matches = materialize(
        select_top_songs(crowded.named_songs(questions, songs))
    )
    unresolved = crowded.find_unresolved_queries(questions, writer_matches, 1)
    baseline_scores = crowded.compute_baseline_scores(songs)
    usage_sort_key = array(-col("similarity"), -col("usage_count"))
    most_used = top_ties_per_group(baseline_scores, ["contest"], usage_sort_key)
    candidates = (
        writer_matches.drop("similarity")
        .unionByName(crowded.find_top_songs_per_title(unresolved, baseline_scores, 1))
        .unionByName(crowded.find_top_songs_per_title(unresolved, most_used, 1))
        .unionByName(
            _find_nearest_titles(unresolved, baseline_scores, upper, col("similarity"))
        )
        .unionByName(_find_nearest_titles(questions, baseline_scores, col, lit(0)))
    )
    return select_top_songs(candidates)


def _find_nearest_titles(
    questions: DataFrame,
    baseline_scores: DataFrame,
    normalize: Callable[[str], Column],
    primary_score: Column,
) -> DataFrame:
    """Return the best song for each title tied for the top rank.

    Titles are ranked by ``primary_score``, then by distance after applying ``normalize``.
    """
    order = [desc("similarity"), asc_nulls_last("song_code")]
    best_per_title = first_rows(baseline_scores, ["contest", "song_title"], order)

    def normalize_title(df: DataFrame, column: str) -> DataFrame:
        return df.withColumns(
            {f"true_{column}": col(column), column: normalize(column)}
        )

    candidates = normalize_title(best_per_title, "song_title").withColumn(
        "similarity", primary_score
    )
    nearest = crowded.find_top_songs_per_title(
        normalize_title(questions, "input_title"), candidates, None
    )
    title_columns = ("input_title", "song_title")
    return nearest.drop(*title_columns).withColumnsRenamed(
        {f"true_{column}": column for column in title_columns}
    )


def compare_rankings(
    labelled_records: DataFrame, index: SongIndex, lookup: DataFrame
) -> DataFrame:
    """Count each policy's correct predictions and those that differ from the standard policy."""
    policies = _build_policy_sort_keys()
    usage = get_lookup_pairs(lookup)
    scored = score_pruned_candidates(
        labelled_records, index, partial(_find_top_songs_per_policy, usage)
    )
    predictions = (
        lookup_join(scored, usage, "lookup_key", "song_code")
        .groupBy("record_id", "known_code")
        .agg(
            *(
                F.min(sort_key)["song_code"].alias(name)
                for name, sort_key in policies.items()
            )
        )
        .withColumn("standard_code", col("standard"))
        .unpivot(["known_code", "standard_code"], list(policies), "policy", "song_code")
    )
    return (
        with_empty_groups(predictions, policy=policies)
        .groupBy("policy")
        .agg(
            count("known_code").alias("labelled"),
            count_if(is_right()).alias("correct"),
            count_if(~col("song_code").eqNullSafe(col("standard_code"))).alias(
                "changed"
            ),
        )
    )


def get_given_keys(answers: DataFrame) -> DataFrame:
    """Return the answers' distinct (``input_title``, ``given_key``) pairs with ``computed_key``."""
    pairs = layouts.ANSWERS.as_delivered(answers).select(
        trim("input_title").alias("input_title"), trim("lookup_key").alias("given_key")
    )
    return with_title_key(pairs.dropna().distinct(), key="computed_key")


def ablate_key_steps(
    answers: DataFrame, steps: Sequence[int] = OPTIONAL_KEY_STEPS
) -> DataFrame:
    """Measure how skipping each key step changes agreement with the given keys."""
    ablations = get_given_keys(answers).withColumn("step_no", explode(lit(list(steps))))
    ablations = with_title_key(
        ablations, key="reduced_key", skipped_step=col("step_no")
    )
    matches_with_step = col("computed_key") == col("given_key")
    matches_without_step = col("reduced_key") == col("given_key")
    return (
        with_empty_groups(ablations, step_no=steps)
        .groupBy("step_no")
        .agg(
            count("given_key").alias("pairs"),
            count_if(col("computed_key") != col("reduced_key")).alias("keys_changed"),
            count_if(matches_without_step).alias("agreed_without"),
            count_if(matches_with_step & ~matches_without_step).alias("helped"),
            count_if(matches_without_step & ~matches_with_step).alias("harmed"),
        )
    )


def evaluate_key_lengths(
    records: DataFrame,
    lookup: DataFrame,
    answers: DataFrame,
    lengths: Sequence[int] = CANDIDATE_KEY_LENGTHS,
) -> DataFrame:
    """Measure candidate volume and label coverage with keys truncated to each length.

    Volumes are products of per-key counts, so the candidate pairs are never generated.
    """
    block_keys = ("key_length", "lookup_key")

    def truncate_keys(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("key_length", explode(lit(list(lengths))))
        return exploded.withColumn("lookup_key", left("lookup_key", "key_length"))

    lookup_entries = get_lookup_entries(lookup).filter(has_song())
    codes = materialize(
        truncate_keys(lookup_entries).select(*block_keys, "song_code").distinct()
    )
    block_sizes = (
        truncate_keys(get_keyed_records(records).groupBy("lookup_key").count())
        .groupBy(*block_keys)
        .agg(F.sum("count").alias("records"))
        .join(
            codes.groupBy(*block_keys).agg(count("*").alias("codes")), list(block_keys)
        )
    )
    short_codes = codes.select(*block_keys, short_code("song_code").alias("known_code"))
    labelled = truncate_keys(get_keyed_records(get_labelled_records(records, answers)))
    covered_labels = lookup_join(
        labelled, short_codes, *block_keys, "known_code", how="left_semi"
    )
    combined = block_sizes.unionByName(
        covered_labels.select("key_length", "record_id").distinct(),
        allowMissingColumns=True,
    )
    return (
        with_empty_groups(combined, key_length=lengths)
        .groupBy("key_length")
        .agg(
            total("records").alias("records_hit"),
            total(col("records") * col("codes")).alias("candidate_pairs"),
            count("record_id").alias("labels_reached"),
        )
    )


def measure_digit_repair_impact(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count the records gained and lost by each lookup key that digit repair changes."""
    changed_keys = (
        lookup.select(trim("lookup_key").alias("raw_key"))
        .withColumn("repaired_key", repair_digits("raw_key"))
        .filter(col("raw_key") != col("repaired_key"))
        .groupBy("raw_key", "repaired_key")
        .agg(count("*").alias("lookup_rows"))
    )

    def count_matching_records(key_column: str) -> Column:
        return total(when(col("lookup_key") == col(key_column), col("records")))

    return (
        changed_keys.withColumn("lookup_key", explode(array("raw_key", "repaired_key")))
        .join(count_records_per_key(records), "lookup_key", "left")
        .groupBy(*changed_keys.columns)
        .agg(
            count_matching_records("repaired_key").alias("records_on_repaired"),
            count_matching_records("raw_key").alias("records_on_raw"),
        )
    )


def compute_block_sizes(
    records: DataFrame, lookup: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count records, titles and candidates per title key, with its share of the scoring workload.

    Each side is aggregated before the join, so the report is cheap even when matching is not.
    """
    record_counts = (
        get_keyed_records(records.filter(col("input_title").isNotNull()))
        .groupBy("lookup_key")
        .agg(count("*").alias("records"), count_distinct("input_title").alias("titles"))
    )
    lookup_counts = (
        get_lookup_entries(lookup)
        .groupBy("lookup_key")
        .agg(count("*").alias("lookup_rows"))
    )
    candidate_counts = (
        listed_songs(lookup, catalogue)
        .groupBy("lookup_key", "song_code")
        .agg(greatest(count("song_code"), lit(1)).alias("candidates"))
        .groupBy("lookup_key")
        .agg(count("song_code").alias("songs"), F.sum("candidates").alias("candidates"))
    )
    blocks = materialize(
        record_counts.join(lookup_counts, "lookup_key", "left")
        .join(candidate_counts, "lookup_key", "left")
        .fillna({"lookup_rows": 0, "songs": 0, "candidates": 1})
        .withColumn("candidate_rows", col("records") * col("candidates"))
        .drop("candidates")
    )
    total_candidate_rows = grand_total(blocks, "candidate_rows")
    return blocks.withColumn("work_share", col("candidate_rows") / total_candidate_rows)
