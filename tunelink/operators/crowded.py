"""Exact top-N song search for hot keys, i.e. keys shared by very many songs, such as "INTRO".

Comparing every record with every song under a hot key would produce a huge cross join. Instead,
records are deduplicated on ``QUERY_COLUMNS`` and each distinct query is compared only with songs
that can rank in its top N. Writer matches, which have a writer chunk contained in the query, are
scored first. Only queries left unresolved are also compared with the songs that would rank highest
without a writer match, which depend on the query's title alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    isnull,
    length,
    lit,
    split,
    substring,
    transform,
    when,
)

from tunelink.functions.scores import score_level
from tunelink.functions.text import ngrams
from tunelink.functions.titles import title_distance
from tunelink.functions.writers import BASE_SCORE, writer_similarity
from tunelink.operators.cleaning import SONG_COLUMNS
from tunelink.scaling.joins import lookup_join, salted_join
from tunelink.scaling.ranking import first_rows, top_ties_per_group, top_n_per_group
from tunelink.scaling.scratch import materialize
from tunelink.scaling.sizing import spread

QUERY_COLUMNS = ("lookup_key", "input_title", "clean_writers")

_TITLE_GROUP_COLUMNS = ("contest", "input_title")
_MAX_PROBE_LENGTH = 8


def leading_songs(
    questions: DataFrame, songs: DataFrame, depth: int | None
) -> DataFrame:
    """Return the best row for each of the top ``depth`` songs per query.

    ``questions`` holds the distinct queries. If ``depth`` is None, return all rows tied for first
    place. ``songs`` must have ``lookup_key``, the ``SONG_COLUMNS`` and ``chunks``.
    """
    if depth:
        # Among rows that differ only in song code, only the lowest codes can reach the top N.
        dedup_columns = ("lookup_key", "song_title", "song_writers")
        songs = materialize(
            top_n_per_group(songs, dedup_columns, [asc_nulls_last("song_code")], depth)
        )
    writer_matches = materialize(
        _top_by_similarity_and_title(
            with_similarity(named_songs(questions, songs)), QUERY_COLUMNS, depth
        )
    )
    title_matches = find_top_songs_per_title(
        find_unresolved_queries(questions, writer_matches, depth),
        compute_baseline_scores(songs),
        depth,
    )
    candidates = writer_matches.unionByName(with_similarity(title_matches))
    return _top_by_similarity_and_title(candidates, QUERY_COLUMNS, depth).drop(
        "similarity"
    )


def find_top_songs_per_key(questions: DataFrame, songs: DataFrame) -> DataFrame:
    """Like ``leading_songs`` at depth 1, limited to queries that can yield their key's best pair.

    A pair with a matched writer chunk outranks every pair without one, regardless of the query.
    """
    writer_matches = with_similarity(named_songs(questions, songs))
    max_scores = writer_matches.groupBy("lookup_key").agg(
        F.max("similarity").alias("top")
    )
    max_scores = materialize(max_scores.filter(col("top") > BASE_SCORE))
    best_pairs = lookup_join(
        writer_matches, max_scores, "lookup_key", how="inner"
    ).filter("similarity >= top")
    top_songs = _top_by_similarity_and_title(best_pairs, QUERY_COLUMNS, 1).drop(
        "similarity", "top"
    )
    unresolved = [
        lookup_join(df, max_scores, "lookup_key", how="left_anti")
        for df in (questions, songs)
    ]
    if unresolved[0].isEmpty():
        return top_songs
    return top_songs.unionByName(leading_songs(*map(materialize, unresolved), depth=1))


def with_similarity(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("similarity", writer_similarity("clean_writers", "chunks"))


def named_songs(questions: DataFrame, songs: DataFrame) -> DataFrame:
    """Join each query to the songs with a writer chunk whose prefix occurs in the query's writers.

    The result includes every song scoring above ``BASE_SCORE`` and may contain duplicate pairs.
    """

    def word_ngrams(word: Column) -> Column:
        return concat(
            *(ngrams(word, width) for width in range(2, _MAX_PROBE_LENGTH + 1))
        )

    def explode_probes(rows: DataFrame, substrings: Column) -> DataFrame:
        probes = spread(rows).withColumn("probe", explode(array_distinct(substrings)))
        return probes.withColumn("probe", concat_ws(" ", "probe", "lookup_key"))

    query_probes = explode_probes(
        questions, flatten(transform(split("clean_writers", " "), word_ngrams))
    )
    song_probes = explode_probes(
        songs, transform("chunks", lambda chunk: substring(chunk, 1, _MAX_PROBE_LENGTH))
    )
    joined = salted_join(
        query_probes,
        song_probes.drop("lookup_key"),
        "probe",
        QUERY_COLUMNS,
        SONG_COLUMNS,
    )
    return joined.drop("probe")


def find_unresolved_queries(
    questions: DataFrame, writer_matches: DataFrame, depth: int | None
) -> DataFrame:
    """Return the queries with too few ``writer_matches`` above ``BASE_SCORE`` to fill the top N."""
    match_counts = (
        writer_matches.filter(col("similarity") > BASE_SCORE)
        .groupBy(*QUERY_COLUMNS)
        .count()
    )
    resolved = match_counts.filter(col("count") >= (depth or 1))
    return lookup_join(questions, resolved, *QUERY_COLUMNS, how="left_anti")


def compute_baseline_scores(songs: DataFrame) -> DataFrame:
    """Compute each song's ``similarity`` per ranking group (``contest``) when no chunk matches.

    Each key has two ranking groups, because a record without writers scores all songs equally.
    """
    exploded = spread(songs).withColumn(
        "clean_writers", explode(array(lit(""), lit(None)))
    )
    return with_similarity(_with_ranking_group(exploded)).drop(
        "lookup_key", "clean_writers"
    )


def find_top_songs_per_title(
    questions: DataFrame, baseline_scores: DataFrame, depth: int | None
) -> DataFrame:
    """Join each query to the songs in ``baseline_scores`` that rank highest for its title.

    A chunk match can only raise a score, so no other song can reach the top N without a writer
    match. Each title is first compared with exact title matches and the top songs of its ranking
    group. This sets the threshold that any other song must meet, which often prunes all of them.
    """
    candidates = materialize(
        _top_by_score(baseline_scores, ["contest", "song_title"], depth)
    )
    top_per_group = materialize(_top_by_score(candidates, ["contest"], depth or 1))
    score_bounds = top_per_group.groupBy("contest").agg(
        F.min("similarity"), F.max("similarity")
    )
    score_bounds = score_bounds.toDF("contest", "bar", "top")
    candidates = (
        lookup_join(candidates, score_bounds, "contest")
        .filter("similarity >= bar")
        .drop("bar", "top")
    )

    queries_with_group = materialize(_with_ranking_group(questions))
    titles = queries_with_group.select(*_TITLE_GROUP_COLUMNS).distinct()
    exact_matches = candidates.withColumn("input_title", col("song_title")).join(
        titles, list(_TITLE_GROUP_COLUMNS)
    )
    initial_pairs = materialize(
        lookup_join(titles, top_per_group, "contest", how="inner").unionByName(
            exact_matches
        )
    )
    thresholds = (
        _top_by_similarity_and_title(initial_pairs, _TITLE_GROUP_COLUMNS, depth or 1)
        .groupBy(*_TITLE_GROUP_COLUMNS)
        .agg(F.max(score_level("similarity", _title_distance())).alias("to_reach"))
    )
    unresolved = lookup_join(thresholds, score_bounds, "contest").filter(
        _meets_score_threshold("top", lit(1))
    )
    inexact_matches = _match_inexact_titles(
        materialize(unresolved.drop("bar", "top")), materialize(candidates)
    )
    top_songs = _top_by_similarity_and_title(
        initial_pairs.unionByName(inexact_matches), _TITLE_GROUP_COLUMNS, depth
    ).drop("similarity")
    return lookup_join(
        queries_with_group, top_songs, *_TITLE_GROUP_COLUMNS, how="inner"
    ).drop("contest")


def _match_inexact_titles(titles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates that meet each title's threshold, pre-filtering on title length."""
    joined = salted_join(
        spread(titles), candidates, "contest", ["input_title"], SONG_COLUMNS
    )
    min_distance = greatest(F.abs(length("input_title") - length("song_title")), lit(1))
    meets_threshold = when(
        _meets_score_threshold("similarity", min_distance),
        _meets_score_threshold("similarity", _title_distance()),
    )
    return joined.filter(meets_threshold).drop("to_reach")


def _meets_score_threshold(similarity: str, distance: Column) -> Column:
    return score_level(similarity, distance) <= col("to_reach")


def _with_ranking_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "contest", concat_ws(" ", isnull("clean_writers"), "lookup_key")
    )


def _title_distance() -> Column:
    return title_distance("input_title", "song_title")


def _top_by_similarity_and_title(
    scored: DataFrame, per: Sequence[str], depth: int | None
) -> DataFrame:
    return _top_by_score(scored, per, depth, _title_distance())


def _top_by_score(
    scored: DataFrame, per: Sequence[str], depth: int | None, distance: Column | int = 0
) -> DataFrame:
    """Return the top rows of each group, ranked by ``similarity`` and then by ``distance``."""
    level = score_level("similarity", lit(distance))
    if depth is None:
        return top_ties_per_group(scored, per, level)
    order = [level, *map(asc_nulls_last, SONG_COLUMNS)]
    distinct_songs = (
        scored if depth == 1 else first_rows(scored, [*per, "song_code"], order)
    )
    return top_n_per_group(distinct_songs, per, order, depth)
