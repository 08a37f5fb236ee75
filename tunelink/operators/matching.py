"""Link records to catalogue songs: find candidates by title key, score them and keep the best."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_position,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    inline,
    inline_outer,
    lit,
    rank,
    sort_array,
    struct,
    transform,
    when,
)

from tunelink.functions.columns import column_function, let
from tunelink.functions.scores import level_distance, level_similarity, score_level
from tunelink.functions.titles import title_distance
from tunelink.functions.writers import (
    MATCHED_CHUNK_SCORE,
    UNKNOWN_WRITERS_SCORE,
    writer_chunks,
    writer_similarity,
)
from tunelink.operators.cleaning import (
    SONG_COLUMNS,
    get_identified_records,
    get_keyed_records,
    get_song_rows,
    with_clean_writers,
)
from tunelink.operators.crowded import (
    QUERY_COLUMNS,
    find_top_songs_per_key,
    leading_songs,
    with_similarity,
)
from tunelink.operators.index import CandidateSearch, SongIndex, song_sort_key
from tunelink.scaling.joins import lookup_join, salted_join
from tunelink.scaling.ranking import first_rows, top_n_per_group
from tunelink.scaling.scratch import materialize, materialize_with_count

OUTCOMES = ("confirmed", "title_only", "missing_song", "unknown_key", "no_title")
MIN_CONFIRMED_SIMILARITY = MATCHED_CHUNK_SCORE
# Up to this many records per record ID, each record is compared with every supplied candidate.
HOT_IDENTIFIER_LINE_THRESHOLD = 32


def score_candidates(
    keyed_records: DataFrame, index: SongIndex, depth: int | None = None
) -> DataFrame:
    """Return each record's candidates with their writer ``similarity`` and title ``distance``.

    A record with no candidate song keeps one row. If only the top N songs per record are needed,
    pass N as ``depth`` to prune the remaining songs of hot keys.
    """
    if depth:
        return score_pruned_candidates(
            keyed_records, index, partial(leading_songs, depth=depth)
        )
    return with_similarity(
        _explode_songs(index.with_songs(with_clean_writers(keyed_records)))
    )


def score_pruned_candidates(
    keyed_records: DataFrame, index: SongIndex, search: CandidateSearch
) -> DataFrame:
    """Like ``score_candidates``, but limit hot keys to the candidates returned by ``search``."""
    joined = index.with_contenders(keyed_records, search)
    return with_similarity(_explode_songs(joined))


def get_top_candidates(
    keyed_records: DataFrame, index: SongIndex, count: int
) -> DataFrame:
    """Return the scored candidates that can be the best row of a record's top ``count`` songs.

    The remaining songs of a regular key, and candidates with no song, are dropped before exploding.
    """

    def score_song(song: Column) -> Column:
        similarity = writer_similarity("clean_writers", song["chunks"])
        level = score_level(
            similarity, title_distance("input_title", song["song_title"])
        )
        return struct(
            level.alias("level"), song_sort_key(song).alias("order"), song.alias("song")
        )

    def take_top_songs(ranked: Column) -> Column:
        codes = ranked["song"]["song_code"]
        top_codes = F.slice(array_distinct(array_compact(codes)), 1, count)
        return transform(
            top_codes, lambda code: ranked[array_position(codes, code) - 1]
        )

    # Fetch one extra, because the candidate without a song may rank in the top N.
    joined = index.with_contenders(
        keyed_records, partial(leading_songs, depth=count + 1)
    )
    top_candidates = joined.select(
        "*", inline(let(sort_array(transform("songs", score_song)), take_top_songs))
    )
    scores = {
        "similarity": level_similarity("level"),
        "distance": level_distance("level"),
    }
    return top_candidates.withColumns(scores).select(
        *keyed_records.columns, "song.*", *scores
    )


def with_scores(pairs: DataFrame) -> DataFrame:
    """Add ``similarity`` and ``distance`` to trimmed records, each paired with a song row."""
    chunked = with_clean_writers(pairs).withColumn(
        "chunks", writer_chunks("song_writers")
    )
    return _with_distance(with_similarity(chunked)).drop("chunks")


def get_best_writer_candidates(
    keyed_records: DataFrame, index: SongIndex, all_ties: bool = False
) -> DataFrame:
    """Return the scored candidates that can rank first, plus possible ties if ``all_ties`` is set.

    Only songs with the record's highest writer score are exploded, so the expensive title distance
    is computed roughly once per record rather than once per candidate.
    """
    return _explode_songs(_with_top_scoring_songs(keyed_records, index, all_ties))


def _with_top_scoring_songs(
    keyed_records: DataFrame, index: SongIndex, all_ties: bool = False
) -> DataFrame:
    search = partial(leading_songs, depth=None if all_ties else 1)
    joined = index.with_contenders(keyed_records, search)
    return (
        joined.withColumn("scores", _song_similarities("clean_writers", "songs"))
        .withColumn(
            "similarity", coalesce(array_max("scores"), lit(UNKNOWN_WRITERS_SCORE))
        )
        .withColumn("songs", _filter_songs_by_score("songs", "scores", "similarity"))
        .drop("scores")
    )


@column_function
def _song_similarities(cleaned: Column, songs: Column) -> Column:
    return transform(songs, lambda song: writer_similarity(cleaned, song["chunks"]))


@column_function
def _filter_songs_by_score(songs: Column, scores: Column, score: Column) -> Column:
    return F.filter(songs, lambda _, position: scores[position] == score)


@column_function
def _add_song_positions(songs: Column) -> Column:
    return transform(songs, lambda song, position: song.withField("_listed", position))


def _explode_songs(df: DataFrame) -> DataFrame:
    flagged = df.withColumn("key_known", col("songs").isNotNull())
    return _with_distance(flagged.select("*", inline_outer("songs")).drop("songs"))


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("distance", title_distance("input_title", "song_title"))


def song_order() -> list[Column]:
    """Return the song sort order: highest writer similarity, closest title, then lowest code."""
    return [desc("similarity"), asc("distance"), asc_nulls_last("song_code")]


def match_order() -> list[Column]:
    """Return the candidate sort order, with tie-breakers that make the best match deterministic."""
    return [
        *song_order(),
        *map(asc_nulls_last, ("line_no", "song_title", "song_writers")),
    ]


def candidate_sort_key(*leading: Column, trailing: Sequence[str] = ()) -> Column:
    """Build a struct sort key whose minimum is the best candidate.

    It sorts by the ``leading`` columns, then by ``song_order``, then by the ``trailing`` columns.
    Use it to select several best candidates in a single aggregation.
    """
    return struct(
        *leading,
        (-col("similarity")).alias("shortfall"),
        "distance",
        (~has_song()).alias("songless"),
        "song_code",
        *trailing,
    )


def get_best_score_per_song(
    scored: DataFrame, *aggregates: Column, per: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return the ``similarity`` and ``distance`` of the best candidate per record ID and song.

    Candidates without a song are grouped together under a null code.
    """
    best_level = F.min(score_level("similarity", "distance"))
    return scored.groupBy(*per, "song_code").agg(
        level_similarity(best_level).alias("similarity"),
        level_distance(best_level).alias("distance"),
        *aggregates,
    )


@column_function
def has_song() -> Column:
    """Return whether a candidate or match refers to a catalogue song."""
    return col("song_code").isNotNull()


@column_function
def is_confirmed() -> Column:
    """Return whether a candidate is a song with enough writer similarity to confirm the match."""
    return has_song() & (col("similarity") >= MIN_CONFIRMED_SIMILARITY)


@column_function
def outcome() -> Column:
    """Classify the selected candidate as one of the ``OUTCOMES``."""
    return (
        when(is_confirmed(), "confirmed")
        .when(has_song(), "title_only")
        .when(col("lookup_key").isNull(), "no_title")
        .when(col("key_known"), "missing_song")
        .otherwise("unknown_key")
    )


def match_keyed_records(
    keyed_records: DataFrame,
    index: SongIndex,
    per: Sequence[str],
    precedence: Sequence[Column] = (),
    for_join: bool = False,
) -> DataFrame:
    """Return the best candidate and its ``outcome`` for each ``per`` group of keyed records.

    ``precedence`` orders the records in a group ahead of any score. Set ``for_join`` to avoid a
    second shuffle when the result will next be joined on ``per``.
    """
    top_candidates = _with_top_scoring_songs(keyed_records, index).withColumn(
        "songs", _add_song_positions("songs")
    )
    # Each record's songs are sorted, so break ties by position to avoid shuffling text columns.
    order = [*precedence, *song_order(), asc_nulls_last("line_no"), "_listed"]
    matches = first_rows(_explode_songs(top_candidates), per, order, for_join)
    return matches.withColumn("outcome", outcome()).drop(
        "chunks", "key_known", "_listed"
    )


def best_matches(
    records: DataFrame, index: SongIndex, for_join: bool = False
) -> DataFrame:
    """Return one row per record ID with the best candidate across all records sharing that ID.

    The row keeps every column of the best-matching record and adds ``record_id``, ``lookup_key``,
    ``clean_writers``, the ``SONG_COLUMNS``, ``similarity``, ``distance`` and ``outcome``. Columns
    that the caller does not select are never read or shuffled. Set ``for_join`` to avoid a second
    shuffle when the result will next be joined on ``record_id``.
    """
    return match_keyed_records(
        get_keyed_records(records), index, ["record_id"], for_join=for_join
    )


def match_each_record(records: DataFrame, index: SongIndex) -> DataFrame:
    """Like ``best_matches``, but match each identified record independently."""
    return match_keyed_records(get_keyed_records(records), index, ["line_no"])


def best_of_candidates(
    records: DataFrame, candidates: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Like ``best_matches``, but choose from supplied ``record_id`` and ``song_code`` pairs.

    No title key or lookup is used. A record ID with no candidate in the catalogue gets a null song.
    """
    pairs = materialize(candidates.select("record_id", "song_code").distinct())
    songs = get_song_rows(catalogue).distinct()
    candidate_songs = materialize(
        salted_join(pairs, songs, "song_code", ["record_id"], SONG_COLUMNS)
    )
    cleaned_records = with_clean_writers(get_identified_records(records))
    record_counts = cleaned_records.groupBy("record_id").count()
    frequent_ids = materialize(
        record_counts.filter(col("count") > HOT_IDENTIFIER_LINE_THRESHOLD)
    )
    hot_candidates, hot_candidate_count = materialize_with_count(
        lookup_join(candidate_songs, frequent_ids, "record_id", how="left_semi")
    )
    if not hot_candidate_count:
        return _match_all_pairs(cleaned_records, candidate_songs)
    hot_ids = materialize(hot_candidates.select("record_id").distinct())
    regular_inputs = (
        lookup_join(df, hot_ids, "record_id", how="left_anti")
        for df in (cleaned_records, candidate_songs)
    )
    hot_records = materialize(
        lookup_join(cleaned_records, hot_ids, "record_id", how="left_semi")
    )
    return _match_all_pairs(*regular_inputs).unionByName(
        _match_by_search(hot_records, hot_candidates)
    )


def _match_all_pairs(
    cleaned_records: DataFrame, candidate_songs: DataFrame
) -> DataFrame:
    """Score writers for all pairs, then compare titles only for each record ID's top pairs."""
    joined = salted_join(
        cleaned_records, candidate_songs, "record_id", ["line_no"], SONG_COLUMNS, "left"
    )
    scored = with_similarity(joined.withColumn("chunks", writer_chunks("song_writers")))
    similarity_rank = rank().over(
        Window.partitionBy("record_id").orderBy(desc("similarity"))
    )
    top_candidates = (
        scored.withColumn("_place", similarity_rank)
        .filter(col("_place") == 1)
        .drop("_place", "chunks")
    )
    return top_n_per_group(
        _with_distance(top_candidates), ["record_id"], match_order(), 1
    )


def _match_by_search(
    cleaned_records: DataFrame, candidate_songs: DataFrame
) -> DataFrame:
    """Match each record ID as a hot key to avoid a cross join of its records and songs."""
    query_columns = ("record_id", "input_title", "clean_writers")
    queries = materialize(
        cleaned_records.select(*query_columns).distinct().toDF(*QUERY_COLUMNS)
    )
    songs = candidate_songs.withColumnRenamed("record_id", "lookup_key")
    top_songs = find_top_songs_per_key(
        queries, songs.withColumn("chunks", writer_chunks("song_writers"))
    )
    top_songs = top_songs.withColumnRenamed("lookup_key", "record_id")
    scored = with_similarity(
        lookup_join(cleaned_records, top_songs, *query_columns, how="inner")
    ).drop("chunks")
    return first_rows(_with_distance(scored), ["record_id"], match_order())
