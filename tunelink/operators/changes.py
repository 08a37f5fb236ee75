"""Apply the catalogue change log, resolve merged codes and find the affected matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, desc, lit, trim, when

from tunelink.layouts import CATALOGUE_COLUMNS, LOOKUP
from tunelink.operators.cleaning import (
    SONG_COLUMNS,
    get_identified_records,
    get_keyed_records,
    get_lookup_entries,
    get_song_codes,
    get_song_rows,
)
from tunelink.operators.index import SongIndex
from tunelink.operators.matching import match_keyed_records
from tunelink.scaling.graphs import resolve_pointer_chains
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.ranking import first_rows
from tunelink.scaling.scratch import materialize
from tunelink.scaling.sizing import spread

CHANGE_TYPES = ("upsert", "delete", "merge")


def latest_change_order() -> list[Column]:
    """Return the latest-first sort order for changes: by effective time, then by change number."""
    return [desc("changed_at"), desc("change_no")]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per code, with nulls in columns its type does not use."""

    def when_change_type(change_type: str, value: Column) -> Column:
        return when(col("change_type") == change_type, value)

    valid = changes.filter(col("change_type").isin(*CHANGE_TYPES))
    rows = get_song_rows(
        valid, "changed_at", "change_no", "change_type", "merged_into_code"
    )
    return first_rows(rows, ["song_code"], latest_change_order()).withColumns(
        {
            "song_title": when_change_type("upsert", col("song_title")),
            "song_writers": when_change_type("upsert", col("song_writers")),
            "merged_into_code": when_change_type("merge", trim("merged_into_code")),
        }
    )


def get_live_songs(snapshot: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply ``latest_changes`` to a deduplicated ``snapshot`` and add each row's ``status``."""
    unchanged = lookup_join(
        snapshot, latest_changes.select("song_code"), "song_code", how="left_anti"
    )
    # Deduplicate on the code alone so that Spark eliminates the join when status is not selected.
    existing_codes = (
        snapshot.select("song_code").distinct().withColumn("status", lit("updated"))
    )
    upserted = latest_changes.filter(col("change_type") == "upsert").join(
        existing_codes, "song_code", "left"
    )
    return unchanged.withColumn("status", lit("kept")).union(
        upserted.select(*SONG_COLUMNS, coalesce("status", lit("inserted")))
    )


def apply_catalogue_changes(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the catalogue, keeping its original column names."""
    songs = get_live_songs(
        get_song_rows(catalogue).distinct(), get_latest_changes(changes)
    )
    return songs.select(*SONG_COLUMNS).toDF(*CATALOGUE_COLUMNS)


def resolve_merged_codes(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Resolve each merged code to its ``final_code`` and report whether that code is live."""
    latest_changes = materialize(
        get_latest_changes(changes).drop("song_title", "song_writers")
    )
    merges = latest_changes.select("song_code", "merged_into_code").dropna()
    resolved = resolve_pointer_chains(merges).toDF("song_code", "final_code", "hops")
    is_live = col("change_type").isNull() | (col("change_type") == "upsert")
    codes = (
        get_song_codes(catalogue)
        .join(latest_changes, "song_code", "full")
        .select("song_code", is_live)
    )
    resolved = lookup_join(resolved, codes.toDF("final_code", "is_live"), "final_code")
    status = (
        when(col("final_code").isNull(), "cycle")
        .when(col("is_live"), "live")
        .otherwise("dead_end")
    )
    return resolved.select(
        "song_code", "final_code", col("hops").cast("int"), status.alias("status")
    )


def redirect_matches(
    matches: DataFrame, catalogue: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the matches whose song was merged, with the ``final_code`` to reassign them to.

    If the ``status`` is not "live", there is no successor song and the record must be rematched.
    """
    resolved = resolve_merged_codes(catalogue, changes).drop("hops")
    return lookup_join(
        matches.select("record_id", "song_code"), resolved, "song_code", how="inner"
    )


def find_changed_matches(
    records: DataFrame,
    lookup: DataFrame,
    old_catalogue: DataFrame,
    new_catalogue: DataFrame,
) -> DataFrame:
    """Return the record ids whose best match differs between two versions of the catalogue.

    Only ids with a record whose lookup key points to a changed song are rematched, and only the
    lookup keys of their records are indexed.
    """
    song_diff = materialize(_diff_catalogues(old_catalogue, new_catalogue))
    entries = get_lookup_entries(lookup).select("lookup_key", "song_code")
    changed_entries = _semi_join(
        entries, song_diff.filter(col("in_old") != col("in_new")), "song_code"
    )
    affected_records = materialize(_get_affected_records(changed_entries, records))
    candidate_entries = materialize(_semi_join(entries, affected_records, "lookup_key"))
    candidate_songs = materialize(_semi_join(song_diff, candidate_entries, "song_code"))

    def get_best_matches(version: str) -> DataFrame:
        catalogue = (
            candidate_songs.filter(f"in_{version}")
            .select(*SONG_COLUMNS)
            .toDF(*CATALOGUE_COLUMNS)
        )
        index = SongIndex.build(
            _as_lookup(candidate_entries), catalogue, broadcast_share=1 / 2
        )
        return match_keyed_records(
            spread(affected_records), index, ["record_id"]
        ).select(
            "record_id",
            col("song_code").alias(f"{version}_code"),
            col("similarity").alias(f"{version}_similarity"),
        )

    old_code = col("old_code")
    new_code = col("new_code")
    effect = (
        when(old_code.isNull(), "gained")
        .when(new_code.isNull(), "lost")
        .otherwise("moved")
    )
    return (
        get_best_matches("old")
        .join(get_best_matches("new"), "record_id")
        .filter(~old_code.eqNullSafe(new_code))
        .select("record_id", old_code, new_code, "old_similarity", "new_similarity")
        .withColumn("effect", effect)
    )


def _diff_catalogues(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct song rows of both catalogues with ``in_old`` and ``in_new`` flags."""
    rows = get_song_rows(old, lit(False).alias("is_new")).union(
        get_song_rows(new, lit(True))
    )
    return rows.groupBy(*SONG_COLUMNS).agg(
        bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new")
    )


def _get_affected_records(keys: DataFrame, records: DataFrame) -> DataFrame:
    """Return all keyed records for the ids that have a record with a lookup key in ``keys``."""
    matching_records = _semi_join(get_keyed_records(records), keys, "lookup_key")
    keyed = get_keyed_records(
        _semi_join(get_identified_records(records), matching_records, "record_id")
    )
    return keyed.select(
        "record_id", "line_no", "lookup_key", "input_title", "input_writers"
    )


def _semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``join_key`` value also occurs in ``right``."""
    return lookup_join(
        left, right.select(join_key).distinct(), join_key, how="left_semi"
    )


def _as_lookup(entries: DataFrame) -> DataFrame:
    """Pad entries to the lookup schema with null writers and usage counts; matching ignores both."""
    null_string = lit(None).cast("string")
    return entries.select("lookup_key", "song_code", null_string, null_string).toDF(
        *LOOKUP.columns
    )
