"""Incremental updates to the stored lookup and catalogue tables.

Each job initializes its table from the given export if none exists at ``path``. Later runs ignore
that export and use the stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    xxhash64,
)

from tunelink import layouts
from tunelink.functions.codes import short_code
from tunelink.operators.changes import (
    get_latest_changes,
    get_live_songs,
    latest_change_order,
)
from tunelink.operators.cleaning import (
    get_keyed_records,
    get_lookup_pairs,
    repair_lookup,
    get_song_rows,
    with_title_key,
)
from tunelink.operators.matching import is_confirmed
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.sizing import spread
from tunelink.sources.store import StoredTable

PAIR_COLUMNS = ["lookup_key", "song_code"]


def compute_batch_id(records: DataFrame) -> str:
    """Return a content-based batch ID that is independent of how the records are stored."""
    row_hash = xxhash64("line_no", *layouts.RECORDS.columns)
    row_count, digest = records.agg(count("*"), F.hex(bit_xor(row_hash))).first()
    return f"lines-{row_count}-{digest}"


def merge_usage(
    lookup: DataFrame, matches: DataFrame, batch_id: str, path: str
) -> DataFrame:
    """Add a batch's confirmed matches to the usage counts and return the full table.

    ``old_count`` and ``added`` show the effect of the latest batch. The counts and the batch ID are
    committed atomically, so the merge is idempotent. Only the key-song pairs used by the batch are
    written.
    """
    table = StoredTable(lookup.sparkSession, path, key=PAIR_COLUMNS)
    if not table.exists():
        defaults = {"added": lit(0).cast("long"), "batch": lit("")}
        table.replace(get_lookup_pairs(lookup).withColumns(defaults))
    if not table.has_batch(batch_id):
        deltas = (
            matches.filter(is_confirmed())
            .groupBy(*PAIR_COLUMNS)
            .agg(count("*").alias("added"))
        )
        merged = deltas.join(
            table.read().select(*PAIR_COLUMNS, "usage_count"), PAIR_COLUMNS, "left"
        ).fillna(0)
        usage_count = (col("usage_count") + col("added")).alias("usage_count")
        table.add(
            merged.select(
                *PAIR_COLUMNS, usage_count, "added", lit(batch_id).alias("batch")
            ),
            batch_id,
        )
    added = when(col("batch") == table.batches[-1], col("added")).otherwise(0)
    old_count = (col("usage_count") - added).alias("old_count")
    return table.read().select(
        *PAIR_COLUMNS, old_count, added.alias("added"), "usage_count"
    )


def upsert_aliases(
    lookup: DataFrame, labelled_records: DataFrame, catalogue: DataFrame, path: str
) -> DataFrame:
    """Upsert labelled records' title keys as aliases of their true songs and return the full table.

    Labels that match multiple catalogue codes are skipped. ``votes`` counts the distinct identifiers
    that support a key-song pair. Only new pairs and changed vote counts are written.
    """
    table = StoredTable(lookup.sparkSession, path, key=PAIR_COLUMNS)
    if not table.exists():
        defaults = {"origin": lit("existing"), "votes": lit(0).cast("long")}
        table.replace(
            get_lookup_pairs(lookup).select(*PAIR_COLUMNS).withColumns(defaults)
        )
    unambiguous_songs = (
        get_song_rows(catalogue)
        .groupBy(short_code("song_code").alias("known_code"))
        .agg(
            F.min("song_code").alias("song_code"),
            F.max("song_code").alias("greatest_code"),
        )
        .filter(col("song_code") == col("greatest_code"))
    )
    candidate_aliases = (
        lookup_join(
            get_keyed_records(labelled_records),
            unambiguous_songs,
            "known_code",
            how="inner",
        )
        .filter(col("lookup_key") != "")
        .groupBy(*PAIR_COLUMNS)
        .agg(count_distinct("record_id").alias("votes"))
    )
    stored_aliases = table.read().withColumnRenamed("votes", "stored_votes")
    table.add(
        candidate_aliases.join(stored_aliases, PAIR_COLUMNS, "left")
        .filter(~col("votes").eqNullSafe(col("stored_votes")))
        .select(
            *PAIR_COLUMNS, coalesce("origin", lit("added")).alias("origin"), "votes"
        )
    )
    return table.read()


def backfill_lookup(lookup: DataFrame, catalogue: DataFrame, path: str) -> DataFrame:
    """Append catalogue title keys that are missing from the lookup.

    Returns all rows appended by this and previous runs. ``reason`` is "unreachable" if the song had
    no key at all, otherwise "extra_key".
    """
    table = StoredTable(lookup.sparkSession, path)
    if not table.exists():
        table.replace(
            repair_lookup(lookup).withColumn("reason", lit(None).cast("string"))
        )
    stored_lookup = table.read()
    existing_pairs = stored_lookup.select(
        "lookup_key", col("lookup_song_code").alias("song_code")
    ).dropna()
    keyed_songs = existing_pairs.select(
        "song_code", lit("extra_key").alias("reason")
    ).distinct()
    titles = with_title_key(
        get_song_rows(spread(catalogue)), "song_title", "lookup_key"
    )
    title_pairs = (
        titles.filter(col("lookup_key") != "").select(*PAIR_COLUMNS).distinct()
    )
    missing_pairs = (
        lookup_join(
            title_pairs.join(existing_pairs.distinct(), PAIR_COLUMNS, "left_anti"),
            keyed_songs,
            "song_code",
        )
        .fillna({"reason": "unreachable"})
        .withColumnRenamed("song_code", "lookup_song_code")
    )
    table.add(missing_pairs.to(stored_lookup.schema))
    backfilled = table.read().filter(col("reason").isNotNull())
    return backfilled.select(
        "lookup_key", col("lookup_song_code").alias("song_code"), "reason"
    )


def upsert_catalogue(catalogue: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Merge changes into the stored catalogue and return it. Idempotent and order-independent.

    The export is written once as a snapshot. The latest change per song code is stored separately,
    so a batch writes only its own codes. Deletes are kept as tombstones so that they take precedence
    over older, late-arriving changes.
    """
    spark = catalogue.sparkSession
    snapshot_table = StoredTable(spark, f"{path}/exported")
    changes_table = StoredTable(
        spark, f"{path}/changed", ["song_code"], latest_change_order()
    )
    if not snapshot_table.exists():
        snapshot_table.replace(get_song_rows(catalogue).distinct())
    changes_table.add(get_latest_changes(changes))
    return get_live_songs(snapshot_table.read(), changes_table.read())
