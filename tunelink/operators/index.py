"""The index from title keys to catalogue songs, and the join of records with it.

An ordinary key has one row that holds its few ``songs`` as an array. A record therefore meets all
its candidates at once and can discard the hopeless ones before they become rows. Keys that are too
crowded for an array keep one row per song, and ``operators.crowded`` searches among those.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    inline,
    struct,
    when,
)

from tunelink.functions.columns import with_column_once
from tunelink.functions.writers import clean_writers, writer_chunks
from tunelink.operators.cleaning import (
    SONG_COLUMNS,
    get_lookup_entries,
    get_song_rows,
    with_clean_writers,
)
from tunelink.operators.crowded import QUERY_COLUMNS
from tunelink.scaling.joins import lookup_join, salted_join
from tunelink.scaling.ranking import top_n_per_group
from tunelink.scaling.scratch import materialize, materialize_with_metrics
from tunelink.scaling.sizing import estimate_row_bytes
from tunelink.scaling.totals import total

BROADCAST_BYTES = 128 << 20
# Up to about this many songs, scoring them all is cheaper than searching among them.
HOT_KEY_SONG_THRESHOLD = 500
# While no code has more catalogue rows, adaptive execution can split a hot code without salt.
HOT_CODE_ROW_THRESHOLD = 32

# From the distinct questions and the songs of crowded keys, the pairs that are worth scoring.
CandidateSearch = Callable[[DataFrame, DataFrame], DataFrame]


def listed_songs(lookup: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each known key with the distinct catalogue rows that it leads to.

    Each of its codes that the catalogue lacks adds a row without a song. Repeated lookup and
    catalogue rows are dropped first, before they could multiply each other.
    """
    entries = get_lookup_entries(lookup).select("lookup_key", "song_code").distinct()
    songs = get_song_rows(catalogue)

    def found(rows: DataFrame) -> DataFrame:
        return rows.distinct().withColumn("found_code", col("song_code"))

    rows_per_code = songs.groupBy("song_code").count()
    if rows_per_code.filter(col("count") > HOT_CODE_ROW_THRESHOLD).isEmpty():
        # No code has many rows, so one shuffle can serve both to drop repeats and to join.
        listed = entries.join(
            found(songs.repartition("song_code")), "song_code", "left"
        )
    else:
        listed = salted_join(
            entries, found(songs), "song_code", ["lookup_key"], SONG_COLUMNS, "left"
        )
    return listed.withColumn("song_code", col("found_code")).select(
        "lookup_key", *SONG_COLUMNS
    )


class _SizedTable(NamedTuple):
    """A written table of keys with their ``songs``, and the bytes that it would take in memory."""

    keys: DataFrame
    size: int
    broadcast_share: float

    @property
    def is_broadcast(self) -> bool:
        return self.size <= self.broadcast_share * BROADCAST_BYTES

    def joined_to(self, keyed: DataFrame) -> DataFrame:
        """Broadcast the table if it is small; else shuffle, and salt the hot keys."""
        if self.is_broadcast:
            return keyed.join(broadcast(self.keys), "lookup_key", "left")
        return salted_join(
            keyed,
            self.keys,
            "lookup_key",
            ["line_no"],
            ["songs"],
            "left",
            weight=F.size("songs"),
        )


class SongIndex:
    """The rows of ``listed_songs``, written once so that any number of batches can be matched.

    Songs get their writer ``chunks`` here, and keep any further columns that they come with.
    Indexes that one query joins at once should each take a ``broadcast_share`` of the size limit.
    """

    def __init__(self, listed: DataFrame, broadcast_share: float = 1):
        is_crowded = col("songs").isNull()
        keys, (size, crowded_keys) = materialize_with_metrics(
            _collect_songs_by_key(listed), total("bytes"), count_if(is_crowded)
        )
        ordinary = keys.filter(~is_crowded).drop("bytes")
        self._ordinary = self._whole = _SizedTable(ordinary, size, broadcast_share)
        self._crowded_keys = self._crowded_songs = None
        if crowded_keys:
            self._add_crowded_keys(keys.filter(is_crowded).select("lookup_key"), listed)

    @classmethod
    def build(
        cls, lookup: DataFrame, catalogue: DataFrame, broadcast_share: float = 1
    ) -> "SongIndex":
        """Index a catalogue under the keys that a lookup gives its songs."""
        return cls(listed_songs(lookup, catalogue), broadcast_share)

    @property
    def rows(self) -> DataFrame:
        """One row per key and distinct song."""
        return self._whole.keys.select("lookup_key", inline("songs"))

    @property
    def rereads_records(self) -> bool:
        """Whether a match goes through the records again to find their hot or crowded keys."""
        return self._crowded_keys is not None or not self._ordinary.is_broadcast

    def with_songs(self, keyed: DataFrame) -> DataFrame:
        """Add all ``songs`` of each record's key, or null if the key is unknown.

        A record of a crowded key comes back once per song.
        """
        return self._whole.joined_to(keyed)

    def with_contenders(self, keyed: DataFrame, search: CandidateSearch) -> DataFrame:
        """Like ``with_songs``, but a crowded key gives only the songs that ``search`` finds.

        The records also get their ``clean_writers``.
        """
        if self._crowded_keys is None:
            return self._with_ordinary_songs(keyed)
        ordinary = lookup_join(keyed, self._crowded_keys, "lookup_key", how="left_anti")
        crowded = lookup_join(keyed, self._crowded_keys, "lookup_key", how="left_semi")
        crowded = materialize(with_clean_writers(crowded))
        leaders = search(
            materialize(crowded.select(*QUERY_COLUMNS).distinct()), self._crowded_songs
        )
        leaders = leaders.select(
            *QUERY_COLUMNS, array(_song_struct(self._crowded_songs)).alias("songs")
        )
        answered = lookup_join(crowded, materialize(leaders), *QUERY_COLUMNS)
        return self._with_ordinary_songs(ordinary).unionByName(answered)

    def _with_ordinary_songs(self, keyed: DataFrame) -> DataFrame:
        # Cleaning after the join keeps a second copy of the writers out of its shuffle.
        met = self._ordinary.joined_to(keyed)
        return with_column_once(met, "clean_writers", clean_writers("input_writers"))

    def _add_crowded_keys(self, keys: DataFrame, listed: DataFrame) -> None:
        self._crowded_keys = materialize(keys)
        songs = lookup_join(listed, self._crowded_keys, "lookup_key", how="left_semi")
        songs = _with_chunks(songs.distinct())
        self._crowded_songs, (size,) = materialize_with_metrics(
            songs, total(estimate_row_bytes(songs))
        )
        singles = self._crowded_songs.select("lookup_key", array(_song_struct(songs)))
        self._whole = self._ordinary._replace(
            keys=self._ordinary.keys.union(singles), size=self._ordinary.size + size
        )


def _collect_songs_by_key(listed: DataFrame) -> DataFrame:
    """One row per key with its sorted ``songs`` and their ``bytes``; a crowded key has null songs.

    One song more than an array may hold shows that a key is crowded, so no more are shuffled here.
    """
    seen = top_n_per_group(
        listed, ["lookup_key"], ["song_code"], HOT_KEY_SONG_THRESHOLD + 1
    )
    seen = _with_chunks(seen)
    is_ordinary = count("*") <= HOT_KEY_SONG_THRESHOLD
    return seen.groupBy("lookup_key").agg(
        when(is_ordinary, array_sort(collect_set(_song_struct(seen)), _compare)).alias(
            "songs"
        ),
        F.sum(estimate_row_bytes(seen)).alias("bytes"),
    )


def song_sort_key(song: Column) -> Column:
    """A struct that sorts the songs of a list by their ``SONG_COLUMNS``, nulls last."""
    parts = (
        part for name in SONG_COLUMNS for part in (song[name].isNull(), song[name])
    )
    return struct(*(part.alias(f"part_{number}") for number, part in enumerate(parts)))


def _compare(song: Column, other: Column) -> Column:
    one = song_sort_key(song)
    two = song_sort_key(other)
    return when(one < two, -1).otherwise((one > two).cast("int"))


def _with_chunks(songs: DataFrame) -> DataFrame:
    return songs.withColumn("chunks", writer_chunks("song_writers"))


def _song_struct(songs: DataFrame) -> Column:
    return struct(*(name for name in songs.columns if name != "lookup_key"))
