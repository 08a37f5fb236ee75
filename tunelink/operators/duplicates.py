"""Detect likely duplicate songs in the catalogue and propose songs that are missing from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tunelink.functions.writers import writer_names
from tunelink.operators.cleaning import (
    get_lookup_entries,
    get_song_chunks,
    get_song_codes,
)
from tunelink.operators.matching import has_song
from tunelink.operators.rescue import SHORTEST_INEXACT_KEY
from tunelink.scaling.graphs import connected_components
from tunelink.scaling.joins import lookup_join, salted_join
from tunelink.scaling.scratch import materialize
from tunelink.scaling.similarity import one_edit_pairs
from tunelink.scaling.sizing import spread
from tunelink.scaling.totals import (
    SET_DIGEST_COLUMNS,
    get_mode_per_group,
    set_digest_aggregates,
)


def duplicate_pairs(lookup: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return song pairs that share a key and whose writer chunks have Jaccard similarity >= 0.5."""
    chunks = materialize(get_song_chunks(catalogue))
    return _find_similar_songs(
        materialize(_build_song_signatures(lookup, chunks)), chunks
    )


def cluster_duplicate_songs(lookup: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Cluster all songs into connected components of ``duplicate_pairs``, labelled by lowest code.

    Songs with the same key and chunk set are linked to one representative, and only that one is
    compared with other songs. A thousand copies thus produce a thousand edges, not half a million.
    """
    chunks = materialize(get_song_chunks(catalogue))
    signatures = materialize(_build_song_signatures(lookup, chunks))
    signature_columns = ("lookup_key", *SET_DIGEST_COLUMNS)
    representatives = materialize(
        signatures.groupBy(*signature_columns).agg(F.min("song_code").alias("original"))
    )
    exact_duplicates = lookup_join(
        signatures, representatives, *signature_columns
    ).select("song_code", "original")
    similar_pairs = _find_similar_songs(
        representatives.withColumnRenamed("original", "song_code"), chunks
    )
    edges = exact_duplicates.union(similar_pairs.select("code_a", "code_b"))
    clustered = _with_component(
        get_song_codes(catalogue), "song_code", edges, "cluster_code"
    )
    cluster_sizes = clustered.groupBy("cluster_code").agg(
        count("*").alias("cluster_size")
    )
    return lookup_join(clustered, cluster_sizes, "cluster_code")


def propose_new_songs(matches: DataFrame) -> DataFrame:
    """Cluster the records whose key is missing from the lookup into proposed new songs.

    Two records are linked if they share a writer name and their keys are equal or one edit apart.
    To avoid pairwise comparison, each record is linked to an anchor, the lowest ``record_id`` for
    its key and each of its writer names, and only the anchors are compared.
    """
    unmatched = matches.filter(
        (col("outcome") == "unknown_key") & (col("lookup_key") != "")
    )
    unmatched = materialize(
        unmatched.select("record_id", "lookup_key", "input_title", "clean_writers")
    )
    record_writers = unmatched.withColumn(
        "name", explode(writer_names("clean_writers"))
    )
    anchor = F.min("record_id").alias("anchor")
    anchors = materialize(record_writers.groupBy("lookup_key", "name").agg(anchor))
    eligible_anchors = spread(
        anchors.filter(length("lookup_key") >= SHORTEST_INEXACT_KEY)
    )
    other_anchors = eligible_anchors.toDF("other_key", "name", "other_anchor")
    fuzzy_pairs = one_edit_pairs(
        eligible_anchors, "lookup_key", other_anchors, "other_key", within=["name"]
    )
    edges = lookup_join(record_writers, anchors, "lookup_key", "name").select(
        "record_id", "anchor"
    )
    edges = edges.union(fuzzy_pairs.select("anchor", "other_anchor"))
    proposals = _with_component(
        unmatched.drop("clean_writers"), "record_id", edges, "proposal_id"
    )
    titles = get_mode_per_group(proposals, ["proposal_id"], "input_title").select(
        "proposal_id",
        col("rows").alias("proposal_size"),
        col("input_title").alias("proposed_title"),
    )
    return lookup_join(proposals.drop("input_title"), titles, "proposal_id")


def _with_component(
    rows: DataFrame, node_column: str, edges: DataFrame, component_column: str
) -> DataFrame:
    labels = connected_components(edges).toDF(node_column, component_column)
    labelled = rows.join(labels, node_column, "left")
    return materialize(
        labelled.withColumn(component_column, coalesce(component_column, node_column))
    )


def _build_song_signatures(lookup: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return one row per key and song, with the ``size`` and 128-bit digest of its chunk set."""
    chunk_sets = chunks.groupBy("song_code").agg(*set_digest_aggregates("chunk"))
    entries = get_lookup_entries(lookup).filter(has_song() & (col("lookup_key") != ""))
    pairs = entries.select("lookup_key", "song_code").distinct()
    return lookup_join(pairs, chunk_sets, "song_code", how="inner")


def _find_similar_songs(signatures: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count shared keys and chunks per candidate pair and filter on the overlap threshold."""
    # Treat chunks and keys as features of a song, so one join counts the overlap of both.
    features = chunks.select(
        "song_code", col("chunk").alias("trait"), lit(False).alias("is_key")
    )
    features = features.union(signatures.select("song_code", "lookup_key", lit(True)))
    other_features = features.withColumnRenamed("song_code", "other_code")
    shared_chunks = count_if(~col("is_key"))
    candidate_pairs = materialize(_generate_candidate_pairs(signatures, chunks))
    return (
        salted_join(candidate_pairs, features, "song_code", ["other_code"], ["trait"])
        .join(other_features, other_features.columns)
        .groupBy(
            least("song_code", "other_code").alias("code_a"),
            greatest("song_code", "other_code").alias("code_b"),
        )
        .agg(
            count_if("is_key").alias("shared_keys"),
            shared_chunks.alias("shared_chunks"),
            (shared_chunks / (F.max("both_sizes") - shared_chunks)).alias(
                "writer_overlap"
            ),
        )
        .filter((col("shared_keys") > 0) & (col("writer_overlap") >= 0.5))
    )


def _generate_candidate_pairs(signatures: DataFrame, chunks: DataFrame) -> DataFrame:
    """Generate a superset of the duplicate pairs using prefix filtering (Xiao et al., WWW 2008).

    Within each key, sort every song's chunks by ascending frequency. Two songs with Jaccard
    similarity >= 0.5 must share a chunk in the first third of the smaller set and the first half
    of the larger, each plus one. This avoids pairing songs only because they share a common title
    and a writer name such as TRADITIONAL.
    """
    # Only shared chunks need ranking. They are a song's most frequent ones, so rank from the end.
    song_window = Window.partitionBy("lookup_key", "song_code")
    reverse_rank = row_number().over(song_window.orderBy(desc("songs"), "chunk"))
    prefixes = materialize(
        _find_shared_chunks_per_key(signatures, chunks)
        .withColumn("rank", col("size") + 1 - reverse_rank)
        .filter(col("rank") <= col("size") / 2 + 1)
        .select(
            xxhash64("lookup_key", "chunk").alias("block"), "song_code", "size", "rank"
        )
    )
    short_prefixes = prefixes.filter(col("rank") <= col("size") / 3 + 1).drop("rank")
    long_prefixes = prefixes.drop("rank").toDF("block", "other_code", "other_size")
    return (
        salted_join(
            short_prefixes, long_prefixes, "block", ["song_code"], ["other_code"]
        )
        .filter(struct("size", "song_code") < struct("other_size", "other_code"))
        .filter(col("other_size") <= 2 * col("size"))
        .withColumn("both_sizes", col("size") + col("other_size"))
        .select("song_code", "other_code", "both_sizes")
        .distinct()
    )


def _find_shared_chunks_per_key(signatures: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each song's chunks that are shared within a key, with their frequency as ``songs``."""
    # A duplicate must have at least half as many chunks, which prunes most keys up front.
    key_sizes = signatures.groupBy("lookup_key").agg(F.sum("size").alias("key_size"))
    passes_size_filter = 2 * col("key_size") >= 3 * col("size")
    eligible = lookup_join(signatures, key_sizes, "lookup_key").filter(
        passes_size_filter
    )
    song_sizes = eligible.select("lookup_key", "song_code", "size")
    song_chunks = materialize(
        salted_join(song_sizes, chunks, "song_code", ["lookup_key"], ["chunk"])
    )
    chunk_counts = song_chunks.groupBy("lookup_key", "chunk").agg(
        count("*").alias("songs")
    )
    return lookup_join(
        song_chunks,
        chunk_counts.filter(col("songs") > 1),
        "lookup_key",
        "chunk",
        how="inner",
    )
