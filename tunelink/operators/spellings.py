"""Detect likely spelling variants among writer names in the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
    when,
)

from tunelink.functions.writers import writer_credits
from tunelink.operators.cleaning import get_song_rows
from tunelink.scaling.joins import lookup_join, salted_join
from tunelink.scaling.scratch import materialize, materialize_with_metrics
from tunelink.scaling.similarity import one_edit_pairs, sharing_a_half
from tunelink.scaling.sizing import get_parallelism, spread
from tunelink.scaling.totals import SET_DIGEST_COLUMNS, set_digest_aggregates, total

MIN_COMPARED_NAME_LENGTH = 6
MOST_CREDITS_OF_ORDINARY_SONG = 256
COWRITERS_PER_TASK = 500_000


def find_spelling_variants(catalogue: DataFrame) -> DataFrame:
    """Find pairs of writer names that are one edit apart and share a co-writer.

    Comparisons are blocked by co-writer to avoid pairing the many names that are similar by chance.
    A name's primary song (``home``) is its song with the most credits. If that song is oversized,
    the name is compared with all names instead, and membership in the song is checked with a join.
    This avoids exploding the song's credit list once per credit.
    """
    name = explode(writer_credits("song_writers")).alias("name")
    all_credits = materialize(
        get_song_rows(catalogue).select("song_code", name).distinct()
    )
    deduplicated = _deduplicate_credit_sets(all_credits)
    name_stats, (num_cowriters, num_oversized_names) = materialize_with_metrics(
        _names(deduplicated), total("listed"), count_if(_is_oversized("home.size"))
    )
    variants = _with_name_stats(
        _find_variants_by_cowriter(deduplicated, name_stats, num_cowriters), name_stats
    )
    variants = variants.filter(
        ~_is_oversized("home.size") & ~_is_oversized("twin_home.size")
    )
    if num_oversized_names:
        pairs = materialize(_find_variants_in_oversized_songs(name_stats))
        credits = deduplicated.select("song_code", "name")
        oversized_variants = pairs.join(
            _count_shared_cowriters(pairs, credits), ["name", "twin"]
        )
        variants = variants.unionByName(oversized_variants)
    is_ordered = col("name") < col("twin")
    return variants.select(
        least("name", "twin").alias("name_a"),
        greatest("name", "twin").alias("name_b"),
        when(is_ordered, col("songs")).otherwise(col("twin_songs")).alias("songs_a"),
        when(is_ordered, col("twin_songs")).otherwise(col("songs")).alias("songs_b"),
        "shared_cowriters",
    )


def _deduplicate_credit_sets(credits: DataFrame) -> DataFrame:
    """Keep one song per distinct credit set, adding its ``size`` and song count (``copies``)."""
    canonical_songs = (
        credits.groupBy("song_code")
        .agg(*set_digest_aggregates("name"))
        .groupBy(*SET_DIGEST_COLUMNS)
        .agg(F.min("song_code").alias("song_code"), count("*").alias("copies"))
        .select("song_code", "size", "copies")
    )
    return materialize(lookup_join(credits, canonical_songs, "song_code", how="inner"))


def _is_oversized(size: str) -> Column:
    return col(size) > MOST_CREDITS_OF_ORDINARY_SONG


def _filter_comparable_names(rows: DataFrame) -> DataFrame:
    return rows.filter(length("name") >= MIN_COMPARED_NAME_LENGTH)


def _names(credits: DataFrame) -> DataFrame:
    """Compute the song count, credit counts and primary song (``home``) for each name.

    ``reach`` is the total number of credits on the name's songs; ``listed`` excludes oversized songs.
    """
    return credits.groupBy("name").agg(
        F.sum("copies").alias("songs"),
        F.sum("size").alias("reach"),
        total(when(~_is_oversized("size"), col("size"))).alias("listed"),
        F.max(struct("size", "song_code")).alias("home"),
    )


def _with_name_stats(pairs: DataFrame, name_stats: DataFrame) -> DataFrame:
    name_stats = name_stats.drop("listed")
    variant_stats = name_stats.toDF("twin", "twin_songs", "twin_reach", "twin_home")
    return pairs.join(name_stats, "name").join(variant_stats, "twin")


def _find_variants_by_cowriter(
    credits: DataFrame, name_stats: DataFrame, num_cowriters: int
) -> DataFrame:
    """Find name pairs one edit apart and count shared co-writers, ignoring oversized songs."""
    eligible_credits = credits.filter((col("size") > 1) & ~_is_oversized("size"))
    name_lists = eligible_credits.groupBy("song_code").agg(
        collect_list("name").alias("names")
    )
    name_lists = name_lists.select(explode("names").alias("cowriter"), "names")

    def explode_names(df: DataFrame) -> DataFrame:
        exploded = df.select("cowriter", explode("names").alias("name"))
        return _filter_comparable_names(exploded).filter(col("name") != col("cowriter"))

    # Prune most names within their co-writer's partition. Hot keys too large for one task skip this.
    hot_cowriters = name_stats.filter(col("listed") > COWRITERS_PER_TASK).select(
        col("name").alias("cowriter")
    )
    hot_cowriters = materialize(hot_cowriters)
    num_partitions = max(
        get_parallelism(credits.sparkSession), num_cowriters // COWRITERS_PER_TASK
    )
    partitioned = lookup_join(
        name_lists, hot_cowriters, "cowriter", how="left_anti"
    ).repartition(num_partitions, "cowriter")
    candidates = sharing_a_half(explode_names(partitioned), "name", ["cowriter"])
    if not hot_cowriters.isEmpty():
        unpruned = explode_names(
            lookup_join(name_lists, hot_cowriters, "cowriter", how="left_semi")
        )
        candidates = candidates.union(unpruned.distinct())
    candidates = materialize(candidates)
    return (
        one_edit_pairs(
            candidates,
            "name",
            candidates.toDF("cowriter", "twin"),
            "twin",
            ["cowriter"],
        )
        .filter(col("name") < col("twin"))
        .groupBy("name", "twin")
        .agg(count("*").alias("shared_cowriters"))
    )


def _find_variants_in_oversized_songs(name_stats: DataFrame) -> DataFrame:
    """Find name pairs one edit apart where either name's primary song is oversized.

    Each pair appears once, with the side that has fewer co-writers to expand as ``name``.
    """
    oversized_names = spread(
        _filter_comparable_names(name_stats)
        .filter(_is_oversized("home.size"))
        .select("name")
    )
    all_names = spread(
        _filter_comparable_names(name_stats).select(col("name").alias("twin"))
    )
    pairs = one_edit_pairs(oversized_names, "name", all_names, "twin")
    swapped = struct(col("twin").alias("name"), col("name").alias("twin"))
    symmetric_pairs = pairs.select(
        inline(array(struct("name", "twin"), swapped))
    ).distinct()
    has_fewer_cowriters = struct("reach", "name") < struct("twin_reach", "twin")
    return _with_name_stats(symmetric_pairs, name_stats).filter(has_fewer_cowriters)


def _count_shared_cowriters(variants: DataFrame, credits: DataFrame) -> DataFrame:
    """Count shared co-writers for each (``name``, ``twin``) pair, dropping pairs with none."""
    pairs = variants.select(
        "name",
        "twin",
        "home.*",
        col("twin_home.song_code").alias("twin_code"),
        (col("home") == col("twin_home")).alias("same_home"),
    )
    secondary_cowriters = materialize(
        _get_cowriters_outside_primary_song(variants, credits)
    )
    primary_cowriters = _with_cowriters(
        pairs.filter(~col("same_home")), credits, "name", "twin"
    )
    cowriters = salted_join(
        pairs, secondary_cowriters, "name", ["twin"], ["cowriter"]
    ).unionByName(primary_cowriters)
    cowriters = cowriters.filter(~col("cowriter").isin(col("name"), col("twin")))

    variant_secondary = secondary_cowriters.toDF("twin", "cowriter").withColumn(
        "met_away", lit(True)
    )
    variant_primary = credits.toDF("twin_code", "cowriter").withColumn(
        "met_at_home", lit(True)
    )
    flagged = lookup_join(cowriters, variant_secondary, "twin", "cowriter")
    flagged = lookup_join(flagged, variant_primary, "twin_code", "cowriter")

    # Co-writers on a shared primary song are counted from its size, so avoid double counting them.
    primary_counts = pairs.filter("same_home").select(
        "name", "twin", (col("size") - 2).alias("shared")
    )
    should_count = when(col("met_at_home"), ~col("same_home")).otherwise(
        col("met_away")
    )
    other_counts = (
        flagged.filter(should_count)
        .groupBy("name", "twin")
        .agg(count_distinct("cowriter"))
    )
    return (
        primary_counts.union(other_counts)
        .groupBy("name", "twin")
        .agg(F.sum("shared").alias("shared_cowriters"))
        .filter(col("shared_cowriters") > 0)
    )


def _get_cowriters_outside_primary_song(
    variants: DataFrame, credits: DataFrame
) -> DataFrame:
    """Pair each name in ``variants`` with every writer credited on its non-primary songs."""
    primary_songs = (
        variants.select("name", "home")
        .union(variants.select("twin", "twin_home"))
        .distinct()
    )
    name_credits = lookup_join(credits, primary_songs, "name", how="inner")
    secondary_credits = materialize(
        name_credits.filter(col("song_code") != col("home.song_code")).drop("home")
    )
    return (
        _with_cowriters(secondary_credits, credits, "name")
        .select("name", "cowriter")
        .distinct()
    )


def _with_cowriters(rows: DataFrame, credits: DataFrame, *id_columns: str) -> DataFrame:
    cowriters = credits.withColumnRenamed("name", "cowriter")
    return salted_join(rows, cowriters, "song_code", id_columns, ["cowriter"])
