"""Connected components of similar sets from candidate buckets, without materializing pairs.

Sets that are likely to be similar are grouped into blocks of bounded size. Each task compares the
sets in a pair of blocks (a tile) and returns one row per set. Large buckets first go through
pre-merge passes, where each block is paired only with its parent in a tree, which merges a group of
near-duplicates in linear time. In the final pass, every set outside the largest component of one of
its buckets is compared with all blocks of that bucket, so no edge that could merge two components
is missed.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from tunelink.llm.arrays import flatten, lengths_to_offsets, concat_ranges, row_sums
from tunelink.llm.partenum import PartEnum
from tunelink.llm.tasks import Columns, map_groups
from tunelink.scaling.graphs import connected_components
from tunelink.scaling.joins import lookup_join, disable_broadcast, salted_join
from tunelink.scaling.scratch import materialize, materialize_with_metrics, release
from tunelink.scaling.totals import get_mode_per_group

BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 19
# Comparing up to about this many tiles per core is faster than the extra jobs of a pre-merge pass.
TILES_PER_CORE = 32

_SWEEP_FAN_IN = 8


def link_sets(
    scheme: PartEnum, buckets: DataFrame, sets: DataFrame, count_links: bool = False
) -> DataFrame:
    """Return each ``node`` with its ``component`` and, optionally, its linked row count ``links``.

    ``buckets`` has columns ``bucket`` and ``node``. ``sets`` has ``node``, ``shingles``, ``size``
    (the shingle count) and ``copies`` (the number of rows the node represents).
    """
    sets = materialize(sets)
    nodes = sets.select("node", "size", col("node").alias("component"))
    premerge_threshold = (
        TILES_PER_CORE * sets.sparkSession.sparkContext.defaultParallelism
    )
    prev_tile_count = 0 if count_links else math.inf
    while True:
        members = _find_unresolved_members(buckets, nodes)
        unresolved_sets, tile_count = _summarize_unresolved_sets(members)
        is_premerge = premerge_threshold < tile_count <= prev_tile_count / 2
        blocks = _assign_blocks(
            unresolved_sets, col("anchor") if is_premerge else _block_group_key()
        )
        tiles = (
            _build_tile_tree(blocks)
            if is_premerge
            else _build_unresolved_tiles(members, blocks)
        )
        comparisons = materialize(_compare(tiles, blocks, sets, scheme, count_links))
        nodes = materialize(_merge_components(nodes, comparisons))
        release(members, unresolved_sets, blocks)
        if not is_premerge:
            break
        prev_tile_count = tile_count
    release(sets)
    link_counts = comparisons.groupBy("node").agg(F.sum("links").alias("links"))
    return (nodes.join(link_counts, "node", "left") if count_links else nodes).drop(
        "size"
    )


def _find_unresolved_members(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one component.

    ``main`` is the bucket's most frequent component, and ``strays`` counts the members outside it.
    """
    members = buckets.join(nodes, "node")
    main_components = get_mode_per_group(members, ["bucket"], "component").select(
        "bucket",
        "frequency",
        col("component").alias("main"),
        (col("rows") - col("frequency")).alias("strays"),
    )
    return materialize(
        lookup_join(
            members, main_components.where(col("strays") > 0), "bucket", how="inner"
        )
    )


def _summarize_unresolved_sets(members: DataFrame) -> tuple[DataFrame, float]:
    """Return one row per set and the estimated tile count for large buckets without a pre-merge.

    A set's ``anchor`` is the minimum main component ID across its buckets, which similar sets tend
    to share.
    """
    in_main = col("component") == col("main")
    non_main_count = col("strays")
    unresolved_sets, (pair_count,) = materialize_with_metrics(
        members.groupBy("node", "size", "component").agg(
            F.min("main").alias("anchor"),
            F.max(when(in_main, col("frequency")).otherwise(0)).alias("fellows"),
            F.max("strays").alias("strays"),
        ),
        F.sum(when(non_main_count > BLOCK_SETS, non_main_count.cast("double"))),
    )
    return unresolved_sets, (pair_count or 0) / (2 * BLOCK_SETS**2)


def _block_group_key() -> Column:
    """Build a grouping key that gives large components dedicated blocks.

    This keeps the remaining sets from being scattered across those blocks.
    """
    in_large_component = col("fellows") >= BLOCK_SETS
    return struct(
        in_large_component,
        when(in_large_component, col("component")).otherwise(col("anchor")),
    )


def _assign_blocks(unresolved_sets: DataFrame, family: Column) -> DataFrame:
    """Hash-partition the sets of each ``family`` into blocks, indexed by ``lane``.

    The number of blocks depends on the family's set count and total shingle count.
    """
    nodes = unresolved_sets.withColumn("family", xxhash64(family))
    blocks_needed = greatest(count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
    block_counts = nodes.groupBy("family").agg(ceil(blocks_needed).alias("lanes"))
    assigned = lookup_join(nodes, block_counts, "family").withColumn(
        "lane", pmod(xxhash64("node"), "lanes")
    )
    block_id = xxhash64("family", "lane").alias("block")
    return materialize(assigned.select("node", "component", "family", "lane", block_id))


def _build_tile_tree(blocks: DataFrame) -> DataFrame:
    parent = xxhash64("family", floor(col("lane") / _SWEEP_FAN_IN))
    return blocks.select(col("block").alias("one"), parent.alias("other")).distinct()


def _build_unresolved_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    bucket_blocks = materialize(
        members.join(blocks.select("node", "block"), "node")
        .groupBy("bucket", "block")
        .agg(F.max(col("component") != col("main")).alias("has_stray"))
    )
    unresolved_blocks = bucket_blocks.where("has_stray").select(
        "bucket", col("block").alias("stray")
    )
    block_pairs = salted_join(
        unresolved_blocks, bucket_blocks, "bucket", ["stray"], ["block"]
    )
    left = least("stray", "block")
    right = greatest("stray", "block")
    return block_pairs.select(left.alias("one"), right.alias("other")).distinct()


def _compare(
    tiles: DataFrame,
    blocks: DataFrame,
    sets: DataFrame,
    scheme: PartEnum,
    count_links: bool,
) -> DataFrame:
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("one", "other")))
    )
    tile_nodes = tile_blocks.join(blocks.select("block", "node", "component"), "block")
    return map_groups(
        tile_nodes.join(disable_broadcast(sets), "node"),
        ["one", "other"],
        partial(_compare_tile, scheme, count_links),
        "node binary, component binary, linked_to binary, links long",
    )


def _compare_tile(scheme: PartEnum, count_links: bool, tile: pa.Table) -> Columns:
    """Merge the components of similar sets within a tile.

    Pairs already in the same component are skipped unless ``count_links`` is set.
    """
    values, sizes = flatten(tile["shingles"])
    shingle_ids, unique_shingles = pd.factorize(values)
    components, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    is_single_block = (blocks == blocks[0]).all()
    offsets = lengths_to_offsets(sizes)
    in_current_set = np.zeros(len(unique_shingles), bool)
    link_counts = np.zeros(len(sizes), np.int64)
    for i in range(1, len(sizes)):
        # Pairs within the same block are counted in the tile that pairs the block with itself.
        should_compare = (
            is_single_block | (blocks != blocks[i])
            if count_links
            else labels != labels[i]
        )
        passes_size_filter = scheme.similar(
            np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        )
        candidates = np.flatnonzero((should_compare & passes_size_filter)[:i])
        current_shingles = shingle_ids[offsets[i] : offsets[i + 1]]
        in_current_set[current_shingles] = True
        intersection_sizes = row_sums(
            in_current_set[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ],
            sizes[candidates],
        )
        in_current_set[current_shingles] = False
        matches = candidates[
            scheme.similar(
                intersection_sizes, sizes[i] + sizes[candidates] - intersection_sizes
            )
        ]
        link_counts[matches] += copies[i]
        link_counts[i] += copies[matches].sum()
        labels_to_merge = np.append(labels[matches], labels[i])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return tile["node"], tile["component"], components[labels], link_counts


def _merge_components(nodes: DataFrame, comparisons: DataFrame) -> DataFrame:
    merged = connected_components(comparisons.select("component", "linked_to"))
    relabelled = lookup_join(nodes, merged.toDF("component", "merged"), "component")
    return relabelled.select(
        "node", "size", coalesce("merged", "component").alias("component")
    )
