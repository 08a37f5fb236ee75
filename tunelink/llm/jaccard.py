"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Reduce each document to a digest of its shingle set, so duplicates collapse into one node.
2. Shuffle all PartEnum signatures and build buckets from those shared by multiple sets.
3. Apply a prefix filter. A set must share a known number of signatures with any match, so it can
   skip its most frequent buckets, which come from boilerplate. Most sets are then left with none.
4. Fetch the shingles of the remaining sets and compare them exactly in ``linking``.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tunelink.llm.arrays import (
    find_in_sorted,
    argsort_hashes,
    list_array,
    mix_hash,
    concat_ranges,
    row_sums,
    run_start_mask,
    find_runs,
)
from tunelink.llm.linking import link_sets
from tunelink.llm.partenum import PartEnum
from tunelink.llm.rows import filter_by_keys, text_key
from tunelink.llm.shards import (
    SHARD_SCHEMA,
    Sharding,
    partition_by_shard,
    decode_keys,
    decode_values,
)
from tunelink.llm.tasks import Columns, map_texts
from tunelink.scaling.joins import lookup_join, materialize_join_side
from tunelink.scaling.ranking import first_rows
from tunelink.scaling.scratch import materialize, materialize_with_metrics, release

SIGNATURE_CHUNK_BYTES = 6 << 20
HOT_SIGNATURE_THRESHOLD = 8


def similarity_components(
    docs: DataFrame,
    similarity: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return the id, ``n_shingles`` and ``component_id`` of each row in ``docs``.

    A document's shingle set holds its distinct n-grams of ``width`` words, split on ASCII
    whitespace with A-Z lowercased; a shorter text is a single shingle. Two documents are linked if
    their sets have at least the given Jaccard ``similarity``, and ``component_id`` is the smallest
    id in the connected component. No link is missed. Shingles are compared by 64-bit hash.

    A null or blank text has an empty set and is never linked. Duplicate rows are treated like any
    other copies, and rows that share an id are each compared on their own text. Null ids are
    skipped when choosing the smallest. Extra columns are ignored, and empty input yields no rows.

    ``count_links`` adds ``n_links``, the number of other rows each row is linked to. This requires
    comparing every pair of near-duplicates, whereas finding their component takes linear time.
    """
    members = _members(docs, similarity, width, id_column, text, count_links)
    nonempty = members.filter(col("n_shingles") > 0)
    min_ids = nonempty.groupBy("component").agg(F.min("id").alias("least"))
    return lookup_join(members, min_ids, "component").select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("least", "id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per component of ``similarity_components``, preserving all columns.

    The row with the smallest id is kept; ties between rows with the same id and text are broken
    arbitrarily. Null and blank texts are never linked, so all of them are kept.
    """
    members = _members(docs, similarity, width, id_column, text).filter(
        col("n_shingles") > 0
    )
    sort_key = struct(col("id").isNull().alias("unnamed"), "id", "text_key")
    components = members.groupBy("component").agg(
        F.min(sort_key).alias("best"), count("*").alias("rows")
    )
    duplicate_keys = materialize_join_side(
        lookup_join(
            members, components.filter(col("rows") > 1), "component", how="inner"
        )
        .select("id", "text_key", (sort_key == col("best")).alias("stays"))
        .distinct()
    )
    canonical_docs = filter_by_keys(
        docs, duplicate_keys.filter("stays"), id_column, text, "left_semi"
    )
    unique_docs = filter_by_keys(docs, duplicate_keys, id_column, text, "left_anti")
    return unique_docs.union(canonical_docs.dropDuplicates([id_column, text]))


def _members(
    docs: DataFrame,
    similarity: float,
    width: int,
    id_column: str,
    text: str,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``id``, ``text_key``, ``n_shingles`` and ``component``.

    Also includes ``n_links`` when ``count_links`` is set.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    scheme = PartEnum(Fraction(similarity).limit_denominator(10_000), width)
    texts = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    texts = texts.withColumn("text_key", text_key("text"))
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, text_key long, node binary,"
        " n_shingles long, n_signatures long, entries array<long>, needed array<long>"
    )
    profiles, (num_signatures,) = materialize_with_metrics(
        map_texts(
            texts, partial(_profile_texts, scheme), schema, "text", "id", "text_key"
        ),
        F.sum("n_signatures"),
    )
    buckets = _prefix_filter_buckets(scheme, texts, profiles, num_signatures or 0)
    copy_counts = profiles.groupBy("node").agg(
        count("*").alias("copies"), F.min("text_key")
    )
    copy_counts = copy_counts.toDF("node", "copies", "text_key")
    candidates = materialize_join_side(copy_counts.join(buckets, "node", "left_semi"))
    components = link_sets(
        scheme, buckets, _build_shingle_sets(scheme, texts, candidates), count_links
    )
    members = lookup_join(profiles, components, "node").withColumn(
        "component", coalesce("component", "node")
    )
    if not count_links:
        return members
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return lookup_join(members, copy_counts.drop("text_key"), "node").withColumn(
        "n_links", when(col("n_shingles") > 0, n_links).otherwise(0)
    )


def _concat_slices(slices: Iterable[Columns]) -> list[pa.Array]:
    return [
        pa.concat_arrays([pa.array(chunk) for chunk in chunks])
        for chunks in zip(*slices)
    ]


def _profile_texts(
    scheme: PartEnum, texts: Sequence[str], *carried: pa.Array
) -> Columns:
    slices = []
    for sets in scheme.shingle_sets(texts):
        entries_per_set, entries, min_shared, signatures_per_entry, _ = scheme.sign(
            sets
        )
        list_columns = (
            list_array(values, entries_per_set)
            for values in (entries.view(np.int64), min_shared)
        )
        slices.append(
            (
                sets.names(),
                sets.sizes,
                row_sums(signatures_per_entry, entries_per_set),
                *list_columns,
            )
        )
    return *carried, *_concat_slices(slices)


def _prefix_filter_buckets(
    scheme: PartEnum, texts: DataFrame, profiles: DataFrame, num_signatures: int
) -> DataFrame:
    """Return (``bucket``, ``node``) rows such that any two similar sets share a bucket.

    This is a prefix filter: of the ``needed`` signatures that two matching entries share, the
    rarest cannot be among the ``needed - 1`` most frequent of either entry.
    """
    sharding = Sharding.for_records(texts.sparkSession, num_signatures)
    # Sort so that a retried task produces the same chunks and shard assignments.
    sorted_texts = texts.sortWithinPartitions("text_key")
    signature_fn = partial(_compute_signatures, scheme, sharding.first)
    sharded = map_texts(
        sorted_texts,
        signature_fn,
        SHARD_SCHEMA,
        "text",
        chunk_bytes=SIGNATURE_CHUNK_BYTES,
    )
    schema = "bucket long, entry long, weight long"
    bucket_entries = materialize(
        sharding.map_shards(sharded, _build_shard_buckets, schema, _relay_signatures)
        .groupBy("bucket", "entry")
        .agg(F.sum("weight").alias("weight"))
    )
    entries = profiles.select("node", inline(arrays_zip("entries", "needed")))
    candidate_entries = (
        entries.toDF("node", "entry", "needed")
        .distinct()
        .join(
            bucket_entries.groupBy("entry").agg(F.sum("weight").alias("all")), "entry"
        )
        .filter(col("all") >= col("needed"))
    )
    frequency_window = Window.partitionBy("entry").orderBy(desc("count"), "bucket")
    buckets = materialize(
        lookup_join(
            bucket_entries,
            bucket_entries.groupBy("bucket").count(),
            "bucket",
            how="inner",
        )
        .join(candidate_entries, "entry")
        .withColumn("passed", F.sum("weight").over(frequency_window))
        .filter(col("passed") >= col("needed"))
        .select("bucket", "node")
    )
    release(bucket_entries)
    return buckets


def _compute_signatures(scheme: PartEnum, cuts: int, texts: Sequence[str]) -> Columns:
    batches = [scheme.sign(sets) for sets in scheme.shingle_sets(texts)]
    _, entries, _, counts, signatures = map(np.concatenate, zip(*batches))
    _, unique_idx = np.unique(entries, return_index=True)
    signatures = signatures[
        concat_ranges(
            np.cumsum(counts)[unique_idx] - counts[unique_idx], counts[unique_idx]
        )
    ]
    order = argsort_hashes(signatures)
    return _partition_signatures(
        signatures[order],
        np.repeat(entries[unique_idx], counts[unique_idx])[order],
        cuts,
    )


def _relay_signatures(cuts: int, rows: pa.Table) -> Columns:
    signatures, entries, _ = _count_pairs(
        decode_keys(rows), decode_values(rows, np.uint64)
    )
    return _partition_signatures(signatures, entries, cuts)


def _partition_signatures(
    signatures: np.ndarray, entries: np.ndarray, cuts: int
) -> Columns:
    """Partition sorted signatures and their entries by shard.

    To limit skew, a signature that is hot in this batch sends only ``HOT_SIGNATURE_THRESHOLD``
    entries to its own shard. The overflow, at least as many entries, is routed together to another
    range, so no single shard receives all of a hot signature.
    """
    starts, lengths = find_runs(signatures)
    is_hot = lengths >= 2 * HOT_SIGNATURE_THRESHOLD
    overflow_idx = concat_ranges(
        starts[is_hot] + HOT_SIGNATURE_THRESHOLD,
        lengths[is_hot] - HOT_SIGNATURE_THRESHOLD,
    )
    primary_columns = partition_by_shard(
        np.delete(signatures, overflow_idx), np.delete(entries, overflow_idx), cuts, 0
    )
    part, _, keys, values = partition_by_shard(
        signatures[overflow_idx], entries[overflow_idx], 1, 0
    )
    overflow_columns = [part, [int(entries.sum()) % cuts] * len(part), keys, values]
    return [
        primary + overflow
        for primary, overflow in zip(primary_columns, overflow_columns)
    ]


def _build_shard_buckets(rows: pa.Table) -> Columns:
    """Build a shard's buckets. A bucket's ``weight`` is the number of signatures it represents.

    A signature with fewer than ``HOT_SIGNATURE_THRESHOLD`` entries has all of them in this shard.
    Its bucket id is a hash of those entries, so the hundreds of signatures shared by a pair of
    near-duplicates collapse into one bucket.
    """
    signatures = decode_keys(rows)
    entries = decode_values(rows, np.uint64)
    sorted_signatures = np.sort(signatures)
    is_repeated, _ = find_in_sorted(
        sorted_signatures[~run_start_mask(sorted_signatures)], signatures
    )
    signatures, entries, _ = _count_pairs(signatures[is_repeated], entries[is_repeated])
    starts, lengths = find_runs(signatures)
    bucket_ids = np.where(
        lengths < HOT_SIGNATURE_THRESHOLD,
        row_sums(mix_hash(entries), lengths),
        signatures[starts],
    )
    is_shared = np.repeat(lengths > 1, lengths)
    buckets, entries, weights = _count_pairs(
        np.repeat(bucket_ids, lengths)[is_shared], entries[is_shared]
    )
    return buckets.view(np.int64), entries.view(np.int64), weights


def _count_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    value_order = argsort_hashes(values)
    order = value_order[argsort_hashes(keys[value_order])]
    starts, lengths = find_runs(keys[order], values[order])
    return keys[order[starts]], values[order[starts]], lengths


def _build_shingle_sets(
    scheme: PartEnum, texts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return ``node``, ``copies``, ``size`` and ``shingles`` for each set in ``candidates``."""

    def compute_shingles(texts: Sequence[str], *carried: pa.Array) -> Columns:
        slices = (
            (
                sets.names(),
                sets.sizes,
                list_array(sets.values.view(np.int64), sets.sizes),
            )
            for sets in scheme.shingle_sets(texts)
        )
        return *carried, *_concat_slices(slices)

    schema = "node binary, copies long, digest binary, size long, shingles array<long>"
    sets = map_texts(
        texts.join(candidates, "text_key"),
        compute_shingles,
        schema,
        "text",
        "node",
        "copies",
    )
    # Check the digest to guard against text_key collisions.
    verified_sets = sets.filter(col("digest") == col("node")).drop("digest")
    return first_rows(verified_sets, ["node"], ["size"])
