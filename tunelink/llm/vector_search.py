"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

When two vectors are split into the same segments, their squared distance is at least the sum of

    length * ((mean_a - mean_b) ** 2 + (std_a - std_b) ** 2)

over the segments, and finer segments give a tighter bound (Hwang, Han and Ahn, 2012). Since
``a . b = (|a|^2 + |b|^2 - |a - b|^2) / 2``, a lower bound on the distance gives an upper bound on
the inner product. A candidate is pruned at the first resolution where its upper bound falls below
the query's current k-th best score. Only candidates that pass every resolution are scored exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tunelink.llm.arrays import (
    flatten,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)
from tunelink.llm.tasks import Columns, map_groups
from tunelink.scaling.ranking import top_n_per_group
from tunelink.scaling.scratch import materialize_with_metrics
from tunelink.scaling.sizing import get_parallelism

BLOCK_VALUES = 1 << 20

_MIN_BLOCK_VALUES = 1 << 16
_FINEST_SEGMENT, _REFINEMENT = 2, 4
_FIRST_CANDIDATES = 64
_MOST_CANDIDATES = 2048
_QUERIES_AT_ONCE = 128
_GATHER_BATCH_VALUES = 1 << 16
_ROUNDING_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)


def is_finite_vector(vector: Column | str) -> Column:
    """Return false or null if the vector is null or has a null, NaN or infinite component."""
    return forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    The result has ``query_id``, a 1-based ``rank``, the candidate id and ``score``. Ties go to the
    smaller id, and candidates with the query's own id are excluded. Integer vectors get exact
    scores, clamped to the range of a long; other vectors are scored as doubles.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Queries are deduplicated, queries with the same id share one ranking,
    and duplicate candidates are listed once per occurrence. Other columns are ignored, and empty
    input gives an empty result.

    Both inputs are partitioned into blocks of about ``BLOCK_VALUES`` values, and each task searches
    one tile: a block of candidates paired with a block of queries.
    """
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    id_type = candidates.schema[id_column].dataType.simpleString()

    def select_valid(df: DataFrame) -> DataFrame:
        valid = df.filter(col(id_column).isNotNull() & is_finite_vector(vector_column))
        return valid.select(
            id_column, col(vector_column).cast(f"array<{score_type}>")
        ).toDF("id", "vector")

    parallelism = get_parallelism(candidates.sparkSession)
    query_df, num_query_blocks = _assign_blocks(
        select_valid(queries).distinct(), "query_block", 1
    )
    candidate_df, num_row_blocks = _assign_blocks(
        select_valid(candidates), "row_block", parallelism
    )
    query_df = query_df.withColumns(
        {"row_block": _explode_block_ids(num_row_blocks), "is_query": lit(True)}
    )
    candidate_df = candidate_df.withColumns(
        {"query_block": _explode_block_ids(num_query_blocks), "is_query": lit(False)}
    )
    tile_keys = ["query_block", "row_block"]
    # Set the partition count explicitly to prevent coalescing: tiles are small but compute-heavy.
    tiles = query_df.unionByName(candidate_df).repartition(parallelism, *tile_keys)
    schema = f"query_id {id_type}, id {id_type}, score {score_type}"
    tile_top_k = map_groups(tiles, tile_keys, partial(_search_tile, k), schema)
    ranked = top_n_per_group(
        tile_top_k, ["query_id"], [desc("score"), "id"], k, rank="rank"
    )
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


def _assign_blocks(
    df: DataFrame, block_column: str, target_blocks: int
) -> tuple[DataFrame, int]:
    """Assign rows to blocks by hashing a materialized row id, which also spreads identical rows."""
    with_row_id = df.withColumn("row", monotonically_increasing_id())
    materialized, (num_values,) = materialize_with_metrics(
        with_row_id, F.sum(size("vector") + 1)
    )
    num_values = num_values or 1
    num_blocks = max(
        -(-num_values // BLOCK_VALUES),
        min(target_blocks, num_values // _MIN_BLOCK_VALUES),
    )
    return (
        materialized.withColumn(
            block_column, pmod(xxhash64("row"), lit(num_blocks))
        ).drop("row"),
        num_blocks,
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations scaled by sqrt(length), from coarse to fine.

    With this scaling, the statistics have the same norm as their vector and the distance between
    them is a lower bound on the true distance, so their inner product is an upper bound on the score.
    """
    levels = []
    segment_length = _FINEST_SEGMENT
    dim = vectors.shape[1]
    while not levels or segment_length < dim:
        padded = np.pad(vectors.astype(float), ((0, 0), (0, -dim % segment_length)))
        segments = padded.reshape(len(vectors), -1, segment_length)
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            * segment_length**0.5
        )
        segment_length *= _REFINEMENT
    return levels[::-1]


class SegmentSearch:
    """Top-k search over the rows of ``vectors``. ``ids`` must be sorted in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._levels = compute_segment_statistics(vectors)
        self._norms = np.linalg.norm(self._levels[0], axis=1)
        self.exact_scores = 0

    def best(self, queries: np.ndarray, rows: np.ndarray, k: int) -> list[np.ndarray]:
        """Return the query indices, row indices and scores of each query's top ``k`` ``rows``."""
        top_k = [queries[:0], rows[:0], self._vectors[:0, 0]]
        thresholds = np.full(len(self._ids), -np.inf)
        offset = 0
        while offset < len(rows):
            batch = rows[
                offset : offset + np.clip(offset, _FIRST_CANDIDATES, _MOST_CANDIDATES)
            ]
            query_idx, row_idx = self._survivors(queries, batch, thresholds[queries])
            scores = self._score(query_idx, row_idx)
            eligible = (scores >= thresholds[query_idx]) & (
                self._ids[query_idx] != self._ids[row_idx]
            )
            batch_results = (query_idx[eligible], row_idx[eligible], scores[eligible])
            query_idx, row_idx, scores = map(np.concatenate, zip(top_k, batch_results))
            order = np.lexsort((row_idx, -scores, query_idx))
            run_starts, run_lengths = find_runs(query_idx[order])
            top_idx = order[concat_ranges(run_starts, np.minimum(run_lengths, k))]
            top_k = [query_idx[top_idx], row_idx[top_idx], scores[top_idx]]
            kth_idx = order[run_starts[run_lengths >= k] + k - 1]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            offset += len(batch)
        return top_k

    def _survivors(
        self, queries: np.ndarray, rows: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        thresholds = (
            thresholds
            - _ROUNDING_TOLERANCE * self._norms[queries] * self._norms[rows].max()
        )
        candidate_mask = np.ones((len(queries), len(rows)), bool)
        for level in self._levels:
            candidate_mask &= level[queries] @ level[rows].T >= thresholds[:, None]
            query_mask = candidate_mask.any(axis=1)
            row_mask = candidate_mask.any(axis=0)
            queries = queries[query_mask]
            thresholds = thresholds[query_mask]
            rows = rows[row_mask]
            candidate_mask = candidate_mask[query_mask].compress(row_mask, axis=1)
        query_idx, row_idx = np.nonzero(candidate_mask)
        return queries[query_idx], rows[row_idx]

    def _score(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        vectors = self._vectors
        scores = np.empty(len(rows), self._vectors.dtype)
        batch_size = -(-_GATHER_BATCH_VALUES // vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            operands = (
                vectors.take(idx[start : start + batch_size], axis=0)
                for idx in (queries, rows)
            )
            scores[start : start + batch_size] = np.einsum("ij,ij->i", *operands)
        if vectors.dtype == np.int64:
            for pair in np.flatnonzero(
                self._norms[queries] * self._norms[rows] > _LONG.max / 2
            ):
                product = vectors[queries[pair]].astype(object) @ vectors[
                    rows[pair]
                ].astype(object)
                scores[pair] = max(-_LONG.max, min(product, _LONG.max))
        self.exact_scores += len(rows)
        return scores


def _search_tile(k: int, tile: pa.Table) -> Columns:
    tile = tile.sort_by("id")
    values, lengths = flatten(tile["vector"])
    vectors = np.zeros((len(lengths), max(lengths.max(), 1)), values.dtype)
    vectors[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = values
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    search, queries, rows = SegmentSearch(ids, vectors), *map(
        np.flatnonzero, (is_query, ~is_query)
    )
    batches = np.array_split(queries, len(queries) // _QUERIES_AT_ONCE + 1)
    query_idx, row_idx, scores = map(
        np.concatenate, zip(*(search.best(batch, rows, k) for batch in batches))
    )
    return ids[query_idx], ids[row_idx], scores
