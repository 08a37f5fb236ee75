"""SentencePiece encoding by sampling distinct segmentations, and decoding.

Uses the Gumbel-top-k trick: after adding Gumbel noise to the log probability of every segmentation
of a text, the top k form a sample without replacement (Kool, van Hoof and Welling, 2019). A* search
finds them without enumerating the rest by sampling the noise top-down (Maddison, Tarlow and Minka,
2014): the priority of a set of paths is its maximum perturbed score, itself Gumbel-distributed.
"""

import heapq
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, lit, xxhash64

from tunelink.llm.arrays import combine_hashes, flatten, list_array, row_sums
from tunelink.llm.lattice import NO_EDGE, Lattice, Vocabulary
from tunelink.llm.tasks import Columns, map_texts, prepare_executors

CHUNK_BYTES = 1 << 20


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all of them if it has fewer.

    Each output row has the document id, a 1-based ``sample`` index, ``piece_ids``, ``n_pieces``,
    the segmentation's ``log_probability``, ``log_inclusion`` (the log inclusion probability, for
    unbiased weighting) and ``round_trip`` (whether decoding reproduces the text). Texts are not
    normalised. A smaller ``alpha`` gives more diverse samples.

    Sampling is deterministic given the id, the text and ``seed``, so duplicate rows and task
    retries produce the same samples. A null id is treated like any other. A null or empty text has
    a single, empty segmentation. Other columns are ignored, and empty input gives an empty result.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    output_schema = (
        f"id {docs.schema[id_column].dataType.simpleString()}, sample int, piece_ids array<int>,"
        " n_pieces long, log_probability double, log_inclusion double, round_trip boolean"
    )
    sample_chunk = partial(sample_texts, vocabulary, samples, alpha)
    row_key = xxhash64(id_column, lit(seed))
    sampled_df = map_texts(
        docs,
        sample_chunk,
        output_schema,
        text,
        row_key,
        id_column,
        chunk_bytes=CHUNK_BYTES,
    )
    return sampled_df.withColumnRenamed("id", id_column)


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, pieces: str = "piece_ids", text: str = "text"
) -> DataFrame:
    """Decode the piece ids in column ``pieces`` into column ``text``, replacing it if it exists.

    A null array decodes to null. Control pieces, null ids and out-of-vocabulary ids are skipped.
    """
    prepare_executors(df.sparkSession)

    def decode(id_lists: pa.Array) -> pa.Array:
        ids, counts = flatten(id_lists.fill_null([]))
        in_vocab = (ids >= 0) & (ids < len(vocabulary.surfaces))
        texts = pa.array(
            vocabulary.decode(ids[in_vocab], row_sums(in_vocab, counts)), pa.string()
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    return df.withColumn(text, arrow_udf(decode, "string")(array_compact(pieces)))


class Sample(NamedTuple):
    path: np.ndarray
    edges: np.ndarray
    log_probability: float


class SearchBranch(NamedTuple):
    """The set of paths that match ``parent`` up to ``position``, then take an edge not in ``used``.

    ``cost`` is the negated maximum perturbed score of these paths, and ``so_far`` is the log
    probability of their common prefix.
    """

    cost: float
    parent: int
    position: int
    used: tuple[int, ...]
    so_far: float


class PerturbedSearch:
    """A* search over one text. The queued branches are disjoint and cover all unsampled paths.

    A branch's best path has the same distribution as any path sampled from it, and inherits the
    branch's score. The search can therefore follow a new random path to the end of the text.
    """

    def __init__(self, lattice: Lattice, text: int, seed: int):
        self._lattice = lattice
        self._bytes = slice(*lattice.text_offsets[text : text + 2])
        self._random = np.random.default_rng(seed)
        self._agenda: list[SearchBranch] = []
        self.samples: list[Sample] = []

    def run(self, random_paths: Sequence[np.ndarray]) -> float:
        """Draw one sample per random path and return the perturbed score of the best unsampled path."""
        first_path, *remaining_paths = (path[self._bytes] for path in random_paths)
        self._take(first_path, 0, -self._random.gumbel(), len(random_paths))
        for path in remaining_paths:
            if not self._agenda:
                break
            branch = heapq.heappop(self._agenda)
            self._branch(branch, path)
            self._take(path, branch.position + 1, branch.cost, len(random_paths))
        return -self._agenda[0].cost if self._agenda else -math.inf

    def _take(
        self, path: np.ndarray, branch_start: int, cost: float, top_k: int
    ) -> None:
        """Record a path as a sample and enqueue its branches that can still rank in the top k."""
        positions = np.flatnonzero(path != NO_EDGE)
        edges = path[positions]
        log_probs = self._lattice.log_chance[edges]
        prefix_log_probs = np.cumsum(log_probs) - log_probs
        steps = np.flatnonzero((log_probs < 0) & (positions >= branch_start))
        log_masses = prefix_log_probs[steps] + np.log(-np.expm1(log_probs[steps]))
        costs = np.log(self._random.standard_exponential(len(steps))) - log_masses
        best = (
            np.argpartition(costs, top_k)[:top_k]
            if len(costs) > top_k
            else range(len(costs))
        )
        for idx in best:
            step = steps[idx]
            branch_cost = np.logaddexp(cost, costs[idx])
            branch = SearchBranch(
                branch_cost,
                len(self.samples),
                positions[step],
                (edges[step],),
                prefix_log_probs[step],
            )
            heapq.heappush(self._agenda, branch)
        self.samples.append(Sample(path, edges, log_probs.sum()))

    def _branch(self, branch: SearchBranch, path: np.ndarray) -> None:
        """Reroute a random path through ``branch`` in place, and enqueue the rest of the branch."""
        position = branch.position
        path[:position] = self.samples[branch.parent].path[:position]
        edge, remaining = self._choose(position, branch.used)
        if remaining:
            log_mass = branch.so_far + np.logaddexp.reduce(
                self._lattice.log_chance[remaining]
            )
            cost = np.logaddexp(branch.cost, -self._random.gumbel(log_mass))
            heapq.heappush(
                self._agenda, branch._replace(cost=cost, used=(*branch.used, edge))
            )
        while True:
            end = position + self._lattice.length[edge]
            path[position], path[position + 1 : end] = edge, NO_EDGE
            if end == len(path) or path[end] != NO_EDGE:
                return
            position, (edge, _) = end, self._choose(end, ())

    def _choose(self, position: int, used: tuple[int, ...]) -> tuple[int, list[int]]:
        """Sample an unused edge at a byte position. Return it and the remaining unused edges."""
        edges = [
            e
            for e in self._lattice.edges_at(self._bytes.start + position)
            if e not in used
        ]
        perturbed_scores = self._lattice.log_chance[edges] + self._random.gumbel(
            size=len(edges)
        )
        return edges.pop(perturbed_scores.argmax()), edges


def log_inclusion_probability(log_probability: float, threshold: float) -> float:
    """Return the log probability that a path's perturbed score exceeds ``threshold``."""
    margin = log_probability - threshold
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def sample_texts(
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    texts: Sequence[str],
    row_keys: pa.Array,
    ids: pa.Array,
) -> Columns:
    """Compute the output columns of ``sample_segmentations`` for one chunk."""
    lattice = Lattice(vocabulary, texts, alpha)
    seeds = row_keys.to_numpy().view(np.uint64)
    random_paths = [
        lattice.draw(combine_hashes(seeds, sample_num)) for sample_num in range(samples)
    ]
    rows = []
    for text_idx, seed in enumerate(seeds.tolist()):
        search = PerturbedSearch(lattice, text_idx, seed)
        threshold = search.run(random_paths)
        for sample_num, (_, edges, score) in enumerate(search.samples, 1):
            rows.append(
                (
                    text_idx,
                    sample_num,
                    edges,
                    score,
                    log_inclusion_probability(score, threshold),
                )
            )
    text_indices, sample_nums, edges, scores, log_inclusions = zip(*rows)
    pieces = lattice.piece[np.concatenate(edges)]
    counts = np.array([len(row) for row in edges])
    decoded_texts = vocabulary.decode(pieces, counts)
    round_trips = [
        texts[text_idx] == decoded
        for text_idx, decoded in zip(text_indices, decoded_texts)
    ]
    piece_ids = list_array(pieces, counts)
    return (
        ids.take(list(text_indices)),
        sample_nums,
        piece_ids,
        counts,
        scores,
        log_inclusions,
        round_trips,
    )
