"""Toxicity by a factorization machine over hashed terms (Rendle, 2010).

Besides a weight, every term has a short vector, and each pair of terms in a text adds the product
of their vectors. So the model can learn that an insult is toxic next to the mention of a group and
harmless elsewhere, which no sum of weights can express.

All terms are hashed into a fixed number of buckets, and every bucket is fitted. No term is judged
by itself beforehand, since one that matters only in a pair would look like noise.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tunelink.llm.arrays import lengths_to_offsets, concat_ranges, row_sums, find_runs
from tunelink.llm.saving import SavedAsArrays
from tunelink.llm.tasks import Columns, map_texts, with_text_columns
from tunelink.llm.training import (
    SampleLimits,
    Weights,
    sample_labelled_docs,
    iter_minibatches,
    sigmoid,
)
from tunelink.llm.words import TokenizedTexts, letters_and_digits
from tunelink.scaling.scratch import materialize, release

HASH_BITS = 20
STEM_LENGTHS = (3, 4, 5, 6, 7)

_NUM_BUCKETS = 1 << HASH_BITS
_TERM_MASK = _NUM_BUCKETS - 1
_SPARSE_ENTRY_DTYPE = np.dtype([("term", "<i4"), ("value", "<f4")])
_BATCH_DOCUMENTS = 512
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.5, 4.0
# Under a ridge alone, tiny vectors for its many rare terms would memorise a long text for free.
_FACTOR_LASSO, _CHANCE_LASSO = 2.0, 0.3
# Pairs grow with the square of a text's length, so an unclipped step on a long text overshoots.
_CLIP_THRESHOLD = 10.0
_BIAS_RATE = 1.0
_WEIGHT_RATE = 0.5
_FACTOR_RATE = 0.2
_DAMPING = 10.0
_FIRST_SPREAD = 0.03
_RAMP_STEPS = 100


def hash_terms(texts: Sequence[str]) -> np.ndarray:
    """Every occurrence of a term, as the number of its text followed by ``HASH_BITS`` of hash.

    The terms are the lower-case words and their stems, which let inflected forms share evidence.
    """
    words = TokenizedTexts(texts, letters_and_digits)
    kinds = [(words.texts, words.hashes), *map(words.stems, STEM_LENGTHS)]
    return np.concatenate(
        [
            text << HASH_BITS | hashes.view(np.int64) & _TERM_MASK
            for text, hashes in kinds
        ]
    )


class TermRows(NamedTuple):
    """The terms of some texts, as positions in the model, with their values and number per text."""

    terms: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, texts: np.ndarray) -> "TermRows":
        cells = concat_ranges(
            lengths_to_offsets(self.counts)[texts], self.counts[texts]
        )
        return TermRows(self.terms[cells], self.values[cells], self.counts[texts])


def compute_term_features(
    texts: Sequence[str], buckets: np.ndarray | None = None
) -> TermRows:
    """The buckets that each text fills. Repeats raise a value from 1 towards 2.

    If ``buckets`` are given, only those are looked for, and they are named by their positions.
    """
    seen = hash_terms(texts)
    positions = None if buckets is None else _build_bucket_index(buckets)
    seen = np.sort(
        seen if positions is None else seen[positions[seen & _TERM_MASK] >= 0]
    )
    first, repeats = find_runs(seen)
    terms = seen[first] & _TERM_MASK
    counts = np.bincount(seen[first] >> HASH_BITS, minlength=len(texts))
    return TermRows(
        terms if positions is None else positions[terms], 2 - 2 / (repeats + 1), counts
    )


class ForwardPass:
    """One run of the machine over some texts."""

    def __init__(self, weights: Weights, texts: TermRows):
        terms, values, counts = self._texts = texts
        self._factors = weights["factors"]
        has_vector = (_squared_row_norms(self._factors) > 0).take(terms)
        cells = np.flatnonzero(has_vector)
        paired = row_sums(has_vector, counts)
        vectors = self._factors.take(terms[cells], axis=0) * values[cells, None]
        self._sums = row_sums(vectors, paired)
        squares = row_sums(_squared_row_norms(vectors), paired)
        self.interactions = 0.5 * (_squared_row_norms(self._sums) - squares)
        linear = weights["bias"] + row_sums(
            weights["linear"].take(terms) * values, counts
        )
        self.scores = sigmoid(linear + self.interactions)

    def gradients(self, labels: np.ndarray, clip: float = np.inf) -> Weights:
        """The gradients of the mean log loss.

        A text that would pull at the vectors harder than ``clip`` is scaled down to that.
        """
        terms, values, counts = self._texts
        size = len(self._factors)
        errors = self.scores - labels
        pulls = abs(errors) * np.sqrt(
            row_sums(values**2, counts) * _squared_row_norms(self._sums)
        )
        pulling = np.flatnonzero(pulls)
        errors = errors / np.maximum(pulls / clip, 1) / len(labels)
        own = self._texts.take(pulling)
        by_term = np.repeat(errors[pulling], own.counts) * own.values
        summed = partial(np.bincount, own.terms, minlength=size)
        with_all = [
            summed(by_term * np.repeat(it, own.counts)) for it in self._sums[pulling].T
        ]
        with_itself = summed(by_term * own.values)[:, None] * self._factors
        return {
            "bias": errors.sum(keepdims=True),
            "linear": np.bincount(terms, np.repeat(errors, counts) * values, size),
            "factors": np.array(with_all).T - with_itself,
        }


@dataclass(frozen=True)
class ToxicityModel(SavedAsArrays):
    """Sorted buckets with a weight and a vector for each. Those of all other buckets are zero."""

    buckets: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=128 << 20),
        rank: int = 8,
        steps: int = 800,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, 0 or 1).

        Every term of a bounded ``sample`` gets parameters, and ``rank`` is the length of the
        vectors. See ``labelled_sample`` for null, repeated and conflicting labels. Without any
        labels, every text scores 0.5.
        """

        def encode(texts: Sequence[str], *carried: pa.Array) -> Columns:
            terms, values, counts = compute_term_features(texts)
            cells = np.split(
                np.rec.fromarrays([terms, values], _SPARSE_ENTRY_DTYPE),
                np.cumsum(counts)[:-1],
            )
            return [own.tobytes() for own in cells], *carried

        examples = materialize(sample_labelled_docs(docs, labels, label, sample))
        fields = "cells binary, label double, draw long"
        target = col("label").cast("double")
        encoded = map_texts(examples, encode, fields, "text", target, "draw")
        # Fetched a partition at a time, the sample is in memory only once.
        rows = sorted(encoded.toLocalIterator(), key=lambda row: row.draw)
        release(examples)
        if not rows:
            nothing = {
                "bias": np.zeros(1),
                "linear": np.zeros(0),
                "factors": np.zeros((0, rank)),
            }
            return cls(np.zeros(0, int), nothing)
        return cls(*_fit_weights(rows, rank, steps, seed))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1, higher is more toxic) and ``interaction`` for each whole text.

        ``interaction`` is the part of the log odds that comes from pairs of terms. A term counts
        at most double however often it occurs, and the length of a text does not water it down.
        Null and empty texts get the score of a text without known terms. Repeated rows score alike.
        Columns with these two names are replaced, and all others are kept.
        """
        return with_text_columns(
            docs, self.score_texts, "score double, interaction double", text
        )

    def score_texts(self, texts: Sequence[str]) -> Columns:
        run = ForwardPass(self.weights, compute_term_features(texts, self.buckets))
        return run.scores, run.interactions


class _FTRLOptimizer:
    """FTRL-Proximal (McMahan et al., 2013) on rows of parameters, with a lasso on their lengths.

    A row follows from the sums of its past gradients, so a step touches only the rows of its batch,
    and a row that the lasso holds at zero comes back when its gradients outweigh the penalty.
    """

    def __init__(
        self,
        start: np.ndarray,
        rate: float,
        lasso: np.ndarray | float = 0,
        ridge: float = 0,
    ):
        self._rate, self._ridge = rate, ridge
        self._lasso = np.broadcast_to(np.float32(lasso), len(start))
        self._pulls = np.multiply(start, _DAMPING / rate, dtype=np.float32)
        self._squares = np.zeros(len(start), np.float32)

    def values(self, rows: np.ndarray, passes: float) -> np.ndarray:
        """The parameters of some rows, under the penalties of so many passes over the texts."""
        pulls = self._pulls.take(rows, axis=0)
        lengths = np.sqrt(_squared_row_norms(pulls))
        kept = np.maximum(lengths - self._lasso[rows] * passes, 0) / np.maximum(
            lengths, 1e-30
        )
        inertia = (
            _DAMPING + np.sqrt(self._squares[rows])
        ) / self._rate + self._ridge * passes
        return pulls * (kept / inertia)[:, None]

    def step(self, rows: np.ndarray, values: np.ndarray, gradients: np.ndarray) -> None:
        before = self._squares[rows]
        self._squares[rows] = after = before + _squared_row_norms(gradients)
        added = (np.sqrt(after) - np.sqrt(before)) / self._rate
        self._pulls[rows] = (
            self._pulls.take(rows, axis=0) + added[:, None] * values - gradients
        )


def _squared_row_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """For every bucket of the hash space its position among the given ones, or else -1."""
    positions = np.full(_NUM_BUCKETS, -1, np.int32)
    positions[buckets] = np.arange(len(buckets))
    return positions


def _build_batch(texts: list[np.ndarray]) -> tuple[np.ndarray, TermRows]:
    """The buckets that some encoded texts fill, and the texts by positions among those."""
    terms = np.concatenate([cells["term"] for cells in texts], dtype=np.intp)
    values = np.concatenate([cells["value"] for cells in texts])
    present = np.zeros(_NUM_BUCKETS, bool)
    present[terms] = True
    buckets = np.flatnonzero(present)
    counts = np.fromiter(map(len, texts), np.int64)
    return buckets, TermRows(
        _build_bucket_index(buckets).take(terms).astype(np.intp), values, counts
    )


def _fit_weights(
    examples: list[Row], rank: int, steps: int, seed: int
) -> tuple[np.ndarray, Weights]:
    """Minimise the penalised log loss. Returns the non-zero buckets and their weights."""
    texts = [np.frombuffer(example.cells, _SPARSE_ENTRY_DTYPE) for example in examples]
    labels = np.array([example.label for example in examples])
    prior = np.log([[(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]])
    noise = np.random.default_rng(seed).standard_normal(
        (_NUM_BUCKETS, rank), np.float32
    )
    noise *= _FIRST_SPREAD
    bias = _FTRLOptimizer(prior, _BIAS_RATE)
    only_row = np.zeros(1, int)
    linear = _FTRLOptimizer(np.zeros((_NUM_BUCKETS, 1)), _WEIGHT_RATE, _WEIGHT_PENALTY)
    holders = np.zeros(_NUM_BUCKETS, np.int64)
    for cells in texts:
        holders[cells["term"]] += 1
    # What chance adds to a term's gradient grows with the root of the number of its texts.
    lasso = _FACTOR_LASSO + _CHANCE_LASSO * np.sqrt(holders)
    factors = _FTRLOptimizer(noise, _FACTOR_RATE, lasso, _FACTOR_PENALTY)
    del noise

    def weights_of(buckets: np.ndarray, step: int) -> Weights:
        # Vectors that are all zero have no gradient, so the penalties set in gradually.
        passes = (
            step
            * min(_BATCH_DOCUMENTS / len(labels), 1)
            * min(step / _RAMP_STEPS, 1) ** 2
        )
        return {
            "bias": bias.values(only_row, passes)[:, 0],
            "linear": linear.values(buckets, passes)[:, 0],
            "factors": factors.values(buckets, passes),
        }

    for step, drawn in enumerate(
        iter_minibatches(len(labels), _BATCH_DOCUMENTS, steps, seed)
    ):
        buckets, batch = _build_batch([texts[number] for number in drawn])
        weights = weights_of(buckets, step)
        slopes = ForwardPass(weights, batch).gradients(labels[drawn], _CLIP_THRESHOLD)
        for name, learner, rows in (
            ("bias", bias, only_row),
            ("linear", linear, buckets),
            ("factors", factors, buckets),
        ):
            total = (slopes[name] * len(drawn)).astype(np.float32)
            learner.step(
                rows, np.column_stack([weights[name]]), np.column_stack([total])
            )
    buckets = np.flatnonzero(holders)
    weights = weights_of(buckets, steps)
    buckets = buckets[(weights["linear"] != 0) | weights["factors"].any(axis=1)]
    return buckets, {
        name: it.astype(float) for name, it in weights_of(buckets, steps).items()
    }
