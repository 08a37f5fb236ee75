"""Document quality by attention-based multiple-instance learning.

Labels are known for documents but not for their passages. Every passage is encoded, a gated
attention layer learns which passages decide, and the weighted mean of the encodings is scored.
See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunelink.llm.arrays import (
    combine_hashes,
    distinct,
    flatten,
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from tunelink.llm.saving import SavedAsArrays
from tunelink.llm.tasks import Columns, map_texts, with_text_columns
from tunelink.llm.training import (
    Adam,
    SampleLimits,
    Weights,
    sample_labelled_docs,
    iter_minibatches,
    sigmoid,
)
from tunelink.llm.words import TokenizedTexts, between_spaces, map_characters

PASSAGE_WORDS = 64

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE_END, _STOP, _EXCLAMATION, _SYMBOL = range(8)
_NUM_CHARACTER_CLASSES = _SYMBOL + 1
_WORD_LENGTH_EDGES = (2, 3, 4, 6, 9, 14, 25)
_NUM_FEATURES = _NUM_CHARACTER_CLASSES + len(_WORD_LENGTH_EDGES) + 5
_BATCH_DOCUMENTS = 128
_WEIGHT_DECAY = 1e-4


class Passages(NamedTuple):
    """The passages of some texts: a row of features and a span each, and their number per text."""

    features: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def split_passages(texts: Sequence[str]) -> Passages:
    """Cut each text into equal passages of at most ``PASSAGE_WORDS`` words, and describe them.

    The passages cover the whole text. A text without words is one passage.
    """
    words = TokenizedTexts(texts, between_spaces)
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text = lengths_to_row_indices(counts)
    place = concat_ranges(0, counts)
    first_word = (
        lengths_to_offsets(words.counts)[text]
        + place * words.counts[text] // counts[text]
    )
    starts = words.text_offsets[text]
    starts[place > 0] = words.starts[first_word[place > 0]]
    sizes = np.diff(first_word, append=len(words.starts))
    characters = np.diff(starts, append=len(words.points))

    kinds = map_characters(words.points, _classify_character, np.uint8)
    passage = lengths_to_row_indices(sizes)
    triples = combine_hashes(
        combine_hashes(words.hashes, np.roll(words.hashes, 1)), np.roll(words.hashes, 2)
    )
    opening = concat_ranges(0, words.counts) < 2
    triples[opening] = np.flatnonzero(opening) << 32
    shares = [
        _class_shares(kinds, _NUM_CHARACTER_CLASSES, characters),
        _class_shares(
            np.digitize(words.lengths, _WORD_LENGTH_EDGES),
            len(_WORD_LENGTH_EDGES) + 1,
            sizes,
        ),
        row_sums(~run_start_mask(words.hashes, passage), sizes) / np.maximum(sizes, 1),
        _repeated_share(words.hashes, passage, sizes),
        _repeated_share(triples, words.texts, words.counts)[text],
        sizes / PASSAGE_WORDS,
    ]
    origin = words.text_offsets[text]
    text_end = words.text_offsets[text + 1] - 1
    ends = np.minimum(starts + characters, text_end)
    # The root evens out the noise of small and large shares.
    return Passages(
        np.sqrt(np.column_stack(shares)), starts - origin, ends - origin, counts
    )


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if character in ".,;:。、，":
        return _STOP
    return (
        _DIGIT
        if character.isdigit()
        else _EXCLAMATION if character in "!?" else _SYMBOL
    )


def _class_shares(
    kinds: np.ndarray, kind_count: int, lengths: np.ndarray
) -> np.ndarray:
    """For each row, the share of its values that is of each kind."""
    cells = np.repeat(np.arange(len(lengths)) * kind_count, lengths) + kinds
    counts = np.bincount(cells, minlength=len(lengths) * kind_count).reshape(
        -1, kind_count
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _repeated_share(
    hashes: np.ndarray, rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each row, the share of its hashes that repeat an earlier one."""
    different = distinct(rows << 32 | (hashes >> 32).view(np.int64)) >> 32
    return (lengths - np.bincount(different, minlength=len(lengths))) / np.maximum(
        lengths, 1
    )


class AttentionPass:
    """One run of the network over bags of passages; ``counts`` has the size of each bag."""

    def __init__(self, weights: Weights, features: np.ndarray, counts: np.ndarray):
        self._weights = weights
        self._features = features
        self._bags = lengths_to_row_indices(counts)
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        appeal = (self._content * self._gate) @ weights["attention"]
        appeal = np.exp(
            appeal
            - np.maximum.reduceat(appeal, lengths_to_offsets(counts)[:-1])[self._bags]
        )
        self.attention = appeal / row_sums(appeal, counts)[self._bags]
        self._pooled = row_sums(self.attention[:, None] * self._encoded, counts)
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """The gradients of the mean log loss."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        errors = (self.scores - labels) / len(labels)
        pull = errors[self._bags] * self.attention
        by_appeal = pull * ((encoded - self._pooled[self._bags]) @ weights["output"])
        by_product = np.outer(by_appeal, weights["attention"])
        by_content = by_product * gate * (1 - content**2)
        by_gate = by_product * content * gate * (1 - gate)
        by_encoded = (1 - encoded**2) * (
            np.outer(pull, weights["output"])
            + by_content @ weights["content"].T
            + by_gate @ weights["gate"].T
        )
        return {
            "encoder": self._features.T @ by_encoded,
            "encoder_bias": by_encoded.sum(axis=0),
            "content": encoded.T @ by_content,
            "gate": encoded.T @ by_gate,
            "attention": (content * gate).T @ by_appeal,
            "output": self._pooled.T @ errors,
            "output_bias": errors.sum(keepdims=True),
        }


def initial_weights(features: int, hidden: int, seed: int) -> Weights:
    """Random weights, except that the output layer is zero: an unfitted model scores 0.5."""
    random = np.random.default_rng(seed)

    def drawn(*shape: int) -> np.ndarray:
        return random.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": drawn(features, hidden),
        "encoder_bias": np.zeros(hidden),
        "content": drawn(hidden, hidden // 2),
        "gate": drawn(hidden, hidden // 2),
        "attention": drawn(hidden // 2),
        "output": np.zeros(hidden),
        "output_bias": np.zeros(1),
    }


@dataclass(frozen=True)
class QualityModel(SavedAsArrays):
    """A fitted network, with the centre and spread by which its features are standardised."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        sample: SampleLimits = SampleLimits(),
        hidden: int = 24,
        steps: int = 600,
        seed: int = 0,
    ) -> "QualityModel":
        """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, 0 or 1).

        The executors encode the passages of a bounded ``sample``; see ``labelled_sample`` for
        null, repeated and conflicting labels. Without any labels, every text scores 0.5.
        """
        examples = sample_labelled_docs(docs, labels, label, sample)
        fields = "features array<float>, label double, draw long"
        target = col("label").cast("double")
        bags = (
            map_texts(examples, _bags, fields, "text", target, "draw")
            .toArrow()
            .sort_by("draw")
        )
        weights = initial_weights(_NUM_FEATURES, hidden, seed)
        if not bags.num_rows:
            return cls(weights, np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES))

        values, lengths = flatten(bags["features"])
        features = values.reshape(-1, _NUM_FEATURES).astype(float)
        counts = lengths // _NUM_FEATURES
        centre = features.mean(axis=0)
        spread = features.std(axis=0) + 0.05
        features = (features - centre) / spread
        first = lengths_to_offsets(counts)
        targets = bags["label"].to_numpy()
        optimiser = Adam(weights, 0.02, steps)
        for batch in iter_minibatches(len(counts), _BATCH_DOCUMENTS, steps, seed):
            passages = features[concat_ranges(first[batch], counts[batch])]
            slopes = AttentionPass(weights, passages, counts[batch]).gradients(
                targets[batch]
            )
            optimiser.step(
                {name: slopes[name] + _WEIGHT_DECAY * weights[name] for name in weights}
            )
        return cls(weights, centre, spread)

    @property
    def is_fitted(self) -> bool:
        return bool(self.weights["output"].any())

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1, higher is better), ``n_passages`` and the ``focus`` of each text.

        ``focus`` is the passage with the most attention, the first one among equals: its ``start``
        and ``end`` in code points and its ``attention``. Null is scored as the empty text, which is
        one empty passage. Every row is scored by itself and on all its passages, so repeated rows
        score alike. Columns with these three names are replaced, and all others are kept.
        """
        fields = "score double, n_passages int, focus struct<start:int, end:int, attention:double>"
        return with_text_columns(docs, self.score_texts, fields, text)

    def score_texts(self, texts: Sequence[str]) -> Columns:
        features, starts, ends, counts = split_passages(texts)
        run = AttentionPass(
            self.weights, (features - self.centre) / self.spread, counts
        )
        top = np.lexsort((-run.attention, lengths_to_row_indices(counts)))[
            lengths_to_offsets(counts)[:-1]
        ]
        focus = pa.StructArray.from_arrays(
            [starts[top], ends[top], run.attention[top]], ["start", "end", "attention"]
        )
        return run.scores, counts, focus


def _bags(texts: Sequence[str], *carried: pa.Array) -> Columns:
    passages = split_passages(texts)
    values = passages.features.astype(np.float32).ravel()
    return list_array(values, passages.counts * _NUM_FEATURES), *carried
