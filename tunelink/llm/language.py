"""Language identification with span detection for mixed-language texts.

A word's script restricts its candidates to the languages that use that script. Each candidate is
scored on the word's hashed character n-grams. The Viterbi algorithm then assigns one language per
word, maximizing the total score minus a penalty for each language switch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelink.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    find_runs,
)
from tunelink.llm.saving import SavedAsArrays
from tunelink.llm.tasks import COUNT_CHUNK_BYTES, Columns, map_texts, with_text_columns
from tunelink.llm.training import SampleLimits, sample_labelled_docs
from tunelink.llm.words import SEPARATOR, TokenizedTexts, letters, map_characters

UNDETERMINED = "und"

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": ((0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_NUM_SCRIPTS = _OTHER_SCRIPT + 1
_MIN_SCRIPT_SHARE = 0.02
_NGRAM_LENGTHS = (2, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BACKGROUND_SHARE = 0.02
# Scores are fixed-point integers at this scale, so sums and tie comparisons are exact.
_UNITS_PER_NAT = 64
_BLOCK_WORDS = 48
_PARALLEL_SWEEPS = 4


def script_of(character: str) -> int:
    """Return a letter's script id, numbered from 1 in ``SCRIPT_RANGES`` order."""
    if not character.isalpha():
        return _NO_LETTER
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        if any(first <= ord(character) <= last for first, last in blocks):
            return script_id
    return _OTHER_SCRIPT


def _word_scripts(words: TokenizedTexts) -> np.ndarray:
    """Return each word's script id, using the highest id for mixed-script words."""
    return np.maximum.reduceat(
        map_characters(words.points, script_of, np.uint8), words.starts
    )


def _ngram_buckets(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash buckets of n-grams ending at each letter or word end.

    N-grams never extend into the previous word. A word of k letters has k + 1 n-grams per length.
    """
    characters = words.folded[concat_ranges(words.starts, words.lengths + 1)]
    hashes = characters * _HASH_FACTOR
    shifted = characters
    same_word = np.roll(characters, 1) != SEPARATOR
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        shifted = np.roll(shifted, 1) * same_word
        hashes = (hashes ^ hashes >> 15 ^ shifted) * _HASH_FACTOR
        if length in _NGRAM_LENGTHS:
            yield hashes >> 32 - _BUCKET_BITS


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return each text's Viterbi path as one column index of ``scores`` per word (row).

    ``word_counts`` holds the number of words per text. Ties are broken by keeping the current
    language, then by lowest column index.
    """
    gaps = _viterbi_score_gaps(scores, word_counts, penalty)
    best_labels = gaps.argmax(axis=1)
    next_positions = np.arange(1, len(scores) + 1)
    # A language's span starts just after the last word where it trailed by more than the penalty.
    span_starts = np.maximum.accumulate((gaps < -penalty) * next_positions[:, None])
    offsets = lengths_to_offsets(word_counts)
    first = offsets[:-1][word_counts > 0]
    last = offsets[1:][word_counts > 0] - 1
    labels = np.empty(len(scores), np.int64)
    while len(last):
        start = np.maximum(span_starts[last, best_labels[last]], first)
        labels[concat_ranges(start, last + 1 - start)] = np.repeat(
            best_labels[last], last + 1 - start
        )
        first, last = first[start > first], start[start > first] - 1
    return labels


def _viterbi_score_gaps(
    scores: np.ndarray, word_counts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return, at each word, each language's best path score minus the overall best path score.

    Texts are split into blocks that are processed in parallel, so a long text takes no more steps
    than a short one. A block is recomputed until its initial state matches the previous block's
    final state, which reproduces the sequential result. The effect of an initial state usually
    vanishes within a block or two; texts that are slow to converge are finished sequentially.
    """
    block_counts = -(-word_counts // _BLOCK_WORDS)
    word_indices = concat_ranges(
        lengths_to_offsets(block_counts)[:-1] * _BLOCK_WORDS, word_counts
    )
    padded = np.zeros((block_counts.sum() * _BLOCK_WORDS, scores.shape[1]), np.int64)
    padded[word_indices] = scores
    steps = padded.reshape(-1, _BLOCK_WORDS, scores.shape[1]).transpose(1, 2, 0).copy()
    gaps = np.empty_like(steps)
    initial_states = np.zeros_like(steps[0])
    text_ids = np.append(lengths_to_row_indices(block_counts), -1)
    stale = np.ones(block_counts.sum(), bool)
    for sweep in count():
        pending = np.flatnonzero(stale)
        if not len(pending):
            break
        if sweep >= _PARALLEL_SWEEPS:
            pending = pending[run_start_mask(text_ids[pending])]
        state = initial_states[:, pending]
        sweep_scores = steps.take(pending, axis=2)
        for step in sweep_scores:
            step += state
            step -= step.max(axis=0)
            state = np.maximum(step, -penalty)
        gaps[:, :, pending], stale[pending] = sweep_scores, False
        has_next = text_ids[pending + 1] == text_ids[pending]
        next_blocks = pending[has_next] + 1
        final_states = state[:, has_next]
        stale[next_blocks] |= (initial_states[:, next_blocks] != final_states).any(
            axis=0
        )
        initial_states[:, next_blocks] = final_states
    return gaps.transpose(2, 0, 1).reshape(padded.shape).take(word_indices, axis=0)


@dataclass(frozen=True)
class LanguageIdentifier(SavedAsArrays):
    """A language classifier with one column of n-gram bucket scores and script flags per language."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_column: str = "lang",
        sample_limits: SampleLimits = SampleLimits(rows=20_000, text_bytes=128 << 20),
    ) -> "LanguageIdentifier":
        """Fit a model on n-gram and script counts from a bounded sample of labelled ``docs``.

        See ``sample_labelled_docs`` for how null, duplicate and conflicting labels are handled.
        Model size depends only on the number of languages. A model fitted without any labels
        predicts ``und`` for every text.
        """
        examples = sample_labelled_docs(docs, docs, label_column, sample_limits)
        schema = "language string, cell int, n long"
        feature_counts = (
            map_texts(
                examples,
                _count_language_features,
                schema,
                "text",
                "label",
                chunk_bytes=COUNT_CHUNK_BYTES,
            )
            .groupBy("language", "cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages, columns = np.unique(
            feature_counts["language"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((_NUM_BUCKETS + _NUM_SCRIPTS, max(len(languages), 1)))
        counts[feature_counts["cell"].to_numpy(), columns] = feature_counts[
            "n"
        ].to_numpy()
        ngram_freqs, script_freqs = (
            part / part.sum(axis=0).clip(1) for part in np.split(counts, [_NUM_BUCKETS])
        )
        # Interpolate with the background distribution to bound the influence of any single n-gram.
        background = ngram_freqs.mean(axis=1, keepdims=True) + 1 / _NUM_BUCKETS
        log_ratios = np.log(
            ngram_freqs / background * (1 - _BACKGROUND_SHARE) + _BACKGROUND_SHARE
        )
        gram_scores = np.rint(log_ratios * _UNITS_PER_NAT / len(_NGRAM_LENGTHS)).astype(
            np.int16
        )
        return cls(
            tuple(languages) or (UNDETERMINED,),
            gram_scores,
            script_freqs >= _MIN_SCRIPT_SHARE,
        )

    def label(
        self, docs: DataFrame, text: str = "text", switch_penalty: float = 20
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans`` (``start``, ``end``, ``lang``) columns.

        Spans run from their first word to their last, as zero-based code point offsets. A language
        switch costs ``switch_penalty`` nats. ``lang_pred`` is the language whose spans contain the
        most letters, with ties broken alphabetically, and ``score`` is its fraction of all letters.
        Words in a script that no trained language uses count towards no language, so a text with
        only such words scores 0.

        Null texts and texts without letters are ``und``, with score 0 and no spans. Texts are never
        truncated, and duplicate rows get identical results. Existing columns with these three names
        are overwritten; all others are preserved.
        """
        schema = "lang_pred string, score double, spans array<struct<start:int, end:int, lang:string>>"
        penalty = round(switch_penalty * _UNITS_PER_NAT)
        return with_text_columns(
            docs, lambda texts: self.label_texts(texts, penalty), schema, text
        )

    def label_texts(self, texts: Sequence[str], penalty: int) -> Columns:
        words = TokenizedTexts(texts, letters)
        scripts = _word_scripts(words)
        alpha_indices = np.flatnonzero(scripts != _NO_LETTER)
        word_counts = np.bincount(words.texts[alpha_indices], minlength=len(texts))
        text_ids = lengths_to_row_indices(word_counts)
        lengths = words.lengths[alpha_indices]
        scripts = scripts[alpha_indices]

        gram_scores = sum(
            self.gram_scores.take(buckets, axis=0) for buckets in _ngram_buckets(words)
        )
        scores = row_sums(gram_scores, words.lengths + 1, np.int64).take(
            alpha_indices, axis=0
        )
        is_known_script = self.scripts.any(axis=1)
        script_penalties = np.where(
            self.scripts | ~is_known_script[:, None], 0, -(1 << 48)
        )
        labels = viterbi_decode(
            scores + script_penalties.take(scripts, axis=0), word_counts, penalty
        )

        num_bins = len(texts) * len(self.languages)
        letter_counts = np.bincount(
            text_ids * len(self.languages) + labels,
            lengths * is_known_script[scripts],
            num_bins,
        )
        letter_counts = letter_counts.reshape(len(texts), -1)
        languages = pa.array([*self.languages, UNDETERMINED])
        predictions = languages.take(
            np.where(word_counts > 0, letter_counts.argmax(axis=1), len(self.languages))
        )
        letter_fractions = letter_counts.max(axis=1) / row_sums(
            lengths, word_counts
        ).clip(1)

        run_starts, run_lengths = find_runs(text_ids, labels)
        bounds = words.span(
            alpha_indices[run_starts], alpha_indices[run_starts + run_lengths - 1]
        )
        spans = pa.StructArray.from_arrays(
            [*bounds, languages.take(labels[run_starts])], ["start", "end", "lang"]
        )
        return (
            predictions,
            letter_fractions,
            list_array(spans, np.bincount(text_ids[run_starts], minlength=len(texts))),
        )


def _count_language_features(texts: Sequence[str], labels: pa.Array) -> Columns:
    """Count n-gram buckets and scripts per language; script feature ids follow the bucket ids."""
    languages, labels = [], labels.cast(pa.string()).to_pylist()
    feature_ids, counts = [], []
    for language in set(labels):
        words = TokenizedTexts(
            [text for text, label in zip(texts, labels) if label == language], letters
        )
        features = [
            *_ngram_buckets(words),
            _word_scripts(words).astype(np.uint32) + _NUM_BUCKETS,
        ]
        histogram = np.bincount(np.concatenate(features))
        feature_ids.append(np.flatnonzero(histogram))
        counts.append(histogram[feature_ids[-1]])
        languages += [language] * len(feature_ids[-1])
    return languages, np.concatenate(feature_ids), np.concatenate(counts)
