"""Vectorized tokenization of text batches into words and word shingles, as 64-bit hashes."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np

from tunelink.llm.arrays import (
    GOLDEN_RATIO,
    mix_hash,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    slice_by_size,
)

SEPARATOR = 0

_SLICE_CHARACTERS = 256 << 10

CharNormalizer = Callable[[str], int]


def between_spaces(character: str) -> int:
    """Normalize a character, splitting only on ASCII whitespace and lowercasing only A-Z."""
    if character in " \t\n\v\f\r":
        return SEPARATOR
    return ord(character.lower() if character.isascii() else character) + 1


def letters(character: str) -> int:
    """Normalize a character so that words are lowercase runs of letters and combining marks."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SEPARATOR
    )


def letters_and_digits(character: str) -> int:
    """Normalize a character like ``letters``, but also treat digits as word characters."""
    return ord(character) if character.isdigit() else letters(character)


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through ``func``, calling it only once per distinct character."""
    counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_points] = [func(chr(point)) for point in distinct_points]
    return lookup_table.take(code_points)


class TokenizedTexts:
    """A tokenized batch of texts. ``normalizer`` maps a character to an integer or ``SEPARATOR``.

    ``points`` holds the code points of all texts, each text followed by one space. ``starts`` and
    ``lengths`` locate the words in that array, and ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: Sequence[str], normalizer: CharNormalizer):
        self.points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        self.folded = map_characters(self.points, normalizer, np.uint32)
        boundaries = np.flatnonzero(np.diff(self.folded != SEPARATOR, prepend=False))
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_offsets))

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_row_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The multilinear hash of each word, using a pseudorandom coefficient per position."""
        terms = mix_hash(np.arange(self.lengths.max(initial=0))).take(
            concat_ranges(0, self.lengths)
        )
        terms *= self.folded.compress(self.folded != SEPARATOR)
        return mix_hash(row_sums(terms, self.lengths))

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and ``length``-character prefix hash. Skip shorter words."""
        long_enough = self.lengths >= length
        starts = self.starts[long_enough]
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(length):
            hashes = hashes * GOLDEN_RATIO + self.folded.take(starts + position)
        return self.texts[long_enough], mix_hash(hashes)

    def span(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 0-based start and end code point offsets of word ranges within their texts."""
        offset = self.text_offsets[self.texts[first]]
        return (
            self.starts[first] - offset,
            self.starts[last] + self.lengths[last] - offset,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and the count per text.

        A text with fewer words yields one shingle of all its words; one without words yields none.
        """
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        # Zero-pad between texts so that a short text's shingle includes no words from the next text.
        offsets = lengths_to_offsets(self.counts + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes
        hashes = np.zeros(offsets[-1], np.uint64)
        for position in range(width):
            hashes *= GOLDEN_RATIO
            hashes += padded[position : position + len(hashes)]
        return mix_hash(hashes[concat_ranges(offsets[:-1], counts)]), counts


def tokenize_in_slices(
    texts: Sequence[str], normalizer: CharNormalizer
) -> Iterator[TokenizedTexts]:
    """Tokenize a large batch of texts in slices small enough to fit in the CPU cache."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return (
        TokenizedTexts(texts[rows], normalizer)
        for rows in slice_by_size(lengths, _SLICE_CHARACTERS)
    )
