"""PartEnum signatures for sets of word shingles.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Within a size
band, a Jaccard similarity threshold implies a maximum Hamming distance k (the number of differing
shingles). Shingles are hashed into more than k / 2 partitions of three parts each, and every pair
of parts in a partition forms a signature. Changing all three signatures of a partition takes at
least two differences, so similar sets always share a signature.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tunelink.llm.arrays import (
    combine_hashes,
    distinct,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)
from tunelink.llm.words import between_spaces, tokenize_in_slices

_NUM_PARTS = 3
_SUBSETS = [list(subset) for subset in combinations(range(_NUM_PARTS), _NUM_PARTS - 1)]
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(60)).astype(np.int64))
# Extra partitions make similar sets share many signatures, so the most frequent can be skipped.
_SPARE_FACTOR, _SPARE_PARTITIONS = 1.25, 8


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text, with their count and a 128-bit digest."""

    values: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray

    def names(self) -> list[bytes]:
        return [digest.tobytes() for digest in self.digests]


class BandSignatures(NamedTuple):
    """Signatures grouped by entry, with one entry per (set, size band) pair.

    An entry shares at least ``needed`` signatures with the entry of any set it should match.
    """

    entries_per_set: np.ndarray
    entries: np.ndarray
    needed: np.ndarray
    signatures_per_entry: np.ndarray
    signatures: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets of ``width``-word shingles at Jaccard threshold ``similarity``."""

    similarity: Fraction
    width: int

    def shingle_sets(self, texts: Sequence[str]) -> Iterator[ShingleSets]:
        """Yield the shingle sets of the texts in batches, preserving input order."""
        for words in tokenize_in_slices(texts, between_spaces):
            shingles, counts = words.shingles(self.width)
            sets = [
                distinct(text_shingles)
                for text_shingles in np.split(shingles, np.cumsum(counts)[:-1])
            ]
            values, sizes = np.concatenate(sets), np.array(
                [len(shingle_set) for shingle_set in sets]
            )
            digest_halves = [
                row_sums(combine_hashes(values, seed), sizes) for seed in range(2)
            ]
            yield ShingleSets(values, sizes, np.column_stack(digest_halves))

    def similar(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * self.similarity.denominator
            >= union_sizes * self.similarity.numerator
        )

    def sign(self, sets: ShingleSets) -> BandSignatures:
        """Compute each set's signatures for every size band it can match in.

        Two sets are matched in the band of the larger one. Empty sets have no entries.
        """
        max_match_sizes = (
            sets.sizes * self.similarity.denominator // self.similarity.numerator
        )
        first_band, last_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, [sets.sizes, max_match_sizes]
        )
        entries_per_set = (last_band - first_band + 1) * (sets.sizes > 0)
        set_idx = lengths_to_row_indices(entries_per_set)
        bands = concat_ranges(first_band, entries_per_set)
        sizes = sets.sizes[set_idx]
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        min_partitions = self._most_differences(2 * upper_bounds) // 2 + 1
        num_partitions = (min_partitions * _SPARE_FACTOR).astype(
            np.int64
        ) + _SPARE_PARTITIONS

        values = sets.values[
            concat_ranges(lengths_to_offsets(sets.sizes)[set_idx], sizes)
        ]
        part_idx = (values >> 32).view(np.int64) * np.repeat(
            num_partitions * _NUM_PARTS, sizes
        ) >> 32
        part_hashes = np.zeros(num_partitions.sum() * _NUM_PARTS, np.uint64)
        np.add.at(
            part_hashes,
            part_idx
            + np.repeat(lengths_to_offsets(num_partitions)[:-1] * _NUM_PARTS, sizes),
            values,
        )
        part_hashes = part_hashes.reshape(-1, _NUM_PARTS).T
        projections = np.column_stack(
            [part_hashes[subset].sum(axis=0) for subset in _SUBSETS]
        ).ravel()

        # Empty signatures would match unrelated sets. Drop them whenever changing all non-empty
        # signatures takes more differences than the similarity threshold allows.
        min_diffs_to_miss = row_sums(
            np.minimum((part_hashes != 0).sum(axis=0), 2), num_partitions
        )
        band_match_sizes = np.minimum(upper_bounds, max_match_sizes[set_idx])
        min_shared = min_diffs_to_miss - self._most_differences(
            sizes + band_match_sizes
        )
        signature_counts = num_partitions * len(_SUBSETS)
        keep_mask = (projections != 0) | np.repeat(min_shared < 1, signature_counts)
        return BandSignatures(
            entries_per_set,
            combine_hashes(sets.digests[set_idx, 0], bands),
            np.maximum(min_shared, 1),
            row_sums(keep_mask, signature_counts),
            combine_hashes(projections, concat_ranges(bands << 40, signature_counts))[
                keep_mask
            ],
        )

    def _most_differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self.similarity) / (1 + self.similarity)
        return combined_sizes * ratio.numerator // ratio.denominator
