"""Licence notice detection using MinHash LSH over sliding windows of a text.

Templates are grouped by length. Each group uses windows that are four strides wide and slide by one
stride, so every occurrence of a template is fully contained in some window. This gives a lower
bound on the Jaccard similarity of that window and the template, and the LSH bands are chosen so
that a pair at the lower bound collides with high probability. Only colliding pairs are verified
for exact shingle containment.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from tunelink.llm.arrays import (
    combine_hashes,
    distinct,
    find_in_sorted,
    mix_hash,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tunelink.llm.license_notices import NOTICES
from tunelink.llm.tasks import Columns, with_text_columns
from tunelink.llm.words import TokenizedTexts, letters_and_digits

NUM_PERMUTATIONS = 128

_STRIDES_PER_WINDOW = 4
_INSERTION_SLACK_FACTOR = 1.25
_PERMUTATION_GROUP_SIZE = 8
_PREFILTER_BITS = 16
_KEY_FACTOR = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: ``bands`` bands of ``rows`` MinHash values each."""

    rows: int
    bands: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return the most selective banding that meets ``miss_rate`` at ``similarity``.

        Uses at most ``NUM_PERMUTATIONS`` permutations if possible.
        """
        for rows in (8, 4, 2, 1):
            bands = math.ceil(
                math.log(miss_rate) / math.log1p(-min(similarity**rows, 0.999))
            )
            if rows * bands <= NUM_PERMUTATIONS:
                break
        return cls(rows, bands)

    @property
    def groups(self) -> int:
        return -(-self.rows * self.bands // _PERMUTATION_GROUP_SIZE)

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute the band keys for one permutation group, one row per row of ``min_hashes``."""
        keys = min_hashes[:, :: self.rows] * _KEY_FACTOR
        for row in range(1, self.rows):
            keys = (keys ^ min_hashes[:, row :: self.rows]) * _KEY_FACTOR
        return keys


class BandTable:
    """Lookup table from band keys to templates. ``keys`` has one row per template."""

    def __init__(self, keys: np.ndarray, template_ids: np.ndarray):
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._templates = template_ids[order // keys.shape[1]]

    def collisions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row of ``keys``, template) index pairs that share a band key."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self._keys >> 32 - _PREFILTER_BITS] = True
        candidates = np.flatnonzero(prefilter.take(keys >> 32 - _PREFILTER_BITS))
        low, high = (
            self._keys.searchsorted(keys.flat[candidates], side)
            for side in ("left", "right")
        )
        rows = np.repeat(candidates // keys.shape[1], high - low)
        return rows, self._templates[concat_ranges(low, high - low)]


def _permute_shingles(shingles: np.ndarray, group: int) -> np.ndarray:
    """Apply one group of hash permutations, returning one row per shingle."""
    seeds = mix_hash(
        np.arange(_PERMUTATION_GROUP_SIZE) + group * _PERMUTATION_GROUP_SIZE
    )
    hashes = shingles.astype(np.uint32)[:, None] ^ seeds.astype(np.uint32)
    hashes *= (seeds >> 32).astype(np.uint32) | 1
    return hashes


class ShingleWindows:
    """Sliding windows over each text's shingles, with a stride of ``2 ** level`` at each level."""

    def __init__(self, counts: np.ndarray, max_level: int):
        self._counts = counts
        self._offsets = lengths_to_offsets(counts)
        self._texts = []
        self._places = []
        self._following = []
        for _ in range(max_level + 1):
            text_idx, positions = lengths_to_row_indices(counts), concat_ranges(
                0, counts
            )
            self._texts.append(text_idx)
            self._places.append(positions)
            self._following.append(
                np.arange(len(text_idx)) + (positions + 1 < counts[text_idx])
            )
            counts = (counts + 1) // 2
        self._even = [np.flatnonzero(positions % 2 == 0) for positions in self._places]
        self._second_next = [next_idx[next_idx] for next_idx in self._following]

    def min_hashes(
        self, hashes: np.ndarray, levels: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield the MinHash values of all windows at each of ``levels``.

        ``levels`` must be ascending, because each level is built from the one below.
        """
        for level in range(levels[-1] + 1):
            pair_mins = np.minimum(hashes, hashes.take(self._following[level], axis=0))
            if level in levels:
                yield np.minimum(
                    pair_mins, pair_mins.take(self._second_next[level], axis=0)
                )
            hashes = pair_mins.take(self._even[level], axis=0)

    def extent(
        self, level: int, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shingle index and the shingle count of each window."""
        text_idx = self._texts[level][window_ids]
        start = self._places[level][window_ids] << level
        length = np.minimum(
            _STRIDES_PER_WINDOW << level, self._counts[text_idx] - start
        )
        return self._offsets[text_idx] + start, length


class LicenseScanner:
    """Detects licence notices using an LSH index of (licence name, notice text) ``templates``.

    A template matches when a window contains at least the fraction ``containment`` of its shingles
    (sequences of ``width`` words, ignoring case and punctuation). An occurrence that is at most 25%
    longer than its template is missed with a probability below ``miss_rate``.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = NOTICES,
        containment: float = 0.8,
        width: int = 3,
        miss_rate: float = 1e-4,
    ):
        words = TokenizedTexts(
            [notice_text for _, notice_text in templates], letters_and_digits
        )
        if not templates or words.counts.min() < width:
            raise ValueError(f"there must be templates, each of at least {width} words")
        self._names = [name for name, _ in templates]
        self._width = width
        shingles, lengths = words.shingles(width)
        template_ids = lengths_to_row_indices(lengths)
        starts = lengths_to_offsets(lengths)[:-1]
        self._members, unique_idx = np.unique(
            combine_hashes(shingles, template_ids), return_index=True
        )
        self._sizes = np.bincount(template_ids[unique_idx])
        self._needed = np.ceil(np.round(self._sizes * containment, 9))

        strides = (np.ceil(lengths * _INSERTION_SLACK_FACTOR) - 1) / (
            _STRIDES_PER_WINDOW - 1
        )
        self.levels = np.ceil(np.log2(np.maximum(strides, 2))).astype(int)
        union_sizes = (_STRIDES_PER_WINDOW << self.levels) + self._sizes - self._needed
        self.least_similarities = self._needed / union_sizes
        self.bandings: dict[int, Banding] = {}
        self._index: dict[tuple[int, int], BandTable] = {}
        for level in np.unique(self.levels).tolist():
            level_templates = np.flatnonzero(self.levels == level)
            banding = Banding.for_similarity(
                self.least_similarities[level_templates].min(), miss_rate
            )
            self.bandings[level] = banding
            for group in range(banding.groups):
                min_hashes = np.minimum.reduceat(
                    _permute_shingles(shingles, group), starts
                )
                self._index[level, group] = BandTable(
                    banding.keys(min_hashes[level_templates]), level_templates
                )

    def scan(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Scan each full text and add ``licenses`` (sorted) and ``notices`` (in text order).

        Each notice has ``license``, ``containment``, and ``start`` and ``end`` offsets in code
        points. When matches overlap, the one with the highest containment is kept; ties are broken
        by longer template, then by name. Null and empty texts get empty lists, and duplicate rows
        get identical results. Existing columns with these two names are overwritten; all other
        columns are preserved.
        """
        schema = (
            "licenses array<string>,"
            " notices array<struct<license:string, containment:double, start:int, end:int>>"
        )
        return with_text_columns(
            docs, self.scan_texts, schema, text_column, chunk_bytes=_CHUNK_BYTES
        )

    def scan_texts(self, texts: Sequence[str]) -> Columns:
        words = TokenizedTexts(texts, letters_and_digits)
        shingles, counts = words.shingles(self._width)
        first_words = concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)
        windows = ShingleWindows(counts, max(self.bandings))
        matches = set()
        for level, pairs in self._collisions(shingles, windows).items():
            window_ids, template_ids = np.divmod(
                distinct(np.concatenate(pairs)), len(self._names)
            )
            extents = windows.extent(level, window_ids)
            template_ids, containment, first_hit, last_hit = self._verify(
                shingles, template_ids, *extents
            )
            spans = words.span(
                first_words[first_hit], first_words[last_hit] + self._width - 1
            )
            match_columns = (
                words.texts[first_words[first_hit]],
                template_ids,
                containment,
                *spans,
            )
            matches.update(zip(*(column.tolist() for column in match_columns)))
        notices = [[] for _ in texts]
        for text_idx, text_matches in groupby(
            sorted(matches), key=lambda match: match[0]
        ):
            notices[text_idx] = self._without_overlaps(
                [match[1:] for match in text_matches], len(texts[text_idx])
            )
        return [
            sorted({notice[0] for notice in text_notices}) for text_notices in notices
        ], notices

    def _collisions(
        self, shingles: np.ndarray, windows: ShingleWindows
    ) -> dict[int, list[np.ndarray]]:
        """Return LSH candidate pairs by level, encoded as window * template count + template."""
        pairs = defaultdict(list)
        for group in range(max(banding.groups for banding in self.bandings.values())):
            levels = [
                level
                for level, banding in self.bandings.items()
                if group < banding.groups
            ]
            min_hashes = windows.min_hashes(_permute_shingles(shingles, group), levels)
            for level, hashes in zip(levels, min_hashes):
                keys = self.bandings[level].keys(hashes)
                window_ids, template_ids = self._index[level, group].collisions(keys)
                pairs[level].append(window_ids * len(self._names) + template_ids)
        return pairs

    def _verify(
        self,
        shingles: np.ndarray,
        template_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the template, containment, and first and last hit index of each matching pair."""
        pair_idx = lengths_to_row_indices(lengths)
        positions = concat_ranges(starts, lengths)
        in_template, member_idx = find_in_sorted(
            self._members, combine_hashes(shingles[positions], template_ids[pair_idx])
        )
        pair_idx = pair_idx[in_template]
        positions = positions[in_template]
        intersection_sizes = np.bincount(
            distinct(pair_idx << 32 | member_idx) >> 32, minlength=len(template_ids)
        )
        matched = np.flatnonzero(intersection_sizes >= self._needed[template_ids])
        first_hit = pair_idx.searchsorted(matched)
        last_hit = pair_idx.searchsorted(matched, "right") - 1
        containment = intersection_sizes[matched] / self._sizes[template_ids[matched]]
        return (
            template_ids[matched],
            containment,
            positions[first_hit],
            positions[last_hit],
        )

    def _without_overlaps(self, matches: list[tuple], text_length: int) -> list[tuple]:
        def sort_key(match: tuple) -> tuple:
            template_id, containment, start, end = match
            return (
                -containment,
                -self._sizes[template_id],
                self._names[template_id],
                end - start,
                start,
            )

        notices, covered = [], np.zeros(text_length, bool)
        for template_id, containment, start, end in sorted(matches, key=sort_key):
            if not covered[start:end].any():
                covered[start:end] = True
                notices.append((self._names[template_id], containment, start, end))
        return sorted(notices, key=lambda notice: notice[2])
