"""Word shingle sets, their min-max hash signatures and their exact intersection sizes."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from storepanel.llm.batches import lengths_to_offsets, concat_ranges
from storepanel.llm.words import GOLDEN_GAMMA, Words, mix64, ngram_hashes

# Intersections are computed in chunks of this many cells of the set-by-shingle matrix.
MATRIX_CELLS = 1 << 22


class ShingleSets:
    """The sorted, distinct hashes of the ``size``-word shingles of each text in a batch.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``size`` words
    has one shingle, and a text without words has none.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, lower=True)
        # Zero-pad after each text's words, so that a short text still forms a full shingle.
        starts = words.offsets[:-1] + size * np.arange(len(texts))
        padded_hashes = np.zeros(len(words.hashes) + size * len(texts), np.uint64)
        padded_hashes[concat_ranges(starts, words.counts)] = words.hashes
        shingle_counts = np.maximum(words.counts - size + 1, words.counts > 0)
        shingles = ngram_hashes(padded_hashes, size)[
            concat_ranges(starts, shingle_counts)
        ]

        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_distinct = np.ones(len(shingles) + 1, np.bool_)
        is_distinct[1:-1] = shingles[1:] != shingles[:-1]
        is_distinct[offsets] = True
        distinct_indices = np.flatnonzero(is_distinct[:-1])

        self.values = shingles[distinct_indices]
        self.offsets = np.searchsorted(distinct_indices, offsets)
        self.sizes = np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:-1])

    def digests(self) -> np.ndarray:
        """Return a fingerprint of two 64-bit integers per set, used to identify equal sets."""
        prefix_sums = np.zeros((2, len(self.values) + 1), np.uint64)
        np.cumsum(self.values, out=prefix_sums[0, 1:])
        np.cumsum(mix64(self.values), out=prefix_sums[1, 1:])
        return np.diff(prefix_sums[:, self.offsets]).T

    def signatures(self, permutations: int) -> np.ndarray:
        """Return the minimum and maximum element of each set under each permutation.

        The shape is (2, permutations, sets). Both the minima and the maxima of two sets match with
        probability equal to their Jaccard similarity, so one hash evaluation yields two signature
        values (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013). An empty set has all zeros.
        """
        non_empty = np.flatnonzero(self.sizes)
        starts = self.offsets[non_empty]
        values = self.values.astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit values.
        seeds = np.arange(1, permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
        multipliers = mix64(seeds).astype(np.uint32) | np.uint32(1)

        min_max = np.zeros((2, permutations, len(self.sizes)), np.uint32)
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_max[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
            min_max[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return min_max

    def band_keys(self, bands: int, rows: int) -> np.ndarray:
        """Return each set's LSH band keys: half the bands hash ``rows`` minima, the rest maxima."""
        banded = self.signatures(bands * rows // 2).reshape(bands, rows, -1)
        keys = np.arange(1, bands + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        for row in range(rows):
            keys = mix64(keys + banded[:, row])
        return keys.T

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``.

        The result for a set paired with itself is undefined.
        """
        order = np.argsort(self.values)
        set_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        is_run_start = np.ones(len(order) + 1, np.bool_)
        is_run_start[1:-1] = np.diff(self.values[order]) != 0
        # A shingle that occurs in only one set cannot contribute to an intersection.
        is_shared = ~(is_run_start[:-1] & is_run_start[1:])
        set_indices = set_indices[is_shared]
        columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

        counts = np.zeros((len(left), len(right)), np.int64)
        column_count = columns.max(initial=-1) + 1
        chunk_width = max(MATRIX_CELLS // len(self.sizes), 1)
        for start in range(0, column_count, chunk_width):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
            matrix = np.zeros(
                (len(self.sizes), min(chunk_width, column_count - start)), np.float32
            )
            matrix[set_indices[chunk], columns[chunk] - start] = 1
            counts += (matrix[left] @ matrix[right].T).astype(np.int64)
        return counts


def required_band_count(percent: int, rows: int, miss_chance: float) -> int:
    """Return the even band count that caps false negatives at ``miss_chance`` for ``percent`` similarity."""
    band_miss_prob = 1 - (percent / 100) ** rows
    return (
        2 * math.ceil(math.log(miss_chance, band_miss_prob) / 2)
        if band_miss_prob
        else 2
    )


def meets_jaccard_threshold(
    intersection_size: np.ndarray,
    size: np.ndarray,
    other_size: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return whether the intersection is at least ``percent`` of the union."""
    return 100 * intersection_size >= percent * (size + other_size - intersection_size)
