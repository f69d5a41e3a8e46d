"""Shingle sets, b-bit MinHash signatures, and similarity checks for both."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfwash.llm.tasks import lengths_to_offsets, concat_ranges, find_run_boundaries
from shelfwash.llm.words import Words, mix64, window_hashes

_SHINGLES_PER_PRODUCT = 2048


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than `width` words yields a single shingle, and one with no words yields none.
    """
    words = Words.between_spaces(texts)
    hashes, offsets = words.shingles(width)
    shingle_sets = []
    for text_index, shingles in enumerate(np.split(hashes, offsets[1:-1])):
        start, end = words.offsets[text_index : text_index + 2]
        if 0 < end - start < width:
            shingles = window_hashes(words.hashes[start:end], end - start)
        shingles.sort()
        shingle_sets.append(shingles[find_run_boundaries(shingles)[:-1]])
    return shingle_sets


class JaccardComparison:
    """Checks which pairs of shingle sets have a Jaccard similarity of at least `percent`."""

    def __init__(self, shingle_sets: list[np.ndarray], percent: int) -> None:
        self._percent = percent
        self._sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        self._starts = lengths_to_offsets(self._sizes)
        vocabulary, self._numbers = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._distinct = len(vocabulary)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking similar pairs between two arrays of set indices."""
        sides = [self._entries(left), self._entries(right)]
        in_both = np.logical_and(
            *(
                np.bincount(shingle_ids, None, self._distinct)
                for _, shingle_ids in sides
            )
        )
        shingle_to_column = np.where(in_both, np.cumsum(in_both) - 1, -1)

        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        num_columns = np.count_nonzero(in_both)
        for start in range(0, num_columns, _SHINGLES_PER_PRODUCT):
            width = min(num_columns - start, _SHINGLES_PER_PRODUCT)
            indicators = []
            for (rows, shingle_ids), height in zip(sides, intersection_sizes.shape):
                columns = shingle_to_column[shingle_ids] - start
                in_range = (columns >= 0) & (columns < width)
                indicators.append(np.zeros((height, width), np.float32))
                indicators[-1][rows[in_range], columns[in_range]] = 1
            intersection_sizes += (indicators[0] @ indicators[1].T).astype(np.int64)
        union_sizes = self._sizes[left, None] + self._sizes[right] - intersection_sizes
        return (intersection_sizes > 0) & (
            100 * intersection_sizes >= self._percent * union_sizes
        )

    def _entries(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[indices]
        return (
            np.arange(len(indices)).repeat(sizes),
            self._numbers[concat_ranges(self._starts[indices], sizes)],
        )


@dataclass(frozen=True)
class MinHashScheme:
    """Signature layout: `chunks` integers, each packing `symbols` MinHash values of `bits` bits.

    The Hamming distance between two signatures is the number of symbols in which they differ. If it
    is at most `radius`, then by the pigeonhole principle some chunk differs in at most one symbol.
    With the defaults, the probability that a pair falls outside the radius is 1 in 10,000 at
    similarity 0.8, and less than 1 in 10 million at 0.85.
    """

    chunks: int = 24
    symbols: int = 6
    bits: int = 10

    def __post_init__(self) -> None:
        if self.symbols * self.bits > 63:
            raise ValueError("A chunk must fit into a signed 64-bit integer")

    @property
    def radius(self) -> int:
        """The largest distance at which two signatures are guaranteed to share a masked chunk."""
        return 2 * self.chunks - 1

    @property
    def error_masks(self) -> list[int]:
        """One bitmask per symbol of a chunk, each clearing that symbol's bits."""
        return [~((1 << self.bits) - 1 << shift) for shift in self._shifts]

    def of(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature (a row of chunks) per set. An empty set's signature is meaningless."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        non_empty = np.flatnonzero(sizes)
        multipliers = mix64(
            np.arange(1, self.chunks * self.symbols + 1, dtype=np.uint64)
        )
        min_hashes = np.zeros((len(multipliers), len(shingle_sets)), np.uint64)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(min_hashes, multipliers.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
        symbols = (mix64(min_hashes.T) >> 64 - self.bits).astype(np.int64)
        return (
            symbols.reshape(len(shingle_sets), self.chunks, self.symbols)
            << self._shifts
        ).sum(axis=2)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the signature pairs that are within the Hamming radius."""
        top_bits = sum(1 << shift + self.bits - 1 for shift in self._shifts)
        low_bits = (1 << self.symbols * self.bits) - 1 - top_bits
        differences = left[:, None] ^ right
        # The addition carries into a symbol's top bit if any of its other bits is set.
        differences |= (differences & low_bits) + low_bits
        differences &= top_bits
        return np.bitwise_count(differences).sum(axis=2, dtype=np.uint16) <= self.radius

    @property
    def _shifts(self) -> list[int]:
        return list(range(0, self.symbols * self.bits, self.bits))
