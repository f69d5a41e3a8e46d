"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The longest common substring of two token sequences becomes a tile, and its tokens are marked in
both. The process repeats on the unmarked tokens. Tiles may appear in any order, so a passage is
detected even when its sentences have been reordered.
"""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from shelfwash.llm.tasks import lengths_to_offsets

INITIAL_SEARCH_LENGTH = 16

_HASH_BASE = 0xD6E8FEB86659FD93
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A matching run of tokens and its start position in each sequence."""

    pattern_start: int
    text_start: int
    length: int


class _HashedSequence:
    """A token sequence with a mask of marked tokens and prefix sums for Karp-Rabin hashing."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.full(len(tokens), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._scales = np.full(len(tokens), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows with no marked tokens."""
        marked_counts = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._scales[starts],
        )


def greedy_string_tiling(
    pattern_tokens: np.ndarray, text_tokens: np.ndarray, shortest: int
) -> list[Tile]:
    """Return tiles of at least `shortest` tokens, ordered by descending length, then by start."""
    pattern = _HashedSequence(pattern_tokens)
    text = _HashedSequence(text_tokens)
    tiles = []
    search_length = max(INITIAL_SEARCH_LENGTH, shortest)
    while np.count_nonzero(~pattern.marked) >= shortest:
        tiles += _mark(
            pattern,
            text,
            _find_maximal_matches(pattern, text, search_length),
            search_length,
        )
        if search_length == shortest:
            break
        search_length = max(search_length // 2, shortest)
    return tiles


def _find_maximal_matches(
    pattern: _HashedSequence, text: _HashedSequence, search_length: int
) -> list[Tile]:
    pattern_starts, pattern_hashes = pattern.free_windows(search_length)
    starts_by_hash = defaultdict(list)
    for pattern_pos, window_hash in zip(
        pattern_starts.tolist(), pattern_hashes.tolist()
    ):
        starts_by_hash[window_hash].append(pattern_pos)
    text_starts, text_hashes = text.free_windows(search_length)
    hits = np.isin(text_hashes, pattern_hashes)

    matches, end_by_diagonal = [], {}
    for text_pos, window_hash in zip(
        text_starts[hits].tolist(), text_hashes[hits].tolist()
    ):
        for pattern_pos in starts_by_hash[window_hash]:
            if end_by_diagonal.get(text_pos - pattern_pos, 0) <= text_pos:
                max_length = min(
                    len(pattern.tokens) - pattern_pos, len(text.tokens) - text_pos
                )
                length = int(
                    np.append(
                        _unmarked_match_mask(
                            pattern, text, pattern_pos, text_pos, max_length
                        ),
                        False,
                    ).argmin()
                )
                end_by_diagonal[text_pos - pattern_pos] = text_pos + length
                if length >= search_length:
                    matches.append(Tile(pattern_pos, text_pos, length))
    return matches


def _mark(
    pattern: _HashedSequence,
    text: _HashedSequence,
    matches: list[Tile],
    search_length: int,
) -> list[Tile]:
    """Mark matches as tiles, longest first, requeuing the unmarked parts of overlapping matches."""
    queue = sorted(
        (-length, pattern_pos, text_pos) for pattern_pos, text_pos, length in matches
    )
    tiles = []
    while queue and not pattern.marked.all():
        neg_length, pattern_pos, text_pos = heapq.heappop(queue)
        unmarked = _unmarked_match_mask(
            pattern, text, pattern_pos, text_pos, -neg_length
        )
        if unmarked.all():
            pattern.marked[pattern_pos : pattern_pos + len(unmarked)] = text.marked[
                text_pos : text_pos + len(unmarked)
            ] = True
            tiles.append(Tile(pattern_pos, text_pos, len(unmarked)))
            continue
        runs = np.flatnonzero(np.diff(unmarked, prepend=False, append=False)).reshape(
            -1, 2
        )
        for run_start, run_end in runs.tolist():
            if run_end - run_start >= search_length:
                heapq.heappush(
                    queue,
                    (
                        run_start - run_end,
                        pattern_pos + run_start,
                        text_pos + run_start,
                    ),
                )
    return tiles


def _unmarked_match_mask(
    pattern: _HashedSequence,
    text: _HashedSequence,
    pattern_pos: int,
    text_pos: int,
    length: int,
) -> np.ndarray:
    """Return a mask of the tokens in two aligned spans that are equal and unmarked in both."""
    pattern_span = slice(pattern_pos, pattern_pos + length)
    text_span = slice(text_pos, text_pos + length)
    equal = pattern.tokens[pattern_span] == text.tokens[text_span]
    return equal & ~(pattern.marked[pattern_span] | text.marked[text_span])
