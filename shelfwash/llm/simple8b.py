"""Simple-8b codec: packs as many integers into each 64-bit word as their bit widths allow.

The top four bits of a word are a selector that defines the layout of the other 60 (Anh and Moffat,
"Index compression using 64-bit words", 2010). Ids are encoded in word-aligned blocks, so each block
can be decoded independently and all blocks can be processed together with vectorized operations.

An id at or above `ESCAPE_THRESHOLD` would force its neighbors into a few wide fields. It is written
as the escape code 0, and its excess over the threshold is stored after the block's last code. All
other ids are encoded as id + 1.
"""

import numpy as np

from shelfwash.llm.tasks import lengths_to_offsets

IDS_PER_BLOCK = 1024
ESCAPE_THRESHOLD = 2**15 - 1

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_SELECTOR_SHIFT = 60


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ids, returning the packed words and the blocks' word offsets."""
    escaped = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    codes = ids + np.uint32(1)
    codes[escaped] = 0
    id_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    values = np.insert(
        codes, id_bounds[escaped // IDS_PER_BLOCK + 1], ids[escaped] - ESCAPE_THRESHOLD
    )
    bounds = id_bounds + np.searchsorted(escaped, id_bounds)
    selectors = _densest_selectors(values, bounds)
    starts = _find_word_starts(selectors, bounds)
    return _pack_words(values, starts, selectors[starts]), np.searchsorted(
        starts, bounds
    )


def decode(words: np.ndarray, block_offsets: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` ids from the consecutive blocks at `block_offsets` in `words`."""
    words = words[block_offsets[0] : block_offsets[-1]]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_BIT_WIDTHS[selector]
        packed = words[word_indices]
        positions = starts[word_indices]
        for field_idx in range(SELECTOR_COUNTS[selector] if width else 0):
            values[field_idx:][positions] = packed & (1 << width) - 1
            packed >>= width

    codes_per_block = np.minimum(
        count - np.arange(0, count, IDS_PER_BLOCK), IDS_PER_BLOCK
    )
    escapes_per_block = (
        np.diff(starts[block_offsets - block_offsets[0]]) - codes_per_block
    )
    run_lengths = np.column_stack([codes_per_block, escapes_per_block]).ravel()
    is_code = np.repeat(np.resize([True, False], len(run_lengths)), run_lengths)
    codes = values[is_code]
    ids = codes - np.uint32(1)
    ids[codes == 0] = values[~is_code] + np.uint32(ESCAPE_THRESHOLD)
    return ids


def _densest_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    continues_block = np.ones(len(values) + 1, bool)
    continues_block[bounds] = False
    # Values that fit one selector also fit every later one, so counting the fits is sufficient.
    for count, width in zip(SELECTOR_COUNTS[-2::-1], SELECTOR_BIT_WIDTHS[-2::-1]):
        within_width = values < 1 << width
        fits = _all_in_window((within_width & continues_block[:-1])[1:], count - 1)
        fits &= within_width[: len(fits)]
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _all_in_window(mask: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        mask = mask[:-step] & mask[step:]
        covered += step
    return mask


def _find_word_starts(selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Scan all blocks in lockstep, one word at a time, and return each word's start position."""
    is_start = np.zeros(len(selectors), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        active = positions < ends
        positions, ends = positions[active], ends[active]
    return np.flatnonzero(is_start)


def _pack_words(
    values: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype("<u8") << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = SELECTOR_BIT_WIDTHS[selector]
        packed = words[word_indices]
        positions = starts[word_indices]
        for field_idx in range(SELECTOR_COUNTS[selector] if width else 0):
            packed |= (
                values[field_idx:][positions].astype(np.uint64) << field_idx * width
            )
        words[word_indices] = packed
    return words
