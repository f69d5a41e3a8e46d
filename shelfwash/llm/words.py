"""Vectorized word splitting and hashing for batches of texts, without per-word string objects."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfwash.llm.tasks import lengths_to_offsets, concat_ranges, to_utf8_buffer

_BYTES = range(256)
_NON_SPACE_TABLE = bytes(not bytes([code]).isspace() for code in _BYTES)
_ALPHANUMERIC_TABLE = bytes(code >= 0x80 or bytes([code]).isalnum() for code in _BYTES)

# First two UTF-8 bytes of the punctuation blocks U+2000 to U+207F and U+3000 to U+303F.
_MULTIBYTE_PUNCTUATION_PREFIXES = (0xE280, 0xE281, 0xE380)
_LATIN_PUNCTUATION_LEAD_BYTE = 0xC2

# Kana and ideographs, which are written without spaces, and their UTF-8 lead bytes.
_CJK_CHAR_PATTERN = r"[\x{3040}-\x{9FFF}]"
_CJK_LEAD_BYTES = range(0xE3, 0xEA)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_WORD_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text `i` has words `offsets[i]` up to `offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and lowercase ASCII letters."""
        data, text_offsets = concat_with_spaces(texts)
        return cls.marked(
            data.lower(),
            text_offsets,
            np.frombuffer(data.translate(_NON_SPACE_TABLE), bool),
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase runs of letters and digits, ignoring punctuation.

        Each Chinese or Japanese character is treated as a separate word.
        """
        texts = pc.utf8_lower(texts)
        data, text_offsets = concat_with_spaces(texts)
        if any(lead_byte in data for lead_byte in _CJK_LEAD_BYTES):
            texts = pc.replace_substring_regex(texts, _CJK_CHAR_PATTERN, r" \0 ")
            data, text_offsets = concat_with_spaces(texts)
        return cls.marked(data, text_offsets, alphanumeric_mask(data))

    @classmethod
    def marked(
        cls, data: bytes, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Split the output of `concat_with_spaces` into runs of bytes where `word_mask` is true."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word, packed into an integer."""
        return self._heads & _PREFIX_BYTE_MASKS[size]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self._heads + self.lengths.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self._load(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for word_idx, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles within each text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        shingle_starts = concat_ranges(self.offsets[:-1], counts)
        return window_hashes(self.hashes, width)[shingle_starts], lengths_to_offsets(
            counts
        )

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._load(self.starts, self.lengths)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")


def concat_with_spaces(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space after each, and return the bytes and text offsets.

    The buffer is padded with eight more spaces so that 64-bit reads stay in bounds.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    data, offsets = to_utf8_buffer(padded)
    return b"".join([data, b" " * 8]), offsets


def alphanumeric_mask(data: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a letter or digit.

    All non-ASCII characters outside the punctuation blocks are treated as alphanumeric.
    """
    codes = np.frombuffer(data, np.uint8)
    mask = np.frombuffer(data.translate(_ALPHANUMERIC_TABLE), bool).copy()
    latin_starts = np.flatnonzero(codes == _LATIN_PUNCTUATION_LEAD_BYTE)
    mask[latin_starts[:, None] + np.arange(2)] = False
    multibyte_starts = np.flatnonzero(codes >= 0xE0)
    multibyte_starts = multibyte_starts[
        np.isin(
            codes[multibyte_starts].astype(int) << 8 | codes[multibyte_starts + 1],
            _MULTIBYTE_PUNCTUATION_PREFIXES,
        )
    ]
    mask[multibyte_starts[:, None] + np.arange(3)] = False
    return mask


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of `width` hashes into a single hash."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return mix64(combined)
