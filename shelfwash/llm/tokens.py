"""Corpus tokenization with a word-level cache that avoids re-encoding repeated words."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfwash.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)
from shelfwash.llm.words import Words

TOKEN_ID = np.dtype("<u4")

# The cache is reset once its chunks exceed this size, which is about 60 MB including token ids.
MOST_CACHED_BYTES = 16 * 1024 * 1024
CACHE_SLOTS = 1 << 22

_CHUNKS_PER_CALL = 256
_CHUNK_SEPARATOR = " ^"
_PROBE_TEXT = "It's a test,  of 1,234 cuts.\n\n \tÄnd more...  here \n"

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xA0, 0xC2))


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a `tokenizers` JSON file. `folder` defaults to the TOKENIZER_DIR env variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> "ChunkTokenizer":
    """Return this Python worker's tokenizer, whose cache is shared by all of the worker's tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkTokenizer(Tokenizer.from_str(definition))


class ChunkTokenizer:
    """A BPE tokenizer wrapper that caches token ids per word and produces identical output.

    Texts are split into chunks only where common pre-tokenizers already split: at the start of
    whitespace, and between a letter and a comma or period. If splitting changes the token ids of a
    probe text, splitting is disabled and texts are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._divider, expected_ids = self._encode_each([_CHUNK_SEPARATOR, _PROBE_TEXT])
        self._cuts = len(self._divider) == 1
        self._forget()
        self._cuts &= self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets. If set, `end_id` follows each text."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts:
            is_boundary[_find_safe_split_points(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        entries = self._entries_of(chunks.dictionary)
        ids, lengths = self._ids.gather(entries[chunks.indices.to_numpy()])
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        """Reset the cache. Every slot initially points to entry 0, the empty chunk."""
        self._slots = np.zeros(CACHE_SLOTS, np.int32)
        self._chunks, self._ids = _RaggedArray(np.dtype(np.uint8)), _RaggedArray(
            TOKEN_ID
        )

    def _entries_of(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache entry index of each distinct chunk, encoding any cache misses.

        Entries are looked up by hash, then compared byte for byte to detect collisions.
        """
        if self._chunks.size > MOST_CACHED_BYTES:
            self._forget()
        data, offsets = to_utf8_buffer(chunks)
        starts, lengths = offsets[:-1], np.diff(offsets)
        hashes = Words(
            data.tobytes() + bytes(8), starts, lengths, offsets[[0, -1]]
        ).hashes
        slots = (hashes % CACHE_SLOTS).view(np.int64)
        entries = self._slots[slots]
        cached, sizes = self._chunks.gather(entries)
        is_miss = pc.not_equal(
            to_binary_array(cached, lengths_to_offsets(sizes)), chunks
        )
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))

        is_joinable = (data[starts[misses]] == ord(" ")) & self._cuts
        for joinable, indices in (
            (True, misses[is_joinable]),
            (False, misses[~is_joinable]),
        ):
            for i in range(0, len(indices), _CHUNKS_PER_CALL):
                batch = indices[i : i + _CHUNKS_PER_CALL]
                encoded = self._encode_new(chunks.take(batch).to_pylist(), joinable)
                self._chunks.extend(
                    data[concat_ranges(starts[batch], lengths[batch])], lengths[batch]
                )
                self._slots[slots[batch]] = entries[batch] = self._ids.extend(*encoded)
        return entries

    def _encode_new(
        self, chunks: list[bytes], joinable: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the chunks and the token count of each chunk.

        Joinable chunks are encoded as one delimited string, which is cheaper than many short ones.
        """
        if joinable:
            joined = (
                _CHUNK_SEPARATOR.encode().join([*chunks, b""]).decode(errors="replace")
            )
            ids = np.array(self._encode_each([joined])[0], TOKEN_ID)
            is_separator = ids == self._divider[0]
            if is_separator.sum() == len(chunks):
                return (
                    ids[~is_separator],
                    np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
                )
        id_lists = self._encode_each(
            [chunk.decode(errors="replace") for chunk in chunks]
        )
        return np.fromiter(chain(*id_lists), TOKEN_ID), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _RaggedArray:
    """An append-only list of short arrays, stored contiguously. Index 0 is an empty array."""

    def __init__(self, dtype: np.dtype) -> None:
        self._values = np.empty(0, dtype)
        self._offsets = np.zeros(2, np.int64)
        self._count = 1

    @property
    def size(self) -> int:
        """The total number of values across all arrays."""
        return self._offsets[self._count]

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Append arrays and return their indices."""
        size, first_index = self.size, self._count
        self._values = _write_to_buffer(self._values, size, values)
        self._offsets = _write_to_buffer(
            self._offsets, first_index + 1, size + lengths.cumsum()
        )
        self._count += len(lengths)
        return np.arange(first_index, self._count)

    def gather(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values and the lengths of the arrays at `indices`."""
        starts = self._offsets[indices]
        lengths = self._offsets[1:][indices] - starts
        return self._values[concat_ranges(starts, lengths)], lengths


def _write_to_buffer(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    end = offset + len(values)
    if end > len(buffer):
        existing = buffer[:offset]
        buffer = np.empty(2 * end, buffer.dtype)
        buffer[:offset] = existing
    buffer[offset:end] = values
    return buffer


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    previous, current = data[:-1], data[1:]
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    splits = (
        np.flatnonzero(is_space & (previous > ord(" ")) | is_punctuation & after_letter)
        + 1
    )
    return splits[
        (data[splits - 1] < 0x80) | ~_IS_MULTIBYTE_SPACE_BYTE[data[splits - 2]]
    ]
