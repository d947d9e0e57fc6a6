"""Vectorized word tokenization and hashing. Words are delimited by ASCII whitespace (0x09-0x0D and 0x20)."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carryover.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class WordSpans:
    """Byte spans of the words in a batch of texts, with 64-bit hashes of words and word n-grams.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        # Pad with spaces so words cannot span texts and an 8-byte read from anywhere in a word stays in bounds.
        padded = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" " * 8, texts.type)
        )
        self.data, text_offsets = from_binary_array(padded, "u1")
        self.text_starts = text_offsets[:-1]
        self.text_ends = text_offsets[1:] - 8
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in 8-byte chunks and vectorized across words."""
        byte_windows = self._eight_bytes
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        for offset in range(0, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            chunks = (
                byte_windows[self.starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunks)
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def stem_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``size``-byte prefix hashes (``size`` <= 8) and text indices for words of at least that length."""
        word_indices = np.flatnonzero(self.ends - self.starts >= size)
        return (
            mix64(self._eight_bytes[self.starts[word_indices]] & _LOW_BYTE_MASKS[size]),
            self.owners[word_indices],
        )

    def sequence_hashes(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, truncated at the end of its text."""
        padded_indices = np.arange(len(self.starts)) + self.owners * ngram_size
        padded_hashes = np.zeros(
            len(self.starts) + (len(self.counts) + 1) * ngram_size, np.uint64
        )
        padded_hashes[padded_indices] = self.hashes
        ngram_hashes = padded_hashes[:-ngram_size].copy()
        for step in range(1, ngram_size):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += padded_hashes[step : step - ngram_size]
        return mix64(ngram_hashes[padded_indices])

    @property
    def _eight_bytes(self) -> np.ndarray:
        """A sliding-window view of ``data`` with a little-endian uint64 at each byte offset."""
        return np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, which may include empty strings, and per-text offsets."""
    words = pc.ascii_split_whitespace(texts)
    return words.flatten(), lengths_to_offsets(pc.list_value_length(words).to_numpy())


class WordCache:
    """Maps words to token ids, calling ``encode`` only for distinct words that are not cached.

    ``encode`` returns each word's ids as packed uint32 bytes. Frequent words tend to appear first, so a full
    cache evicts its most recently added entries.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], capacity: int = 600_000
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def ids(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words, and ``offsets`` converted from word offsets to token offsets."""
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, unique_words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode([unique_words[i] for i in cache_misses]),
            strict=True,
        ):
            packed_ids[i] = ids
            if len(unique_words[i]) <= _LONG_WORD_BYTES:
                self._known[unique_words[i]] = ids
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        ids, word_offsets = from_binary_array(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices), "<u4"
        )
        return ids, word_offsets[offsets]
