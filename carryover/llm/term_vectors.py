"""TF-IDF vectors over a vocabulary.

A term is the 64-bit hash of a lowercase word without punctuation, or of a stem: the first few bytes of such a word.
Stems allow inflected forms of a word to match each other in any language that inflects with suffixes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carryover.llm.arrays import from_binary_array, lengths_to_offsets, to_binary_array
from carryover.llm.words import WordSpans

_ASCII_PUNCTUATION_TO_BLANK = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_STEM_BYTES = (5, 7)
_FILTER_BITS = np.uint64((1 << 20) - 1)


class TermCounts(NamedTuple):
    """Sparse counts of ``terms`` per text (``rows``), and the number of words in each text."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class SparseVectors(NamedTuple):
    """L2-normalized vectors in CSR layout: the entries of vector ``n`` span ``offsets[n]`` to ``offsets[n + 1]``."""

    offsets: np.ndarray
    dimensions: np.ndarray
    weights: np.ndarray

    def entries(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the dimensions and weights of the vector at ``index``."""
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.dimensions[row_slice], self.weights[row_slice]

    def first_equal(self) -> np.ndarray:
        """Return, for each vector, the index of the first identical vector."""
        seen: dict[tuple[bytes, ...], int] = {}
        keys = (
            tuple(array.tobytes() for array in self.entries(index))
            for index in range(len(self.offsets) - 1)
        )
        return np.array(
            [seen.setdefault(key, index) for index, key in enumerate(keys)], np.int64
        )


def tokenize_words(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them on whitespace, ASCII and Latin-1 symbols, and Unicode general punctuation."""
    data, offsets = from_binary_array(pc.utf8_lower(texts), "u1")
    data = np.frombuffer(
        bytearray(data).translate(_ASCII_PUNCTUATION_TO_BLANK), np.uint8
    )
    latin_symbol_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    data[latin_symbol_starts[:, None] + np.arange(2)] = 32
    data[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = 32
    return WordSpans(to_binary_array(data, offsets))


def count_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> TermCounts:
    """Count the terms in each text, restricted to ``vocabulary`` if given."""
    words = tokenize_words(texts)
    hashes, row_indices = map(
        np.concatenate,
        zip((words.hashes, words.owners), *map(words.stem_hashes, _STEM_BYTES)),
    )
    selected = slice(None)
    if vocabulary is not None:
        prefilter = np.zeros(int(_FILTER_BITS) + 1, bool)
        prefilter[vocabulary & _FILTER_BITS] = True
        selected = np.flatnonzero(prefilter[hashes & _FILTER_BITS])
        selected = selected[np.isin(hashes[selected], vocabulary)]
    terms, term_indices = np.unique(hashes[selected], return_inverse=True)
    packed_keys, counts = np.unique(
        row_indices[selected] << 32 | term_indices, return_counts=True
    )
    return TermCounts(
        packed_keys >> 32, terms[packed_keys & 0xFFFFFFFF], counts, words.counts
    )


@dataclass(frozen=True)
class TermWeights:
    """A sorted vocabulary of ``terms`` and their ``weights``, which scale the square roots of the term counts.

    An extra dimension holds the total word count, weighted by ``any_word``. Without it, a long text with a single
    vocabulary word would have the same direction as a text consisting only of that word.
    """

    terms: np.ndarray
    weights: np.ndarray
    any_word: float

    def vectors(self, term_counts: TermCounts) -> SparseVectors:
        """Return each text's TF-IDF vector. A text with no words gets the same vector as one with no vocabulary terms."""
        in_vocab = np.isin(term_counts.terms, self.terms)
        num_texts = len(term_counts.lengths)
        rows = np.append(term_counts.rows[in_vocab], np.arange(num_texts))
        dimensions = np.append(
            np.searchsorted(self.terms, term_counts.terms[in_vocab]),
            np.full(num_texts, len(self.terms)),
        )
        frequencies = np.sqrt(
            np.append(term_counts.counts[in_vocab], np.maximum(term_counts.lengths, 1))
        )
        weights = frequencies * np.append(self.weights, self.any_word)[dimensions]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        order = np.argsort(rows, kind="stable")
        return SparseVectors(
            lengths_to_offsets(np.bincount(rows)), dimensions[order], weights[order]
        )
