"""Relative Lempel-Ziv parsing of a word sequence against one reference block.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes", 2010. Each distinct word of the
reference is encoded as one character, so that searches can use Python's built-in string comparison.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import repeat
from os.path import commonprefix

_UNKNOWN_SYMBOL = "\0"


class ReferenceBlock:
    """A block of a few hundred words, indexed by its sorted suffixes."""

    def __init__(self, words: Sequence[bytes]) -> None:
        self._symbols = {
            word: chr(code_point)
            for code_point, word in enumerate(dict.fromkeys(words), 1)
        }
        text = self._spell(words)
        self._suffixes = sorted([text[start:] for start in range(len(text))])

    def duplicate_spans(
        self, words: Sequence[bytes], min_length: int
    ) -> list[tuple[int, int]]:
        """Return the sorted, merged word ranges that match this block for at least ``min_length`` consecutive words."""
        spans: list[tuple[int, int]] = []
        for known_run in re.finditer(
            f"[^{_UNKNOWN_SYMBOL}]{{{min_length},}}", self._spell(words)
        ):
            for start, end in self._long_matches(known_run[0], min_length):
                start = known_run.start() + start
                end = known_run.start() + end
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
        return spans

    def _long_matches(self, text: str, min_length: int) -> Iterator[tuple[int, int]]:
        """Yield greedy LZ factors of at least ``min_length``, and matching windows that cross a factor boundary.

        Any suffix of a match is also a match, so a window not contained in a factor crosses exactly one boundary.
        """
        prev_start = start = 0
        while start < len(text):
            end = start + self._match_length(text[start:])
            for window_start in range(
                max(prev_start, start - min_length) + 1,
                min(start, end - min_length + 1),
            ):
                if (
                    self._match_length(text[window_start : window_start + min_length])
                    == min_length
                ):
                    yield window_start, window_start + min_length
            if end - start >= min_length:
                yield start, end
            prev_start, start = start, end

    def _match_length(self, text: str) -> int:
        """Return the length of the longest prefix of ``text`` that occurs in the block."""
        index = bisect_left(self._suffixes, text)
        return max(
            len(commonprefix([text, suffix]))
            for suffix in self._suffixes[max(index - 1, 0) : index + 1]
        )

    def _spell(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._symbols.get, words, repeat(_UNKNOWN_SYMBOL)))
