"""Viterbi segmentation of words into vocabulary pieces, reusing computation across common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The forward pass keeps one lattice column per
character on a stack; for each new word it pops back to the common prefix and pushes only the remaining suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

# As in SentencePiece, an out-of-vocabulary character in a unigram model scores this far below the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18


class Lattice:
    """Segments words using piece ``scores``. An out-of-vocabulary character becomes its own segment.

    A unigram vocabulary uses the path with the highest total score. With ``merges`` (BPE), the scores are merge
    priorities instead. The BPE segmentation is the unique path on which every pair of adjacent pieces, re-encoded
    in isolation, yields the same pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), so BPE
    uses the same forward pass with all other transitions disallowed.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._extend = self._extend_by_merges if merges else self._extend_by_score
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        suffixes = {piece[start:] for piece in scores for start in range(len(piece))}
        # Map each piece suffix to the candidate segments it ends with, longest first.
        self._segments = {
            suffix: (
                *(
                    suffix[start:]
                    for start in range(len(suffix) - 1)
                    if suffix[start:] in scores
                ),
                suffix[-1],
            )
            for suffix in suffixes
        }

    def segment(self, words: Iterable[str]) -> Iterable[tuple[str, list[str]]]:
        """Yield ``(word, segments)`` pairs, sorted by word."""
        forward_scores = [0.0]
        last_segments = [""]
        prev_word = ""
        for word in sorted(words):
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del forward_scores[prefix_length + 1 :], last_segments[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                score, segment = self._extend(
                    self._ending_at(word, end), forward_scores, last_segments
                )
                forward_scores.append(score)
                last_segments.append(segment)
            path, end, prev_word = [], len(word), word
            while end:
                path.append(last_segments[end])
                end -= len(last_segments[end])
            yield word, path[::-1]

    def _ending_at(self, word: str, end: int) -> Sequence[str]:
        segments = (word[end - 1],)
        for start in range(end - 2, -1, -1):
            suffix_segments = self._segments.get(word[start:end])
            if suffix_segments is None:
                break
            segments = suffix_segments
        return segments

    def _extend_by_score(
        self, segments: Sequence[str], forward_scores: list[float], _: list[str]
    ) -> tuple[float, str]:
        path_scores = [
            forward_scores[-len(segment)]
            + self._scores.get(segment, self._unknown_score)
            for segment in segments
        ]
        best_score = max(path_scores)
        return best_score, segments[path_scores.index(best_score)]

    def _extend_by_merges(
        self, segments: Sequence[str], _: list[float], last_segments: list[str]
    ) -> tuple[float, str]:
        for segment in segments:
            if len(segment) == 1 or self._may_follow(
                last_segments[-len(segment)], segment
            ):
                break
        return 0.0, segment

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE-encoding ``left + right`` yields the same pieces; ``left`` may be empty.

        Merges are applied highest score first, with ties going to the leftmost pair.
        """
        parts = list(left + right)
        while len(parts) > 1:
            merge_scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(parts, parts[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])
