"""Byte-pair encoding (BPE) using longest-match search with backtracking.

Repeatedly merging the highest-scoring adjacent pair yields the unique tokenization in which all adjacent tokens are
compatible, meaning that re-encoding their concatenation returns the same two tokens. That tokenization can be found
left to right, and a dead-end position never has to be revisited, so the algorithm runs in linear time.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

PAIR_CACHE_SIZE = 2**18


class BacktrackingTokenizer:
    """Tokenizes text with the vocabulary in `scores`. Each out-of-vocabulary character becomes its own token."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in scores:
            if len(token) > 1:
                self._matcher.add_word(token)
        self._matcher.make_automaton()
        self._next_shorter = {
            token: next(
                (
                    size
                    for size in range(len(token) - 1, 1, -1)
                    if token[:size] in scores
                ),
                1,
            )
            for token in scores
            if len(token) > 1
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def split(self, text: str) -> list[str]:
        longest_match = [1] * len(text) + [0]
        for last_index, size in self._matcher.iter(text):
            longest_match[last_index + 1 - size] = size
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens, start, size = [""], 0, longest_match[0]
        while start < len(text):
            end = start + size
            token = text[start:end]
            if not size:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                token = tokens.pop()
                start -= len(token)
            elif not failed_bitset[end >> 3] >> (end & 7) & 1 and self._compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                start, size = end, longest_match[end]
                continue
            size = self._next_shorter.get(token, 0)
        return tokens[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that BPE on `left + right` returns the same tokens, merging by highest score, then leftmost first."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -inf)
                for first, second in pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == -inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])
