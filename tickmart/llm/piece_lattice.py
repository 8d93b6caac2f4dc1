"""Batch Viterbi segmentation that reuses computation across common word prefixes.

The forward pass at a position depends only on the preceding characters. Sorting the words gives a
depth-first traversal of their trie, so a stack of forward scores, truncated to the prefix shared
with the previous word, visits every trie node once.

A unigram model selects the path with the highest sum of piece scores. BPE scores are only merge
ranks, so maximizing their sum does not reproduce BPE. However, a piece sequence is a valid BPE
output if and only if every adjacent pair, encoded in isolation, yields the same two pieces
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For BPE the lattice therefore
allows only such transitions, and the single remaining path is the model's own segmentation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import inf

_MAX_CACHE_SIZE = 1 << 18

# SentencePiece scores an out-of-vocabulary character this far below the lowest piece score.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """A model's normal pieces, with the word boundary marker replaced by a space."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: Mapping[int, int]
    unknown_id: int
    merges_pairs: bool


class Lattice:
    """Word segmenter with a bounded transition cache. Reuse one instance throughout a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._prefixes = {
            piece[:end] for piece in vocabulary.ids for end in range(len(piece))
        }
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._unknown = (vocabulary.unknown_id,)
        self._edges = _MemoCache(self._edge)
        self._steps_after = _MemoCache(
            lambda suffix: _MemoCache(partial(self._step, suffix))
        )
        self._remembered = 0
        self.nodes_visited = 0

    def segment(self, sorted_words: Iterable[str]) -> tuple[list[int], list[int]]:
        """Return the concatenated piece ids of each word's best path, and the word offsets."""
        if self._remembered > _MAX_CACHE_SIZE:
            self.close()
        # One entry per trie depth: the forward score, the last piece of the best path, its ids in
        # reverse order, a backpointer to the entry where it starts, and the outgoing transitions.
        root = (0.0, "", (), None, self._steps_after[""])
        stack = [root]
        previous_word = ""
        unknown_ids = self._unknown
        piece_ids, offsets = [], [0]
        for word in sorted_words:
            prefix_length = 0
            for current_char, previous_char in zip(word, previous_word):
                if current_char != previous_char:
                    break
                prefix_length += 1
            del stack[prefix_length + 1 :]
            entry, previous_word = stack[-1], word
            for char in word[prefix_length:]:
                transitions, edges = entry[4][char]
                best_score = -inf
                for piece, start_offset, score, ids, may_follow in edges:
                    start = stack[start_offset]
                    if start[0] + score > best_score and may_follow[start[1]]:
                        best_score = start[0] + score
                        entry = (best_score, piece, ids, start, transitions)
                stack.append(entry)
            self.nodes_visited += len(word) - prefix_length
            reversed_ids: list[int] = []
            while entry is not root:
                _, _, ids, entry, _ = entry
                # Collapse consecutive unknown characters into one id.
                if ids is not unknown_ids or entry[2] is not unknown_ids:
                    reversed_ids += ids
            piece_ids += reversed(reversed_ids)
            offsets.append(len(piece_ids))
        return piece_ids, offsets

    def close(self) -> None:
        """Clear the caches now, since their reference cycles would delay garbage collection."""
        for cache in [*self._steps_after.values(), self._steps_after, self._edges]:
            cache.clear()
        self._remembered = 0

    def _step(self, suffix: str, char: str) -> tuple[_MemoCache, list[tuple]]:
        """Extend a partial piece by ``char``; return the next transitions and edges ending here."""
        self._remembered += 1
        candidates = [suffix[start:] + char for start in range(len(suffix) + 1)]
        pieces = [
            candidate
            for candidate in candidates
            if candidate in self._vocabulary.ids or candidate == char
        ]
        next_suffix = next(
            (candidate for candidate in candidates if candidate in self._prefixes), ""
        )
        return self._steps_after[next_suffix], [self._edges[piece] for piece in pieces]

    def _edge(self, piece: str) -> tuple[str, int, float, tuple[int, ...], _MemoCache]:
        vocabulary = self._vocabulary
        if piece in vocabulary.ids:
            ids = (vocabulary.ids[piece],)
        elif vocabulary.byte_ids:
            ids = tuple(vocabulary.byte_ids[byte] for byte in reversed(piece.encode()))
        else:
            ids = self._unknown
        score = vocabulary.scores.get(piece, self._unknown_score)
        return (
            piece,
            -len(piece),
            score,
            ids,
            _MemoCache(partial(self._may_follow, piece)),
        )

    def _may_follow(self, right: str, left: str) -> bool:
        """Check whether BPE merging (best rank first, then leftmost) yields these two pieces."""
        self._remembered += 1
        if not self._vocabulary.merges_pairs:
            return True
        get_score = self._vocabulary.scores.get
        symbols = list(left + right)
        while True:
            ranks = [
                get_score(first + second, -inf) for first, second in pairwise(symbols)
            ]
            best_rank = max(ranks, default=-inf)
            if best_rank == -inf:
                return symbols == ([left, right] if left else [right])
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class _MemoCache(dict):
    """Dict that memoizes a function, so a cache hit costs only a plain lookup."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> object:
        self[key] = self._compute(key)
        return self[key]
