"""Batch Viterbi segmentation that reuses computation across words with a common prefix.

Iterating over sorted words is a depth-first traversal of their trie. A stack holds the forward
scores and best last pieces along the current path, so each word only computes its new nodes.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

MAX_CACHED_PAIRS = 1 << 19


class UnigramScores:
    """Scores for a unigram model: each piece adds its log-probability, regardless of context."""

    # Penalty for an unknown character, relative to the least likely piece.
    UNKNOWN_PENALTY = 10.0
    best_possible = math.inf

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self._unknown = min(pieces.values()) - self.UNKNOWN_PENALTY

    def __getitem__(self, pair: tuple[str, str]) -> float:
        return self.pieces.get(pair[1], self._unknown)


class MergeScores(dict):
    """Transition scores for a BPE model, whose piece scores rank merges and are not additive.

    BPE produces the unique segmentation in which every adjacent pair, encoded on its own, yields
    the same two pieces. Scoring such pairs as 0 and all others as negative infinity therefore makes
    the best path identical to the BPE output.
    """

    best_possible = 0.0

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, pair: tuple[str, str]) -> float:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        symbols = list("".join(pair))
        get_score = self.pieces.get
        while len(symbols) > 1:
            scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        self[pair] = score = (
            0.0 if symbols == [piece for piece in pair if piece] else -math.inf
        )
        return score


class Segmenter:
    """A Viterbi segmenter over ``scores[previous, piece]``; previous is empty for the first piece."""

    def __init__(self, scores: UnigramScores | MergeScores):
        self._scores = scores
        # Map every prefix of a piece to the pieces it ends with, longest first.
        prefixes = {
            piece[:size] for piece in scores.pieces for size in range(1, len(piece) + 1)
        }
        interned = {piece: piece for piece in scores.pieces}
        self._endings = {
            prefix: [
                interned[prefix[i:]]
                for i in range(len(prefix) - 1)
                if prefix[i:] in interned
            ]
            + [prefix[-1]]
            for prefix in prefixes
        }

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the best segmentation of each word. An unknown character becomes its own piece."""
        scores = self._scores
        endings = self._endings
        best_possible = self._scores.best_possible
        # Each trie node is (forward score, best last piece, longest suffix that is a piece prefix).
        path, prev_word = [(0.0, "", "")], ""
        for word in sorted_words:
            depth = 0
            for word_char, prev_char in zip(word, prev_word):
                if word_char != prev_char:
                    break
                depth += 1
            del path[depth + 1 :]

            prefix = path[-1][2]
            for char in word[depth:]:
                prefix += char
                while prefix and prefix not in endings:
                    prefix = prefix[1:]
                best_score, best_piece = -math.inf, char
                for piece in endings.get(prefix, char):
                    score, prev_piece, _ = path[-len(piece)]
                    score += scores[prev_piece, piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if best_score == best_possible:
                            break
                path.append((best_score, best_piece, prefix))

            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(path[end][1])
                end -= len(pieces[-1])
            yield pieces[::-1]
