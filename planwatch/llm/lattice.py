"""Scores of all ways to spell words with the pieces of a subword vocabulary.

Distinct words are inserted into a trie, and the forward recursion of the
unigram model runs once for every trie node: words that start alike share the
work.  A level of the trie is one array, so the recursion is a few array
operations for each depth and piece length.
"""

from __future__ import annotations

import base64
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

#: Longer words are first split where no piece can lie across, so that the trie stays shallow.
_LONG_WORD = 64
#: Parts of words that are longer than this are spelled alone.
_LONG_PART = 1000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def default_vocabulary() -> str:
    """The multilingual byte vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file (one Base64 piece and its rank a line), the most common first."""
    with open(path, encoding="ascii") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(str.split, filter(str.strip, lines)))
    return [piece for _, piece in ranked]


def rank_scores(count: int) -> np.ndarray:
    """Log probabilities that fall with the rank of a piece, as word frequencies do (Zipf)."""
    weights = 1 / (np.arange(count) + 2.7)
    return np.log(weights / weights.sum())


class Pieces:
    """A vocabulary that finds pieces by their hash; ``scores`` are log probabilities."""

    def __init__(self, pieces: Sequence[bytes], scores: np.ndarray):
        codes = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(codes)
        self.codes, self.ids, self.scores = codes[order], order, np.asarray(scores, float)
        self.lengths = sorted({len(p) for p in pieces})

    @staticmethod
    def _hash(piece: bytes) -> int:
        code = 0
        for byte in piece:
            code = (code * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        return code

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The id of the piece with each hash, -1 where there is none."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ids[at], -1)

    def starts(self, word: bytes) -> list[tuple[int, np.ndarray]]:
        """For each length that some piece in the word has: the piece that starts at each place, -1 for none."""
        size, out = len(word), []
        powers = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size, _BASE))))
        shrinking = np.cumprod(np.full(size, _INVERSE))
        sums = np.cumsum((np.frombuffer(word, np.uint8).astype(np.uint64) + np.uint64(1)) * shrinking)
        hashes = np.concatenate((np.zeros(1, np.uint64), sums)) * powers
        for length in self.lengths:
            if length <= size:
                found = self.find(hashes[length:] - hashes[:-length] * powers[length])
                if (found >= 0).any():
                    out.append((length, found))
        return out

    def parts(self, word: bytes) -> list[bytes]:
        """A word, if long split at every place that no piece lies across.

        Every spelling has a border at these places, so the spellings of the
        word are exactly those of its parts, one after the other.
        """
        size = len(word)
        if size <= _LONG_WORD:
            return [word]
        across = np.zeros(size + 1, np.int64)
        for length, found in self.starts(word):
            if length > 1:
                start = np.flatnonzero(found >= 0)
                across[start + 1] += 1
                across[start + length] -= 1
        borders = [0, *(np.flatnonzero(np.cumsum(across)[1:size] == 0) + 1).tolist(), size]
        return [word[i:j] for i, j in itertools.pairwise(borders)]


class Trie:
    """The prefixes of sorted distinct words, level by level, with the pieces that end at each.

    ``edges[d]`` lists, for nodes of depth ``d``: the node, the depth it is
    reached from, the node there, and the piece between them.
    """

    def __init__(self, words: Sequence[bytes], pieces: Pieces):
        self.words, self.pieces = words, pieces
        size = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        offset = np.concatenate(([0], np.cumsum(size)[:-1])).astype(np.int64)
        deepest = int(size.max(initial=0))
        by_size = np.argsort(size, kind="stable")
        self.ends = np.split(by_size, np.searchsorted(size[by_size], np.arange(1, deepest + 1)))
        self.end_node = np.zeros(len(words), np.int64)
        hashes, above, self.edges, self.nodes = [np.zeros(1, np.uint64)], [np.zeros(1, np.int64)], [[]], [1]
        alive, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        for depth in range(1, deepest + 1):
            longer = size[alive] >= depth
            alive, node = alive[longer], node[longer]
            byte = data[offset[alive] + depth - 1]
            new = np.ones(len(alive), bool)
            new[1:] = (node[1:] != node[:-1]) | (byte[1:] != byte[:-1])
            above.append(node[new])
            node = np.cumsum(new) - 1
            hashes.append(hashes[-1][above[-1]] * _BASE + byte[new].astype(np.uint64) + np.uint64(1))
            self.nodes.append(len(above[-1]))
            edges, start, back = [], np.arange(len(above[-1])), 0
            for length in pieces.lengths:
                if length > depth:
                    break
                while back < length:
                    start, back = above[depth - back][start], back + 1
                power = np.uint64(pow(int(_BASE), length, 1 << 64))
                piece = pieces.find(hashes[depth] - hashes[depth - length][start] * power)
                to = np.flatnonzero(piece >= 0)
                if len(to):
                    edges.append((to, depth - length, start[to], piece[to]))
            self.edges.append(edges)
            self.end_node[self.ends[depth]] = node[size[alive] == depth]

    def marginal(self) -> list[np.ndarray]:
        """For every node, the log of the summed probability of all ways to spell its prefix."""
        forward = [np.zeros(1)]
        for depth in range(1, len(self.nodes)):
            total = np.full(self.nodes[depth], -np.inf)
            for to, before, start, piece in self.edges[depth]:
                total[to] = np.logaddexp(total[to], forward[before][start] + self.pieces.scores[piece])
            forward.append(total)
        return forward

    def best_counts(self) -> np.ndarray:
        """For every word, the number of pieces in its most probable spelling; fewer pieces win a tie."""
        score, count = [np.zeros(1)], [np.zeros(1, np.int64)]
        for depth in range(1, len(self.nodes)):
            best, pieces = np.full(self.nodes[depth], -np.inf), np.zeros(self.nodes[depth], np.int64)
            for to, before, start, piece in self.edges[depth]:
                new, number = score[before][start] + self.pieces.scores[piece], count[before][start] + 1
                better = (new > best[to]) | ((new == best[to]) & (number < pieces[to]))
                best[to[better]], pieces[to[better]] = new[better], number[better]
            score.append(best)
            count.append(pieces)
        return self.at_ends(count)

    def expected_pieces(self, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each word counted ``weights`` times.

        The weight of a node flows back along its edges in proportion to their
        share of the node's probability.
        """
        forward, flow = self.marginal(), [np.zeros(n) for n in self.nodes]
        for depth in range(1, len(self.nodes)):
            ends = self.ends[depth]
            np.add.at(flow[depth], self.end_node[ends], weights[ends])
        counts = np.zeros(len(self.pieces.scores))
        for depth in range(len(self.nodes) - 1, 0, -1):
            for to, before, start, piece in self.edges[depth]:
                share = np.exp(forward[before][start] + self.pieces.scores[piece] - forward[depth][to]) * flow[depth][to]
                np.add.at(flow[before], start, share)
                np.add.at(counts, piece, share)
        return counts

    def at_ends(self, values: list[np.ndarray]) -> np.ndarray:
        """The value of each word's last node, of ``values`` by depth and node."""
        out = np.zeros(len(self.words), values[0].dtype)
        for depth in range(1, len(values)):
            ends = self.ends[depth]
            out[ends] = values[depth][self.end_node[ends]]
        return out


class LongPart:
    """One long word, such as a line of a single character, with the same results as a :class:`Trie` of it.

    It shares no prefix with others, so it is spelled place by place instead of
    level by level, and only as many places as the longest piece are held back.
    """

    def __init__(self, word: bytes, pieces: Pieces):
        self.words, self.pieces = [word], pieces
        starts = pieces.starts(word)
        self.lengths = [length for length, _ in starts]
        #: By piece length: the piece that ends at each place, -1 for none.
        self.ending = [np.concatenate((np.full(length, -1), found)) for length, found in starts]

    def _options(self) -> Iterator[tuple[int, list[tuple[int, float]]]]:
        """For each place after the first byte: the lengths and scores of the pieces that end there."""
        scores = self.pieces.scores
        size, chunk = len(self.words[0]) + 1, 65536
        for at in range(1, size, chunk):
            parts = [ending[at : at + chunk] for ending in self.ending]
            values = [np.where(part >= 0, scores[part], -np.inf).tolist() for part in parts]
            for i, found in enumerate(zip(*values, strict=True), at):
                yield i, [(length, score) for length, score in zip(self.lengths, found, strict=True) if score > -math.inf]

    def marginal(self) -> np.ndarray:
        """For every place, the log of the summed probability of all ways to spell what is before it."""
        forward = [0.0]
        for i, options in self._options():
            sums = [forward[i - length] + score for length, score in options]
            top = max(sums, default=-math.inf)
            forward.append(top + math.log(sum(math.exp(x - top) for x in sums)) if top > -math.inf else top)
        return np.array(forward)

    def best_counts(self) -> np.ndarray:
        """The number of pieces in the most probable spelling; fewer pieces win a tie."""
        best = [(0.0, 0)]
        for i, options in self._options():
            best.append(max(((best[i - n][0] + score, best[i - n][1] - 1) for n, score in options), default=(-math.inf, 0)))
        return np.array([-best[-1][1]])

    def expected_pieces(self, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the word, counted ``weights[0]`` times."""
        forward, flow = self.marginal(), np.zeros(len(self.words[0]) + 1)
        shares = [
            np.where(ending >= 0, np.exp(np.concatenate((np.full(n, -np.inf), forward[:-n])) + self.pieces.scores[ending] - forward), 0.0)
            for n, ending in zip(self.lengths, self.ending, strict=True)
        ]
        flow, by_place = flow.tolist(), [share.tolist() for share in shares]
        flow[-1] = float(weights[0])
        for i in range(len(flow) - 1, 0, -1):
            for n, share in zip(self.lengths, by_place, strict=True):
                if share[i]:
                    flow[i - n] += flow[i] * share[i]
        counts = np.zeros(len(self.pieces.scores))
        for ending, share in zip(self.ending, shares, strict=True):
            at = np.flatnonzero(ending >= 0)
            np.add.at(counts, ending[at], (np.array(flow) * share)[at])
        return counts

    def at_ends(self, values: np.ndarray) -> np.ndarray:
        """The value at the end of the word."""
        return values[-1:]


def in_tries(parts: Iterable[bytes], pieces: Pieces, trie_bytes: int = 2_000_000) -> Iterator[Trie | LongPart]:
    """Tries that hold the distinct ``parts`` in order, each of about ``trie_bytes`` bytes at most; very long parts are alone."""
    held, size = [], 0
    for part in sorted(parts):
        if len(part) > _LONG_PART:
            yield LongPart(part, pieces)
            continue
        if held and size + len(part) > trie_bytes:
            yield Trie(held, pieces)
            held, size = [], 0
        held.append(part)
        size += len(part)
    if held:
        yield Trie(held, pieces)


def word_log_probabilities(words: Sequence[bytes], pieces: Pieces) -> np.ndarray:
    """The natural log of the marginal probability of each word, over all its spellings; in any order of words."""
    split = [pieces.parts(word) for word in words]
    known: dict[bytes, float] = {}
    for trie in in_tries({part for parts in split for part in parts}, pieces):
        known.update(zip(trie.words, trie.at_ends(trie.marginal()).tolist(), strict=True))
    return np.array([sum(map(known.__getitem__, parts)) for parts in split])
