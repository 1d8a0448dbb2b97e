"""Benchmark passages in documents, found by SimHash over windows as long as each item.

A document is read through windows of as many five-word shingles as a
benchmark item has.  The SimHash of a window is looked up in a multi-index of
the items' fingerprints: cut into blocks, fingerprints within the radius
differ in at most one bit in some block, so looking up every block with up to
one flipped bit misses none of them.  Candidates are then compared exactly by
their shingles, each weighted with how often it occurs.

Only windows that share a shingle with some item are looked at, since others
have a similarity of zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.batches import text_groups
from planwatch.llm.tables import store

SHINGLE = 5
BLOCKS = 10
#: Blocks of which at most one bit differs somewhere: 10 blocks with two errors each would need 20.
RADIUS = 2 * BLOCKS - 1
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_FILTER_BITS = 22
_CHUNK_BYTES = 1 << 20
#: A-Z lowered, other ASCII characters except letters and digits turned into spaces.
_FOLD = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(_MIX)
    return codes ^ (codes >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


class WordHashes:
    """Hashes of all words of a run of texts in a few passes over their bytes."""

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(0, np.uint64)

    def of(self, data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word of ``data`` and the text it is in; ``starts`` are the texts' offsets."""
        size = len(data)
        if len(self.power) <= size:
            self.power, self.inverse = _powers(_BASE, size + _CHUNK_BYTES), _powers(pow(_BASE, -1, 1 << 64), size + _CHUNK_BYTES)
        codes = np.frombuffer(data.translate(_FOLD), np.uint8)
        inside, first = codes != 32, np.zeros(size + 1, bool)
        first[starts] = True
        first = first[:size]
        opens = np.flatnonzero(inside & (first | np.concatenate(([True], ~inside[:-1]))[:size]))
        closes = np.flatnonzero(inside & np.concatenate((first[1:] | ~inside[1:], [True]))[:size]) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes * self.power[:size], out=sums[1:])
        hashes = _mixed((sums[closes] - sums[opens]) * self.inverse[opens] + (closes - opens).astype(np.uint64))
        return hashes, np.searchsorted(starts, opens, side="right") - 1


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return _mixed(total)


def window_fingerprints(shingles: np.ndarray, length: int) -> np.ndarray:
    """The SimHash of every window of ``length`` shingles: bits that more than half of them set."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate((np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)))
    return np.packbits(2 * (sums[length:] - sums[:-length]) > length, axis=1, bitorder="little").view("<u8").ravel()


class HammingIndex:
    """Finds all of its fingerprints within :data:`RADIUS` bits of a query."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
        self.blocks = [(np.uint64(low), np.uint64((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:], strict=False)]
        self.tables = []
        for shift, mask in self.blocks:
            values = np.arange(int(mask) + 1, dtype=np.uint64)[:, None]
            self.tables.append(np.packbits(np.bitwise_count(values ^ ((codes >> shift) & mask)) <= 1, axis=1))

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of queries, positions of fingerprints near them, and the bits that differ."""
        found = np.zeros((len(queries), self.tables[0].shape[1]), np.uint8)
        for (shift, mask), table in zip(self.blocks, self.tables, strict=True):
            found |= table[((queries >> shift) & mask).astype(np.int64)]
        query, code = np.nonzero(np.unpackbits(found, axis=1, count=len(self.codes)))
        distance = np.bitwise_count(queries[query] ^ self.codes[code])
        near = distance <= RADIUS
        return query[near], code[near], distance[near]


class PassageIndex:
    """Benchmark items prepared for the search: their shingles, and fingerprints by length."""

    def __init__(self, items: list[tuple[object, bytes]]):
        hasher, self.items = WordHashes(), []
        #: Items of fewer words than a shingle: by their number of words, the hash of the whole item and its id.
        self.short: dict[int, list[tuple[np.uint64, object]]] = {}
        for item, text in items:
            words = hasher.of(text, np.zeros(1, np.int64))[0]
            shingles = shingle_hashes(words)
            if 0 < len(words) < SHINGLE:
                self.short.setdefault(len(words), []).append((shingle_hashes(words, len(words))[0], item))
            if len(shingles):
                self.items.append((item, shingles, Counter(shingles.tolist())))
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(s for _, s, _ in self.items)]))
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        by_length: dict[int, list[int]] = {}
        for i, (_, shingles, _) in enumerate(self.items):
            by_length.setdefault(len(shingles), []).append(i)
        self.lengths = {
            length: (members, HammingIndex(np.concatenate([window_fingerprints(self.items[i][1], length) for i in members])))
            for length, members in by_length.items()
        }

    def hits(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of shingles that some item has."""
        at = np.flatnonzero(self.maybe[shingles >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.known, shingles[at]), max(0, len(self.known) - 1))
        return at[self.known[place] == shingles[at]] if len(self.known) else at[:0]

    def search_short(self, words: np.ndarray, text: np.ndarray) -> Iterator[tuple]:
        """The first place of each short item in each of several texts: text, item, word of that text."""
        for size, items in self.short.items():
            runs = shingle_hashes(words, size)
            for code, item in items:
                at = np.flatnonzero(runs == code)
                at = at[text[at] == text[at + size - 1]]
                found, first = np.unique(text[at], return_index=True)
                for i, place in zip(found.tolist(), at[first].tolist(), strict=True):
                    yield i, item, place - int(np.searchsorted(text, i))

    def search(self, shingles: np.ndarray, hits: np.ndarray, min_similarity: float) -> Iterator[tuple]:
        """The best window for each item that is in a text: item, first word, differing bits, similarity."""
        best: dict[int, tuple] = {}
        reach = max(self.lengths)
        for near in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
            low = max(0, int(near[0]) - reach + 1)
            part = shingles[low : int(near[-1]) + reach]
            for length, (members, index) in self.lengths.items():
                size = min(length, len(part))
                if size < min_similarity * length:
                    continue
                for query, code, distance in zip(*index.near(window_fingerprints(part, size)), strict=True):
                    similarity = self._similarity(part[query : query + size], members[code])
                    found = (similarity, -int(distance), -(low + int(query)))
                    if similarity >= min_similarity and found > best.get(members[code], (0,)):
                        best[members[code]] = found
        for i, (similarity, distance, first) in best.items():
            yield self.items[i][0], -first, -distance, similarity

    def _similarity(self, window: np.ndarray, item: int) -> float:
        _, shingles, counts = self.items[item]
        shared = (Counter(window.tolist()) & counts).total()
        return shared / (len(window) + len(shingles) - shared)


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[object, bytes]]]:
    """The benchmark in blocks of about ``block_chars`` characters, each small enough for every worker."""
    items = items.where("text IS NOT NULL").select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars)
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        yield [(row[0], row[1].encode()) for row in rows.select("item_id", F.lower("text")).collect()]


def _search(docs: DataFrame, items: list[tuple[object, bytes]], ids: DataFrame, min_similarity: float) -> DataFrame:
    """The search for one block of items; ``ids`` gives the type of their ids."""
    index, item_type = PassageIndex(items), ids.schema[0].dataType.simpleString()
    item_arrow_type = ids.limit(0).toArrow().schema.field(0).type

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHashes()
        for batch in batches:
            rows: list[tuple] = []
            for row, data, starts in text_groups(batch.column(1), _CHUNK_BYTES):
                words, text = hasher.of(data, starts)
                rows += [(batch.column(0)[row + i].as_py(), item, at, 0, 1.0) for i, item, at in index.search_short(words, text)]
                shingles = shingle_hashes(words)
                hits = index.hits(shingles)
                hits = hits[text[hits] == text[hits + SHINGLE - 1]]
                for i in np.unique(text[hits]):
                    low, high = np.searchsorted(text, [i, i + 1])
                    own = hits[text[hits] == i] - low
                    doc = batch.column(0)[row + int(i)].as_py()
                    rows += [(doc, *x) for x in index.search(shingles[low : high - SHINGLE + 1], own, min_similarity)]
            if rows:
                types = [batch.column(0).type, item_arrow_type, pa.int64(), pa.int32(), pa.float64()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "distance", "similarity"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_type}, item_id {item_type}, first_word long, distance int, similarity double"
    return docs.select("doc_id", F.lower("text").cast("binary")).mapInArrow(find, columns)


def benchmark_passages(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8, block_chars: int = 8_000_000) -> DataFrame:
    """Benchmark items found in documents: one row per document and item, with the best window.

    ``first_word`` counts the words before the window, ``distance`` the bits in
    which its SimHash differs from the item's, and ``similarity`` is the
    weighted share of common five-word shingles.  Letter case and punctuation
    don't count.  An item with fewer than five words is one shingle as a whole and
    is found where its words stand in a row.  Null and empty texts match nothing.  A repeated item gives repeated rows.
    The benchmark is taken in blocks of ``block_chars`` characters, with a pass
    over the documents for each.
    """
    ids = items.select("item_id")
    found = [_search(docs, block, ids, min_similarity) for block in _item_blocks(items, block_chars) if block]
    if not found:
        return _search(docs.limit(0), [], ids, min_similarity)
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def drop_contaminated(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item; all columns are kept, and rows without an id stay."""
    found = store(benchmark_passages(docs, items, min_similarity).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
