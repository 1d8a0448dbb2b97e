"""Near-duplicate documents by SimHash fingerprints, linked with a self-join of binary tries.

Fingerprints within ``max_distance`` bits of each other are linked.  Cut into
``max_distance + 2`` blocks, two such fingerprints agree on at least two whole
blocks, so each fingerprint goes to one bucket for every pair of blocks.
Within a bucket the fingerprints form a binary trie.  The join walks down
pairs of its nodes, counts the bits in which the two paths differ and gives up
a pair as soon as it has more than ``max_distance``, or when all documents
below both nodes are already known to belong together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.components import components
from planwatch.llm.tables import store, with_columns_of

BITS = 64
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """The fingerprint of a text as an unsigned number; 0 for a text without words.

    A-Z are lowered.  Shingles of ``shingle`` words, repeats included, are
    hashed with XXH64 (seed 42); a bit is set if more than half of them set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    ends = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, last, _CHUNK):
        spans = zip(starts[at : min(at + _CHUNK, last)].tolist(), ends[at : at + _CHUNK].tolist(), strict=True)
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(text.as_py(), shingle) for text in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(compute, f"doc_id {kind}, fingerprint long")


class Layout:
    """The bits of a fingerprint reordered so that two chosen blocks lead, for every pair of blocks."""

    def __init__(self, max_distance: int):
        edges = np.linspace(0, BITS, max_distance + 3).astype(int)
        self.blocks = [(int(low), int(high - low)) for low, high in zip(edges, edges[1:], strict=False)]
        self.orders = []
        for pair in combinations(range(len(self.blocks)), 2):
            self.orders.append([*pair, *(i for i in range(len(self.blocks)) if i not in pair)])
        #: Leading bits that name a bucket, for every order.
        self.lead = [sum(self.blocks[i][1] for i in order[:2]) for order in self.orders]

    def arrange(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Fingerprints with the blocks of ``order`` from the highest bit down."""
        return self._move(codes, order, back=False)

    def restore(self, codes: np.ndarray, order: int) -> np.ndarray:
        """The fingerprints that :meth:`arrange` was given."""
        return self._move(codes, order, back=True)

    def _move(self, codes: np.ndarray, order: int, back: bool) -> np.ndarray:
        out, top = np.zeros_like(codes), BITS
        for i in self.orders[order]:
            low, width = self.blocks[i]
            top -= width
            source, target = (top, low) if back else (low, top)
            out |= ((codes >> np.uint64(source)) & np.uint64((1 << width) - 1)) << np.uint64(target)
        return out


class _Groups:
    """Groups of array positions that links have joined so far."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self._count()

    def _count(self) -> None:
        self.changes = np.concatenate(([0], np.cumsum(self.label[1:] != self.label[:-1])))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while (apart := label[a] != label[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
            while (label[label] != label).any():
                label = label[label]
        self.label = label
        self._count()

    def together(self, low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> np.ndarray:
        """Whether two ranges of positions lie in one and the same group."""
        whole = (self.changes[high_a - 1] == self.changes[low_a]) & (self.changes[high_b - 1] == self.changes[low_b])
        return whole & (self.label[low_a] == self.label[low_b])


def trie_join(codes: np.ndarray, buckets: np.ndarray, depth: int, max_distance: int) -> np.ndarray:
    """For each of ``codes``, the first position of the group that links within its bucket put it in.

    ``codes`` are distinct and sorted within each bucket, whose members share
    their first ``depth`` bits; ``buckets`` has the borders of the buckets.  A
    trie node is a range of positions.
    """
    groups, ones = _Groups(len(codes)), {}
    low, high = buckets[:-1], buckets[1:]
    several = high - low > 1
    low, high = low[several], high[several]
    todo = [(depth, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > _CHUNK:
            todo.append((depth, pairs[:, _CHUNK:]))
            pairs = pairs[:, :_CHUNK]
        pairs = pairs[:, ~groups.together(*pairs[:4])]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(codes[a] ^ codes[b]) <= max_distance
        if near.any():
            groups.link(a[near], b[near])
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if depth not in ones:
            ones[depth] = np.concatenate(([0], np.cumsum((codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1)))).astype(np.int64)
        count = ones[depth]
        low_a, high_a, low_b, high_b, errors = pairs
        mid_a, mid_b = high_a - count[high_a] + count[low_a], high_b - count[high_b] + count[low_b]
        apart = low_a != low_b
        below = [
            (low_a, mid_a, mid_b, high_b, errors + 1),
            tuple(x[apart] for x in (mid_a, high_a, low_b, mid_b, errors + 1)),
            (low_a, mid_a, low_b, mid_b, errors),
            (mid_a, high_a, mid_b, high_b, errors),
        ]
        for children in below:
            nodes = np.stack(children)
            same = (nodes[0] == nodes[2]) & (nodes[1] - nodes[0] < 2)
            nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & ~same & (nodes[4] <= max_distance)]
            if nodes.shape[1]:
                todo.append((depth + 1, nodes))
    return groups.label


def _spread(codes: DataFrame, layout: Layout, max_bucket: int) -> DataFrame:
    """Every fingerprint once per order of blocks, with its bucket.

    A bucket with more than ``max_bucket`` members is cut into parts, and each
    pair of parts becomes a bucket, so that no task gets an unbounded one.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for order, lead in enumerate(layout.lead):
                moved = layout.arrange(found, order)
                columns = [np.full(len(found), order, np.int32), (moved >> np.uint64(BITS - lead)).astype(np.int64), moved.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["order", "bucket", "code"])

    rows = codes.mapInArrow(arrange, "order int, bucket long, code long")
    large = rows.groupBy("order", "bucket").count().where(F.col("count") > max_bucket)
    large = store(large.select("order", "bucket", F.ceil(F.col("count") / max_bucket).cast("int").alias("parts")), "large-buckets")
    own = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.least(own, i) * F.col("parts") + F.greatest(own, i))
    return rows.join(large, ["order", "bucket"], "left").select(
        "order", "bucket", "code", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(others)).alias("part")
    )


def near_links(codes: DataFrame, max_distance: int = 4, max_bucket: int = 1_000_000) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints which chains of near pairs connect.

    ``codes`` has one column of distinct fingerprints.
    """
    layout = Layout(max_distance)

    def joined(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        order, bucket, part, code = (np.concatenate([r.column(i).to_numpy() for r in rows]) for i in range(4))
        code = code.view(np.uint64)
        starts = np.flatnonzero(np.diff(order) | np.diff(bucket) | np.diff(part)) + 1
        borders = np.concatenate(([0], starts, [len(code)]))
        first = trie_join(code, borders, min(layout.lead), max_distance)
        member = np.flatnonzero(first != np.arange(len(first)))
        a, b = code[member], code[first[member]]
        for i in np.unique(order[member]):
            at = order[member] == i
            a[at], b[at] = layout.restore(a[at], i), layout.restore(b[at], i)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = [batch.column(i).to_numpy() for i in range(3)]
            cuts = np.flatnonzero(np.logical_or.reduce([np.diff(x) != 0 for x in ids])) + 1
            if held and [x[0] for x in ids] != [held[-1].column(i)[-1].as_py() for i in range(3)]:
                cuts = np.concatenate(([0], cuts))
            if len(cuts) and sum(x.num_rows for x in held) + batch.num_rows > 4 * _CHUNK:
                yield joined([*held, batch.slice(0, cuts[-1])])
                held = [batch.slice(cuts[-1])]
            else:
                held.append(batch)
        if held:
            yield joined(held)

    keys = ["order", "bucket", "part"]
    spread = _spread(codes, layout, max_bucket).select(*keys, "code").repartition(*keys)
    return spread.sortWithinPartitions(*keys, "code").mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Per document its fingerprint and its group of near copies.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id among the documents that chains of links reach, the document included.
    Texts without words, null ones too, share the fingerprint zero and so form
    one group with whatever is near zero.
    """
    marked = store(fingerprints(docs, shingle), "fingerprints")
    codes = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    roots = components(near_links(codes.select("fingerprint"), max_distance))
    roots = codes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    roots = roots.withColumn("root", F.coalesce("root", "fingerprint"))
    ids = roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = store(roots.join(ids, "root").select("fingerprint", "component_id"), "near-groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; all columns are kept.

    Rows without an id stay, since nothing tells them apart; rows that repeat
    an id are copies of one document and become one.
    """
    groups = near_duplicates(docs.where("doc_id IS NOT NULL"), shingle, max_distance)
    others = store(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
