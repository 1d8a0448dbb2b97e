"""Compression of embedding vectors to one byte for each of sixteen parts (product quantization).

Every part position has a codebook that is refined by rounds of k-means in
whole numbers, so that the same rows give the same codes on any cluster.  The
nearest entry is searched with fixed pivots (LAESA): the distances of a part to
a few pivots are computed once and stored.  In every round the distances of
the entries to the same pivots bound each part's distance to each entry from
below; the most promising entry is measured first, and then only entries whose
bound does not exceed that distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.tables import store

PARTS = 16
#: Larger components are not usable: whole-number distances of their vectors could overflow.
LARGEST = 65536.0
_CHUNK = 4096


def whole_numbers(column: pa.ListArray, size: int) -> np.ndarray:
    """Vectors as whole numbers, ``floor(256 * x)`` for each component: one row a vector, parts side by side."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * 256).astype(np.int64).reshape(-1, PARTS, size // PARTS)


def pick_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """For each part position, entries far from each other: ``(parts, count, part size)``."""
    chosen = [entries[:, 0]]
    nearest = ((entries - entries[:, :1]) ** 2).sum(axis=2)
    for _ in range(1, count):
        chosen.append(entries[np.arange(len(entries)), nearest.argmax(axis=1)])
        nearest = np.minimum(nearest, ((entries - chosen[-1][:, None]) ** 2).sum(axis=2))
    return np.stack(chosen, axis=1)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of ``parts`` (rows, part size) to ``pivots`` of one position, as stored."""
    return np.sqrt(((parts[:, None] - pivots) ** 2).sum(axis=2)).astype(np.float32)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the parts of one position: the index of the nearest entry (the lower one of a tie) and its squared distance."""
    rows = np.arange(len(parts))
    between = pivot_distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)), np.float32)
    for i in range(between.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, i, None] - between[:, i]), out=bound)
    first = ((parts - entries[bound.argmin(axis=1)]) ** 2).sum(axis=1)
    # Stored distances are rounded: what they may be off by is added to the limit.
    rounding = (to_pivots.max(axis=1) + between.max()) * 2.0**-22
    row, entry = np.nonzero(bound <= (np.sqrt(first) * (1 + 2.0**-22) + rounding)[:, None])
    distance = ((parts[row] - entries[entry]) ** 2).sum(axis=1)
    least = np.minimum.reduceat(distance, np.searchsorted(row, rows)) if len(rows) else distance
    hit = np.flatnonzero(distance == least[row])
    return entry[hit[np.searchsorted(row[hit], rows)]], least


class Codebooks:
    """The entries of all part positions, and the pivots that searches use."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots

    def assign(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For vectors (rows, parts, part size): the code of every part and its squared distance."""
        codes, errors = np.zeros(parts.shape[:2], np.int64), np.zeros(parts.shape[:2], np.int64)
        for at in range(0, len(parts), _CHUNK):
            rows = slice(at, at + _CHUNK)
            for p in range(PARTS):
                codes[rows, p], errors[rows, p] = nearest_entries(parts[rows, p], to_pivots[rows, p], self.entries[p], self.pivots[p])
        return codes, errors

    def digest(self) -> str:
        """SHA-256 of all components in order, in decimals between commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _fixed(column: pa.BinaryArray, kind: str, *shape: int) -> np.ndarray:
    """Equally long binary values as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _refined(measured: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries moved to the rounded-down mean of their parts; unused entries stay."""
    _, count, size = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums and number of parts of every entry over all rows of the task."""
        sums = np.zeros((PARTS * count, size + 1), np.int64)
        for batch in batches:
            parts = _fixed(batch.column("parts"), "<i4", PARTS, size).astype(np.int64)
            codes, _ = books.assign(parts, _fixed(batch.column("to_pivots"), "<f4", PARTS, books.pivots.shape[1]))
            for p in range(PARTS):
                at = p * count + codes[:, p]
                sums[:, size] += np.bincount(at, minlength=len(sums))
                np.add.at(sums, (at[:, None], np.arange(size)), parts[:, p])
        used = np.flatnonzero(sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    totals = np.zeros(PARTS * count * (size + 1), np.int64)
    for place, total in measured.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals[place] = total
    totals = totals.reshape(PARTS, count, size + 1)
    number = totals[..., size:]
    return Codebooks(np.where(number > 0, totals[..., :size] // np.maximum(number, 1), books.entries), books.pivots)


def _usable(vectors: DataFrame) -> DataFrame:
    found = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where(found & (F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0))


def compress_vectors(vectors: DataFrame, entries: int = 64, rounds: int = 2, pivots: int = 4) -> DataFrame:
    """A code of :data:`PARTS` bytes for every vector, and how far it is from the vector.

    The codebooks start from the ``entries`` vectors with the smallest ids.
    Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``code``
    (two hex digits a part), ``error`` (squared distances in units of 1/256,
    summed over the parts), ``label_error`` (the errors of the same label
    together, null labels as one) and ``codebooks_sha256``.  Rows are left out
    if their vector is null or empty, has a component that is null, not finite
    or beyond :data:`LARGEST`, can't be cut into equal parts, or differs in
    length from the usable vector with the smallest id.  Repeated rows each get
    their code.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors.select("vec_id", "embedding", "label"))
    labels = vectors.schema["label"].dataType.simpleString()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    size = usable.agg(F.min_by(F.size("embedding"), F.struct("vec_id", "embedding"))).first()[0]
    if size is None:
        shape = f"vec_id {kind}, code string, error long, label_error long, codebooks_sha256 string"
        return spark.createDataFrame([], shape)
    usable = usable.where(F.size("embedding") == size)
    start = usable.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    first = whole_numbers(start.column("embedding").combine_chunks(), size).transpose(1, 0, 2).copy()
    books = Codebooks(first, pick_pivots(first, min(pivots, first.shape[1])))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors as whole numbers, with the distances of their parts to the pivots."""
        for batch in batches:
            parts = whole_numbers(batch.column("embedding"), size)
            near = np.stack([pivot_distances(parts[:, p], books.pivots[p]) for p in range(PARTS)], axis=1)
            packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (parts.astype("<i4"), near.astype("<f4"))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *packed], ["vec_id", "label", "parts", "to_pivots"])

    measured = store(usable.mapInArrow(measure, f"vec_id {kind}, label {labels}, parts binary, to_pivots binary"), "vector-parts")
    for _ in range(rounds):
        books = _refined(measured, books)
    final = books

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _fixed(batch.column("parts"), "<i4", PARTS, size // PARTS).astype(np.int64)
            codes, errors = final.assign(parts, _fixed(batch.column("to_pivots"), "<f4", PARTS, final.pivots.shape[1]))
            texts = pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), texts, pa.array(errors.sum(axis=1))], ["vec_id", "label", "code", "error"]
            )

    coded = store(measured.mapInArrow(encode, f"vec_id {kind}, label {labels}, code string, error long"), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(final.digest()).alias("codebooks_sha256")
    )
