"""Packing of tokenized documents into training sequences of a fixed length.

A sequence is filled by a class of pieces: class ``k`` holds pieces that are
just short enough for ``k`` of them to fit, so a sequence of the class is full
after ``k`` pieces, whichever they are.  Documents are cut to lengths that
nearly fill their place.  Every task packs its own documents and needs nothing
from the others; what its last, unfilled sequences hold is joined and cut anew.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from planwatch.llm.alignment import token_bytes

#: How byte-level vocabularies of this family split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END = np.zeros(1, np.uint32)
_OUT_ROWS = 20_000

Piece = tuple[int, int, np.ndarray, int]
"""Row of the document, first token in it, tokens, and tokens of the whole document."""


def cut_lengths(length: int, capacity: int, spare: int = 64) -> list[tuple[int, int]]:
    """Cuts ``length`` tokens, fewer than ``capacity``, into pieces: the length of each and how many like it fill a sequence.

    A piece may leave one part in ``spare`` of its place empty; a longer rest
    of the place means that the piece is cut to the next smaller place.
    """
    pieces = []
    while length:
        count = capacity // length
        place = capacity // count
        if (place - length) * spare > place:
            count += 1
            place = capacity // count
        pieces.append((min(length, place), count))
        length -= pieces[-1][0]
    return pieces


class Packer:
    """Packs the documents of one task; full sequences come out as soon as they are full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.cuts = [cut_lengths(n, capacity) for n in range(capacity)]
        self.open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, row: int, tokens: np.ndarray) -> Iterator[list[Piece]]:
        """The sequences that the document completes."""
        whole = len(tokens) - len(tokens) % self.capacity
        for start in range(0, whole, self.capacity):
            yield [(row, start, tokens[start : start + self.capacity], len(tokens))]
        start = whole
        for length, count in self.cuts[len(tokens) - whole]:
            bin_ = self.open[count]
            bin_.append((row, start, tokens[start : start + length], len(tokens)))
            start += length
            if len(bin_) == count:
                yield self.open.pop(count)

    def rest(self) -> Iterator[list[Piece]]:
        """Sequences of the pieces left over: full ones, then some whose lengths are powers of two and need no padding."""
        left = [piece for _, pieces in sorted(self.open.items()) for piece in pieces]
        self.open.clear()
        total = sum(len(piece[2]) for piece in left)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << bit for bit in reversed(range(self.capacity.bit_length())) if (total % self.capacity) >> bit & 1]
        left.reverse()
        for size in sizes:
            sequence = []
            while size:
                row, start, tokens, of = left.pop()
                if len(tokens) > size:
                    left.append((row, start + size, tokens[size:], of))
                    tokens = tokens[:size]
                sequence.append((row, start, tokens, of))
                size -= len(tokens)
            yield sequence


class Encoder:
    """Token ids of texts under a byte-level vocabulary.

    ``tiktoken`` gives the same ids as ``tokenizers`` several times faster, but
    refuses texts with very long runs of white space; those take the slower way.
    """

    def __init__(self, vocabulary: str):
        ranks = {token: i for i, token in token_bytes(vocabulary).items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_str(vocabulary)
        self.slow.encode_special_tokens = True

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def pack_documents(docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most ``capacity`` tokens.

    A document is its tokens under the byte-level ``vocabulary`` (a file of the
    ``tokenizers`` library, by default from the folder ``TOKENIZER_DIR``), then
    an end with id 0.  Per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens`` (tokens of the document, with its end), ``sequence_id`` and
    ``offset`` (the tokens before it in that sequence).  Every token is in
    exactly one piece.  Null and empty texts are an end alone; rows that share
    an id are packed like any others.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, number, ids = Encoder(content), Packer(capacity), TaskContext.get().partitionId() << 32, {}
        rows: list[tuple] = []

        def put(sequences: Iterator[list[Piece]]) -> None:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for row, start, tokens, of in sequence:
                    rows.append((ids[row], start, len(tokens), tokens.astype("<u4", copy=False).tobytes(), of, number, offset))
                    offset += len(tokens)
                number += 1

        def taken() -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(values, t) for values, t in zip(zip(*rows, strict=True), types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        row = 0
        for batch in batches:
            id_type = batch.column(0).type
            waiting = {piece[0] for pieces in packer.open.values() for piece in pieces}
            ids = {known: ids[known] for known in waiting}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = encoder.ids((text.as_py() or b"").decode(errors="replace"))
                ids[row] = doc_id
                put(packer.add(row, np.concatenate((tokens, _END))))
                row += 1
                if len(rows) >= _OUT_ROWS:
                    yield taken()
        put(packer.rest())
        if rows:
            yield taken()

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(pack, shape)
