"""Alignment of the tokens that two tokenizers make of the same text.

Where a token of each ends at the same byte, the text can be cut; what lies
between two cuts is a group of tokens that stand for each other.  The spans
that the tokenizers report are the coarse cuts.  Spans count characters, or
cover a whole character for each of its bytes, so tokens that share a
character are cut by the bytes they stand for.

Neither vocabulary has a token that continues over a space between words.
Texts are therefore aligned word by word, and a word that was seen before is
looked up.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from planwatch.llm.tables import most_common, store

#: A space between two words: both tokenizers always cut before it.
_BETWEEN_WORDS = re.compile(r"(?<=[!-~\w])(?= [!-~\w])")
#: A word, with the space before it, that both tokenizers cut off from such words on either side.
_WITHIN_TEXT = re.compile(r" [!-~\w](?:.*[!-~\w])?", re.DOTALL)
#: Words remembered at once; when they are as many, those not used again since are forgotten first.
_MAX_KNOWN = 120_000
_TEXTS_AT_ONCE = 250
_WORDS_AT_ONCE = 500

#: Tokens of both sides, their groups, these as text (each with a semicolon), and one code for every link;
#: None where the tokens don't spell the word.
Aligned = tuple[int, int, int, str, bytes] | None


def token_bytes(bytes_json: str) -> dict[int, bytes]:
    """The bytes that each id of a byte-level vocabulary stands for.

    Printable bytes are written as themselves, the others as the letters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {i: bytes(letters[c] for c in token) for token, i in json.loads(bytes_json)["model"]["vocab"].items()}


def _names(size: int, mark: str) -> np.ndarray:
    """All ids in decimals with a mark behind."""
    return np.array([f"{i}{mark}" for i in range(size)], object)


class Aligner:
    """Aligns texts under a byte-level vocabulary (A) and a piece vocabulary with byte fallback (B)."""

    def __init__(self, bytes_json: str, pieces_model: bytes):
        self.a = Tokenizer.from_str(bytes_json)
        self.a.encode_special_tokens = True
        by_id = token_bytes(bytes_json)
        self.a_bytes = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        self.b_size = self.b.get_piece_size()
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b_size)))
        ]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        self.names = {mark: _names(max(len(self.a_bytes), self.b_size), mark) for mark in ",|;"}
        self.code = np.dtype("<u4" if len(self.a_bytes) * self.b_size <= 1 << 32 else "<u8")
        self.known: dict[str, Aligned] = {}
        self.older: dict[str, Aligned] = {}

    def texts(self, texts: Sequence[str]) -> list[Aligned]:
        """The alignment of a space and each text; None for an empty text."""
        split = [_BETWEEN_WORDS.split(" " + text) if text else [] for text in texts]
        if len(self.known) > _MAX_KNOWN:
            self.known, self.older = {}, self.known
        new = [word for word in set(chain.from_iterable(split)) if word not in self.known]
        self.known.update({word: self.older[word] for word in new if word in self.older})
        new = [word for word in new if word not in self.known]
        in_a_row = [word for word in new if _WITHIN_TEXT.fullmatch(word)]
        for at in range(0, len(in_a_row), _WORDS_AT_ONCE):
            self._learn(in_a_row[at : at + _WORDS_AT_ONCE])
        for word in set(new).difference(in_a_row):
            self._learn([word])
        return [self._joined([self.known[word] for word in words]) for words in split]

    @staticmethod
    def _joined(words: list[Aligned]) -> Aligned:
        if not words or None in words:
            return None
        n_a, n_b, groups, named, links = zip(*words, strict=True)
        return sum(n_a), sum(n_b), sum(groups), "".join(named), b"".join(links)

    def _learn(self, words: list[str]) -> None:
        """Aligns new words, each with the space before it, as one text.

        Where the tokens don't spell that text, ever smaller parts of it are
        tried until the words at fault stand alone.
        """
        text = "".join(words)
        in_bytes = text.encode()
        a, b = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="proto").pieces
        a_ids, b_ids = a.ids, [piece.id for piece in b]
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) == in_bytes == b"".join(map(self.b_bytes.__getitem__, b_ids)):
            a_ids, b_ids = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
            a_ends = np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a_ids))[1::2]
            b_ends = np.array([piece.end for piece in b], np.int64) + 1
            self._align(words, a_ids, b_ids, *self._exact_ends(in_bytes, a_ids, a_ends, b_ids, b_ends))
        elif len(words) == 1:
            self.known[text] = None
        else:
            size = -(-len(words) // 16)
            for at in range(0, len(words), size):
                self._learn(words[at : at + size])

    def _exact_ends(
        self, in_bytes: bytes, a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The byte at which each token ends, from where its span ends.

        The spans of A count characters, and all tokens of one character have
        its whole span; those of B count bytes, but the bytes of a character
        that is spelled byte by byte have empty spans, except for the last.
        There the bytes that each token stands for decide.
        """
        first_bytes = np.flatnonzero((np.frombuffer(in_bytes, np.uint8) & 0xC0) != 0x80)
        from_byte = np.append(first_bytes, len(in_bytes))
        a_coarse = from_byte[a_ends]
        a_shared = a_coarse - from_byte[a_ends - 1] > 1
        b_shared = np.diff(b_ends, prepend=0) == 0
        return (
            np.where(a_shared, np.cumsum(self.a_sizes[a_ids]), a_coarse),
            np.where(b_shared, np.cumsum(self.b_sizes[b_ids]), b_ends),
        )

    def _align(self, words: list[str], a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> None:
        word_ends = np.cumsum([len(word.encode()) for word in words])
        cuts, last_a, last_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)

        # Each group's A ids and then its B ids, all with the mark that follows.
        group_a = np.searchsorted(last_a, np.arange(len(a_ids)))
        group_b = np.searchsorted(last_b, np.arange(len(b_ids)))
        written = np.empty(len(a_ids) + len(b_ids), object)
        place_a = np.arange(len(a_ids)) + np.concatenate(([0], last_b + 1))[group_a]
        place_b = np.arange(len(b_ids)) + last_a[group_b] + 1
        written[place_a], written[place_b] = self.names[","][a_ids], self.names[","][b_ids]
        written[place_a[last_a]], written[place_b[last_b]] = self.names["|"][a_ids[last_a]], self.names[";"][b_ids[last_b]]
        links = (a_ids[last_a] * self.b_size + b_ids[last_b]).astype(self.code).tobytes()

        parts, size = written.tolist(), self.code.itemsize
        from_a = from_b = from_group = 0
        ends = [np.searchsorted(x, word_ends, side="right").tolist() for x in (a_ends, b_ends, cuts)]
        for word, to_a, to_b, group in zip(words, *ends, strict=True):
            named = "".join(parts[from_a + from_b : to_a + to_b])
            self.known[word] = to_a - from_a, to_b - from_b, group - from_group, named, links[from_group * size : group * size]
            from_a, from_b, from_group = to_a, to_b, group


def read_vocabularies(byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> tuple[str, bytes]:
    """The contents of both vocabulary files, by default of those in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_vocabulary or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a:
        with open(piece_vocabulary or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
            return a.read(), b.read()


def align_tokens(docs: DataFrame, vocabularies: tuple[str, bytes] | None = None, digests: bool = False) -> DataFrame:
    """Per document: the tokens of both tokenizers (``n_a``, ``n_b``), their ``groups`` and the links between them.

    A group is written as its A ids, a bar and its B ids (``1,2|7;3|8,9``).
    The last tokens of a group end together and are linked; ``links`` holds a
    little-endian code for each link, the A id times the size of vocabulary B
    plus the B id.  Both read the text after a space.  Null and empty texts,
    and texts that the tokens of either side don't spell byte by byte, have no
    tokens and an empty ``groups``.  With ``digests``, ``groups`` holds the
    SHA-256 digest of that text, which is several times as long as the document.
    """
    contents = vocabularies or read_vocabularies()

    def written(groups: str) -> str:
        return hashlib.sha256(groups.encode()).hexdigest() if digests and groups else groups

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*contents)
        gc.disable()  # Millions of small values without cycles: looking for cycles takes a tenth of the time.
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                texts = [(text or b"").decode(errors="replace") for text in part.column(1).to_pylist()]
                found = [x or (0, 0, 0, "", b"") for x in aligner.texts(texts)]
                found = [(n_a, n_b, groups, written(named[:-1]), links) for n_a, n_b, groups, named, links in found]
                columns = zip(zip(*found, strict=True), [pa.int64(), pa.int64(), pa.int64(), pa.large_string(), pa.large_binary()], strict=True)
                arrays = [part.column(0), *(pa.array(values, kind) for values, kind in columns)]
                arrays[4], arrays[5] = arrays[4].cast(pa.string()), arrays[5].cast(pa.binary())
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
        gc.enable()

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(align, shape)


def count_links(aligned: DataFrame, code: np.dtype) -> DataFrame:
    """How often each link code occurs in all documents (``code``, ``count``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 2000) for whole in batches for at in range(0, whole.num_rows, 2000)):
            codes, number = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), code), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(number)], ["code", "count"])

    return aligned.select("links").mapInArrow(count, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))


def alignment_report(docs: DataFrame, vocabularies: tuple[str, bytes] | None = None, common_links: int = 200_000) -> DataFrame:
    """Per document: its tokens, groups and links, and how usual its links are in the whole corpus.

    The count of a link is how often its two ids are linked in all documents.
    ``n_best`` counts links that no other A id exceeds for the same B id,
    ``count_sum`` adds up the counts of all links, and ``groups_sha256`` is the
    digest of the groups, empty without tokens.  ``common_links`` bounds the
    links that every task looks up by itself; all others are joined.
    """
    contents = vocabularies or read_vocabularies()
    aligner = Aligner(*contents)
    code, b_size = aligner.code, aligner.b_size
    aligned = align_tokens(docs, contents, digests=True).withColumnRenamed("groups", "groups_sha256")
    aligned = store(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")

    counted = store(count_links(aligned, code), "link-counts").withColumn("b", F.col("code") % b_size)
    highest = counted.groupBy("b").agg(F.max("count").alias("highest"))
    rated = counted.join(highest, "b").select("code", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    known = most_common(rated, common_links).orderBy("code").toArrow()
    codes, counts, best = (known.column(c).to_numpy() for c in ("code", "count", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: the sums over its common links, and the codes of the others."""
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            links = batch.column(1).to_pylist()
            ends = np.cumsum([len(x) // code.itemsize for x in links])
            found = np.frombuffer(b"".join(links), code).astype(np.int64)
            at = np.minimum(np.searchsorted(codes, found), max(len(codes) - 1, 0))
            hit = codes[at] == found if len(codes) else np.zeros(len(found), bool)
            sums = [np.concatenate(([0], np.cumsum(np.where(hit, x[at] if len(x) else 0, 0))))[np.concatenate(([0], ends))] for x in (counts, best)]
            missing = np.concatenate(([0], np.cumsum(~hit)))[np.concatenate(([0], ends))]
            others = pa.ListArray.from_arrays(pa.array(missing, pa.int32()), pa.array(found[~hit]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.diff(x)) for x in sums), others], ["row", "count_sum", "n_best", "others"])

    looked_up = store(aligned.select("row", "links").mapInArrow(look_up, "row long, count_sum long, n_best long, others array<long>"), "link-sums")
    rare = looked_up.select("row", F.explode("others").alias("code")).join(rated, "code")
    rare = rare.groupBy("row").agg(F.sum("count").alias("rare_sum"), F.sum("best").alias("rare_best"))
    sums = looked_up.drop("others").join(rare, "row", "left").select(
        "row",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
    )
    return aligned.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
