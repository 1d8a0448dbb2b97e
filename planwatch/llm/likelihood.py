"""Probability of whole texts under a subword model that sums over all spellings.

A text is a sequence of pieces from an existing vocabulary, then an end.  Its
probability is the sum over every way to cut its words into pieces.  The
probabilities of the pieces start from their rank in the vocabulary and are
fitted to the words of the training documents by expectation maximisation.

The corpus is reduced to its distinct words, which are scored once.  Texts
look up the most common words where they are read; only rare words are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwatch.llm.batches import joined
from planwatch.llm.lattice import Pieces, default_vocabulary, in_tries, rank_scores, read_vocabulary, word_log_probabilities
from planwatch.llm.tables import most_common, store

_FLUSH = 1_000_000
#: Words in one trie: more of them share more work.
_TRIE_WORDS = 100_000


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or b"").lower().split()


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Every distinct word (``word``, as bytes) with its count in the ``training`` rows, 0 for words found elsewhere only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "count"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text, learn in zip(*batch.columns, strict=True):
                if learn.as_py():
                    found.update(_words(text))
                else:
                    found.update(dict.fromkeys(_words(text), 0))
                if len(found) > _FLUSH:
                    yield rows()
                    found.clear()
        yield rows()

    texts = docs.select(F.col("text").cast("binary"), F.coalesce(training, F.lit(False)))
    return texts.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _spelled(words: list[bytes]) -> list[bytes]:
    return [b" " + word for word in words]


def fit_pieces(words: DataFrame, names: list[bytes], texts: int, rounds: int = 4) -> np.ndarray:
    """Log probabilities of the pieces, leaving room for the end of ``texts`` texts.

    Each round counts how often every piece is expected in the words under the
    scores so far.  The counts are as many as the vocabulary has pieces.
    """
    scores = rank_scores(len(names))
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            pieces, total = Pieces(names, scores), np.zeros(len(names))
            for batch in joined(batches, _TRIE_WORDS):
                weights: Counter[bytes] = Counter()
                for word, count in zip(_spelled(batch.column(0).to_pylist()), batch.column(1).to_pylist(), strict=True):
                    for part in pieces.parts(word):
                        weights[part] += count
                for trie in in_tries(weights, pieces):
                    total += trie.expected_pieces(np.array([weights[p] for p in trie.words], float))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], ["piece", "n"])

        expected = words.where("count > 0").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n"))
        counts = np.full(len(names), 0.01)
        for piece, n in expected.collect():
            counts[piece] += n
        scores = np.log(counts / (counts.sum() + texts))
    return scores


def score_texts(
    docs: DataFrame, training: Column, vocabulary: str | None = None, rounds: int = 4, common_words: int = 200_000
) -> DataFrame:
    """One row per document with its log10 probability under the subword model and under word counts.

    ``training`` marks the rows to learn from.  Tokens are the words of the
    text with A-Z lowered, and one end; null texts are empty.  ``n_known``
    counts tokens found in the training rows, which have ``train_tokens`` in
    all.  ``base_score`` takes each token's count plus one over all tokens;
    ``score`` is the marginal probability.  ``common_words`` bounds the words
    sent to every task, not the words that are scored.
    """
    names = read_vocabulary(vocabulary or default_vocabulary())
    words = store(word_counts(docs, training), "word-counts")
    texts = docs.where(training).count()
    counted, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    total, spread = counted + texts, counted + texts + distinct + (texts > 0) + 1
    scores = fit_pieces(words, names, texts, rounds)
    end = math.log10(max(texts, 1) / (counted + max(texts, 1)))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(names, scores)
        for batch in joined(batches, _TRIE_WORDS):
            found = word_log_probabilities(_spelled(batch.column(0).to_pylist()), pieces) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], ["word", "count", "log_p"])

    words = store(words.mapInArrow(score_words, "word binary, count long, log_p double"), "word-scores")
    common = most_common(words, common_words).toArrow()
    listed = common.column("word").to_pylist()
    count, log_p = (common.column(c).to_numpy() for c in ("count", "log_p"))
    base = np.log10((count + 1) / spread)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names_out = ["row", "doc_id", "learned", "word", "times", "n_words", "known", "base", "log"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over common words for each text, and a row for each of its other words."""
        place = {word: i for i, word in enumerate(listed)}
        for batch in batches:
            rows: list[tuple] = []
            for row, doc, learned, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3), strict=True):
                found = _words(text)
                at = np.fromiter(map(place.get, found, repeat(-1)), np.int64, len(found))
                known = at[at >= 0]
                sums = len(found), int((count[known] > 0).sum()), base[known].sum(), log_p[known].sum()
                # A key with a space is no word: it spreads these rows over the tasks of the join.
                rows.append((row, doc, learned, b" %d" % row, 0, *sums))
                others = Counter(found[i] for i in np.flatnonzero(at < 0))
                rows += [(row, None, None, word, n, 0, 0, 0.0, 0.0) for word, n in others.items()]
            if rows:
                types = [pa.int64(), batch.column(1).type, pa.bool_(), pa.binary(), *[pa.int64()] * 3, pa.float64(), pa.float64()]
                columns = [pa.array(values, t) for values, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names_out)

    texts_in = docs.select(
        F.monotonically_increasing_id(), "doc_id", F.coalesce(training, F.lit(False)), F.col("text").cast("binary")
    )
    found = texts_in.mapInArrow(
        look_up,
        f"row long, doc_id {kind}, learned boolean, word binary, times long, n_words long, known long, base double, log double",
    )
    times, seen = F.col("times"), F.coalesce("count", F.lit(0))
    return (
        found.join(words, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            (~F.max("learned")).alias("held_out"),
            (F.sum("n_words") + 1).alias("n_tokens"),
            (F.sum(F.col("known") + F.when(seen > 0, times).otherwise(0)) + int(texts > 0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.sum(F.col("base") + times * F.log10((seen + 1) / F.lit(spread))) + math.log10((texts + 1) / spread)).alias("base_score"),
            (F.sum(F.col("log") + times * F.coalesce("log_p", F.lit(0.0))) + end).alias("score"),
        )
        .drop("row")
    )
