"""Language of a text by prediction by partial matching over bytes.

For every language, a tree of byte contexts holds how often each byte followed
each context of up to three bytes in labelled texts.  A byte is coded in its
longest known context; if it never followed that context, an escape is coded
and the next shorter one is tried.  The statistics stay frozen, so the length
of the code for a text depends on its bytes only, and the language with the
shortest code is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwatch.llm.batches import text_groups

ORDER = 3
UNKNOWN = "und"
_CHUNK_BYTES = 1 << 18
_SLOT_BITS = 20
_MULTIPLIER = np.uint32(2654435769)


def byte_runs(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Each byte with the three before it as one number; line feeds stand before the start of a text."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    runs = codes.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(codes), 10, np.uint32)
        before[back:] = codes[:-back]
        for i in range(back):
            at = starts + i
            before[at[at < len(codes)]] = 10
        runs |= before << np.uint32(8 * back)
    return runs


class ContextTree:
    """Frozen context statistics of one language."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            mask = (1 << 8 * (order + 1)) - 1
            seen, place = np.unique(runs & np.uint32(mask), return_inverse=True)
            times = np.bincount(place, counts, len(seen))
            contexts, place = np.unique(seen >> np.uint32(8), return_inverse=True)
            self.levels.append((mask, seen, times, contexts, np.bincount(place, times), np.bincount(place)))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """The code length of the last byte of each run after the bytes before it."""

        def find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
            return at, sorted_values[at] == wanted

        total, todo = np.zeros(len(runs)), np.arange(len(runs))
        for mask, seen, times, contexts, context_times, followers in reversed(self.levels):
            run = runs[todo] & np.uint32(mask)
            context, known = find(contexts, run >> np.uint32(8))
            symbol, coded = find(seen, run)
            share = np.where(coded, times[symbol], followers[context]) / (context_times[context] + followers[context])
            total[todo] -= np.where(known, np.log2(share), 0)
            todo = todo[~coded]
        total[todo] += 8
        return total


class LanguageModel:
    """Context trees of several languages, with the code lengths of all runs they have seen in one table."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.trees = [ContextTree(*counts[name]) for name in self.languages]
        self.runs = np.unique(np.concatenate([np.zeros(1, np.uint32), *(runs for runs, _ in counts.values())]))
        self.table = self._bits(self.runs)
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slots[self._slot(self.runs)] = np.arange(len(self.runs))

    def _bits(self, runs: np.ndarray) -> np.ndarray:
        return np.stack([tree.bits(runs) for tree in self.trees], axis=1) if self.trees else np.zeros((len(runs), 0))

    @staticmethod
    def _slot(runs: np.ndarray) -> np.ndarray:
        return (runs * _MULTIPLIER) >> np.uint32(32 - _SLOT_BITS)

    def code_lengths(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """Bits for each text (row) in each language (column)."""
        runs = byte_runs(data, starts)
        place = self.slots[self._slot(runs)]
        other = np.flatnonzero(self.runs[place] != runs)
        bits = self.table[place]
        if len(other):
            rare, again = np.unique(runs[other], return_inverse=True)
            bits[other] = self._bits(rare)[again]
        sums = np.zeros((len(starts), len(self.trees)))
        filled = np.flatnonzero(np.diff(np.append(starts, len(data))))
        sums[filled] = np.add.reduceat(bits, starts[filled], axis=0)
        return sums


def learn_languages(docs: DataFrame, texts_per_language: int = 2000) -> LanguageModel:
    """Learns from the distinct texts of the rows with a ``lang``.

    Of a language with more than ``texts_per_language`` distinct texts, about
    that many are taken, chosen by a hash of the text; each is read whole and
    once, however many copies it has.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    code = F.xxhash64("text")
    distinct = {lang: n for lang, n in labelled.groupBy("lang").agg(F.count_distinct(code)).collect()}
    if not distinct:
        return LanguageModel({})
    shares = F.create_map(*[F.lit(x) for lang, n in distinct.items() for x in (lang, min(1.0, texts_per_language / n))])
    sample = labelled.where(F.pmod(code, F.lit(1 << 20)) < F.element_at(shares, F.col("lang")) * (1 << 20)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(languages)):
                for _, data, starts in text_groups(batch.column(1).filter(pa.array(languages == lang)), 1 << 24):
                    runs, times = np.unique(byte_runs(data, starts), return_counts=True)
                    columns = [pa.array([lang] * len(runs)), pa.array(runs.astype(np.int64)), pa.array(times)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "times"])

    texts = sample.select("lang", F.lower("text").cast("binary"))
    counted = texts.mapInArrow(count, "lang string, run long, times long").groupBy("lang", "run").agg(F.sum("times").alias("times"))
    found = counted.toArrow()
    languages, runs, times = (found.column(i).to_numpy() for i in range(3))
    return LanguageModel({lang: (runs[languages == lang].astype(np.uint32), times[languages == lang]) for lang in set(languages)})


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, from its text alone.

    ``score`` is the probability of the language if all are equally likely
    beforehand.  Texts that are null or have no letter are ``und`` with score
    0, and so is everything if nothing could be learnt.
    """
    languages = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((batch.num_rows, len(model.languages)))
            for row, data, starts in text_groups(batch.column(2), _CHUNK_BYTES):
                bits[row : row + len(starts)] = model.code_lengths(data, starts)
            best, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            lettered = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            if model.languages:
                best[lettered] = bits[lettered].argmin(axis=1)
                score[lettered] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)[lettered]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages[best]), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select("doc_id", lettered, F.lower("text").cast("binary"))
    return texts.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
