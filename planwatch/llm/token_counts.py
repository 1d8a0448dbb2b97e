"""Number of subword tokens in each document under a unigram model of an existing vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.lattice import Pieces, default_vocabulary, in_tries, rank_scores, read_vocabulary

#: A word with the space before it, or a run of white space; together they are the whole text.
PRE_TOKEN = re.compile(rb" ?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+?(?= [^\x20\x09-\x0D])|[\x20\x09-\x0D]+")
_MAX_KNOWN = 500_000


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of pre-tokens it has seen."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.known = pieces, {}

    def count(self, texts: list[bytes | None]) -> list[int]:
        """The number of tokens in each text, 0 for null."""
        split = [PRE_TOKEN.findall(text or b"") for text in texts]
        if len(self.known) > _MAX_KNOWN:
            self.known.clear()
        self._learn({word for words in split for word in words if word not in self.known})
        return [sum(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, words: set[bytes]) -> None:
        split = {word: self.pieces.parts(word) for word in words}
        counts: dict[bytes, int] = {}
        for trie in in_tries({part for parts in split.values() for part in parts}, self.pieces):
            counts.update(zip(trie.words, trie.best_counts().tolist(), strict=True))
        self.known.update({word: sum(map(counts.__getitem__, parts)) for word, parts in split.items()})


def token_counts(docs: DataFrame, vocabulary: str | None = None, texts_at_once: int = 500) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every document.

    Texts are cut into pre-tokens (words with the space before them, and other
    white space), and each is spelled with the pieces of ``vocabulary`` that
    are most probable together.  The file ranks its pieces, and their
    probability falls with the rank.  A null or empty text has no tokens.
    """
    names = read_vocabulary(vocabulary or default_vocabulary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(Pieces(names, rank_scores(len(names))))
        for batch in batches:
            for at in range(0, batch.num_rows, texts_at_once):
                part = batch.slice(at, texts_at_once)
                found = counter.count(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int64())], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, f"doc_id {kind}, n_tokens long")
