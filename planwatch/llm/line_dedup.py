"""Removal of lines that repeat across documents, with an index of line keys in levelled sorted runs.

Documents are taken in batches of ascending ids.  Each batch reduces its lines
to one row per key with the smallest id holding it, removes by merge anti-joins
the keys that earlier runs hold, and adds the rest as a sorted run of its own.
Runs of one level are merged into one run of the next level as soon as there
are ``fanout`` of them, so a batch never meets more than a few runs.  Because
ids ascend from batch to batch, the run that holds a key names the smallest
document with that line, and every other document loses the line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.llm.tables import ascii_lower, let, store, strip, with_columns_of, with_text
from planwatch.scratch import run_path

KEY = ["key_a", "key_b"]

#: The result of :func:`line_report` stated in SQL (DuckDB) over a table ``documents``.
LINE_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS pos FROM texts
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


class LineRuns:
    """Line keys seen so far, as bucketed and sorted runs in levels.

    Every key is in exactly one run, with the document that first held it.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[tuple[str, str]]] = [[]]
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def unseen(self, holders: DataFrame) -> DataFrame:
        """Rows of ``holders`` whose key is in no run; runs are bucketed, so only ``holders`` is shuffled."""
        for table, _ in (run for level in self.levels for run in level):
            holders = holders.join(self.spark.table(table).hint("merge"), KEY, "left_anti")
        return holders

    def add(self, holders: DataFrame) -> None:
        """Adds new keys as a run, then merges levels that are full."""
        self.levels[0].append(self._write(holders))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                merged = self._write(self._rows(level))
                for table, _ in level:
                    self.spark.sql(f"DROP TABLE {table}")
                level.clear()
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(merged)

    def holders(self) -> DataFrame:
        """Every key with the first document that holds it."""
        return self._rows([run for level in self.levels for run in level])

    def forget(self) -> None:
        """Takes the runs out of the catalog; their files stay readable."""
        for table, _ in (run for level in self.levels for run in level):
            self.spark.sql(f"DROP TABLE {table}")

    def _rows(self, runs: list[tuple[str, str]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[path for _, path in runs])

    def _write(self, holders: DataFrame) -> tuple[str, str]:
        table, path = f"line_run_{uuid.uuid4().hex}", run_path(self.spark, "line-run")
        rows = holders.select(*KEY, "holder").repartition(self.buckets, *KEY)
        self.schema = rows.schema
        rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", path).saveAsTable(table)
        return table, path


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line long enough to be compared: a 128-bit hash of its key, the document and the position.

    Each argument of a hash is the seed of the next, so the second half has its own seed first.
    """
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(_split(ascii_lower(F.col("text")))))
    key = strip(F.col("col"))
    return lines.select("doc_id", F.col("pos"), key.alias("key")).where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"), "doc_id", "pos"
    )


def _batches(lines: DataFrame, batches: int) -> list[Column]:
    """Conditions that split the lines into batches of ascending document ids."""
    cuts = [F.lit(i / batches) for i in range(1, batches)]
    bounds = lines.agg(F.percentile_approx("doc_id", F.array(*cuts)).alias("cuts")).first()["cuts"] if cuts else []
    edges = [None, *sorted(set(bounds or [])), None]
    return [
        (F.lit(True) if low is None else F.col("doc_id") > low) & (F.lit(True) if high is None else F.col("doc_id") <= high)
        for low, high in zip(edges, edges[1:], strict=False)
    ]


def repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """Per document that loses lines: ``doc_id`` and the positions of the lines to drop (``dropped_at``)."""
    lines = store(_line_keys(docs, min_chars), "line-keys")
    runs = LineRuns(docs.sparkSession, fanout)
    for batch in _batches(lines, batches):
        runs.add(runs.unseen(lines.where(batch).groupBy(*KEY).agg(F.min("doc_id").alias("holder"))))
    holders = runs.holders()
    runs.forget()
    repeated = lines.join(holders, KEY).where("doc_id > holder")
    return repeated.groupBy("doc_id").agg(F.collect_list("pos").alias("dropped_at"))


def _deduplicated(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with its lines as an array (``lines``) and the positions of those to drop (``dropped_at``)."""
    return with_columns_of(docs, repeated_lines(docs, **options), "doc_id")


def _kept_text() -> Column:
    """The text without its dropped lines, in time linear in its lines."""
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped_at"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return F.when(F.col("dropped_at").isNull(), F.col("text")).otherwise(let(_split(F.col("text")), rest))


def drop_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` without lines that an earlier document already has.

    A line is compared by its text without white space at both ends and with
    A-Z in lower case; lines shorter than ``min_chars`` code points stay.  A
    repeated line stays only in the document with the smallest id, wherever it
    stands there.  Null texts stay null, rows without an id stay as they are,
    and rows that share an id count as copies of one document.  All columns
    are kept; ``n_chars`` follows the new text.
    """
    held = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")
    kept = _deduplicated(held, **options).select(F.col("doc").withField("text", _kept_text()).alias("doc"))
    return with_text(kept.select("doc.*"), F.col("text")).select(*docs.columns)


def line_report(docs: DataFrame, **options: int) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the SHA-256 of the text that stays (null: empty)."""
    return _deduplicated(docs.select("doc_id", "text"), **options).select(
        "doc_id",
        F.size(_split(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_distinct("dropped_at")), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(_kept_text(), F.lit("")), 256).alias("kept_sha256"),
    )
