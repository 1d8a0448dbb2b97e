"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a budget of words.  Whole passes over a source come first;
what is left of its budget is filled with documents in the order of
exponential keys divided by document quality (Efraimidis and Spirakis), so
better documents are likelier to be seen once more.  The running totals that
cut a source at its budget are taken in two steps, over slices of the key and
then within a slice, so that a source with most of the rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwatch.llm.tables import WHITE, store, words

#: The sizes and targets of :func:`mix_report` stated in SQL (DuckDB) over a table ``documents``.
TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size) AS source_size, (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT a.source, (t.total - coalesce(sum(3 * b.source_size), 0)) / (t.weight - coalesce(sum(b.weight), 0)) AS level
    FROM sources a CROSS JOIN (SELECT sum(source_size) AS total, sum(weight) AS weight FROM sources) t
    LEFT JOIN sources b ON b.source_size / b.weight < a.source_size / a.weight
    GROUP BY a.source, t.total, t.weight
)
SELECT doc_id, size, source_size, least(3.0 * source_size, (SELECT max(level) FROM levels) * weight) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def text_hash(text: str = "text") -> Column:
    """A hash that stands for the text of a document; null texts count as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1 that falls with the share of a text that is neither letters, digits nor white space."""
    other = F.char_length(F.regexp_replace(text, rf"[\p{{L}}\p{{N}}{WHITE}]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 4 * other / F.greatest(F.char_length(text), F.lit(1))), F.lit(0.1))


def source_targets(sizes: DataFrame, max_epochs: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source: its size and the words the mix takes from it (``source_size``, ``target``).

    Sources in code point order, null last, take the ``weights`` in turn and
    share the total size by them.  No source gives more than ``max_epochs``
    times its size; what it can't give is shared by weight among the others.
    That ends at one level of words per unit of weight, the largest of the
    levels reached by capping the sources that have least for their weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
    poorer = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    free = F.sum("source_size").over(everything) - F.coalesce(max_epochs * F.sum("source_size").over(poorer), F.lit(0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(poorer), F.lit(0))
    levels = weighted.withColumn("level", free / shares)
    level = F.max("level").over(everything)
    target = F.least(max_epochs * F.col("source_size").cast("double"), level * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _sized(docs: DataFrame, quality: Column, seed: int) -> DataFrame:
    """Per document: size in words and its sampling key, small for documents to take first.

    The key also follows from the text (``text_hash``), so documents without an
    id, or with the same one, have keys of their own.
    """
    held = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), text_hash().alias("text_hash"), quality.alias("quality"))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 11) + 0.5) / float(2**53)
    return held.withColumn("key", -F.log(chance) / F.col("quality")).drop("quality")


def _taken(docs: DataFrame, quality: Column | None, max_epochs: int, seed: int) -> DataFrame:
    """The rows of :func:`mix_report` with the ``text_hash`` of each document.

    Documents are dealt out in slices of (source, key) whose borders are taken
    from the keys, so that every slice holds about as many, whatever the source.
    """
    sized = store(_sized(docs, text_quality(F.col("text")) if quality is None else quality, seed), "mix-sizes")
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sized.repartitionByRange(slices, "source", "key", "doc_id").withColumn("slice", F.spark_partition_id())
    sized = store(dealt, "mix-slices")
    targets = source_targets(sized, max_epochs)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    parts = parts.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).drop("slice_size")
    plan = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    plan = plan.select("p.source", "slice", "before", "source_size", "target")

    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ranked = sized.withColumn("up_to", F.sum("size").over(within))
    same_slice = F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.slice") == F.col("p.slice"))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    left = F.col("target") - passes * F.col("source_size")
    once_more = F.col("before") + F.col("up_to") - F.col("size") / 2 < left
    return ranked.alias("r").join(plan.alias("p"), same_slice).select(
        "doc_id", "text_hash", "size", "source_size", "target", (F.col("size") * (passes + once_more.cast("int"))).cast("long").alias("taken")
    )


def mix_report(docs: DataFrame, quality: Column | None = None, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Per document: its size, its source's size and target, and how many of its words the mix takes.

    ``quality`` is a positive weight per document, :func:`text_quality` by
    default.  Whole documents are taken: the last one of the partial pass is
    the one whose middle lies before the budget's end, so a source misses its
    target by at most half a document.  Null texts have size 0; documents with
    a null source form one source.  The same rows give the same mix.
    """
    return _taken(docs, quality, max_epochs, seed).drop("text_hash")


def mix_sources(docs: DataFrame, quality: Column | None = None, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix, each with how often it is read (``copies``, one or more).

    Documents that the mix does not take, and empty ones, are left out.
    Documents without an id take part like any others; equal rows are read
    equally often.  A column ``copies`` of the input is replaced.
    """
    taken = _taken(docs, quality, max_epochs, seed).where("taken > 0").groupBy("doc_id", "text_hash")
    copies = taken.agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (text_hash("d.text") == F.col("c.text_hash"))
    names = [c for c in docs.columns if c.lower() != "copies"]
    return docs.alias("d").join(copies.alias("c"), same).select(*[F.col(f"d.`{c}`") for c in names], "c.copies")
