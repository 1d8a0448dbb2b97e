"""Quality rules that clean a document line by line before they judge it.

Each line must look like prose: it has sentence punctuation, is no list of
links or cells, and carries none of the phrases that web pages repeat.  Lines
that fail are removed.  A document that loses too much text this way, that is
too short, or that mostly repeats itself is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwatch.llm.tables import WHITE, let, with_text, words

#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "log in",
    "privacy policy",
    "read more",
    "sign up",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
)

#: Sentence marks of scripts other than Latin, Chinese and Japanese, as the body of a regular expression class.
OTHER_MARKS = (
    r"\u037E\u0387\u0589\u055C\u055E\u061B\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965"
    r"\u0F0D-\u0F12\u104A\u104B\u1362\u1364-\u1368\u166E\u1735\u1736\u17D4-\u17D6\u1803\u1809\u1944\u1945\u1AA8-\u1AAB"
    r"\u1B5A\u1B5B\u1B5E\u1B5F\u1C3B\u1C3C\u1C7E\u1C7F\u203C\u203D\u2047-\u2049\uA4FF\uA60E\uA60F\uA6F3\uA6F7\uA876\uA877"
    r"\uA8CE\uA8CF\uA92F\uA9C8\uA9C9\uAA5D-\uAA5F\uAAF0\uAAF1\uABEB\uFF0E\uFF1A\uFF1B\uFF61"
)

#: The counts of :func:`quality_report` stated in SQL (DuckDB) over a table ``documents``.
TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), starts AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS i, unnest(words[1:len(words) - 2]) AS a,
           unnest(words[2:len(words) - 1]) AS b, unnest(words[3:]) AS c
    FROM texts WHERE len(words) > 2
), windows AS (
    SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, a, b, c) AS n FROM starts
), covered AS (
    SELECT doc_id, count(DISTINCT pos) AS n FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS pos FROM windows WHERE n > 1) GROUP BY doc_id
), lines AS (
    SELECT doc_id, list_filter(string_split(text, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS l FROM texts
)
SELECT t.doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols, len(l) - len(list_distinct(l)) AS n_dup_lines,
       coalesce(c.n, 0) AS n_repeat_words, len(words) < 50 OR 100 * coalesce(c.n, 0) > 50 * len(words) AS base_failed
FROM texts t JOIN lines USING (doc_id) LEFT JOIN covered c USING (doc_id)
"""


def repeated_window_words(found: Column) -> Column:
    """How many of the words ``found`` (an array) lie in a run of three words that occurs at least twice in it.

    Runs are sorted by hash, so equal ones are neighbours; the work is
    n log n in the words of one document, however repetitive it is.
    """
    place_bits = F.length(F.bin(F.size(found)))

    def placed_runs(hashes: Column, bits: Column) -> Column:
        def run(word: Column, i: Column) -> Column:
            following = F.xxhash64(word, F.get(hashes, i + 1), F.get(hashes, i + 2))
            return F.coalesce(F.call_function("shiftleft", following, bits).bitwiseOR(i.cast("long")), F.lit(0))

        return F.sort_array(F.transform(hashes, run))

    def repeated(ordered: Column, bits: Column) -> Column:
        def run(x: Column) -> Column:
            return F.call_function("shiftright", x, bits)

        def same(x: Column, i: Column) -> Column:
            return F.coalesce(run(F.get(ordered, i)) == run(x), F.lit(False))

        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def starts(bits: Column) -> Column:
        runs = let(F.transform(found, lambda word: F.xxhash64(word)), lambda hashes: placed_runs(hashes, bits))
        place = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(let(runs, lambda ordered: repeated(ordered, bits)), lambda x: x.bitwiseAND(place)))

    return F.aggregate(
        let(place_bits, starts),
        F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")),
        lambda seen: seen["n"],
    )


def is_prose(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; blank lines pass.

    Punctuation: it ends a sentence somewhere, and does not shout all along.
    Navigation: at most one separator or symbol for every 20 characters.
    """
    length = F.char_length(line).cast("long")
    ends_sentences = line.rlike(r"[.!?:;…。！？]") | line.rlike(f"[{OTHER_MARKS}]")
    shouts = (length - F.char_length(F.replace(line, F.lit("!!"), F.lit("")))) * 10 > length
    listed = F.char_length(F.regexp_replace(line, r"[^#*$%&|<>•»]+", "")).cast("long") * 20 > length
    furniture = (length < 120) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~line.rlike(f"[^{WHITE}]") | (ends_sentences & ~shouts & ~listed & ~furniture)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _judged(docs: DataFrame, min_words: int, max_repeated: int, min_kept: int) -> DataFrame:
    """``verdict``: the counts of each text, its cleaned text and whether the document is kept."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.char_length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            repeated_window_words(found).alias("n_repeat_words"),
        ),
    )
    lines = let(
        _lines(F.col("text")),
        lambda all_lines: let(
            F.filter(all_lines, lambda line: line.rlike(f"[^{WHITE}]")),
            lambda filled: F.struct(
                (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
                F.array_join(F.filter(all_lines, is_prose), "\n").alias("clean_text"),
            ),
        ),
    )
    n, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    kept_chars, chars = F.char_length("lines.clean_text").cast("long"), F.char_length(text).cast("long")
    return (
        docs.withColumns({"counts": counts, "lines": lines})
        .withColumn("base_failed", (n < min_words) | (100 * repeated > max_repeated * n))
        .withColumn("kept", ~F.col("base_failed") & (100 * kept_chars >= min_kept * chars))
    )


def clean_documents(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, min_kept: int = 50) -> DataFrame:
    """The documents that pass, without their failing lines.

    A document goes if it has fewer than ``min_words`` words, if more than
    ``max_repeated`` percent of its words lie in repeated runs of three, or if
    its remaining lines hold less than ``min_kept`` percent of its text.  Null
    texts count as empty and go.  All columns are kept; ``n_chars`` follows
    the new text.
    """
    judged = _judged(docs.select("text", F.struct(*docs.columns).alias("doc")), min_words, max_repeated, min_kept)
    kept = judged.where("kept").select(F.col("doc").withField("text", F.col("lines.clean_text")).alias("doc"))
    return with_text(kept.select("doc.*"), F.col("text")).select(*docs.columns)


def quality_report(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, min_kept: int = 50) -> DataFrame:
    """Per document: counts of its text, whether it fails the length and repetition limits, and whether it is kept.

    ``n_repeat_words`` counts words in runs of three that occur at least twice
    in the text, ``n_dup_lines`` lines equal to an earlier line.
    """
    return _judged(docs.select("doc_id", "text"), min_words, max_repeated, min_kept).select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "lines.n_dup_lines",
        "counts.n_repeat_words", "base_failed", "kept",
    )
