"""Helpers the corpus operators share: text expressions, stored intermediates, safe column joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwatch.scratch import stored as store

__all__ = ["WHITE", "ascii_lower", "let", "most_common", "store", "strip", "with_columns_of", "with_text", "words"]

#: White space that separates words, as the body of a regular expression class.
WHITE = r"\x20\x09-\x0D"
_WHITE_CHARS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def strip(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.btrim(text, F.lit(_WHITE_CHARS))


def words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for a null text."""
    spaced = F.coalesce(text, F.lit(""))
    for white in _WHITE_CHARS[1:]:
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def with_columns_of(docs: DataFrame, extra: DataFrame, key: str) -> DataFrame:
    """``docs`` with the columns of ``extra`` looked up by ``key``; columns of the same name are replaced."""
    clashing = [c for c in extra.columns if c != key]
    return docs.drop(*clashing).join(extra, key, "left")


def most_common(counted: DataFrame, limit: int) -> DataFrame:
    """Rows of ``counted`` with the highest ``count``, ``limit`` of them at most.

    The lowest count that fits is taken from a histogram with eight steps for
    every doubling, so that no task has to rank the rows.
    """
    level = F.floor(8 * F.log2(F.col("count") + 1))
    room, lowest = limit, None
    for step, rows in sorted(counted.groupBy(level).count().collect(), reverse=True):
        room -= rows
        if room < 0:
            break
        lowest = step
    return counted.where(F.lit(False) if lowest is None else level >= lowest)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` in its own column order with a new text, and ``n_chars`` brought up to date where it exists."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed
