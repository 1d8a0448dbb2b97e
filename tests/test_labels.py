from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from planwatch.functions.labels import hours_minutes_label, html_text, minutes_label
from planwatch.functions.status import decode_status, is_known_status, is_padded

LABELS = [
    # seconds, label, label in compat mode
    (0.0, "0hh : 0mi", "0hh : 0mi"),
    (1.0, "0hh : 1mi", "0hh : 1mi"),
    (60.0, "0hh : 1mi", "0hh : 1mi"),
    (3540.0, "0hh : 59mi", "0hh : 59mi"),
    (3541.0, "1hh : 0mi", "1hh : 0mi"),
    (3600.0, "1hh : 0mi", "1hh : 0mi"),
    (3601.0, "1hh : 1mi", "1hh : 1mi"),
    (3600.4, "1hh : 1mi", "1hh : 1mi"),
    (68400.0, "19hh : 0mi", "20hh : 0mi"),
    (72000.0, "20hh : 0mi", "20hh : 0mi"),
    (75600.0, "21hh : 0mi", "22hh : 0mi"),
    (None, None, "hh : mi"),
]


@pytest.fixture(scope="module")
def label_frame(spark):
    return spark.createDataFrame([(s,) for s, _, _ in LABELS], "s double")


def test_hours_minutes_labels(label_frame):
    rows = label_frame.select(
        hours_minutes_label("s").alias("fixed"), hours_minutes_label("s", compat=True).alias("compat")
    ).collect()
    assert [(r.fixed, r.compat) for r in rows] == [(f, c) for _, f, c in LABELS]


def test_minutes_label(spark):
    rows = spark.createDataFrame([(3,), (None,)], "n long").select(
        minutes_label("n").alias("a"), minutes_label("n", compat=True).alias("b")
    ).collect()
    assert [(r.a, r.b) for r in rows] == [("3 mi", "3 mi"), (None, " mi")]


def test_status_decoding(spark):
    codes = ["D", "D ", " E", "R", "W", "M", "A", "d", None, ""]
    rows = spark.createDataFrame([(c,) for c in codes], "s string").select(
        decode_status("s").alias("label"), is_known_status("s").alias("known"), is_padded("s").alias("padded")
    ).collect()
    assert [r.label for r in rows] == ["Done", "Done", "ERROR", "Running", "Waiting", "Warning", "A", "d", None, ""]
    assert [r.known for r in rows] == [True, True, True, True, True, True, False, False, False, False]
    assert [r.padded for r in rows] == [False, True, True, False, False, False, False, False, False, False]


def test_html_text_escapes(spark):
    row = spark.createDataFrame([('a&b <c> "d"',), (None,)], "t string").select(html_text("t").alias("h")).collect()
    assert [r.h for r in row] == ["a&amp;b &lt;c&gt; &quot;d&quot;", ""]


def test_label_minutes_never_reach_sixty(spark):
    df = spark.range(0, 200000, 7).select(F.col("id").cast("double").alias("s"))
    bad = df.select(hours_minutes_label("s").alias("l")).filter(F.col("l").contains(": 60mi")).count()
    assert bad == 0
