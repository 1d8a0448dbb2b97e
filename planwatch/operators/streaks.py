"""Jobs that keep failing: runs of consecutive failed sessions of one job in one context.

A streak is a maximal run of sessions with status exactly 'E' among a job's
sessions in begin order (ties by session id).  Consecutive failures share the
value (position among all sessions) - (position among failed sessions), so a
streak is one group of a grouped aggregate.  Positions are counted within ranges
of the order and offset by the sessions of earlier ranges, so a job holding a
large share of all sessions, even on a single day, is not ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwatch.operators.ordering import in_ranges
from planwatch.sources.run_log import RunLog, scan_sessions

KEY = ["session_name", "context"]


def job_failure_streaks(log: RunLog, min_length: int = 2) -> DataFrame:
    """Per job and context, every run of at least ``min_length`` consecutive failed sessions."""
    sessions = scan_sessions(log, "session_name", "context", "status", "began_at").filter(
        F.col("began_at").isNotNull()
    ).select(
        *KEY,
        "session_id",
        "began_at",
        (F.col("status") == "E").cast("int").alias("failed"),
    )
    sessions = in_ranges(sessions, KEY, ["began_at", "session_id"])
    per_range = sessions.groupBy(*KEY, "_range").agg(F.count("*").alias("n"), F.sum("failed").alias("f"))
    before = Window.partitionBy(*KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *KEY,
        "_range",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("f").over(before), F.lit(0)).alias("f_before"),
    )
    in_range = Window.partitionBy(*KEY, "_range").orderBy("began_at", "session_id")
    positioned = sessions.select(
        "*",
        F.row_number().over(in_range).alias("pos"),
        F.sum("failed").over(in_range.rowsBetween(Window.unboundedPreceding, 0)).alias("fpos"),
    )
    s, o = positioned.alias("s"), offsets.alias("o")
    joined = s.join(
        o,
        F.col("s.session_name").eqNullSafe(F.col("o.session_name"))
        & F.col("s.context").eqNullSafe(F.col("o.context"))
        & (F.col("s._range") == F.col("o._range")),
    )
    failures = joined.filter(F.col("s.failed") == 1).select(
        F.col("s.session_name").alias("session_name"),
        F.col("s.context").alias("context"),
        F.col("s.began_at").alias("began_at"),
        ((F.col("o.n_before") + F.col("s.pos")) - (F.col("o.f_before") + F.col("s.fpos"))).alias("streak"),
    )
    streaks = failures.groupBy(*KEY, "streak").agg(
        F.count("*").alias("failures"),
        F.min("began_at").alias("first_failure_at"),
        F.max("began_at").alias("last_failure_at"),
    )
    return streaks.filter(F.col("failures") >= min_length).select(
        *KEY, "failures", "first_failure_at", "last_failure_at"
    )
