"""Folding restarts: one restart-aware row per plan instance, and restart history.

An instance is one launch of a plan; each restart adds an attempt row.  The
first start, the highest attempt and the working time over all attempts are
windows over the instance, computed in one ``select`` so that Spark shuffles
the attempts once, by instance.  Instances hold a handful of attempts, so the
window partitions stay small however large the log grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwatch.functions.labels import seconds_between
from planwatch.functions.status import is_status, mask_open_end
from planwatch.sources.run_log import RunLog, scan_runs


def _by_instance():
    return Window.partitionBy("instance_id")


def clock(as_of: str | dt.datetime | Column) -> Column:
    """The report clock as a TIMESTAMP_NTZ literal."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def first_start(runs: DataFrame) -> DataFrame:
    """Adds ``first_started_at``: the earliest start over all attempts of the instance."""
    return runs.withColumn("first_started_at", F.min("started_at").over(_by_instance()))


def last_attempt(runs: DataFrame) -> DataFrame:
    """Adds ``last_attempt``: the highest attempt number of the instance (not a count)."""
    return runs.withColumn("last_attempt", F.max("attempt").over(_by_instance()))


def total_duration(runs: DataFrame) -> DataFrame:
    """Adds ``total_s``: seconds worked over all attempts; idle gaps between attempts do not count."""
    return runs.withColumn("total_s", F.sum("duration_s").over(_by_instance()))


def latest_attempt(runs: DataFrame) -> DataFrame:
    """Marks with ``is_latest`` the attempt with the highest number of each instance."""
    order = _by_instance().orderBy(F.col("attempt").desc_nulls_first())
    return runs.withColumn("is_latest", F.row_number().over(order) == 1)


def collapse_attempts(runs: DataFrame) -> DataFrame:
    """Every attempt with its instance's first start, last attempt and total seconds, latest one marked.

    The four windows share one partitioning, so Spark shuffles the attempts
    once; the row number comes last so that Spark can plan a per-group limit
    for it.
    """
    return latest_attempt(total_duration(last_attempt(first_start(runs))))


def attempt_rows(log: RunLog) -> DataFrame:
    """``collapse_attempts`` over the log's attempts, identical copies once."""
    return collapse_attempts(scan_runs(log))


def live_elapsed(status: Column, last_attempt: Column, first_started_at: Column,
                 latest_started_at: Column, total_s: Column, as_of: Column) -> Column:
    """Working seconds of an instance at ``as_of``.

    Running first attempt: seconds since the first start.  Running restart:
    all stored durations plus the seconds since the restart began (NULL if no
    duration is stored).  Otherwise: the stored total.
    """
    running = is_status(status, "R")
    return (
        F.when(running & (last_attempt == 1), seconds_between(first_started_at, as_of))
        .when(running, total_s + seconds_between(latest_started_at, as_of))
        .otherwise(total_s)
    )


def latest_attempts(log: RunLog) -> DataFrame:
    """The latest attempt row of each instance with its instance-wide columns (no clock needed)."""
    return attempt_rows(log).filter("is_latest")


def summarize(latest: DataFrame, as_of) -> DataFrame:
    """Instance summaries at ``as_of`` from ``latest_attempts`` rows."""
    now = clock(as_of)
    return latest.select(
        "instance_id",
        "context",
        "plan_name",
        "status",
        "first_started_at",
        F.col("started_at").alias("latest_started_at"),
        mask_open_end("status", "ended_at").alias("ended_at"),
        "last_attempt",
        "total_s",
        live_elapsed(
            F.col("status"), F.col("last_attempt"), F.col("first_started_at"),
            F.col("started_at"), F.col("total_s"), now,
        ).alias("elapsed_s"),
        "error_message",
    )


def instance_summary(log: RunLog, as_of) -> DataFrame:
    """One row per instance: its latest attempt, first start, totals and live elapsed time."""
    return summarize(latest_attempts(log), as_of)


def restart_time(log: RunLog) -> DataFrame:
    """Start of each instance's latest attempt."""
    return (
        scan_runs(log)
        .groupBy("instance_id")
        .agg(F.max_by("started_at", "attempt").alias("latest_started_at"))
    )


def restart_gaps(log: RunLog) -> DataFrame:
    """Idle time before every restart: previous attempt's end to this attempt's start.

    The previous attempt is the one with the greatest smaller number, so
    skipped numbers are fine; the gap may be negative.  First attempts give no
    row.
    """
    runs = scan_runs(log)
    w = Window.partitionBy("instance_id").orderBy("attempt")
    prev = runs.select(
        "instance_id",
        "attempt",
        "started_at",
        F.lag("attempt").over(w).alias("previous_attempt"),
        F.lag("status").over(w).alias("previous_status"),
        F.lag("ended_at").over(w).alias("previous_ended_at"),
    )
    return prev.filter(F.col("previous_attempt").isNotNull()).select(
        "instance_id",
        "attempt",
        "previous_attempt",
        "previous_status",
        "previous_ended_at",
        "started_at",
        seconds_between("previous_ended_at", "started_at").alias("gap_s"),
    )


def attempt_paths(log: RunLog) -> DataFrame:
    """How instances reach their final state: counts of status sequences such as E>D.

    The path of an instance is its trimmed statuses in attempt order joined
    with '>' ('?' for a missing status); plan and context come from the latest
    attempt.
    """
    rows = attempt_rows(log)
    per_instance = rows.groupBy("instance_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("attempt", F.coalesce(F.trim("status"), F.lit("?")).alias("s")))),
                lambda x: x["s"],
            ),
            ">",
        ).alias("path"),
        F.max_by("plan_name", "attempt").alias("plan_name"),
        F.max_by("context", "attempt").alias("context"),
    )
    return per_instance.groupBy("plan_name", "context", "path").agg(F.count("*").alias("instances"))
