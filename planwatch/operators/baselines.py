"""What is usual: plan and job durations from the whole history.

A job's history is every completed session of the same name in the same
context.  Pairing each link with each history session and averaging over the
pairs is a many-to-many self-join; here the history is first reduced to one
``(sum, count)`` row per (name, context), and the links join that.  The sum
of per-link sums over the sum of per-link counts equals the mean over pairs,
so the result is the same while the work grows linearly with the log.  The
reduced history has one row per job and context, so Spark's adaptive
execution broadcasts it when its measured size is small and keeps a
sort-merge join, with skew splitting for hot job names, when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwatch.functions.labels import round_half_up
from planwatch.operators.activity import step_sessions
from planwatch.operators.attempts import attempt_rows
from planwatch.operators.selection import filter_sessions
from planwatch.sources.run_log import RunLog, scan_sessions

# The step baseline as a plain pairing of every done-or-running link with every completed
# session of the same job and context (no reduction first).  It states what ``step_baseline``
# returns; the work grows with the product of the two, so it only suits small logs.
PAIRED_STEP_BASELINE_SQL = """
WITH ss AS (
    SELECT l.instance_id, l.session_id, x.session_name, x.context, x.status AS session_status
    FROM (SELECT DISTINCT * FROM step_logs) l
    JOIN (SELECT DISTINCT * FROM sessions) x ON x.session_id = l.session_id
),
hist AS (SELECT DISTINCT * FROM sessions WHERE status = 'D')
SELECT l.instance_id, l.session_name, l.session_status,
       CAST(sum(h.duration_s) AS DOUBLE) / NULLIF(count(h.duration_s), 0) AS mean_s,
       CAST(round(CAST(sum(h.duration_s) AS DOUBLE) / NULLIF(count(h.duration_s), 0) / 60.0) AS BIGINT) AS baseline_min
FROM ss l
JOIN hist h ON h.session_name = l.session_name AND h.context = l.context
WHERE l.session_status IN ('D', 'R')
GROUP BY l.instance_id, l.session_name, l.session_status
"""


def plan_totals(attempts: DataFrame, *group: str) -> DataFrame:
    """Total working seconds and instances of the attempts stored exactly as 'D', per ``group``."""
    return attempts.filter(F.col("status") == "D").groupBy(*group).agg(
        F.sum("total_s").alias("total_sum"),
        F.count_distinct("instance_id").alias("instances"),
    )


def plan_baseline(log: RunLog) -> DataFrame:
    """Usual working seconds per (plan, context) from all attempts stored exactly as 'D'.

    Every such attempt contributes its instance's total over all attempts, so
    failed attempts of completed instances count, and an instance with two
    'D' attempts adds its total twice but counts once.  No date limit.
    """
    return with_plan_means(plan_totals(attempt_rows(log), "plan_name", "context"))


def with_plan_means(totals: DataFrame) -> DataFrame:
    """``plan_totals`` per plan and context with their mean seconds an instance."""
    return totals.select(
        "plan_name",
        "context",
        "total_sum",
        "instances",
        F.try_divide(F.col("total_sum").cast("double"), F.col("instances").cast("double")).alias("mean_s"),
    )


def job_history_stats(log: RunLog) -> DataFrame:
    """Per (job name, context): completed sessions and their total, mean, least and greatest seconds.

    Completed means status exactly 'D', in a plan or standalone, at any time.
    NULL context is its own group.  A log that brings its job history gives
    that instead.
    """
    if log.job_stats is not None:
        return log.job_stats
    done = filter_sessions(scan_sessions(log, "session_name", "context", "status", "duration_s"), ["D"])
    agg = done.groupBy("session_name", "context").agg(
        F.count("*").alias("done_sessions"),
        F.count("duration_s").alias("timed_sessions"),
        F.sum("duration_s").alias("sum_s"),
        F.min("duration_s").alias("min_s"),
        F.max("duration_s").alias("max_s"),
    )
    return agg.select(
        "session_name",
        "context",
        "done_sessions",
        "timed_sessions",
        "sum_s",
        F.try_divide(F.col("sum_s").cast("double"), F.col("timed_sessions").cast("double")).alias("mean_s"),
        "min_s",
        "max_s",
    )


def job_history(log: RunLog) -> DataFrame:
    """Completed-session history reduced per (name, context); NULL context matches nothing."""
    return (
        job_history_stats(log)
        .filter(F.col("context").isNotNull())
        .select(
            "session_name",
            "context",
            F.col("sum_s").alias("hist_sum"),
            F.col("timed_sessions").alias("hist_timed"),
        )
    )


def attach_history(links: DataFrame, log: RunLog, history: DataFrame | None = None) -> DataFrame:
    """Adds the history sum and timed count of each link's job; links without history drop out.

    ``history`` is a precomputed ``job_history`` to reuse across reports.
    """
    history = job_history(log) if history is None else history
    return links.join(history, ["session_name", "context"])


def _mean_over_pairs(grouped) -> DataFrame:
    return grouped.agg(
        F.try_divide(
            F.sum("hist_sum").cast("double"),
            F.sum("hist_timed").cast("double"),
        ).alias("mean_s")
    )


def running_baseline(log: RunLog, links: DataFrame | None = None, history: DataFrame | None = None) -> DataFrame:
    """Per (instance, job name) of running sessions: mean historical seconds over all pairs.

    ``links`` are ``step_sessions`` rows to use (all of the log by default).
    """
    links = step_sessions(log) if links is None else links
    paired = attach_history(links.filter(F.col("session_status") == "R"), log, history)
    return _mean_over_pairs(paired.groupBy("instance_id", "session_name"))


def running_expectation(log: RunLog, links: DataFrame | None = None, history: DataFrame | None = None) -> DataFrame:
    """Per instance, the running job with the longest historical mean, in minutes.

    A mean that is NULL (history without durations) ranks first; ties go to
    the smaller name.
    """
    means = running_baseline(log, links, history)
    w = Window.partitionBy("instance_id").orderBy(F.col("mean_s").desc_nulls_first(), F.col("session_name").asc())
    top = means.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") == 1)
    return top.select(
        "instance_id",
        "session_name",
        "mean_s",
        round_half_up(F.col("mean_s") / F.lit(60.0)).alias("expected_min"),
    )


def step_baseline(log: RunLog, links: DataFrame | None = None, history: DataFrame | None = None) -> DataFrame:
    """Per (instance, job name, session status) of done or running sessions: mean historical minutes."""
    links = step_sessions(log) if links is None else links
    paired = attach_history(links.filter(F.col("session_status").isin("D", "R")), log, history)
    means = _mean_over_pairs(paired.groupBy("instance_id", "session_name", "session_status"))
    return means.select(
        "instance_id",
        "session_name",
        "session_status",
        "mean_s",
        round_half_up(F.col("mean_s") / F.lit(60.0)).alias("baseline_min"),
    )


def step_minutes(log: RunLog, links: DataFrame | None = None) -> DataFrame:
    """Rounded minutes of completed sessions per instance step, one row per distinct duration."""
    links = step_sessions(log) if links is None else links
    done = links.filter(F.col("session_status") == "D")
    distinct = done.select("instance_id", "step_id", "session_name", "duration_s").distinct()
    return distinct.withColumn("step_min", round_half_up(F.col("duration_s") / F.lit(60.0)))
