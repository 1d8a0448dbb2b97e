"""What runs and what failed inside each plan instance, from step links and sessions.

``step_sessions`` links every job session to the instance step that ran it.
The running-job list, its age and the latest failure are all aggregates of
those links per instance; they are computed together in one grouped
aggregate, so the links are shuffled once and partially combined first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.functions.labels import seconds_between
from planwatch.functions.status import decode_status, escalated
from planwatch.operators.attempts import clock, instance_summary
from planwatch.scratch import stored
from planwatch.sources.run_log import RunLog, scan_sessions, scan_step_logs, sorted_side

STEP_SESSION_COLUMNS = [
    "instance_id",
    "step_id",
    "step_status",
    "session_id",
    "session_name",
    "context",
    "session_status",
    "began_at",
    "duration_s",
    "updated_at",
]


def step_sessions(log: RunLog, instances: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """Every linked (step log, session) pair, with the step's own status as ``step_status``.

    Links without a session id or to a purged session drop out.  Values are
    as stored.  ``instances`` (a frame with ``instance_id``) restricts the links
    to those instances before the join with sessions.  ``columns`` are the ones
    to return; over the whole log, sessions are then read and moved without the others.
    """
    columns = columns or STEP_SESSION_COLUMNS
    if instances is None:
        links = scan_step_logs(log).filter(F.col("session_id").isNotNull())
        sessions = scan_sessions(log, *[c for c in log.sessions.columns if ("session_status" if c == "status" else c) in columns])
        sessions = sorted_side(sessions)
    else:
        # Narrow both tables to the chosen instances before removing copies,
        # so the shuffles carry only the rows the caller needs.
        # The links are stored as a table, so that Spark knows how few they are
        # and need not shuffle all sessions to find theirs.
        raw_links = stored(log.step_logs.filter(F.col("session_id").isNotNull()).join(
            instances.select("instance_id"), "instance_id", "left_semi"
        ), "step-links")
        links = raw_links if log.copy_free else raw_links.dropDuplicates()
        sessions = log.sessions.join(raw_links.select("session_id"), "session_id", "left_semi")
        sessions = sessions if log.copy_free else sessions.dropDuplicates()
    sessions = sessions.withColumnRenamed("status", "session_status")
    return links.withColumnRenamed("status", "step_status").join(sessions, "session_id").select(*columns)


def _both_running():
    return (F.col("step_status") == "R") & (F.col("session_status") == "R")


def instance_activity(links: DataFrame, as_of) -> DataFrame:
    """Per instance with any link: running jobs, their age and the latest failure.

    ``running_sessions``: names of links whose step and session are both
    exactly 'R', sorted by code point and joined with '; ' (repeats stay);
    NULL when there are none.  ``running_age_min``: minutes, rounded up, since
    the oldest last update among them.  ``last_failure_at``: latest begin of a
    session with status exactly 'E' (any step status); ``failed_sessions``
    counts those sessions.
    """
    now = clock(as_of)
    running = _both_running()
    failed = F.col("session_status") == "E"
    agg = links.groupBy("instance_id").agg(
        F.count(F.when(running, F.lit(1))).alias("running_links"),
        F.array_sort(F.collect_list(F.when(running, F.col("session_name")))).alias("running_names"),
        F.min(F.when(running, F.col("updated_at"))).alias("oldest_update"),
        F.count(F.when(failed, F.lit(1))).alias("failed_links"),
        F.max(F.when(failed, F.col("began_at"))).alias("last_failure_at"),
        F.count_distinct(F.when(failed, F.col("session_id"))).alias("failed_sessions"),
    )
    return agg.select(
        "instance_id",
        "running_links",
        F.when(F.col("running_links") > 0, F.array_join("running_names", "; ")).alias("running_sessions"),
        "oldest_update",
        F.ceil(seconds_between("oldest_update", now).cast("double") / F.lit(60.0)).cast("long").alias("running_age_min"),
        "failed_links",
        "last_failure_at",
        "failed_sessions",
    )


def running_sessions(log: RunLog, as_of) -> DataFrame:
    """Per instance with running jobs: their names and minutes since the oldest last reported."""
    links = step_sessions(log).filter(_both_running())
    return instance_activity(links, as_of).select("instance_id", "running_sessions", "running_age_min")


def running_age(log: RunLog, as_of) -> DataFrame:
    """Per instance with running jobs: minutes, rounded up, since the oldest of them last reported."""
    return running_sessions(log, as_of).select("instance_id", "running_age_min")


def last_failure(log: RunLog) -> DataFrame:
    """Per instance with a failed session: the latest failed begin and the failed sessions."""
    links = step_sessions(log).filter(F.col("session_status") == "E")
    return (
        links.groupBy("instance_id")
        .agg(
            F.max("began_at").alias("last_failure_at"),
            F.count_distinct("session_id").alias("failed_sessions"),
        )
    )


def instance_status(log: RunLog, as_of) -> DataFrame:
    """Readable status of each instance, escalated to ERROR for a failed parallel branch."""
    summary = instance_summary(log, as_of).select("instance_id", "status", "latest_started_at")
    failures = last_failure(log).select("instance_id", "last_failure_at")
    joined = summary.join(failures, "instance_id", "left")
    esc = escalated("status", "latest_started_at", "last_failure_at")
    return joined.select(
        "instance_id",
        "status",
        "latest_started_at",
        "last_failure_at",
        F.when(esc, F.lit("ERROR")).otherwise(decode_status("status")).alias("status_label"),
        esc.alias("escalated"),
    )


def parallel_failure_alerts(log: RunLog, as_of) -> DataFrame:
    """Running instances where a branch failed since the latest attempt started, with the failed jobs."""
    summary = instance_summary(log, as_of).filter(F.trim("status") == "R")
    status = summary.select("instance_id", "plan_name", "context", "status", "latest_started_at")
    failed = (
        step_sessions(log, instances=status)
        .filter(F.col("session_status") == "E")
        .select("instance_id", "session_name", "began_at", "session_id")
    )
    joined = status.join(failed, "instance_id")
    agg = joined.groupBy("instance_id", "plan_name", "context", "latest_started_at").agg(
        F.max("began_at").alias("last_failure_at"),
        F.array_join(
            F.array_sort(
                F.collect_set(F.when(F.col("began_at") >= F.col("latest_started_at"), F.col("session_name")))
            ),
            "; ",
        ).alias("failed_jobs"),
    )
    return agg.filter(F.col("last_failure_at") >= F.col("latest_started_at")).select(
        "instance_id", "plan_name", "context", "latest_started_at", "last_failure_at", "failed_jobs"
    )
