"""Reports over the whole history: plans, restarts, failures, jobs and their timings.

Each report is a grouped aggregate over folded instances or deduplicated
sessions, so Spark combines partial aggregates on the map side before the
shuffle; hot job names and plans cost one partial row per input partition,
not one shuffled row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwatch.functions.health import health_class
from planwatch.functions.labels import floor_hour, round_half_up, seconds_between
from planwatch.functions.status import escalate_status
from planwatch.functions.text import error_signature
from planwatch.operators.activity import last_failure, step_sessions
from planwatch.operators.attempts import attempt_rows, clock, instance_summary, restart_gaps
from planwatch.operators.baselines import job_history_stats, plan_baseline
from planwatch.operators.ordering import with_previous
from planwatch.sources.run_log import RunLog, scan_instances, scan_runs, scan_sessions, scan_step_logs


def health_history(log: RunLog, as_of, tolerance_s: int = 1000) -> DataFrame:
    """Health class of every instance first started by the clock, against its plan's usual time."""
    now = clock(as_of)
    summary = instance_summary(log, as_of).filter(F.col("first_started_at") <= now)
    failures = last_failure(log).select("instance_id", "last_failure_at")
    baseline = plan_baseline(log).select("plan_name", "context", "mean_s")
    joined = summary.join(failures, "instance_id", "left").join(baseline, ["plan_name", "context"], "left")
    label = escalate_status("status", "latest_started_at", "last_failure_at")
    rows = joined.select(
        "instance_id",
        "plan_name",
        "context",
        "first_started_at",
        label.alias("status_label"),
        "elapsed_s",
        round_half_up("mean_s").alias("baseline_s"),
    )
    return rows.withColumn("health", health_class("status_label", "elapsed_s", "baseline_s", tolerance_s))


def daily_health_counts(log: RunLog, as_of, tolerance_s: int = 1000) -> DataFrame:
    """Per context and day of first start: instances in each health class and the late share."""
    rows = health_history(log, as_of, tolerance_s)
    counts = {h: F.count(F.when(F.col("health") == h, F.lit(1))).alias(h)
              for h in ("done_ok", "done_late", "running_ok", "running_late", "error", "other")}
    agg = rows.groupBy("context", F.to_date("first_started_at").alias("day")).agg(
        F.count("*").alias("instances"), *counts.values()
    )
    return agg.withColumn(
        "late_share",
        (F.col("done_late") + F.col("running_late")).cast("double") / F.col("instances").cast("double"),
    )


def _latest_by_start(col: str):
    return F.max_by(col, F.struct(F.col("first_started_at"), F.col("instance_id")))


def plan_inventory(log: RunLog, as_of) -> DataFrame:
    """Per plan and context: instances, first and last start, and the latest instance's outcome."""
    summary = instance_summary(log, as_of)
    return summary.groupBy("plan_name", "context").agg(
        F.count("*").alias("instances"),
        F.min("first_started_at").alias("first_start"),
        F.max("first_started_at").alias("last_start"),
        _latest_by_start("instance_id").alias("latest_instance_id"),
        _latest_by_start("status").alias("latest_status"),
    )


def plan_daily_stats(log: RunLog, as_of) -> DataFrame:
    """Per plan, context and day of first start: outcomes, restarts and completed working time."""
    summary = instance_summary(log, as_of)
    code = F.trim("status")
    done = code == "D"
    known = code.isin("D", "E", "R", "W")
    done_total = F.when(done, F.col("total_s"))
    return summary.groupBy("plan_name", "context", F.to_date("first_started_at").alias("day")).agg(
        F.count("*").alias("instances"),
        F.count(F.when(done, F.lit(1))).alias("done"),
        F.count(F.when(code == "E", F.lit(1))).alias("failed"),
        F.count(F.when(code == "R", F.lit(1))).alias("running"),
        F.count(F.when(code == "W", F.lit(1))).alias("waiting"),
        F.count(F.when(~F.coalesce(known, F.lit(False)), F.lit(1))).alias("other"),
        F.count(F.when(F.col("last_attempt") > 1, F.lit(1))).alias("restarted"),
        F.avg(done_total).alias("done_mean_s"),
        F.max(done_total).alias("done_max_s"),
    )


def plan_failure_rates(log: RunLog, as_of) -> DataFrame:
    """Per plan and context: share of instances that ended in error, and their failed attempts."""
    w = Window.partitionBy("instance_id")
    rows = attempt_rows(log).withColumn(
        "failed_attempts", F.count(F.when(F.trim("status") == "E", F.lit(1))).over(w)
    )
    latest = rows.filter("is_latest")
    failed = F.trim("status") == "E"
    agg = latest.groupBy("plan_name", "context").agg(
        F.count("*").alias("instances"),
        F.count(F.when(failed, F.lit(1))).alias("failed_instances"),
        F.coalesce(F.sum(F.when(failed, F.col("failed_attempts"))), F.lit(0)).cast("long").alias("failed_attempts"),
        F.count(F.when(F.col("last_attempt") > 1, F.lit(1))).alias("restarted_instances"),
    )
    return agg.withColumn(
        "failure_rate", F.col("failed_instances").cast("double") / F.col("instances").cast("double")
    )


def restart_summary(log: RunLog, as_of) -> DataFrame:
    """Per plan and context: restarted instances, attempts needed and how long restarts waited."""
    gaps = restart_gaps(log).groupBy("instance_id").agg(
        F.count("*").alias("restarts"),
        F.sum("gap_s").alias("gap_sum"),
        F.count("gap_s").alias("gap_n"),
        F.max("gap_s").alias("gap_max"),
        F.count(F.when(F.col("gap_s") >= 86400, F.lit(1))).alias("late"),
    )
    summary = instance_summary(log, as_of).select("instance_id", "plan_name", "context", "last_attempt")
    joined = summary.join(gaps, "instance_id", "left")
    agg = joined.groupBy("plan_name", "context").agg(
        F.count("*").alias("instances"),
        F.count(F.when(F.col("last_attempt") > 1, F.lit(1))).alias("restarted"),
        F.max("last_attempt").alias("max_attempt"),
        F.coalesce(F.sum("restarts"), F.lit(0)).cast("long").alias("restarts"),
        F.sum("gap_sum").alias("gap_sum"),
        F.sum("gap_n").alias("gap_n"),
        F.max("gap_max").alias("max_gap_s"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late_restarts"),
    )
    return agg.select(
        "plan_name",
        "context",
        "instances",
        "restarted",
        "max_attempt",
        "restarts",
        F.try_divide(F.col("gap_sum").cast("double"), F.col("gap_n").cast("double")).alias("mean_gap_s"),
        "max_gap_s",
        "late_restarts",
    )


def plan_duration_change(log: RunLog, as_of) -> DataFrame:
    """Each completed instance against the previous completed instance of its plan and context.

    Instances are ordered by first start (NULL last), then id.
    """
    done = instance_summary(log, as_of).filter(
        (F.trim("status") == "D")
        & F.col("total_s").isNotNull()
        & F.col("plan_name").isNotNull()
        & F.col("context").isNotNull()
    ).select(
        "instance_id", "plan_name", "context", "first_started_at", "total_s",
        F.col("first_started_at").isNull().alias("undated"),
    )
    order = ["undated", "first_started_at", "instance_id"]
    return with_previous(done, ["plan_name", "context"], order, ["instance_id", "total_s"]).select(
        "instance_id",
        "plan_name",
        "context",
        "first_started_at",
        "total_s",
        F.col("previous.instance_id").alias("previous_instance_id"),
        F.col("previous.total_s").alias("previous_total_s"),
        (F.col("total_s") - F.col("previous.total_s")).alias("delta_s"),
    )


def stale_running_instances(log: RunLog, as_of, min_hours: int = 24) -> DataFrame:
    """Instances still running at least ``min_hours`` after their first start, with their last heartbeat."""
    now = clock(as_of)
    age_s = seconds_between("first_started_at", now)
    stale = instance_summary(log, as_of).filter((F.trim("status") == "R") & (age_s >= F.lit(min_hours * 3600)))
    links = step_sessions(log, instances=stale).groupBy("instance_id").agg(
        F.max("updated_at").alias("last_heartbeat"),
        F.count(F.when(F.col("session_status") == "R", F.lit(1))).alias("running_jobs"),
    )
    return stale.join(links, "instance_id", "left").select(
        "instance_id",
        "plan_name",
        "context",
        "first_started_at",
        "last_attempt",
        F.floor(age_s / F.lit(3600)).cast("long").alias("hours_running"),
        "last_heartbeat",
        F.coalesce(F.col("running_jobs"), F.lit(0)).cast("long").alias("running_jobs"),
    )


def signed_failures(log: RunLog) -> DataFrame:
    """Failed attempts that say why, with the normalised ``signature`` of their error."""
    return scan_runs(log).filter(
        (F.trim("status") == "E") & F.col("error_message").isNotNull() & ~F.col("error_message").rlike(r"^\s*$")
    ).withColumn("signature", error_signature("error_message"))


def error_signatures(log: RunLog) -> DataFrame:
    """Failed attempts grouped by plan and normalised error signature, with first and last sighting."""
    return signed_failures(log).groupBy("plan_name", "signature").agg(
        F.count("*").alias("failures"),
        F.count_distinct("instance_id").alias("instances"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def top_slowest_jobs(log: RunLog, k: int = 10) -> DataFrame:
    """The ``k`` jobs with the longest mean completed duration in each context."""
    stats = job_history_stats(log).filter(F.col("context").isNotNull() & F.col("mean_s").isNotNull())
    w = Window.partitionBy("context").orderBy(F.col("mean_s").desc(), F.col("session_name").asc())
    ranked = stats.select(
        "context", F.row_number().over(w).cast("int").alias("rank"), "session_name", "mean_s", "timed_sessions"
    )
    return ranked.filter(F.col("rank") <= k)


def hourly_concurrency(log: RunLog, as_of) -> DataFrame:
    """Per context and clock hour: sessions active in it and the session-seconds worked in it.

    A session covers [begin, begin + duration), or [begin, clock) while it is
    running without a duration; every covered hour gets the overlap.
    """
    now = clock(as_of)
    sessions = scan_sessions(log, "context", "status", "began_at", "duration_s").filter(F.col("began_at").isNotNull())
    end = (
        F.when(F.col("duration_s").isNotNull(), F.timestamp_add("SECOND", F.col("duration_s"), F.col("began_at")))
        .when(F.col("status") == "R", now)
    )
    spans = sessions.select("context", F.col("began_at").alias("start"), end.alias("end")).filter(
        F.col("end") > F.col("start")
    )
    first_hour = floor_hour("start")
    last_hour = floor_hour(F.timestamp_add("SECOND", F.lit(-1), F.col("end")))
    n_hours = F.floor(seconds_between(first_hour, last_hour) / F.lit(3600)).cast("int")
    hours = spans.select(
        "context",
        "start",
        "end",
        first_hour.alias("first_hour"),
        F.explode(F.sequence(F.lit(0), n_hours)).alias("k"),
    ).withColumn("hour", F.timestamp_add("HOUR", F.col("k"), F.col("first_hour")))
    hour_end = F.timestamp_add("HOUR", F.lit(1), F.col("hour"))
    overlap = seconds_between(F.greatest(F.col("start"), F.col("hour")), F.least(F.col("end"), hour_end))
    return hours.groupBy("context", "hour").agg(
        F.count("*").alias("active_sessions"),
        F.sum(overlap).alias("busy_s"),
    )


def shared_job_usage(log: RunLog) -> DataFrame:
    """Per job name: sessions, contexts, standalone runs and plans using it, and its share of sessions."""
    sessions = scan_sessions(log, "session_name", "context")
    links = (
        scan_step_logs(log)
        .filter(F.col("session_id").isNotNull())
        .select("session_id", "instance_id")
        .join(scan_instances(log).select("instance_id", "plan_id"), "instance_id", "left")
        .select("session_id", F.col("instance_id").alias("linked_instance"), "plan_id")
    )
    joined = sessions.join(links, "session_id", "left")
    per_name = joined.groupBy("session_name").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("context").alias("contexts"),
        F.count_distinct(F.when(F.col("linked_instance").isNull(), F.col("session_id"))).alias("standalone"),
        F.count_distinct("plan_id").alias("plans"),
    )
    all_sessions = sessions.agg(F.count("*")).scalar()
    return per_name.select(
        "session_name",
        "sessions",
        "contexts",
        "standalone",
        "plans",
        (F.col("sessions").cast("double") / all_sessions.cast("double")).alias("share"),
    )


def overdue_running_sessions(log: RunLog, as_of, factor: float = 1.0) -> DataFrame:
    """Running sessions already longer than their job's mean in the same context."""
    now = clock(as_of)
    running = scan_sessions(log, "session_name", "context", "status", "began_at").filter(
        (F.col("status") == "R") & F.col("began_at").isNotNull()
    )
    stats = job_history_stats(log).filter(F.col("mean_s").isNotNull()).select("session_name", "context", "mean_s")
    candidates = running.join(stats, ["session_name", "context"]).withColumn(
        "running_s", seconds_between("began_at", now)
    ).filter(F.col("running_s") > F.lit(float(factor)) * F.col("mean_s"))
    first_link = (
        scan_step_logs(log)
        .filter(F.col("session_id").isNotNull())
        .join(candidates.select("session_id"), "session_id", "left_semi")
        .groupBy("session_id")
        .agg(F.min("instance_id").alias("instance_id"))
    )
    return candidates.join(first_link, "session_id", "left").select(
        "session_id", "instance_id", "session_name", "context", "began_at", "running_s", "mean_s"
    )


def step_duration_outliers(log: RunLog, ratio: float = 3.0, min_s: int = 60) -> DataFrame:
    """Completed sessions longer than ``ratio`` times their job's mean in the same context."""
    done = scan_sessions(log, "session_name", "context", "status", "began_at", "duration_s").filter(
        (F.col("status") == "D") & F.col("duration_s").isNotNull() & (F.col("duration_s") >= min_s)
    )
    stats = job_history_stats(log).filter(F.col("mean_s").isNotNull()).select("session_name", "context", "mean_s")
    joined = done.join(stats, ["session_name", "context"])
    return joined.filter(F.col("duration_s") > F.lit(float(ratio)) * F.col("mean_s")).select(
        "session_id",
        "session_name",
        "context",
        "began_at",
        "duration_s",
        "mean_s",
        (F.col("duration_s").cast("double") / F.col("mean_s")).alias("times_mean"),
    )


def context_duration_comparison(log: RunLog, base_context: str = "PROD") -> DataFrame:
    """Each job's mean in every other context against its mean in ``base_context``."""
    stats = job_history_stats(log).filter(F.col("mean_s").isNotNull())
    base = stats.filter(F.col("context") == base_context).select(
        "session_name", F.col("mean_s").alias("base_mean_s")
    )
    others = stats.filter(F.col("context").isNotNull() & (F.col("context") != base_context)).select(
        "session_name", "context", "mean_s"
    )
    return others.join(base, "session_name").select(
        "session_name",
        "context",
        "mean_s",
        "base_mean_s",
        F.try_divide(F.col("mean_s"), F.col("base_mean_s")).alias("ratio"),
    )
