"""Ready-to-run jobs: each takes a Spark session and the folder holding the log tables.

Every job opens the run log stored at ``source`` (``runs.parquet``,
``sessions.parquet``, ``step_logs.parquet``, ``instances.parquet`` and
``steps.parquet``), runs one report or check with its standard parameters and
returns the result as a DataFrame.  Jobs whose output is a stored table write
it below the session's ``spark.checkpoint.dir`` and return it as read back.

Reports are timed against ``REPORT_CLOCK`` unless a clock is given: the run
log is an export that ends at that moment, so "now" for the export is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planwatch import scratch
from planwatch.operators import (
    activity,
    anomalies,
    attempts,
    audit,
    baselines,
    changes,
    contention,
    critical_path,
    history,
    incidents,
    punctuality,
    selection,
    sketches,
    steps,
    streaks,
)
from planwatch.plans import board as board_plan
from planwatch.plans import board_history
from planwatch.plans import digest as digest_plan
from planwatch.plans import models, readiness
from planwatch.plans import step_report as step_plan
from planwatch.sources import sinks
from planwatch.sources.loader import load_run_log as load_log_tables
from planwatch.sources.run_log import open_run_log
from planwatch.streaming import board as board_streaming
from planwatch.streaming import ingest, job_days, links, tallies

# The moment the exported run log ends; reports are as of this clock by default.
REPORT_CLOCK = "2025-12-01 06:00:00"

# Envelope of the digest message written to the outbox.
DIGEST_SENDER = "load-plan-monitor@example.com"
DIGEST_RECIPIENTS = "etl-operations@example.com"


def _log(spark: SparkSession, source: str):
    return open_run_log(spark, source)


# -- restarts and instances --------------------------------------------------


def instance_summary(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return attempts.instance_summary(_log(spark, source), as_of)


def recent_instances(spark: SparkSession, source: str, as_of=REPORT_CLOCK, days_back: int = 1, hour: int = 23) -> DataFrame:
    return selection.recent_instances(_log(spark, source), as_of, days_back, hour)


def instances_started_on(spark: SparkSession, source: str, as_of=REPORT_CLOCK, days_ago: int = 1) -> DataFrame:
    return selection.instances_started_on(_log(spark, source), as_of, days_ago)


def recent_plan_status(spark: SparkSession, source: str, as_of=REPORT_CLOCK, days_back: int = 1, hour: int = 23) -> DataFrame:
    return board_plan.recent_plan_status(_log(spark, source), as_of, days_back, hour)


def restart_gaps(spark: SparkSession, source: str) -> DataFrame:
    return attempts.restart_gaps(_log(spark, source))


def attempt_paths(spark: SparkSession, source: str) -> DataFrame:
    return attempts.attempt_paths(_log(spark, source))


# -- activity inside instances -------------------------------------------------


def step_sessions(spark: SparkSession, source: str) -> DataFrame:
    return activity.step_sessions(_log(spark, source))


def running_sessions(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return activity.running_sessions(_log(spark, source), as_of)


def last_failure(spark: SparkSession, source: str) -> DataFrame:
    return activity.last_failure(_log(spark, source))


def instance_status(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return activity.instance_status(_log(spark, source), as_of)


def parallel_failure_alerts(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return activity.parallel_failure_alerts(_log(spark, source), as_of)


# -- baselines -----------------------------------------------------------------


def plan_baseline(spark: SparkSession, source: str) -> DataFrame:
    return baselines.plan_baseline(_log(spark, source))


def job_history_stats(spark: SparkSession, source: str) -> DataFrame:
    return baselines.job_history_stats(_log(spark, source))


def running_expectation(spark: SparkSession, source: str) -> DataFrame:
    return baselines.running_expectation(_log(spark, source))


def step_baseline(spark: SparkSession, source: str) -> DataFrame:
    return baselines.step_baseline(_log(spark, source))


def step_minutes(spark: SparkSession, source: str) -> DataFrame:
    return baselines.step_minutes(_log(spark, source))


# -- steps -----------------------------------------------------------------------


def instance_steps(spark: SparkSession, source: str) -> DataFrame:
    return steps.instance_steps(_log(spark, source))


def instance_step_timeline(spark: SparkSession, source: str) -> DataFrame:
    return steps.instance_step_timeline(_log(spark, source))


def step_retry_report(spark: SparkSession, source: str) -> DataFrame:
    return steps.step_retry_report(_log(spark, source))


def failing_steps(spark: SparkSession, source: str) -> DataFrame:
    return steps.failing_steps(_log(spark, source))


def plan_step_profile(spark: SparkSession, source: str) -> DataFrame:
    return steps.plan_step_profile(_log(spark, source))


def pending_steps(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return steps.pending_steps(_log(spark, source), as_of)


# -- the three reports --------------------------------------------------------------


def status_board(spark: SparkSession, source: str, as_of=REPORT_CLOCK, target: str | None = None,
                 days_back: int = 1, hour: int = 23) -> DataFrame:
    """Builds the board, publishes it as the table ``status_board`` and returns it as stored."""
    log = _log(spark, source)
    recent = selection.started_since(attempts.instance_summary(log, as_of), as_of, days_back, hour)
    board = board_plan.board_rows(log, recent, as_of)
    target = target or scratch.table_path(spark, "status_board")
    return board_plan.sort_board(sinks.publish_board(board, target))


def step_report(spark: SparkSession, source: str, as_of=REPORT_CLOCK, contexts=None, plans=None,
                days_ago: int = 1) -> DataFrame:
    return step_plan.step_report(_log(spark, source), as_of, contexts, plans, days_ago)


def slow_step_report(spark: SparkSession, source: str, as_of=REPORT_CLOCK, contexts=None, plans=None,
                     days_ago: int = 1) -> DataFrame:
    return step_plan.slow_step_report(_log(spark, source), as_of, contexts, plans, days_ago)


def step_history_report(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return step_plan.step_history_report(_log(spark, source), as_of)


def status_digest(spark: SparkSession, source: str, as_of=REPORT_CLOCK, sender: str = DIGEST_SENDER,
                  recipients: str = DIGEST_RECIPIENTS, cc: str | None = None, tolerance_s: int = 1000,
                  board_target: str | None = None, outbox: str | None = None) -> DataFrame:
    """Publishes the board, reads it back once, and appends the digest message to the outbox."""
    board = status_board(spark, source, as_of, board_target)
    message = digest_plan.status_digest(board, as_of, sender, recipients, cc, tolerance_s)
    outbox = outbox or scratch.table_path(spark, "digest_outbox")
    return sinks.digest_outbox(message, outbox)


def _board(spark: SparkSession, source: str, as_of) -> DataFrame:
    return board_plan.status_board(_log(spark, source), as_of)


def board_health(spark: SparkSession, source: str, as_of=REPORT_CLOCK, tolerance_s: int = 1000) -> DataFrame:
    return digest_plan.board_health(_board(spark, source, as_of), tolerance_s)


def context_health_counts(spark: SparkSession, source: str, as_of=REPORT_CLOCK, tolerance_s: int = 1000) -> DataFrame:
    return digest_plan.context_health_counts(_board(spark, source, as_of), tolerance_s)


def elapsed_labels(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return board_plan.elapsed_labels(_log(spark, source), as_of)


def digest_sections(spark: SparkSession, source: str, as_of=REPORT_CLOCK, tolerance_s: int = 1000) -> DataFrame:
    return digest_plan.digest_sections(_board(spark, source, as_of), tolerance_s)


def digest_rows(spark: SparkSession, source: str, as_of=REPORT_CLOCK, tolerance_s: int = 1000,
                target: str | None = None) -> DataFrame:
    """Writes one HTML row per board row, partitioned by context, and returns them as stored."""
    rows = digest_plan.digest_rows(_board(spark, source, as_of), tolerance_s)
    target = target or scratch.table_path(spark, "digest_rows")
    sinks.publish_table(rows, target, partition_by=["context"])
    return sinks.read_target(spark, target, rows.schema).select(*rows.columns)


# -- history and audits ----------------------------------------------------------------


def health_history(spark: SparkSession, source: str, as_of=REPORT_CLOCK, tolerance_s: int = 1000) -> DataFrame:
    return history.health_history(_log(spark, source), as_of, tolerance_s)


def daily_health_counts(spark: SparkSession, source: str, as_of=REPORT_CLOCK, tolerance_s: int = 1000) -> DataFrame:
    return history.daily_health_counts(_log(spark, source), as_of, tolerance_s)


def plan_inventory(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return history.plan_inventory(_log(spark, source), as_of)


def plan_daily_stats(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return history.plan_daily_stats(_log(spark, source), as_of)


def plan_failure_rates(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return history.plan_failure_rates(_log(spark, source), as_of)


def restart_summary(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return history.restart_summary(_log(spark, source), as_of)


def plan_duration_change(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return history.plan_duration_change(_log(spark, source), as_of)


def stale_running_instances(spark: SparkSession, source: str, as_of=REPORT_CLOCK, min_hours: int = 24) -> DataFrame:
    return history.stale_running_instances(_log(spark, source), as_of, min_hours)


def error_signatures(spark: SparkSession, source: str) -> DataFrame:
    return history.error_signatures(_log(spark, source))


def top_slowest_jobs(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    return history.top_slowest_jobs(_log(spark, source), k)


def hourly_concurrency(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return history.hourly_concurrency(_log(spark, source), as_of)


def shared_job_usage(spark: SparkSession, source: str) -> DataFrame:
    return history.shared_job_usage(_log(spark, source))


def overdue_running_sessions(spark: SparkSession, source: str, as_of=REPORT_CLOCK, factor: float = 1.0) -> DataFrame:
    return history.overdue_running_sessions(_log(spark, source), as_of, factor)


def step_duration_outliers(spark: SparkSession, source: str, ratio: float = 3.0, min_s: int = 60) -> DataFrame:
    return history.step_duration_outliers(_log(spark, source), ratio, min_s)


def context_duration_comparison(spark: SparkSession, source: str, base_context: str = "PROD") -> DataFrame:
    return history.context_duration_comparison(_log(spark, source), base_context)


def orphan_links(spark: SparkSession, source: str) -> DataFrame:
    return audit.orphan_links(_log(spark, source))


def status_code_audit(spark: SparkSession, source: str) -> DataFrame:
    return audit.status_code_audit(_log(spark, source))


def plan_name_conflicts(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return audit.plan_name_conflicts(_log(spark, source), as_of)


def step_status_mismatches(spark: SparkSession, source: str) -> DataFrame:
    return audit.step_status_mismatches(_log(spark, source))


def load_run_log(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Validates and cleans the raw exports into ``target``; returns counts per table."""
    target = target or scratch.table_path(spark, "clean_run_log")
    return load_log_tables(spark, source, target)


# -- sketches -------------------------------------------------------------------------------


def job_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return sketches.job_duration_quantiles(_log(spark, source))


def plan_duration_quantiles(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return sketches.plan_duration_quantiles(_log(spark, source), as_of)


def daily_distinct_jobs(spark: SparkSession, source: str) -> DataFrame:
    return sketches.daily_distinct_jobs(_log(spark, source))


def robust_job_baseline(spark: SparkSession, source: str) -> DataFrame:
    return sketches.robust_job_baseline(_log(spark, source))


# -- merges and streams ------------------------------------------------------------------------
# Streaming jobs drain the exports present in ``source`` (files named
# ``<table>*.parquet``) and stop.  Given the ``work`` folder of an earlier run, a
# job goes on from the progress saved there; otherwise it starts in a fresh one.


BOARD_HISTORY_START = "2025-11-30 06:00:00"


def board_history_merge(spark: SparkSession, source: str, clocks=None, target: str | None = None) -> DataFrame:
    """Upserts the hourly boards of the day before ``REPORT_CLOCK`` into one table keyed by instance."""
    clocks = clocks or board_history.hourly_clocks(BOARD_HISTORY_START, REPORT_CLOCK)
    target = target or scratch.run_path(spark, "board_history")
    return board_history.board_history_merge(_log(spark, source), clocks, target)


def session_ingest_stream(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or scratch.run_path(spark, "session_ingest")
    ingest.session_ingest_stream(spark, source, f"{work}/sessions", f"{work}/checkpoint").awaitTermination()
    return ingest.read_ingested(spark, f"{work}/sessions")


def running_sessions_stream(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or scratch.run_path(spark, "running_sessions_stream")
    for query in links.running_sessions_stream(spark, source, f"{work}/result", work):
        query.awaitTermination()
    return links.read_running_sessions(spark, f"{work}/result")


def failure_alert_stream(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or scratch.run_path(spark, "failure_alert_stream")
    for query in links.failure_alert_stream(spark, source, f"{work}/result", work):
        query.awaitTermination()
    return links.read_failure_alerts(spark, f"{work}/result")


def done_attempts_stream(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or scratch.run_path(spark, "done_attempts_stream")
    tallies.done_attempts_stream(spark, source, f"{work}/result", work).awaitTermination()
    return tallies.read_tallies(spark, f"{work}/result")


def job_daily_history(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or scratch.run_path(spark, "job_daily_history")
    job_days.job_days_stream(spark, source, f"{work}/days", work).awaitTermination()
    return job_days.read_job_days(spark, f"{work}/days")


def board_stream(spark: SparkSession, source: str, as_of=REPORT_CLOCK, work: str | None = None) -> DataFrame:
    work = work or scratch.run_path(spark, "board_stream")
    board_streaming.board_stream(spark, source, f"{work}/board", work, as_of).awaitTermination()
    return board_plan.sort_board(sinks.read_target(spark, f"{work}/board"))


# -- learned models -------------------------------------------------------------------------------


def plan_duration_forecast(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return models.plan_duration_forecast(_log(spark, source), as_of)


def failure_risk_model(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return models.failure_risk_model(_log(spark, source), as_of)


def duration_anomaly_detection(spark: SparkSession, source: str) -> DataFrame:
    return anomalies.duration_anomaly_detection(_log(spark, source))


# -- punctuality ------------------------------------------------------------------------------------


def context_promotion_lag(spark: SparkSession, source: str) -> DataFrame:
    return punctuality.context_promotion_lag(_log(spark, source))


def late_start_report(spark: SparkSession, source: str, as_of=REPORT_CLOCK, tolerance_min: int = 60) -> DataFrame:
    return punctuality.late_start_report(_log(spark, source), as_of, tolerance_min)


def job_failure_streaks(spark: SparkSession, source: str, min_length: int = 2) -> DataFrame:
    return streaks.job_failure_streaks(_log(spark, source), min_length)


def missed_plan_starts(spark: SparkSession, source: str, as_of=REPORT_CLOCK, hour: int = 23) -> DataFrame:
    return punctuality.missed_plan_starts(_log(spark, source), as_of, hour)


def morning_readiness(spark: SparkSession, source: str, as_of=REPORT_CLOCK, hour: int = 23) -> DataFrame:
    return readiness.morning_readiness(_log(spark, source), as_of, hour)


# -- causes and changes -----------------------------------------------------------------------------


def failure_incidents(spark: SparkSession, source: str, gap_s: int = 3600) -> DataFrame:
    return incidents.failure_incidents(_log(spark, source), gap_s)


def restart_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return incidents.restart_outcomes(_log(spark, source))


def instance_critical_path(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return critical_path.instance_critical_path(_log(spark, source), as_of)


def late_run_causes(spark: SparkSession, source: str, as_of=REPORT_CLOCK, tolerance_s: int = 1000) -> DataFrame:
    return critical_path.late_run_causes(_log(spark, source), as_of, tolerance_s)


def plan_overlap(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return contention.plan_overlap(_log(spark, source), as_of)


def plan_step_order(spark: SparkSession, source: str) -> DataFrame:
    return contention.plan_step_order(_log(spark, source))


def job_duration_shift(spark: SparkSession, source: str) -> DataFrame:
    return changes.job_duration_shift(_log(spark, source))


def plan_definition_changes(spark: SparkSession, source: str, as_of=REPORT_CLOCK) -> DataFrame:
    return changes.plan_definition_changes(_log(spark, source), as_of)
