"""Physical plans: no Python row functions, no Cartesian products, filters reach the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from planwatch import jobs
from planwatch.sources import run_log

BATCH_JOBS = [
    "instance_summary", "recent_plan_status", "restart_gaps", "attempt_paths", "step_sessions", "running_sessions",
    "last_failure", "instance_status", "parallel_failure_alerts", "plan_baseline", "job_history_stats",
    "running_expectation", "step_baseline", "step_minutes", "instance_steps", "instance_step_timeline",
    "step_retry_report", "failing_steps", "plan_step_profile", "pending_steps", "status_board", "step_report",
    "slow_step_report", "step_history_report", "status_digest", "board_health", "context_health_counts",
    "elapsed_labels", "digest_sections", "health_history", "daily_health_counts", "plan_inventory",
    "plan_daily_stats", "plan_failure_rates", "restart_summary", "plan_duration_change", "stale_running_instances",
    "error_signatures", "top_slowest_jobs", "hourly_concurrency", "shared_job_usage", "overdue_running_sessions",
    "step_duration_outliers", "context_duration_comparison", "orphan_links", "status_code_audit",
    "plan_name_conflicts", "step_status_mismatches", "job_duration_quantiles", "plan_duration_quantiles",
    "daily_distinct_jobs", "load_run_log", "duration_anomaly_detection",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_cartesian_step(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_status_and_column_pruning_reach_the_session_scan(spark, data_root):
    plan = _plan(jobs.job_history_stats(spark, str(data_root / "sf0.001")))
    scan = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(status,D)" in scan
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "began_at" not in schema and "updated_at" not in schema


@pytest.mark.parametrize("name", ["status_board", "hourly_concurrency", "late_start_report"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    results = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(sorted(tuple(str(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]


@pytest.mark.parametrize("name", ["step_retry_report", "instance_steps", "pending_steps"])
def test_steps_are_not_sent_to_every_executor(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "SortMergeJoin LeftOuter" in plan
    assert "BroadcastHashJoin LeftOuter" not in plan


def test_links_are_not_sent_to_every_executor(spark, data_root):
    assert "BroadcastHashJoin" not in _plan(jobs.step_retry_report(spark, str(data_root / "sf0.001")))


def test_step_history_moves_its_rows_once(spark, data_root):
    plan = _plan(jobs.step_history_report(spark, str(data_root / "sf0.001")))
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert exchanges
    assert not [line for line in exchanges if "step_id" in line or "step_name" in line]


def test_failure_risk_is_learned_from_stored_features(spark, data_root):
    files = jobs.failure_risk_model(spark, str(data_root / "sf0.01")).inputFiles()
    assert files and all("risk-features" in name for name in files)


def test_status_codes_are_counted_in_parts(spark, data_root, monkeypatch):
    folder = str(data_root / "sf0.001")
    whole = sorted(map(str, jobs.status_code_audit(spark, folder).collect()))
    monkeypatch.setattr(run_log, "ROWS_PER_PART", 50)
    audit = jobs.status_code_audit(spark, folder)
    assert sorted(map(str, audit.collect())) == whole
    for name, key in (("runs", "instance_id"), ("sessions", "session_id"), ("step_logs", "instance_id")):
        parts = spark.read.parquet(f"{folder}/{name}.parquet").count() // 50 + 1
        assert re.search(rf"hashpartitioning\({key}#\d+L?, {parts}\), REPARTITION_BY_NUM", _plan(audit))
