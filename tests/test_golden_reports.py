"""The three reports on the hand-worked log, plus one change at a time."""

from __future__ import annotations

from golden_log import AS_OF, build_log, golden_rows, ts
from planwatch.plans.step_report import step_report

BOARD_EXPECTED = [
    # instance, label, attempt, elapsed, baseline, elapsed label, baseline label, running, age, expected, health
    (3, "Done", 1, 5700, 4700, "1hh : 35mi", "1hh : 19mi", None, None, None, "done_late"),
    (10, "Done", 1, 61, 61, "0hh : 2mi", "0hh : 2mi", None, None, None, "done_ok"),
    (4, "Running", 2, 2400, 4700, "0hh : 40mi", "1hh : 19mi", "extract", "11 mi", "10 mi", "running_ok"),
    (6, "ERROR", 1, 0, None, "0hh : 0mi", None, None, None, "3 mi", "error"),
    (7, "Running", 1, 7200, None, "2hh : 0mi", None, None, None, None, "other"),
    (9, "Running", 1, 6600, 4700, "1hh : 50mi", "1hh : 19mi", None, None, "55 mi", "running_late"),
    (5, "ERROR", 1, 3570, None, "1hh : 0mi", None, "extract; merge", "60 mi", "55 mi", "error"),
    (11, "Waiting", 1, None, 61, None, "0hh : 2mi", None, None, None, "other"),
]


STEPS_EXPECTED = [
    ("01-03-2024 01:00", "01-03-2024 03:00", "01-03-2024 01:00", "extract", 15, 10),
    ("01-03-2024 01:00", "01-03-2024 03:00", "01-03-2024 01:15", "merge", 60, 55),
    ("01-03-2024 01:00", "01-03-2024 03:00", "01-03-2024 02:00", "merge", 60, 55),
    ("01-03-2024 23:00", "02-03-2024 00:35", "01-03-2024 23:00", "extract", 5, 10),
]


def _steps(spark, slow_only=False, compat=False, **changes):
    report = step_report(build_log(spark, **changes), AS_OF, ["PROD"], ["SALES"], slow_only=slow_only, compat=compat)
    return [(r.plan_start, r.plan_end, r.step_start, r.step_name, r.step_min, r.baseline_min) for r in report.collect()]


def test_golden_step_report(spark):
    assert _steps(spark) == STEPS_EXPECTED


def test_slow_steps_only(spark):
    assert _steps(spark, slow_only=True) == STEPS_EXPECTED[:3]


def test_done_and_running_job_of_one_name_shows_twice(spark):
    _, sessions, _ = golden_rows()
    sessions.append([303, "extract", "PROD", "R", "03-01 23:30:00", None, "03-01 23:30:00", 3, 3, "R"])
    got = _steps(spark, sessions=sessions)
    assert got.count(STEPS_EXPECTED[3]) == 2


def test_steps_sort_by_time_not_text(spark):
    _, sessions, _ = golden_rows()
    for s in sessions:
        if s[0] == 201:
            s[4] = "02-29 23:59:00"
    got = _steps(spark, sessions=sessions)
    assert got[0][2] == "29-02-2024 23:59"
    assert _steps(spark, compat=True, sessions=sessions)[-1][2] == "29-02-2024 23:59"


def test_plan_filter_reads_instance_catalogue(spark):
    got = _steps(spark, instance_plans={3: "SALES_V2"})
    assert got == STEPS_EXPECTED[:3]


def test_hourly_concurrency_by_hand(spark):
    import datetime as dt

    from planwatch import schema
    from planwatch.operators.history import hourly_concurrency
    from planwatch.sources.run_log import log_from_frames

    day = dt.datetime(2024, 3, 2)
    # Made-up sessions: one over two hours, one still running at the clock, one of zero length,
    # one running but begun after the clock, and one repeated row.
    rows = [
        (1, "load", "PROD", "D", day.replace(hour=10, minute=30), 5400, day.replace(hour=12)),
        (2, "load", "PROD", "R", day.replace(hour=11, minute=50), None, day.replace(hour=11, minute=55)),
        (3, "load", "PROD", "D", day.replace(hour=11, minute=10), 0, day.replace(hour=11, minute=10)),
        (4, "late", "PROD", "R", day.replace(hour=13), None, day.replace(hour=13)),
        (5, "load", "TEST", "D", day.replace(hour=11, minute=59, second=30), 60, day.replace(hour=12)),
        (5, "load", "TEST", "D", day.replace(hour=11, minute=59, second=30), 60, day.replace(hour=12)),
    ]
    empty = {n: spark.createDataFrame([], schema.TABLES[n]) for n in ("runs", "step_logs", "instances", "steps")}
    log = log_from_frames(empty["runs"], spark.createDataFrame(rows, schema.SESSIONS), empty["step_logs"],
                          empty["instances"], empty["steps"])
    got = {(r.context, r.hour.hour): (r.active_sessions, r.busy_s)
           for r in hourly_concurrency(log, "2024-03-02 12:10:00").collect()}
    assert got == {
        ("PROD", 10): (1, 1800),
        ("PROD", 11): (2, 3600 + 600),
        ("PROD", 12): (1, 600),
        ("TEST", 11): (1, 30),
        ("TEST", 12): (1, 30),
    }


def test_restart_gaps_and_paths_by_hand(spark):
    from planwatch.operators.attempts import attempt_paths, restart_gaps

    log = build_log(spark)
    gaps = {(r.instance_id, r.attempt): (r.previous_attempt, r.previous_status, r.gap_s)
            for r in restart_gaps(log).collect()}
    assert gaps == {(2, 2): (1, "E", 2400), (4, 2): (1, "E", 12000)}
    paths = {(r.plan_name, r.context, r.path): r.instances for r in attempt_paths(log).collect()}
    assert paths == {
        ("SALES", "PROD", "D"): 2, ("SALES", "PROD", "E>D"): 1, ("SALES", "PROD", "E>R"): 1,
        ("SALES", "PROD", "R"): 2, ("STOCK", "PROD", "R"): 1, ("STOCK", "TEST", "E"): 1,
        ("A&B", "TEST", "R"): 1, ("HR", "TEST", "D"): 1, ("HR", "TEST", "W"): 1,
    }


def test_failure_rates_and_restart_summary_by_hand(spark):
    from planwatch.operators.history import plan_failure_rates, restart_summary

    log = build_log(spark)
    rates = {(r.plan_name, r.context): (r.instances, r.failed_instances, r.failed_attempts, r.restarted_instances,
                                        r.failure_rate) for r in plan_failure_rates(log, AS_OF).collect()}
    assert rates[("SALES", "PROD")] == (6, 0, 0, 2, 0.0)
    assert rates[("STOCK", "TEST")] == (1, 1, 1, 0, 1.0)
    assert rates[("HR", "TEST")] == (2, 0, 0, 0, 0.0)
    summary = {(r.plan_name, r.context): r for r in restart_summary(log, AS_OF).collect()}
    sales = summary[("SALES", "PROD")]
    assert (sales.instances, sales.restarted, sales.max_attempt, sales.restarts) == (6, 2, 2, 2)
    assert (sales.mean_gap_s, sales.max_gap_s, sales.late_restarts) == (7200.0, 12000, 0)
    assert summary[("HR", "TEST")].mean_gap_s is None and summary[("HR", "TEST")].restarts == 0


def test_baselines_by_hand(spark):
    from planwatch.operators.baselines import job_history_stats, plan_baseline

    log = build_log(spark)
    plans = {(r.plan_name, r.context): (r.total_sum, r.instances, r.mean_s) for r in plan_baseline(log).collect()}
    assert plans == {("SALES", "PROD"): (14100, 3, 4700.0), ("HR", "TEST"): (61, 1, 61.0)}
    jobs = {(r.session_name, r.context): tuple(r)[2:] for r in job_history_stats(log).collect()}
    assert jobs[("extract", "PROD")] == (3, 3, 1800, 600.0, 300, 900)
    assert jobs[("merge", "PROD")] == (2, 2, 6600, 3300.0, 3000, 3600)
    assert jobs[("extract", "TEST")] == (1, 1, 150, 150.0, 150, 150)
    assert ("audit", "PROD") not in jobs  # failed sessions are not history


def test_last_failure_and_step_minutes_by_hand(spark):
    from planwatch.operators.activity import last_failure
    from planwatch.operators.baselines import step_minutes

    log = build_log(spark)
    failures = {r.instance_id: (r.last_failure_at, r.failed_sessions) for r in last_failure(log).collect()}
    assert failures == {
        2: (ts("03-01 01:15:00"), 1),
        4: (ts("03-02 06:00:00"), 1),
        5: (ts("03-02 09:00:30"), 2),  # two failures at the same moment, one row
    }
    minutes = {(r.instance_id, r.step_id): (r.duration_s, r.step_min) for r in step_minutes(log).collect()}
    assert minutes == {
        (1, 1): (600, 10), (1, 2): (3000, 50), (2, 1): (900, 15), (2, 2): (3600, 60),
        (3, 1): (300, 5), (3, 2): (5400, 90),
    }


def test_parallel_failure_alerts_by_hand(spark):
    from planwatch.operators.activity import instance_status, parallel_failure_alerts

    log = build_log(spark)
    alerts = [(r.instance_id, r.last_failure_at, r.failed_jobs) for r in parallel_failure_alerts(log, AS_OF).collect()]
    assert alerts == [(5, ts("03-02 09:00:30"), "audit; notify")]
    status = {r.instance_id: (r.status_label, r.escalated) for r in instance_status(log, AS_OF).collect()}
    assert status[5] == ("ERROR", True)
    assert status[4] == ("Running", False)  # its failure came before the restart
    assert status[9] == ("Running", False)  # the step failed but its session still runs
