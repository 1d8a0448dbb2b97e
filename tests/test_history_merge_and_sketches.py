"""The board merge against a brute-force replay, and approximate statistics against exact ones."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
from pyspark.sql import functions as F
from planwatch.operators.attempts import instance_summary
from planwatch.plans.board_history import board_history_merge, hourly_clocks
from planwatch.sources.loader import load_run_log
from planwatch.sources.run_log import open_run_log, scan_sessions

CLOCKS = ["2025-11-30 06:00:00", "2025-11-30 18:00:00", "2025-12-01 00:00:00", "2025-12-01 06:00:00"]


def test_hourly_clocks():
    clocks = hourly_clocks("2025-11-30 06:00:00", "2025-12-01 06:00:00")
    assert len(clocks) == 25 and clocks[0].hour == 6 and clocks[-1].day == 1


def _rank_ok(values, reported, q, n):
    """True when ``reported`` is a value whose rank (any of its tied ranks) is within 0.01 n of ceil(q n)."""
    ordered = np.sort(np.asarray(values))
    lo = np.searchsorted(ordered, reported, side="left") + 1
    hi = np.searchsorted(ordered, reported, side="right")
    target = math.ceil(q * n)
    tol = 0.01 * n
    return reported in set(ordered.tolist()) and lo - tol <= target <= hi + tol


def _robust_brute_force(values):
    """Brute force: drop values above mean + 3 population std until none is dropped."""
    x = np.asarray(values, dtype=float)
    rounds = 0
    while True:
        m, s = x.mean(), x.std()
        keep = x[x <= m + 3 * s]
        if len(keep) == len(x):
            return len(values), len(x), float(m), float(s), rounds
        x = keep
        rounds += 1


def test_loader_counts_and_rerun(spark, data_root):
    source = data_root / "sf0.001"
    target = tempfile.mkdtemp(prefix="planwatch-load-")
    first = {r.table_name: r for r in load_run_log(spark, str(source), target).collect()}
    for name, r in first.items():
        raw = spark.read.parquet(f"{source}/{name}.parquet")
        assert r.rows_read == raw.count()
        assert r.rows_read == r.rows_quarantined + r.rows_repeated + r.rows_written
        assert spark.read.parquet(f"{target}/{name}").count() == r.rows_written
        assert spark.read.parquet(f"{target}/quarantine/{name}").count() == r.rows_quarantined
    assert first["sessions"].rows_written == scan_sessions(open_run_log(spark, str(source))).count()
    again = {r.table_name: tuple(r) for r in load_run_log(spark, str(source), target).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}


def test_failure_streaks_against_brute_force(spark, data_root):
    from collections import defaultdict

    from planwatch.operators.streaks import job_failure_streaks

    folder = data_root.parent / "odd" if (data_root.parent / "odd").exists() else data_root / "sf0.01"
    log = open_run_log(spark, str(folder))
    got = sorted(tuple(r) for r in job_failure_streaks(log, min_length=2).collect())
    sessions = scan_sessions(log).filter(F.col("began_at").isNotNull()).collect()
    by_job = defaultdict(list)
    for r in sessions:
        by_job[(r.session_name, r.context)].append(r)
    want = []
    for (name, ctx), rows in by_job.items():
        rows.sort(key=lambda r: (r.began_at, r.session_id))
        run = []
        for r in rows + [None]:
            if r is not None and r.status == "E":
                run.append(r)
                continue
            if len(run) >= 2:
                want.append((name, ctx, len(run), run[0].began_at, run[-1].began_at))
            run = []
    assert got == sorted(want)
    assert want
