"""Reports on causes against plain loops over their inputs, and on small made-up logs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from golden_log import AS_OF, build_log, golden_rows
from planwatch.operators.attempts import instance_summary
from planwatch.operators.critical_path import chained_sessions, instance_critical_path, late_run_causes
from planwatch.operators.history import health_history
from planwatch.sources.run_log import open_run_log

CLOCK = "2025-12-01 06:00:00"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_late_run_causes_equal_a_loop_over_paths(spark, data_root, which):
    log = open_run_log(spark, str(data_root / which))
    late = {r.instance_id: r.context for r in health_history(log, CLOCK).collect() if r.health in ("done_late", "running_late")}
    jobs = defaultdict(lambda: [set(), 0.0, 0])
    for r in chained_sessions(log, CLOCK).collect():
        lasted = int((r.ended_at - r.began_at).total_seconds())
        failed = r.session_status == "E"
        delay = lasted if failed else max(0.0, lasted - r.usual_s) if r.usual_s is not None else 0
        if r.instance_id in late and delay > 0:
            job = jobs[late[r.instance_id], r.session_name]
            job[0].add(r.instance_id)
            job[2 if failed else 1] += delay
    whole = defaultdict(float)
    for (context, _), (_, slow, failed) in jobs.items():
        whole[context] += slow + failed
    found = late_run_causes(log, CLOCK).collect()
    assert found and len(found) == len(jobs)
    for r in found:
        instances, slow, failed = jobs[r.context, r.session_name]
        assert (r.late_instances, r.failed_s) == (len(instances), failed)
        assert r.slow_s == pytest.approx(slow) and r.share == pytest.approx((slow + failed) / whole[r.context])


def test_critical_path_of_the_hand_worked_log(spark):
    rows = instance_critical_path(build_log(spark), AS_OF).collect()
    paths = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.instance_id, r.position)):
        paths[r.instance_id].append((r.session_id, r.wait_s))
    assert paths[1] == [(101, None), (102, 0)]
    # The failed merge ended before the restart, 2400 s earlier.
    assert paths[2] == [(201, None), (202, 0), (203, 2400)]
    assert paths[5] == [(503, None)]  # 502 and 503 both run until now: the greater id wins


def test_sessions_without_length_are_chained_once(spark):
    """Made-up sessions that begin and end at one moment."""
    _, sessions, _ = golden_rows()
    moment = "02-28 02:00:00"
    sessions += [[i, "tick", "PROD", "D", moment, 0, moment, 1, 3, "D"] for i in (103, 104)]
    rows = instance_critical_path(build_log(spark, sessions=sessions), AS_OF).filter("instance_id = 1").collect()
    assert [r.session_id for r in sorted(rows, key=lambda r: r.position)] == [101, 102, 103, 104]
