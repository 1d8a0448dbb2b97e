"""Properties of the reports under copies, reordering, repartitioning and a moving clock."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from golden_log import AS_OF, build_log, golden_rows
from planwatch.operators.attempts import instance_summary
from planwatch.plans.step_report import step_report

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@SETTINGS
@given(shift_s=st.integers(0, 3 * 3600))
def test_advancing_clock_moves_only_running_instances(spark, shift_s):
    log = build_log(spark)
    later = (dt.datetime.fromisoformat(AS_OF) + dt.timedelta(seconds=shift_s)).strftime("%Y-%m-%d %H:%M:%S")
    before = {r.instance_id: r for r in instance_summary(log, AS_OF).collect()}
    after = {r.instance_id: r for r in instance_summary(log, later).collect()}
    assert set(before) == set(after)
    for iid, b in before.items():
        a = after[iid]
        if b.status.strip() == "R" and b.elapsed_s is not None:
            assert a.elapsed_s - b.elapsed_s == shift_s
        else:
            assert a.elapsed_s == b.elapsed_s


def test_summary_has_one_row_per_instance(spark):
    runs, sessions, names = golden_rows()
    log = build_log(spark, runs=runs + [list(r) for r in runs], sessions=sessions, step_names=names)
    ids = [r.instance_id for r in instance_summary(log, AS_OF).collect()]
    assert len(ids) == len(set(ids)) == len({r[0] for r in runs})
