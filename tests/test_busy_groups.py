"""One job and one plan that hold a whole day, dealt over several ranges, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby

import pytest

from planwatch.operators.history import plan_duration_change
from planwatch.operators.streaks import job_failure_streaks
from planwatch.plans.models import duration_features
from planwatch.schema import TABLES
from planwatch.sources.run_log import log_from_frames

DAY = dt.datetime(2025, 11, 3)
AS_OF = "2025-12-01 06:00:00"


@pytest.fixture(scope="module")
def made_up():
    """Sessions (id, begin, status) and instances (id, start, status, seconds) in order; many begin at the same second."""
    rng = random.Random(5)
    at = sorted(DAY + dt.timedelta(seconds=rng.randrange(900)) for _ in range(3000))
    sessions = [(i, t, rng.choice("DDEE")) for i, t in enumerate(at)]
    return sessions, [(i, t, rng.choice("DDDE"), rng.randrange(1, 9000)) for i, t in enumerate(at)]


@pytest.fixture(scope="module")
def log(spark, made_up):
    sessions, instances = made_up
    rows = {
        "runs": [(i, 1, "LP_BUSY", "PROD", t, t + dt.timedelta(seconds=s), status, s, None) for i, t, status, s in instances],
        "sessions": [(i, "BUSY", "PROD", status, t, 5, t) for i, t, status in sessions],
    }
    return log_from_frames(*(spark.createDataFrame(rows.get(t, []), TABLES[t]) for t in TABLES))


def test_failure_streaks_of_a_busy_job(log, made_up):
    runs = [list(run) for failed, run in groupby(made_up[0], key=lambda s: s[2] == "E") if failed]
    want = [("BUSY", "PROD", len(run), run[0][1], run[-1][1]) for run in runs if len(run) >= 2]
    assert sorted(map(tuple, job_failure_streaks(log).collect())) == sorted(want)


def test_duration_changes_of_a_busy_plan(log, made_up):
    done = [x for x in made_up[1] if x[2] == "D"]
    want = [(done[0][0], None, None)] + [(b[0], a[0], b[3] - a[3]) for a, b in zip(done, done[1:], strict=False)]
    got = plan_duration_change(log, AS_OF).select("instance_id", "previous_instance_id", "delta_s").collect()
    assert sorted(map(tuple, got)) == want


def test_history_features_of_a_busy_plan(log, made_up):
    got = {r.instance_id: r for r in duration_features(log, AS_OF).collect()}
    earlier: list[float] = []
    for i, _, status, seconds in made_up[1]:
        row, last = got[i], [*earlier[::-1][:3], -1.0, -1.0, -1.0][:3]
        assert row.history_n == len(earlier) and [row.lag1, row.lag2, row.lag3] == pytest.approx(last)
        assert row.history_mean == pytest.approx(math.fsum(earlier) / len(earlier) if earlier else -1.0)
        if status == "D":
            earlier.append(math.log1p(seconds))
    assert len(got) == len(made_up[1])
