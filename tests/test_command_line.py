"""The command line runs a job over a folder and writes its result."""

from __future__ import annotations

import tempfile

import pytest

from planwatch import jobs
from planwatch.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert {"status_board", "step_report", "status_digest", "load_run_log"} <= set(names)
    assert all(not n.startswith("_") for n in names)


def test_writes_a_job_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="planwatch-cli-") + "/recent"
    main(["recent_plan_status", str(data_root / "sf0.001"), "--as-of", "2025-12-01 06:00:00", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns[:3] == ["instance_id", "context", "plan_name"]
    assert written.count() > 0


def test_reports_on_one_context_plan_and_day(spark, data_root):
    source = str(data_root / "sf0.001")
    started = jobs.instances_started_on(spark, source, days_ago=2)
    some = started.where("context IS NOT NULL").orderBy("instance_id").first()
    out = tempfile.mkdtemp(prefix="planwatch-cli-") + "/steps"
    main(["step_report", source, "--as-of", "2025-12-01 06:00:00", "--contexts", some.context, "--plans", some.plan_name,
          "--days-ago", "2", "--out", out])
    found = {tuple(row) for row in spark.read.parquet(out).select("context", "plan_name").collect()}
    assert found == {(some.context, some.plan_name)}


def test_refuses_an_option_that_the_job_does_not_know(data_root):
    with pytest.raises(SystemExit):
        main(["plan_inventory", str(data_root / "sf0.001"), "--days-ago", "2"])
