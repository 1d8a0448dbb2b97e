"""A hand-worked run log with known reports, built from rows in memory.

Dates are in 2024 and the report clock is 2024-03-02 10:00:00.  Job and plan
names are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from planwatch import schema
from planwatch.sources.run_log import log_from_frames

AS_OF = "2024-03-02 10:00:00"


def ts(text: str | None) -> dt.datetime | None:
    """'MM-DD HH:MM:SS' in 2024."""
    if text is None:
        return None
    return dt.datetime.strptime("2024-" + text, "%Y-%m-%d %H:%M:%S")


# instance, attempt, plan, context, started, ended, status, duration, error
RUNS = [
    (1, 1, "SALES", "PROD", "02-28 01:00:00", "02-28 02:00:00", "D", 3600, None),
    (2, 1, "SALES", "PROD", "03-01 01:00:00", "03-01 01:20:00", "E", 1200, "disk full"),
    (2, 2, "SALES", "PROD", "03-01 02:00:00", "03-01 03:00:00", "D", 3600, None),
    (3, 1, "SALES", "PROD", "03-01 23:00:00", "03-02 00:35:00", "D", 5700, None),
    (4, 1, "SALES", "PROD", "03-02 06:00:00", "03-02 06:10:00", "E", 600, "timeout"),
    (4, 2, "SALES", "PROD", "03-02 09:30:00", "03-02 06:10:00", "R", None, None),
    (5, 1, "STOCK", "PROD", "03-02 09:00:30", None, "R", None, None),
    (6, 1, "STOCK", "TEST", "03-02 07:00:00", "03-02 07:00:00", "E", 0, "no agent"),
    (7, 1, "A&B", "TEST", "03-02 08:00:00", None, "R", None, None),
    (8, 1, "SALES", "PROD", "03-01 22:59:59", None, "R", None, None),
    (9, 1, "SALES", "PROD", "03-02 08:10:00", None, "R", None, None),
    (10, 1, "HR", "TEST", "03-02 05:00:00", "03-02 05:01:01", "D", 61, None),
    (11, 1, "HR", "TEST", "03-02 09:45:00", None, "W", None, None),
]

# session, name, context, status, began, duration, updated, instance, step, step status
SESSIONS = [
    (101, "extract", "PROD", "D", "02-28 01:00:00", 600, "02-28 01:10:00", 1, 1, "D"),
    (102, "merge", "PROD", "D", "02-28 01:10:00", 3000, "02-28 02:00:00", 1, 2, "D"),
    (201, "extract", "PROD", "D", "03-01 01:00:00", 900, "03-01 01:15:00", 2, 1, "D"),
    (202, "merge", "PROD", "E", "03-01 01:15:00", 300, "03-01 01:20:00", 2, 2, "E"),
    (203, "merge", "PROD", "D", "03-01 02:00:00", 3600, "03-01 03:00:00", 2, 2, "D"),
    (301, "extract", "PROD", "D", "03-01 23:00:00", 300, "03-01 23:05:00", 3, 1, "D"),
    (302, "rebuild", "PROD", "D", "03-01 23:05:00", 5400, "03-02 00:35:00", 3, 2, "D"),
    (401, "extract", "PROD", "E", "03-02 06:00:00", 600, "03-02 06:10:00", 4, 1, "E"),
    (402, "extract", "PROD", "R", "03-02 09:30:00", None, "03-02 09:49:59", 4, 1, "R"),
    (501, "audit", "PROD", "E", "03-02 09:00:30", 5, "03-02 09:00:35", 5, 1, "E"),
    (502, "merge", "PROD", "R", "03-02 09:00:30", None, "03-02 09:00:30", 5, 2, "R"),
    (503, "extract", "PROD", "R", "03-02 09:00:30", None, "03-02 09:40:00", 5, 3, "R"),
    (504, "notify", "PROD", "E", "03-02 09:00:30", 5, "03-02 09:00:35", 5, 4, "E"),
    (601, "extract", "TEST", "R", "03-02 07:00:00", None, "03-02 07:00:00", 6, 1, "R"),
    (901, "merge", "PROD", "R", "03-02 08:10:00", None, "03-02 08:10:00", 9, 1, "E"),
    (999, "extract", "TEST", "D", "02-27 00:00:00", 150, "02-27 00:02:30", None, None, None),
]

PLAN_IDS = {"SALES": 1, "STOCK": 2, "A&B": 3, "HR": 4}


def golden_rows():
    """Mutable copies of the golden rows: runs, sessions (with links) and step renames."""
    return [list(r) for r in RUNS], [list(s) for s in SESSIONS], {(3, 2): "Rebuild all"}


def build_log(spark: SparkSession, runs=None, sessions=None, step_names=None, instance_plans=None):
    """A run log from golden rows (optionally changed by the caller)."""
    base_runs, base_sessions, base_names = golden_rows()
    runs = base_runs if runs is None else runs
    sessions = base_sessions if sessions is None else sessions
    step_names = base_names if step_names is None else step_names
    run_rows = [(r[0], r[1], r[2], r[3], ts(r[4]), ts(r[5]), r[6], r[7], r[8]) for r in runs]
    session_rows = [(s[0], s[1], s[2], s[3], ts(s[4]), s[5], ts(s[6])) for s in sessions]
    link_rows = [(s[7], s[8], s[0], s[9]) for s in sessions if s[7] is not None]
    plan_of = {}
    for r in runs:
        plan_of[r[0]] = r[2]
    if instance_plans:
        plan_of.update(instance_plans)
    instance_rows = [(i, PLAN_IDS.get(runs_plan, 9), plan_of[i]) for i, runs_plan in
                     sorted({(r[0], r[2]) for r in runs})]
    step_rows = sorted(
        {(s[7], s[8], step_names.get((s[7], s[8]), s[1]), "RS") for s in sessions if s[7] is not None}
    )
    return log_from_frames(
        spark.createDataFrame(run_rows, schema.RUNS),
        spark.createDataFrame(session_rows, schema.SESSIONS),
        spark.createDataFrame(link_rows, schema.STEP_LOGS),
        spark.createDataFrame(instance_rows, schema.INSTANCES),
        spark.createDataFrame(step_rows, schema.STEPS),
    )
