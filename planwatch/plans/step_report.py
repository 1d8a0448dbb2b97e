"""The step report: for chosen plans, contexts and a day, each step against its job's history.

Rows are built as the original report builds them, multiplicities included:
every timed session of a step is paired with every distinct completed minute
count of that step (a failed try shows its retry's minutes), and with every
done-or-running baseline row of the instance whose job name equals the step
name exactly (no match drops the step).  Duplicates are then removed over 15
columns and 8 are shown, so a job with both done and running sessions shows
twice.

Plan: fold attempts → select the day's instances and store them → store their
step links (narrowed by semi-joins before copies are removed) → timed
sessions, completed minutes and baselines all read those links → joins on
(instance, step) → one distinct → sort.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.functions.labels import floor_minute, time_label
from planwatch.operators.activity import step_sessions
from planwatch.operators.attempts import instance_summary
from planwatch.operators.baselines import job_history, step_baseline, step_minutes
from planwatch.operators.selection import filter_scope, slow_steps, started_on
from planwatch.operators.steps import instance_steps
from planwatch.scratch import cut_lineage, stored
from planwatch.sources.run_log import RunLog, parts_for, sorted_side

REPORT_COLUMNS = [
    "context",
    "plan_name",
    "plan_start",
    "plan_end",
    "step_start",
    "step_name",
    "step_min",
    "baseline_min",
]

# What the report needs of a step link.
_LINK_COLUMNS = ["instance_id", "step_id", "session_name", "context", "session_status", "began_at", "duration_s"]

# The columns over which repeated rows count once.
_DISTINCT_COLUMNS = [
    "instance_id",
    "plan_id",
    "step_id",
    "context",
    "plan_name",
    "plan_start",
    "plan_end",
    "step_type",
    "status",
    "step_start",
    "step_name",
    "baseline_status",
    "duration_s",
    "step_min",
    "baseline_min",
    "step_start_minute",
]


def run_steps(chosen: DataFrame, steps: DataFrame) -> DataFrame:
    """Expands each chosen instance's summary to its steps (as listed by ``instance_steps``)."""
    inst = chosen.select("instance_id", "context", "plan_name", "first_started_at", "ended_at", "status")
    return inst.join(
        steps.select(
            "instance_id", "plan_id", F.col("plan_name").alias("instance_plan_name"), "step_id", "step_name",
            "step_type",
        ),
        "instance_id",
    )


def _join_in_instance(rows: DataFrame, other: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """Joins ``other`` on the instance and ``column``, where the rows of an instance lie.

    Equality in ``column`` is stated as a range.  As a second key it would make
    Spark move all rows again for each join; an instance has few to compare.
    """
    named = other.withColumnsRenamed({"instance_id": "_instance", column: "_same"})
    same = (F.col("instance_id") == F.col("_instance")) & F.col(column).between(F.col("_same"), F.col("_same"))
    return rows.join(sorted_side(named), same, how).drop("_instance", "_same")


def attach_step_timings(rows: DataFrame, links: DataFrame, minutes: DataFrame) -> DataFrame:
    """Pairs every timed session of a step with every completed-minutes row of the step (or NULL).

    The two are joined separately, without an attempt key, so a failed try is
    shown with its retry's minutes, as the original report does.
    """
    timed = links.filter(F.col("duration_s").isNotNull()).select("instance_id", "step_id", "began_at", "duration_s")
    completed = minutes.select("instance_id", "step_id", "step_min")
    return _join_in_instance(_join_in_instance(rows, timed, "step_id"), completed, "step_id", "left")


def attach_step_baseline(rows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Adds each done-or-running baseline of the instance whose job name equals the step name; no match, no row."""
    usual = baseline.select(
        "instance_id",
        F.col("session_name").alias("step_name"),
        F.col("session_status").alias("baseline_status"),
        "baseline_min",
    )
    return _join_in_instance(rows, usual, "step_name")


def distinct_step_rows(rows: DataFrame) -> DataFrame:
    """Formats the rows and removes repeats over the 15 report columns (plus the sortable start)."""
    shaped = rows.select(
        "instance_id",
        "plan_id",
        "step_id",
        "context",
        "plan_name",
        time_label("first_started_at").alias("plan_start"),
        time_label("ended_at").alias("plan_end"),
        "step_type",
        "status",
        time_label("began_at").alias("step_start"),
        "step_name",
        "baseline_status",
        "duration_s",
        "step_min",
        "baseline_min",
        floor_minute("began_at").alias("step_start_minute"),
    )
    return shaped.dropDuplicates(_DISTINCT_COLUMNS)


def step_rows(log: RunLog, chosen: DataFrame, plans: Iterable[str] | None = None,
              every_instance: bool = False) -> DataFrame:
    """Distinct report rows (with ids and a sortable start) for the instances in ``chosen``.

    ``every_instance`` says that ``chosen`` holds all instances, so links need
    no narrowing to them.  All joins then take place where the rows of an
    instance lie together, so that each input moves once and the growing rows
    don't; the job history is stored first, which tells Spark how small it is.
    """
    history = None
    if every_instance:
        links = stored(step_sessions(log, columns=_LINK_COLUMNS), "step-links")
        history = stored(job_history(log), "job-history")
        parts = parts_for(links)
        links, chosen = (rows.repartition(parts, "instance_id") for rows in (links, chosen))
        for name in ("instances", "steps"):
            log = log.with_table(name, log.table(name).repartition(parts, "instance_id"))
    else:
        chosen = cut_lineage(chosen)
        links = cut_lineage(step_sessions(log, instances=chosen))
    rows = run_steps(chosen, filter_scope(instance_steps(log), plans=plans))
    rows = attach_step_timings(rows, links, step_minutes(log, links))
    return distinct_step_rows(attach_step_baseline(rows, step_baseline(log, links, history)))


def sort_steps(rows: DataFrame, compat: bool = False) -> DataFrame:
    """By session begin to the minute (NULL last), then step id.

    ``compat`` sorts by the day-first text instead, as the original report did.
    """
    first = F.col("step_start").asc_nulls_last() if compat else F.col("step_start_minute").asc_nulls_last()
    return rows.orderBy(first, F.col("step_id").asc_nulls_last())


def step_report(log: RunLog, as_of, contexts: Iterable[str] | None = None, plans: Iterable[str] | None = None,
                days_ago: int = 1, slow_only: bool = False, compat: bool = False) -> DataFrame:
    """Steps of the day's instances of the chosen plans and contexts, with minutes and usual minutes."""
    chosen = filter_scope(started_on(instance_summary(log, as_of), as_of, days_ago), contexts=contexts)
    rows = step_rows(log, chosen, plans)
    if slow_only:
        rows = slow_steps(rows)
    return sort_steps(rows, compat).select(*REPORT_COLUMNS)


def slow_step_report(log: RunLog, as_of, contexts: Iterable[str] | None = None, plans: Iterable[str] | None = None,
                     days_ago: int = 1) -> DataFrame:
    """The step report restricted to steps slower than their job's usual minutes."""
    return step_report(log, as_of, contexts, plans, days_ago, slow_only=True)


def step_history_report(log: RunLog, as_of) -> DataFrame:
    """The step report over every context, plan and day, with instance and step ids."""
    rows = step_rows(log, instance_summary(log, as_of), every_instance=True)
    return rows.select("instance_id", "step_id", *REPORT_COLUMNS)
