"""Which instances and sessions a report looks at.

Date selections use an instance's *first* start, a window result over all its
attempts, so they are applied after the attempts are folded; filtering raw
attempts by date would silently change totals and baselines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.operators.attempts import instance_summary
from planwatch.sources.run_log import RunLog


def to_datetime(as_of: str | dt.datetime) -> dt.datetime:
    """The report clock as a naive datetime (whole seconds)."""
    if isinstance(as_of, dt.datetime):
        return as_of.replace(microsecond=0, tzinfo=None)
    return dt.datetime.fromisoformat(str(as_of).strip()).replace(microsecond=0, tzinfo=None)


def cutoff_time(as_of, days_back: int = 1, hour: int = 23) -> dt.datetime:
    """``hour``:00 on the date ``days_back`` days before the clock's date."""
    day = to_datetime(as_of).date() - dt.timedelta(days=days_back)
    return dt.datetime.combine(day, dt.time(hour=hour))


def report_day(as_of, days_ago: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """The half-open range [day 00:00, next day 00:00) ``days_ago`` days before the clock."""
    day = to_datetime(as_of).date() - dt.timedelta(days=days_ago)
    start = dt.datetime.combine(day, dt.time())
    return start, start + dt.timedelta(days=1)


def _ts(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def started_since(summary: DataFrame, as_of, days_back: int = 1, hour: int = 23) -> DataFrame:
    """Instances first started at or after the cut-off; there is no upper bound."""
    return summary.filter(F.col("first_started_at") >= _ts(cutoff_time(as_of, days_back, hour)))


def started_on(summary: DataFrame, as_of, days_ago: int = 1) -> DataFrame:
    """Instances first started on the calendar day ``days_ago`` days before the clock."""
    start, end = report_day(as_of, days_ago)
    return summary.filter((F.col("first_started_at") >= _ts(start)) & (F.col("first_started_at") < _ts(end)))


def recent_instances(log: RunLog, as_of, days_back: int = 1, hour: int = 23) -> DataFrame:
    """The selection the status board reports on."""
    recent = started_since(instance_summary(log, as_of), as_of, days_back, hour)
    return recent.select("instance_id", "first_started_at", "latest_started_at", "status", "last_attempt")


def instances_started_on(log: RunLog, as_of, days_ago: int = 1) -> DataFrame:
    """The selection the step report works on."""
    chosen = started_on(instance_summary(log, as_of), as_of, days_ago)
    return chosen.select("instance_id", "context", "plan_name", "first_started_at", "ended_at", "status")


def filter_scope(df: DataFrame, contexts: Iterable[str] | None = None, plans: Iterable[str] | None = None,
                 context_col: str = "context", plan_col: str = "plan_name") -> DataFrame:
    """Keeps listed contexts and plans; ``None`` keeps all (and NULLs)."""
    if contexts is not None:
        df = df.filter(F.col(context_col).isin(list(contexts)))
    if plans is not None:
        df = df.filter(F.col(plan_col).isin(list(plans)))
    return df


def filter_sessions(sessions: DataFrame, statuses: Iterable[str] | None = None, timed_only: bool = False,
                    status_col: str = "status") -> DataFrame:
    """Keeps sessions whose status is exactly one of ``statuses``, and optionally only timed ones."""
    if statuses is not None:
        sessions = sessions.filter(F.col(status_col).isin(list(statuses)))
    if timed_only:
        sessions = sessions.filter(F.col("duration_s").isNotNull())
    return sessions


def slow_steps(report: DataFrame) -> DataFrame:
    """Keeps steps whose rounded minutes exceed their job's rounded historical minutes."""
    return report.filter(
        F.col("step_min").isNotNull() & F.col("baseline_min").isNotNull() & (F.col("step_min") > F.col("baseline_min"))
    )
