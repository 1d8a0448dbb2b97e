"""A board table kept current across repeated board runs.

Each clock in a list is processed in ascending order: the board at that clock
is upserted into a table keyed by instance, so an instance keeps the row of
the latest board it appeared on, with ``boarded_at`` saying which.  Every
merged clock is recorded beside the table, and a restart skips those.  Clocks
may come in any order over several runs: a row is only replaced by one of a
later board, so merging a clock twice changes nothing either.

The parts of a board that do not depend on the clock (the latest attempt of
every instance, plans' usual times and jobs' history) are computed once and
stored, then shared by all clocks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from planwatch.operators.activity import step_sessions
from planwatch.operators.attempts import clock, latest_attempts, summarize
from planwatch.operators.baselines import job_history, plan_baseline
from planwatch.operators.selection import started_since, to_datetime
from planwatch.plans.board import BOARD_COLUMNS, board_rows
from planwatch.scratch import cut_lineage
from planwatch.sources.run_log import RunLog
from planwatch.streaming import store

MERGED_COLUMNS = ["instance_id", "boarded_at"] + BOARD_COLUMNS[1:]
MERGED_SCHEMA = (
    "instance_id bigint, boarded_at timestamp_ntz, context string, plan_name string, "
    "first_started_at timestamp_ntz, ended_at timestamp_ntz, status_label string, last_attempt bigint, "
    "elapsed_s bigint, baseline_s bigint, elapsed_label string, baseline_label string, "
    "running_sessions string, running_age string, running_expected string, error_message string"
)


def hourly_clocks(start, end) -> list[dt.datetime]:
    """Every whole hour from ``start`` to ``end``, both included."""
    t, stop = to_datetime(start), to_datetime(end)
    out = []
    while t <= stop:
        out.append(t)
        t += dt.timedelta(hours=1)
    return out


def merged_clocks(spark: SparkSession, target: str) -> set[dt.datetime]:
    """The clocks whose boards ``target`` already holds."""
    schema = StructType([StructField("as_of", TimestampNTZType())])
    return {row.as_of for row in store.read_store(spark, f"{target}/clocks", schema).collect()}


def _merge(rows: DataFrame, as_of: dt.datetime, target: str) -> None:
    """Upserts one board, except for instances that ``target`` knows from a later one, and records its clock."""
    spark = rows.sparkSession
    known = store.read_latest(spark, target, MERGED_SCHEMA)
    later = known.filter(F.col("boarded_at") > clock(as_of)).select("instance_id")
    version = (store.latest_version(spark, target) or 0) + 1
    store.upsert(rows.join(later, "instance_id", "left_anti"), target, ["instance_id"], version)
    seconds = int((as_of - dt.datetime(1970, 1, 1)).total_seconds())
    store.append_batch(spark.range(1).select(clock(as_of).alias("as_of")), f"{target}/clocks", seconds)


def board_history_merge(log: RunLog, clocks: Iterable, target: str, days_back: int = 1, hour: int = 23) -> DataFrame:
    """Upserts the board at every clock into ``target`` and returns the merged table."""
    spark = log.runs.sparkSession
    ordered = sorted({to_datetime(c) for c in clocks})
    merged = merged_clocks(spark, target)
    pending = [c for c in ordered if c not in merged]
    if pending:
        latest = cut_lineage(latest_attempts(log))
        means = cut_lineage(plan_baseline(log).select("plan_name", "context", "mean_s"))
        history = cut_lineage(job_history(log))
        # Cut-offs only move forward, so the earliest clock's board covers every later one.
        candidates = started_since(summarize(latest, pending[0]), pending[0], days_back, hour)
        links = cut_lineage(step_sessions(log, instances=candidates))
        for as_of in pending:
            recent = started_since(summarize(latest, as_of), as_of, days_back, hour)
            board = board_rows(log, recent, as_of, plan_means=means, history=history, links=links)
            rows = board.withColumn("boarded_at", clock(as_of)).select(*MERGED_COLUMNS)
            _merge(rows, as_of, target)
    return store.read_latest(spark, target, MERGED_SCHEMA).select(*MERGED_COLUMNS)
