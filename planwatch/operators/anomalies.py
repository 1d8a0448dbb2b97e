"""Unusual job durations for the job, context, weekday and hour.

The model is learned from the whole session history.  Every (job, context,
weekday, hour) slot has the median log-duration of its completed sessions,
blended with the job's median over all hours: the more sessions a slot has, the
more its own median counts.  The job's spread is the median distance of its
sessions from these values, scaled to a standard deviation (1.4826 x MAD), so
outliers do not inflate it.  A session is flagged when its log-duration lies
more than ``threshold`` spreads from the median of its slot.

Durations are whole seconds, so the history is first reduced to how often each
duration occurred.  Everything after that works on these counts, which stay
few however often a job runs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.scratch import stored
from planwatch.sources.run_log import RunLog, scan_sessions

# Scale from median absolute deviation to standard deviation under normality.
MAD_TO_STD = 1.4826
JOB = ["session_name", "context"]
SLOT = [*JOB, "weekday", "hour"]


def _completed(log: RunLog) -> DataFrame:
    """Completed, timed sessions with a known begin, their slot and log-duration (``y``)."""
    return scan_sessions(log, "session_name", "context", "status", "began_at", "duration_s").filter(
        (F.col("status") == "D") & F.col("duration_s").isNotNull() & F.col("began_at").isNotNull()
    ).withColumns({
        "weekday": F.dayofweek("began_at"),
        "hour": F.hour("began_at"),
        "y": F.log1p(F.col("duration_s").cast("double")),
    })


def _look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per key; NULL keys match each other."""
    table = table.withColumnsRenamed({k: f"_{k}" for k in keys})
    return rows.join(table, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])).drop(*[f"_{k}" for k in keys])


def _medians(counts: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    counted = counts.groupBy(*keys, "y").agg(F.sum("n").alias("n"))
    return counted.groupBy(*keys).agg(
        F.sum("n").alias(f"{prefix}_n"), F.percentile("y", 0.5, F.col("n")).alias(f"{prefix}_median")
    )


def duration_model(log: RunLog, job_weight: float = 8.0) -> DataFrame:
    """Expected log-duration (``median``) of every slot in the history and the ``spread`` of its job.

    The job's median counts as much as ``job_weight`` sessions of the slot.
    """
    counts = stored(_completed(log).groupBy(*SLOT, "y").agg(F.count("*").alias("n")), "duration-counts")
    own = F.col("slot_n") / (F.col("slot_n") + job_weight)
    slots = _look_up(_medians(counts, SLOT, "slot"), _medians(counts, JOB, "job"), JOB).select(
        *SLOT, "slot_n", (own * F.col("slot_median") + (1 - own) * F.col("job_median")).alias("median")
    )
    slots = stored(slots, "slot-medians")
    # Rounding to a thousandth bounds the distinct values of one job.
    apart = F.round(F.abs(F.col("y") - F.col("median")), 3)
    spreads = _look_up(counts, slots, SLOT).groupBy(*JOB, apart.alias("apart")).agg(F.sum("n").alias("n")).groupBy(*JOB).agg(
        (F.percentile("apart", 0.5, F.col("n")) * MAD_TO_STD).alias("spread")
    )
    return _look_up(slots, spreads, JOB)


def duration_anomaly_detection(log: RunLog, threshold: float = 4.0, least_spread: float = 0.05,
                               least_spread_s: float = 15.0) -> DataFrame:
    """Completed sessions whose duration is unusual for their job, context, weekday and hour.

    A spread counts as at least ``least_spread`` in log-duration (about 5%) and
    ``least_spread_s`` seconds, so that nearly identical histories do not flag
    every small change, nor short jobs every few seconds.
    """
    model = stored(duration_model(log), "duration-model")
    scored = _look_up(_completed(log), model, SLOT)
    spread = F.greatest("spread", F.lit(least_spread), F.lit(least_spread_s) / F.exp("median"))
    return scored.select(
        "session_id",
        *JOB,
        "began_at",
        "duration_s",
        F.round(F.expm1("median"), 1).alias("expected_s"),
        ((F.col("y") - F.col("median")) / spread).alias("score"),
        F.col("slot_n").alias("slot_sessions"),
    ).filter(F.abs("score") > threshold)
