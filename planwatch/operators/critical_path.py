"""Which jobs decided when a plan instance finished, and which made it late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwatch.functions.labels import seconds_between
from planwatch.operators.activity import step_sessions
from planwatch.operators.attempts import clock
from planwatch.operators.baselines import job_history_stats
from planwatch.operators.history import health_history
from planwatch.scratch import stored
from planwatch.sources.run_log import RunLog


def _chain(sessions: Column) -> Column:
    """The chained sessions in time order, from all sessions of an instance with the last to end first.

    A session that ends at or before the begin of the one chained last is the
    latest of those that do, so one pass over the order finds the whole chain.
    """
    def extend(chain: Column, session: Column) -> Column:
        fits = session["ended_at"] <= F.get(chain, F.lit(0))["began_at"]
        return F.when(F.coalesce(fits, F.lit(True)), F.concat(F.array(session), chain)).otherwise(chain)

    return F.aggregate(sessions, F.filter(sessions, lambda _: F.lit(False)), extend)


def chained_sessions(log: RunLog, as_of, instances: DataFrame | None = None) -> DataFrame:
    """The critical path of every instance (or of ``instances``), with the status of each session.

    An instance has a few sessions for each of its steps, so they are put in
    order within one row.
    """
    ended_at = F.when(
        F.col("duration_s").isNotNull(), F.timestamp_add("SECOND", F.col("duration_s"), F.col("began_at"))
    ).when(F.col("session_status") == "R", clock(as_of))
    timed = step_sessions(log, instances).withColumn("ended_at", ended_at).filter(
        F.col("began_at").isNotNull() & F.col("ended_at").isNotNull()
    )
    session = F.struct("ended_at", "session_id", "began_at", "session_name", "context", "session_status")
    chains = timed.groupBy("instance_id").agg(F.sort_array(F.collect_set(session), asc=False).alias("sessions"))
    chains = chains.select("instance_id", _chain(F.col("sessions")).alias("chain"))
    placed = chains.select("instance_id", "chain", F.posexplode("chain").alias("at", "s")).select(
        "instance_id",
        (F.col("at") + 1).cast("long").alias("position"),
        "s.*",
        seconds_between(F.get("chain", F.col("at") - 1)["ended_at"], F.col("s.began_at")).alias("wait_s"),
    )
    usual = job_history_stats(log).select("session_name", "context", F.col("mean_s").alias("usual_s"))
    return placed.join(usual, ["session_name", "context"], "left")


def instance_critical_path(log: RunLog, as_of) -> DataFrame:
    """Per instance, the chain of sessions back from the one that ended last.

    Before each session comes the one that ended last before it began; ties go
    to the greater session id.  ``wait_s`` is the idle time between the two and
    ``usual_s`` the job's mean duration in the session's context.
    """
    return chained_sessions(log, as_of).select(
        "instance_id", "position", "session_id", "session_name", "began_at", "ended_at", "wait_s", "usual_s"
    )


def late_run_causes(log: RunLog, as_of, tolerance_s: int = 1000) -> DataFrame:
    """Per context and job: the delay it caused on the critical paths of late instances.

    A failed session's whole time is delay, another's only what exceeds the
    job's usual time.  ``share`` is the job's part of all delay in the context.
    """
    late = health_history(log, as_of, tolerance_s).filter(F.col("health").isin("done_late", "running_late"))
    late = stored(late.select("instance_id", F.col("context").alias("plan_context")), "late-instances")
    lasted, failed = seconds_between("began_at", "ended_at"), F.col("session_status") == "E"
    delays = chained_sessions(log, as_of, late).join(late, "instance_id").select(
        F.col("plan_context").alias("context"),
        "session_name",
        "instance_id",
        F.when(~failed, F.greatest(lasted - F.col("usual_s"), F.lit(0.0))).alias("slow"),
        F.when(failed, lasted).alias("failed"),
    ).filter((F.col("slow") > 0) | (F.col("failed") > 0))
    jobs = delays.groupBy("context", "session_name").agg(
        F.count_distinct("instance_id").alias("late_instances"),
        F.coalesce(F.sum("slow"), F.lit(0.0)).alias("slow_s"),
        F.coalesce(F.sum("failed"), F.lit(0)).alias("failed_s"),
    )
    delay = F.col("slow_s") + F.col("failed_s")
    return jobs.withColumn("share", delay / F.sum(delay).over(Window.partitionBy("context")))
