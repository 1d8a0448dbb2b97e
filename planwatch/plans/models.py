"""Learned forecasts: how long a plan instance will work, and how likely it is to fail.

Both models are Spark ML pipelines, trained on the whole history where it is
stored (distributed fitting, no sample pulled to the driver) and applied to
the instances running at the report clock.

*Working time*: a regularised linear model of the log of an instance's total
seconds, from its plan and context (one-hot), the weekday and hour of its
first start, the mean and count of all earlier completed totals of the plan in
the same context, and the totals of the previous three.  On held-out later
instances it beats predicting each plan's mean.  Predictions cover running
and waiting instances.

*Failure risk*: logistic regression on whether an attempt ended in error, from
its plan and context, start hour and restarts, how long it had been running and
what its job sessions had done.  Past attempts are seen as of a moment during
their run, with only what was known then, just as running ones are at the clock.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwatch.functions.labels import seconds_between
from planwatch.operators.activity import step_sessions
from planwatch.operators.attempts import attempt_rows, clock, instance_summary
from planwatch.operators.ordering import in_ranges
from planwatch.scratch import stored
from planwatch.sources.run_log import RunLog

LAGS = 3


def _categorical(cols: list[str]):
    stages, encoded = [], []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        encoded.append(f"{c}_idx")
    return stages, encoded


def _history_features(summary: DataFrame) -> DataFrame:
    """Per instance: mean and count of earlier completed log-totals of its plan and context, and the last three.

    "Earlier" follows first start, then instance id.  Rather than one window
    over a plan's whole history (one task for a busy plan), the order is split
    in ranges: sums and the last three totals are carried across them and
    combined with running values inside each.
    """
    group = ["plan_name", "context"]
    rows = summary.select(
        "instance_id", *group, "first_started_at",
        F.when((F.trim("status") == "D") & F.col("total_s").isNotNull(), F.log1p(F.col("total_s").cast("double")))
        .alias("y"),
    )
    rows = in_ranges(rows, group, ["first_started_at", "instance_id"])
    in_range = Window.partitionBy(*group, "_range").orderBy("first_started_at", "instance_id")
    completed = rows.filter(F.col("y").isNotNull())
    # For each completed instance: its own total and the two completed before it in the range.
    recent = completed.select(
        "instance_id",
        F.struct(
            F.col("y").alias("t1"),
            F.lag("y", 1).over(in_range).alias("t2"),
            F.lag("y", 2).over(in_range).alias("t3"),
        ).alias("recent"),
    )
    order = F.struct("first_started_at", "instance_id")
    per_range = (
        completed.join(recent, "instance_id")
        .groupBy(*group, "_range")
        .agg(F.sum("y").alias("range_sum"), F.count("y").alias("range_n"), F.max_by("recent", order).alias("range_last"))
    )
    # Running totals over ranges with completed instances; three such ranges hold at least three totals.
    over_ranges = Window.partitionBy(*group).orderBy("_range")
    upto = over_ranges.rowsBetween(Window.unboundedPreceding, 0)
    two_before = [F.lag("range_last", k).over(over_ranges) for k in (1, 2)]
    recent_values = F.array(
        *[d[f] for d in [F.col("range_last")] + two_before for f in ("t1", "t2", "t3")]
    )
    cumulative = per_range.select(
        *group,
        "_range",
        F.struct(
            F.sum("range_sum").over(upto).alias("sum"),
            F.sum("range_n").over(upto).alias("n"),
            F.filter(recent_values, lambda x: x.isNotNull()).alias("recent"),
        ).alias("upto"),
    )
    # Every range of the plan takes the running totals of the latest earlier one with completions.
    ranges = rows.select(*group, "_range").distinct()
    d, u = ranges.alias("d"), cumulative.alias("u")
    same_range = (
        F.col("d.plan_name").eqNullSafe(F.col("u.plan_name"))
        & F.col("d.context").eqNullSafe(F.col("u.context"))
        & (F.col("d._range") == F.col("u._range"))
    )
    all_ranges = d.join(u, same_range, "left").select("d.plan_name", "d.context", "d._range", "u.upto")
    carried = all_ranges.select(
        *group,
        "_range",
        F.last("upto", ignorenulls=True).over(over_ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("prior"),
    )
    earlier_in_range = in_range.rowsBetween(Window.unboundedPreceding, -1)
    running = rows.join(recent, "instance_id", "left").select(
        "instance_id",
        *group,
        "_range",
        F.sum("y").over(earlier_in_range).alias("sum_before"),
        F.count("y").over(earlier_in_range).alias("n_before"),
        F.last("recent", ignorenulls=True).over(earlier_in_range).alias("range_recent"),
    )
    r, c = running.alias("r"), carried.alias("c")
    joined = r.join(
        c,
        F.col("r.plan_name").eqNullSafe(F.col("c.plan_name"))
        & F.col("r.context").eqNullSafe(F.col("c.context"))
        & (F.col("r._range") == F.col("c._range")),
        "left",
    )
    total = F.coalesce(F.col("r.sum_before"), F.lit(0.0)) + F.coalesce(F.col("c.prior.sum"), F.lit(0.0))
    count = F.col("r.n_before") + F.coalesce(F.col("c.prior.n"), F.lit(0))
    range_recent = F.array(F.col("r.range_recent.t1"), F.col("r.range_recent.t2"), F.col("r.range_recent.t3"))
    prior_recent = F.coalesce(F.col("c.prior.recent"), F.array().cast("array<double>"))
    latest = F.filter(F.concat(range_recent, prior_recent), lambda x: x.isNotNull())
    return joined.select(
        F.col("r.instance_id").alias("instance_id"),
        F.when(count > 0, total / count).otherwise(F.lit(-1.0)).alias("history_mean"),
        count.cast("double").alias("history_n"),
        *[F.coalesce(F.get(latest, k), F.lit(-1.0)).alias(f"lag{k + 1}") for k in range(LAGS)],
    )


def duration_features(log: RunLog, as_of) -> DataFrame:
    """One row per instance started by the clock, with calendar and recent-history features."""
    now = clock(as_of)
    summary = instance_summary(log, as_of).filter(F.col("first_started_at") <= now)
    history = _history_features(summary)
    done = F.trim("status") == "D"
    return summary.join(history, "instance_id").select(
        "instance_id",
        F.coalesce("plan_name", F.lit("?")).alias("plan"),
        F.coalesce("context", F.lit("?")).alias("ctx"),
        "plan_name",
        "context",
        "status",
        "first_started_at",
        "elapsed_s",
        "total_s",
        F.dayofweek("first_started_at").cast("double").alias("weekday"),
        F.hour("first_started_at").cast("double").alias("start_hour"),
        "history_mean",
        "history_n",
        *[f"lag{k}" for k in range(1, LAGS + 1)],
        done.alias("completed"),
    )


def train_duration_model(features: DataFrame):
    """Fits the working-time model on completed instances with a total."""
    train = features.filter(F.col("completed") & F.col("total_s").isNotNull()).withColumn(
        "label", F.log1p(F.col("total_s").cast("double"))
    )
    stages, encoded = _categorical(["plan", "ctx"])
    onehot = OneHotEncoder(inputCols=encoded, outputCols=[f"{c}_vec" for c in encoded], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in encoded] + ["weekday", "start_hour", "history_mean", "history_n"]
        + [f"lag{k}" for k in range(1, LAGS + 1)],
        outputCol="features",
    )
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)
    return Pipeline(stages=stages + [onehot, assembler, regression]).fit(train)


def remaining_seconds(prediction: Column, elapsed: Column, misses: list[float]) -> Column:
    """Seconds still to go, from how far past forecasts missed on the log scale (``misses``, ascending).

    Each miss gives one possible total.  Those already outlasted are ruled out
    and the middle one of the rest counts.  NULL where none is left: no run
    has gone on for so long past its forecast.
    """
    totals = F.transform(F.lit(misses), lambda miss: F.expm1(prediction + miss))
    longer = F.filter(totals, lambda total: total > elapsed)
    return F.round(F.get(longer, F.floor(F.size(longer) / 2).cast("int")) - elapsed, 0).cast("long")


def plan_duration_forecast(log: RunLog, as_of) -> DataFrame:
    """Predicted working seconds of running and waiting instances, and the seconds still to go."""
    features = duration_features(log, as_of)
    model = train_duration_model(features)
    completed = features.filter(F.col("completed") & F.col("total_s").isNotNull())
    miss = F.log1p(F.col("total_s").cast("double")) - F.col("prediction")
    misses = model.transform(completed).agg(F.percentile_approx(miss, [k / 200 for k in range(1, 200)])).first()[0]
    pending = features.filter(F.trim("status").isin("R", "W"))
    predicted = F.round(F.expm1(F.col("prediction")), 0).cast("long")
    return model.transform(pending).select(
        "instance_id",
        "plan_name",
        "context",
        "status",
        "first_started_at",
        "elapsed_s",
        predicted.alias("predicted_s"),
        remaining_seconds(F.col("prediction"), F.coalesce("elapsed_s", F.lit(0)), misses).alias("remaining_s"),
    )


def attempt_moments(log: RunLog, as_of) -> DataFrame:
    """Finished and running attempts, each with a moment (``known_at``) at which it was still running.

    Running attempts are seen at the clock.  A finished one is seen at a moment
    of its run that a hash picks, and weighs as much as it ran long: together
    they are like the attempts one meets running at any time.
    """
    now, code = clock(as_of), F.trim("status")
    length = seconds_between("started_at", "ended_at")
    finished = code.isin("D", "E", "M") & (F.col("ended_at") <= now) & (length > 0)
    at = F.floor(F.pmod(F.xxhash64("instance_id", "attempt"), F.lit(10_000)) / 10_000 * length).cast("int")
    return attempt_rows(log).filter(F.col("started_at") <= now).filter(
        finished | ((code == "R") & F.col("is_latest"))
    ).select(
        "instance_id", "attempt", "plan_name", "context", "started_at",
        F.when(code == "R", now).otherwise(F.timestamp_add("SECOND", at, "started_at")).alias("known_at"),
        F.when(code == "R", 1.0).otherwise(length.cast("double")).alias("weight"),
        (code != "R").alias("finished"),
        (code == "E").cast("double").alias("label"),
    )


def risk_features(log: RunLog, as_of) -> DataFrame:
    """One row per attempt of :func:`attempt_moments` with what was known of it at its moment."""
    moments = attempt_moments(log, as_of)
    columns = ["instance_id", "session_id", "session_status", "began_at", "updated_at"]
    sessions = step_sessions(log, columns=columns).repartition("instance_id").distinct()
    key = ["instance_id", "attempt"]
    failed = (F.col("session_status") == "E") & (F.col("updated_at") <= F.col("known_at"))
    seen = (
        moments.select(*key, "started_at", "known_at")
        .join(sessions, "instance_id")
        .filter(F.col("began_at").between(F.col("started_at"), F.col("known_at")))
        .groupBy(*key)
        .agg(F.count("*").alias("sessions_run"), F.count_if(failed).alias("sessions_failed"))
    )
    return moments.join(seen, key, "left").fillna(0, ["sessions_run", "sessions_failed"]).withColumns({
        "plan": F.coalesce("plan_name", F.lit("?")),
        "ctx": F.coalesce("context", F.lit("?")),
        "start_hour": F.hour("started_at").cast("double"),
        "restarts": (F.col("attempt") - 1).cast("double"),
        "log_age": F.log1p(seconds_between("started_at", "known_at").cast("double")),
        "log_sessions": F.log1p("sessions_run"),
        "any_failed": (F.col("sessions_failed") > 0).cast("double"),
    })


def train_risk_model(features: DataFrame):
    """Fits the failure model on finished attempts."""
    stages, encoded = _categorical(["plan", "ctx"])
    onehot = OneHotEncoder(inputCols=encoded, outputCols=[f"{c}_vec" for c in encoded], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in encoded] + ["start_hour", "restarts", "log_age", "log_sessions", "any_failed"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01)
    return Pipeline(stages=stages + [onehot, assembler, lr]).fit(features.filter("finished"))


def failure_risk_model(log: RunLog, as_of) -> DataFrame:
    """Chance that the running attempt of each running instance ends in error, from what is known at the clock."""
    # Stored, since fitting passes over the features many times.
    features = stored(risk_features(log, as_of).drop("started_at", "known_at"), "risk-features")
    model = train_risk_model(features)
    return model.transform(features.filter("NOT finished")).select(
        "instance_id",
        "plan_name",
        "context",
        F.col("attempt").alias("last_attempt"),
        "sessions_run",
        "sessions_failed",
        vector_to_array("probability")[1].alias("failure_probability"),
    )
