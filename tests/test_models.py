"""Learned models on held-out history, and the anomaly detector on injected outliers."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from planwatch.operators.anomalies import duration_anomaly_detection
from planwatch.plans.models import (
    duration_features,
    remaining_seconds,
    risk_features,
    train_duration_model,
    train_risk_model,
)
from planwatch.sources.run_log import log_from_frames, open_run_log

AS_OF = "2025-12-01 06:00:00"
SPLIT = "2025-11-10 00:00:00"


def _split(features):
    cut = F.lit(SPLIT).cast("timestamp_ntz")
    return features.filter(F.col("first_started_at") < cut), features.filter(F.col("first_started_at") >= cut)


def test_duration_forecast_beats_plan_mean_on_later_instances(spark, data_root):
    log = open_run_log(spark, str(data_root / "sf0.01"))
    features = duration_features(log, AS_OF).cache()
    train, test = _split(features)
    model = train_duration_model(train)
    test = test.filter(F.col("completed") & F.col("total_s").isNotNull()).withColumn(
        "y", F.log1p(F.col("total_s").cast("double"))
    )
    scored = model.transform(test)
    model_err = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("y")))).first()[0]
    done_train = train.filter(F.col("completed") & F.col("total_s").isNotNull())
    plan_mean = done_train.groupBy("plan", "ctx").agg(F.avg(F.log1p(F.col("total_s").cast("double"))).alias("m"))
    overall = done_train.agg(F.avg(F.log1p(F.col("total_s").cast("double")))).first()[0]
    naive = test.join(plan_mean, ["plan", "ctx"], "left").select(
        F.abs(F.coalesce("m", F.lit(overall)) - F.col("y")).alias("e")
    )
    naive_err = naive.agg(F.avg("e")).first()[0]
    assert test.count() > 100
    assert model_err <= naive_err * 1.02, (model_err, naive_err)


def test_runs_past_their_forecast_still_have_time_to_go(spark):
    frame = spark.createDataFrame([(0,), (150,), (300,)], "elapsed long")
    left = remaining_seconds(F.log1p(F.lit(99.0)), F.col("elapsed"), [-1.0, 0.0, 1.0])
    # Possible totals: 36, 99 and 271 seconds.
    assert [r[0] for r in frame.select(left).collect()] == [99, 121, None]


def test_failure_risk_beats_past_failure_rates_on_later_attempts(spark, data_root):
    log = open_run_log(spark, str(data_root / "sf0.1"))
    features = risk_features(log, AS_OF).filter("finished").cache()
    cut = F.lit(SPLIT).cast("timestamp_ntz")
    train, test = features.filter(F.col("started_at") < cut), features.filter(F.col("started_at") >= cut)
    rates = train.groupBy("plan", "ctx").agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("rate"))
    scored = train_risk_model(train).transform(test).join(rates, ["plan", "ctx"], "left").fillna(0.0, ["rate"])

    def auc(column):
        return BinaryClassificationEvaluator(labelCol="label", weightCol="weight", rawPredictionCol=column).evaluate(scored)

    assert auc("rawPrediction") > auc("rate") + 0.02, (auc("rawPrediction"), auc("rate"))


def test_failure_risk_sees_nothing_after_its_moment(spark, data_root):
    log = open_run_log(spark, str(data_root / "sf0.001"))
    want = {(r.instance_id, r.attempt): r for r in risk_features(log, AS_OF).collect()}
    ends = {key: r.known_at for key, r in want.items()}
    sessions = {r.session_id: r for r in log.sessions.collect()}
    linked = {}
    for r in log.step_logs.collect():
        if r.session_id in sessions:
            linked.setdefault(r.instance_id, set()).add(r.session_id)
    for (instance, attempt), row in want.items():
        known = [sessions[s] for s in linked.get(instance, ()) if sessions[s].began_at
                 and row.started_at <= sessions[s].began_at <= ends[instance, attempt]]
        assert row.sessions_run == len(known)
        assert row.sessions_failed == sum(s.status == "E" and s.updated_at <= row.known_at for s in known)


def test_anomaly_detector_finds_injected_outliers(spark, data_root):
    log = open_run_log(spark, str(data_root / "sf0.01"))
    done = log.sessions.filter((F.col("status") == "D") & (F.col("duration_s") >= 120) & F.col("began_at").isNotNull())
    ids = [r.session_id for r in done.select("session_id").distinct().orderBy("session_id").collect()]
    # Made-up outliers: 40 completed sessions are stretched 40-fold.
    chosen = set(random.Random(11).sample(ids, 40))
    stretched = log.sessions.withColumn(
        "duration_s",
        F.when(F.col("session_id").isin(list(chosen)), F.col("duration_s") * 40).otherwise(F.col("duration_s")),
    )
    changed = log_from_frames(log.runs, stretched, log.step_logs, log.instances, log.steps)
    flagged = {r.session_id for r in duration_anomaly_detection(changed).select("session_id").collect()}
    total = changed.sessions.filter(F.col("status") == "D").select("session_id").distinct().count()
    assert len(chosen & flagged) >= 0.9 * len(chosen)
    assert len(flagged - chosen) <= 0.03 * total


def test_history_features_match_brute_force(spark, data_root):
    import math
    from collections import defaultdict

    from planwatch.operators.attempts import instance_summary

    folder = data_root.parent / "odd" if (data_root.parent / "odd").exists() else data_root / "sf0.01"
    log = open_run_log(spark, str(folder))
    got = {r.instance_id: r for r in duration_features(log, AS_OF).collect()}
    rows = [r for r in instance_summary(log, AS_OF).collect() if r.first_started_at is not None
            and str(r.first_started_at) <= AS_OF]
    groups = defaultdict(list)
    for r in rows:
        groups[(r.plan_name, r.context)].append(r)
    assert len(got) == len(rows)
    for members in groups.values():
        members.sort(key=lambda r: (r.first_started_at, r.instance_id))
        history = []
        for r in members:
            g = got[r.instance_id]
            lags = (list(reversed(history[-3:])) + [-1.0] * 3)[:3]
            assert g.history_n == len(history)
            assert math.isclose(g.history_mean, sum(history) / len(history) if history else -1.0, abs_tol=1e-9)
            assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip((g.lag1, g.lag2, g.lag3), lags))
            if r.status.strip() == "D" and r.total_s is not None:
                history.append(math.log1p(r.total_s))
