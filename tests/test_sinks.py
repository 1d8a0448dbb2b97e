"""Round trips through the sinks: published tables, the outbox and partitioned rows."""

from __future__ import annotations

import os
import tempfile


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_log_from_repository_names(spark):
    import datetime as dt

    from planwatch.operators.attempts import instance_summary
    from planwatch.sources.run_log import log_from_repository

    # Made-up rows under the repository's table and column names (lower-case on purpose).
    t = dt.datetime(2025, 11, 30, 23, 30)
    frames = {
        "SNP_LPI_RUN": spark.createDataFrame(
            [(7, 1, "LP_X", "PROD", t, t, "D", 60, "", "extra")],
            "i_lp_inst long, nb_run long, load_plan_name string, context_code string, start_date timestamp_ntz, "
            "end_date timestamp_ntz, status string, duration long, error_message string, other string",
        ),
        "SNP_SESSION": spark.createDataFrame(
            [(70, "JOB", "PROD", "D", t, 60, t)],
            "SESS_NO long, SESS_NAME string, CONTEXT_CODE string, SESS_STATUS string, SESS_BEG timestamp_ntz, "
            "SESS_DUR long, LAST_DATE timestamp_ntz",
        ),
        "SNP_LPI_STEP_LOG": spark.createDataFrame([(7, 1, 70, "D")], "I_LP_INST long, I_LP_STEP long, SESS_NO long, STATUS string"),
        "SNP_LP_INST": spark.createDataFrame([(7, 3, "LP_X")], "I_LP_INST long, I_LOAD_PLAN long, LOAD_PLAN_NAME string"),
        "SNP_LPI_STEP": spark.createDataFrame([(7, 1, "JOB", "RS")], "I_LP_INST long, I_LP_STEP long, LP_STEP_NAME string, LP_STEP_TYPE string"),
    }
    log = log_from_repository(frames)
    assert log.runs.columns == ["instance_id", "attempt", "plan_name", "context", "started_at", "ended_at", "status",
                                "duration_s", "error_message"]
    row = instance_summary(log, "2025-12-01 06:00:00").first()
    assert (row.instance_id, row.plan_name, row.total_s, row.error_message) == (7, "LP_X", 60, None)
