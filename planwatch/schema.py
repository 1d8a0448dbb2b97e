"""Declared schemas of the five run-log tables and the status codes they use.

The log is the repository of a batch scheduler: one row per launch attempt of a
plan instance (``runs``), per job execution (``sessions``), per link from an
instance's step to the session that ran it (``step_logs``), per plan instance
(``instances``) and per step of an instance (``steps``).  Every column is
nullable; timestamps are ``TIMESTAMP_NTZ`` in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

RUNS = T.StructType(
    [
        T.StructField("instance_id", T.LongType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("duration_s", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("session_name", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("began_at", T.TimestampNTZType()),
        T.StructField("duration_s", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

STEP_LOGS = T.StructType(
    [
        T.StructField("instance_id", T.LongType()),
        T.StructField("step_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

INSTANCES = T.StructType(
    [
        T.StructField("instance_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("plan_name", T.StringType()),
    ]
)

STEPS = T.StructType(
    [
        T.StructField("instance_id", T.LongType()),
        T.StructField("step_id", T.LongType()),
        T.StructField("step_name", T.StringType()),
        T.StructField("step_type", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "runs": RUNS,
    "sessions": SESSIONS,
    "step_logs": STEP_LOGS,
    "instances": INSTANCES,
    "steps": STEPS,
}

# Columns that identify a row; a row with one of them NULL cannot be linked.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "runs": ("instance_id", "attempt"),
    "sessions": ("session_id",),
    "step_logs": ("instance_id", "step_id"),
    "instances": ("instance_id",),
    "steps": ("instance_id", "step_id"),
}

# Scheduler status codes and their display labels: done, error, running,
# waiting, warning.  Other codes pass through unchanged.
STATUS_LABELS: dict[str, str] = {
    "D": "Done",
    "E": "ERROR",
    "R": "Running",
    "W": "Waiting",
    "M": "Warning",
}

DONE, ERROR, RUNNING, WAITING, WARNING = "D", "E", "R", "W", "M"

# The scheduler repository's own table and column names for the five tables, in column order:
# repository table, then (repository column, run-log column) pairs.
REPOSITORY_NAMES: dict[str, tuple[str, dict[str, str]]] = {
    "runs": ("SNP_LPI_RUN", {
        "I_LP_INST": "instance_id",
        "NB_RUN": "attempt",
        "LOAD_PLAN_NAME": "plan_name",
        "CONTEXT_CODE": "context",
        "START_DATE": "started_at",
        "END_DATE": "ended_at",
        "STATUS": "status",
        "DURATION": "duration_s",
        "ERROR_MESSAGE": "error_message",
    }),
    "sessions": ("SNP_SESSION", {
        "SESS_NO": "session_id",
        "SESS_NAME": "session_name",
        "CONTEXT_CODE": "context",
        "SESS_STATUS": "status",
        "SESS_BEG": "began_at",
        "SESS_DUR": "duration_s",
        "LAST_DATE": "updated_at",
    }),
    "step_logs": ("SNP_LPI_STEP_LOG", {
        "I_LP_INST": "instance_id",
        "I_LP_STEP": "step_id",
        "SESS_NO": "session_id",
        "STATUS": "status",
    }),
    "instances": ("SNP_LP_INST", {
        "I_LP_INST": "instance_id",
        "I_LOAD_PLAN": "plan_id",
        "LOAD_PLAN_NAME": "plan_name",
    }),
    "steps": ("SNP_LPI_STEP", {
        "I_LP_INST": "instance_id",
        "I_LP_STEP": "step_id",
        "LP_STEP_NAME": "step_name",
        "LP_STEP_TYPE": "step_type",
    }),
}
