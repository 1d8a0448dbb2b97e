"""Column expressions over scheduler status codes.

Labels trim the stored code; filters elsewhere compare it exactly, so a padded
``'D '`` reads as Done but is not counted as a completed run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planwatch.schema import STATUS_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_status(status: Column | str, code: str) -> Column:
    """True when the trimmed status equals ``code`` (case-sensitive)."""
    return F.trim(_col(status)) == F.lit(code)


def decode_status(status: Column | str) -> Column:
    """Trimmed D, E, R, W, M become Done, ERROR, Running, Waiting, Warning.

    Any other value is returned as stored, untrimmed; NULL stays NULL.
    """
    s = _col(status)
    expr = None
    for code, label in STATUS_LABELS.items():
        cond = F.trim(s) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(s)


def escalated(status: Column | str, latest_started_at: Column | str, last_failure_at: Column | str) -> Column:
    """A running instance with a session failed at or after its latest start.

    A failure that began before the latest restart does not count.  NULL times
    never escalate.
    """
    return F.coalesce(
        is_status(status, "R") & (_col(last_failure_at) >= _col(latest_started_at)),
        F.lit(False),
    )


def escalate_status(status: Column | str, latest_started_at: Column | str, last_failure_at: Column | str) -> Column:
    """``decode_status``, but ERROR for a running instance whose parallel branch failed."""
    return F.when(escalated(status, latest_started_at, last_failure_at), F.lit("ERROR")).otherwise(
        decode_status(status)
    )


def mask_open_end(status: Column | str, ended_at: Column | str) -> Column:
    """A running attempt has no end time, whatever is stored."""
    return F.when(is_status(status, "R"), F.lit(None).cast("timestamp_ntz")).otherwise(_col(ended_at))


def is_known_status(status: Column | str) -> Column:
    """True when the trimmed code is one of the five known codes; false for NULL."""
    return F.coalesce(F.trim(_col(status)).isin(list(STATUS_LABELS)), F.lit(False))


def is_padded(status: Column | str) -> Column:
    """True when the stored code carries blanks around it; false for NULL."""
    s = _col(status)
    return F.coalesce(s != F.trim(s), F.lit(False))
