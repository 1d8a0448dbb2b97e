"""Each job against its SQL statement, run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import duckdb
import pytest

from planwatch import jobs
from planwatch.sqlcheck import statements

TABLES = ("runs", "sessions", "step_logs", "instances", "steps")
ORDERED = {"status_board", "recent_plan_status"}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def _duck(folder, sql):
    con = duckdb.connect()
    # A fresh spill folder with a cap, so a runaway statement fails instead of filling the disk.
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='planwatch-duck-')}'")
    con.execute("SET max_temp_directory_size = '4GB'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _spark(spark, folder, name):
    df = getattr(jobs, name)(spark, str(folder))
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


@pytest.mark.parametrize("name", sorted(statements()))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, which):
    folder = data_root / which
    if not folder.exists():
        folder = data_root.parent / which
    if not folder.exists():
        pytest.skip(f"no {which} tables")
    cols_s, rows_s = _spark(spark, folder, name)
    cols_d, rows_d = _duck(folder, statements()[name])
    assert cols_s == cols_d
    assert len(rows_s) == len(rows_d)
    if name in ORDERED:
        assert rows_s == rows_d
    else:
        assert sorted(rows_s, key=_key) == sorted(rows_d, key=_key)


def test_reduced_history_equals_plain_pairing(spark, data_root):
    from planwatch.operators.baselines import PAIRED_STEP_BASELINE_SQL

    folder = data_root / "sf0.001"
    cols_s, rows_s = _spark(spark, folder, "step_baseline")
    cols_d, rows_d = _duck(folder, PAIRED_STEP_BASELINE_SQL)
    assert cols_s == cols_d
    assert sorted(rows_s, key=_key) == sorted(rows_d, key=_key)
