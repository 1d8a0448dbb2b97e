"""Catalog logs, stored job history and the archive of exports."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import shutil
import uuid

import pytest

from planwatch import schema
from planwatch.operators.activity import step_sessions
from planwatch.operators.baselines import job_history_stats
from planwatch.sources.archive import merge_export, read_archive
from planwatch.sources.catalog import open_catalog_log
from planwatch.sources.run_log import open_run_log

CLOCK = "2025-12-01 06:00:00"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, str(x)) for x in r])


def new_schema(spark, folder: str) -> str:
    name = f"log_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/{name}'")
    return name


@pytest.fixture(scope="module")
def log(spark, data_root):
    return open_run_log(spark, str(data_root / "odd"))


def test_plain_catalog_tables_give_the_same_report(spark, log, scratch_dir):
    name = new_schema(spark, scratch_dir)
    for table in schema.TABLES:
        log.table(table).write.saveAsTable(f"{name}.{table}")
    assert rows(job_history_stats(open_catalog_log(spark, name))) == rows(job_history_stats(log))


def brute_archive(exports: list[tuple[dt.datetime, list[tuple]]]) -> list[tuple]:
    """Replays exports one by one in plain loops."""
    states: dict[tuple, list[list]] = {}
    for at, exported in exports:
        here = {row[:2]: row[2:] for row in exported}
        for key, state in here.items():
            known = states.setdefault(key, [])
            if known and known[-1][3] == state:
                known[-1][2] = None
            else:
                if known:
                    known[-1][1], known[-1][2] = at, None
                known.append([at, None, None, state])
        for key, known in states.items():
            if key not in here and known[-1][2] is None:
                known[-1][2] = at
    return [(*key, *s[:3], *s[3]) for key, known in states.items() for s in known]


def test_archive_keeps_every_state(spark, scratch_dir):
    """Made-up exports: an attempt runs and ends, one is purged, one comes later, one row twice."""
    start = dt.datetime(2024, 1, 1)
    ended = start + dt.timedelta(hours=1)
    running, done = (1, 1, "A", "PROD", start, None, "R", None, None), (1, 1, "A", "PROD", start, ended, "D", 3600, None)
    old, later = (2, 1, "B", None, None, None, "E", 1, ""), (3, 1, "C", "PROD", ended, None, "R", None, "x")
    exports = [(start + dt.timedelta(hours=i), x) for i, x in enumerate([[running, old, old], [running, old], [done, later], [done, later]])]
    target = f"{scratch_dir}/archive"
    for at, exported in exports:
        name = new_schema(spark, scratch_dir)
        spark.createDataFrame(exported, schema.RUNS).write.saveAsTable(f"{name}.runs")
        assert merge_export(spark, name, at, target)
        assert not merge_export(spark, name, at, target)
    found = read_archive(spark, target)
    assert found.columns[:5] == ["instance_id", "attempt", "valid_from", "valid_to", "purged_at"]
    assert rows(found) == sorted(brute_archive(exports), key=lambda r: [(x is None, str(x)) for x in r])
