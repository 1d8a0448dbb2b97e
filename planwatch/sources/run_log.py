"""Reading the run log: the five tables bound at one location, typed and cleaned.

``open_run_log`` binds the tables once; every report takes the resulting
``RunLog``.  Text columns turn ``''`` into NULL on read (the scheduler's
database stores no empty strings), while status codes keep their stored form,
since reports distinguish ``'D'`` from ``'D '``; plain status columns also
let status filters reach the Parquet scan.

Repeated rows are removed as whole rows.  Spark plans that as a hash
aggregate with a map-side partial step, so even a group of copies holding a
large share of all rows collapses inside each input partition before the
shuffle.  Copies of a session share its id, so a report that needs only some
session columns removes copies over the id and those columns, which is the
same as removing them over whole rows and then projecting, while scanning and
shuffling less.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planwatch import schema


#: About so many rows go to one task where a whole table is dealt by its size.
ROWS_PER_PART = 100_000


@dataclass(frozen=True)
class RunLog:
    """The five tables of one run log, as typed DataFrames.

    ``copy_free`` says the tables hold no repeated rows (they were written by
    the loader), so scans skip removing copies and the shuffle that costs.
    ``job_stats`` is the duration history of all jobs where it is kept up to
    date elsewhere; reports then don't compute it from the sessions.
    """

    runs: DataFrame
    sessions: DataFrame
    step_logs: DataFrame
    instances: DataFrame
    steps: DataFrame
    copy_free: bool = False
    job_stats: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "RunLog":
        return replace(self, **{name: df})

    def with_job_stats(self, stats: DataFrame) -> "RunLog":
        return replace(self, job_stats=stats)


def _blank_to_null(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turns '' into NULL in every text column except those in ``keep``."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType) and field.name not in keep:
            c = F.nullif(c, F.lit("")).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def conform(df: DataFrame, name: str, blank_status: bool = False) -> DataFrame:
    """Casts a table to its declared schema and applies the empty-string rule.

    Status codes keep their stored form (blanks, case, and the empty string)
    unless ``blank_status`` is set, so that status filters stay plain column
    comparisons that Spark pushes down into the Parquet scan.
    """
    target = schema.TABLES[name]
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    return _blank_to_null(typed, keep=() if blank_status else ("status",))


def read_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet",
               blank_status: bool = False) -> DataFrame:
    """Reads one table ``<source>/<name>.<fmt>`` (a file or a folder) with its declared schema."""
    path = f"{source.rstrip('/')}/{name}.{fmt}"
    raw = spark.read.format(fmt).schema(schema.TABLES[name]).load(path)
    return conform(raw, name, blank_status)


def open_run_log(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    tables: dict[str, DataFrame] | None = None,
) -> RunLog:
    """Binds the five tables stored at ``source``; ``tables`` overrides single ones."""
    frames = {}
    for name in schema.TABLES:
        if tables and name in tables:
            frames[name] = conform(tables[name], name)
        else:
            frames[name] = read_table(spark, source, name, fmt)
    return RunLog(**frames)


def open_loaded_log(spark: SparkSession, target: str) -> RunLog:
    """Binds the clean tables written by ``load_run_log`` at ``target``; they hold no copies."""
    frames = {
        name: conform(spark.read.schema(schema.TABLES[name]).parquet(f"{target.rstrip('/')}/{name}"), name)
        for name in schema.TABLES
    }
    return RunLog(**frames, copy_free=True)


def log_from_repository(frames: dict[str, DataFrame]) -> RunLog:
    """Builds a run log from tables read under the scheduler repository's own names.

    ``frames`` maps repository table names (``SNP_LPI_RUN``, ``SNP_SESSION``,
    ``SNP_LPI_STEP_LOG``, ``SNP_LP_INST``, ``SNP_LPI_STEP``) to DataFrames, for
    example partitioned ``spark.read.jdbc`` reads.  Columns are matched without
    regard to case and renamed; other columns are ignored.  Date columns that
    arrive as zoned timestamps are read as wall-clock times in the session's
    time zone, which should be the repository's.
    """
    renamed = {}
    for name, (table, mapping) in schema.REPOSITORY_NAMES.items():
        source = {k.upper(): v for k, v in frames.items()}[table]
        by_upper = {c.upper(): c for c in source.columns}
        missing = [c for c in mapping if c not in by_upper]
        if missing:
            raise ValueError(f"{table} lacks columns {missing}")
        renamed[name] = source.select(*[F.col(by_upper[c]).alias(ours) for c, ours in mapping.items()])
    return log_from_frames(**renamed)


def log_from_frames(
    runs: DataFrame,
    sessions: DataFrame,
    step_logs: DataFrame,
    instances: DataFrame,
    steps: DataFrame,
) -> RunLog:
    """Builds a run log from DataFrames already in memory (for example JDBC reads)."""
    return RunLog(
        runs=conform(runs, "runs"),
        sessions=conform(sessions, "sessions"),
        step_logs=conform(step_logs, "step_logs"),
        instances=conform(instances, "instances"),
        steps=conform(steps, "steps"),
    )


# ---------------------------------------------------------------------------
# Scans: one deduplicated, typed projection per table.


def _distinct(log: RunLog, df: DataFrame) -> DataFrame:
    return df if log.copy_free else df.dropDuplicates()


def parts_for(rows: DataFrame) -> int:
    """How many parts to deal a stored table in, so that no task holds more the larger the table is."""
    return rows.count() // ROWS_PER_PART + 1


def distinct_in_parts(log: RunLog, rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with identical copies once, found among about ``ROWS_PER_PART`` rows at a time.

    For passes over whole tables: a task then holds no more rows however large
    the table or its files are.  Copies agree in ``key``, by which rows are dealt.
    """
    if log.copy_free:
        return rows
    return rows.repartition(parts_for(rows), key).dropDuplicates()


def scan_runs(log: RunLog) -> DataFrame:
    """Attempts, identical copies once."""
    return _distinct(log, log.runs)


def scan_sessions(log: RunLog, *columns: str) -> DataFrame:
    """Sessions, identical copies once; with ``columns``, only the session id and those columns."""
    if not columns:
        return _distinct(log, log.sessions)
    keep = ["session_id"] + [c for c in columns if c != "session_id"]
    return _distinct(log, log.sessions.select(*keep))


def scan_step_logs(log: RunLog) -> DataFrame:
    """Step-to-session links, identical copies once (no key is guaranteed)."""
    return _distinct(log, log.step_logs)


def scan_instances(log: RunLog) -> DataFrame:
    """Plan instances; the instance id is unique."""
    return log.instances


def scan_steps(log: RunLog) -> DataFrame:
    """Steps of each instance; no row occurs twice."""
    return log.steps


def sorted_side(table: DataFrame) -> DataFrame:
    """Marks a table that grows with the log for a sort-merge join.

    Ids and repeated names take a byte or two a row in Parquet.  By file size
    Spark would take millions of rows for a small table, and collect them on
    the driver to send them to every executor.
    """
    return table.hint("merge")
