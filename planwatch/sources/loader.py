"""Loading raw log exports into clean tables.

Each of the five exports is read with its declared schema, empty strings in
text columns (status codes included) become NULL, rows missing a key column go to a quarantine table, identical
repeated rows are dropped, and the clean rows are written.  Every output is
replaced on a rerun, so loading the same input twice gives the same tables
and counts.  The counts are computed by Spark from the input and from the
written tables, not gathered on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch import schema
from planwatch.sources.run_log import read_table
from planwatch.sources.sinks import publish_table


def _key_missing(name: str):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in schema.KEY_COLUMNS[name]])


def load_table(spark: SparkSession, source: str, name: str, target: str) -> DataFrame:
    """Loads one export; returns its one-row count summary."""
    raw = read_table(spark, source, name, blank_status=True)
    missing = _key_missing(name)
    clean_path = f"{target.rstrip('/')}/{name}"
    quarantine_path = f"{target.rstrip('/')}/quarantine/{name}"
    publish_table(raw.filter(missing), quarantine_path)
    publish_table(raw.filter(~missing).dropDuplicates(), clean_path)
    read_counts = raw.agg(
        F.count("*").alias("rows_read"),
        F.count(F.when(missing, F.lit(1))).alias("rows_quarantined"),
    )
    rows_written = spark.read.parquet(clean_path).agg(F.count("*")).scalar()
    return read_counts.select(
        F.lit(name).alias("table_name"),
        "rows_read",
        "rows_quarantined",
        (F.col("rows_read") - F.col("rows_quarantined") - rows_written).alias("rows_repeated"),
        rows_written.alias("rows_written"),
    )


def load_run_log(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Loads all five exports from ``source`` into ``target``; one count row per table.

    Clean tables land in ``<target>/<table>``, quarantined rows in
    ``<target>/quarantine/<table>``.
    """
    summaries = [load_table(spark, source, name, target) for name in schema.TABLES]
    return reduce(DataFrame.unionByName, summaries)
