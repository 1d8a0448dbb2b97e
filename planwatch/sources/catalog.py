"""Run logs kept as catalog tables, opened by the name of their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planwatch import schema
from planwatch.sources.run_log import RunLog, conform

#: The column by which each table is stored in buckets: that of its largest join.
BUCKETED_BY = {
    "runs": "instance_id",
    "sessions": "session_id",
    "step_logs": "session_id",
    "instances": "instance_id",
    "steps": "instance_id",
}


def catalog_table(spark: SparkSession, schema_name: str, name: str) -> DataFrame:
    """One table of the log in the catalog schema ``schema_name``, as stored."""
    return spark.table(f"{schema_name}.{name}").select(*schema.TABLES[name].names)


def open_catalog_log(spark: SparkSession, schema_name: str, copy_free: bool = False) -> RunLog:
    """Binds the five tables of the catalog schema ``schema_name`` (which may name its catalog, too).

    ``copy_free`` says that they hold no repeated rows, as ``save_catalog_log`` writes them.
    """
    frames = {name: conform(catalog_table(spark, schema_name, name), name) for name in schema.TABLES}
    return RunLog(**frames, copy_free=copy_free)


def save_catalog_log(log: RunLog, schema_name: str, buckets: int = 200) -> RunLog:
    """Writes a log into an existing catalog schema, without repeated rows, and opens it from there.

    Sessions and step links are stored in buckets of the session id, the other
    tables in buckets of the instance id.  Reports then join links with their
    sessions, and instances with their steps, without a shuffle.  Tables of the
    same names are replaced.
    """
    spark = log.runs.sparkSession
    for name, column in BUCKETED_BY.items():
        rows = log.table(name) if log.copy_free else log.table(name).dropDuplicates()
        writer = rows.repartition(buckets, column).write.mode("overwrite").format("parquet")
        writer.bucketBy(buckets, column).sortBy(column).saveAsTable(f"{schema_name}.{name}")
    return open_catalog_log(spark, schema_name, copy_free=True)
