"""Ingesting session exports into a clean table with one row per session.

Copies of a session share its id and are identical, so the stream keeps the
first copy of each id and drops later ones, in the same batch or any later
one.  The ids already written are streaming state in the checkpoint; the
Parquet file sink commits each micro-batch exactly once, so a stopped job
restarted from the same checkpoint neither loses nor repeats sessions.  For
very large id sets, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from planwatch import schema
from planwatch.streaming.sources import start, table_stream


def session_ingest_stream(spark: SparkSession, folder: str, target: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the ingest of ``sessions*.parquet`` files from ``folder`` into ``target``."""
    sessions = table_stream(spark, folder, "sessions", max_files_per_trigger)
    clean = sessions.dropDuplicates(["session_id"])
    writer = (
        clean.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, available_now, processing_time)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The clean session table written by the ingest."""
    return spark.read.schema(schema.SESSIONS).parquet(target)
