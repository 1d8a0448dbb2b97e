"""An archive of every state that plan attempts had in successive exports.

The scheduler's repository overwrites running attempts and purges old ones.
Merging its exports one by one keeps what each of them showed: a state is valid
from the first export that has it to the first that has another one.  States
that have ended are only ever added to; the last state of every attempt is a
table of its own that each export replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch import schema
from planwatch.operators.attempts import clock
from planwatch.sources.catalog import catalog_table
from planwatch.streaming import store

KEY = ["instance_id", "attempt"]
STATE = [name for name in schema.RUNS.names if name not in KEY]
COLUMNS = [*KEY, "valid_from", "valid_to", "purged_at", *STATE]


def _version(exported_at: dt.datetime) -> int:
    return int(exported_at.replace(tzinfo=dt.timezone.utc).timestamp())


def merge_export(spark: SparkSession, schema_name: str, exported_at: dt.datetime, target: str) -> bool:
    """Merges the table ``runs`` of a catalog schema into the archive at ``target``.

    Exports are merged in the order of their time.  One that is no later than
    the last merged export changes nothing and gives False, so a stopped run can
    simply be repeated.
    """
    version, last = _version(exported_at), store.latest_version(spark, f"{target}/last")
    if last is not None and version <= last:
        return False
    now = clock(exported_at)
    rows = catalog_table(spark, schema_name, "runs").dropDuplicates().select(*KEY, F.struct(*STATE).alias("new"))
    if last is None:
        merged = rows.select(*KEY, now.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("purged_at"), "new.*")
        store.commit(merged, f"{target}/last", version)
        return True
    known = store.read_latest(spark, f"{target}/last").select(*KEY, "valid_from", "purged_at", F.struct(*STATE).alias("old"))
    both = rows.join(known, KEY, "full_outer")
    changed = F.col("new").isNotNull() & F.col("old").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    ended = both.filter(changed).select(*KEY, "valid_from", now.alias("valid_to"), "old.*")
    ended.write.mode("overwrite").parquet(f"{target}/ended/export={version}")
    begins = changed | F.col("old").isNull()
    merged = both.select(
        *KEY,
        F.when(begins, now).otherwise(F.col("valid_from")).alias("valid_from"),
        F.when(F.col("new").isNull(), F.coalesce("purged_at", now)).alias("purged_at"),
        F.coalesce("new", "old").alias("state"),
    )
    store.commit(merged.select(*KEY, "valid_from", "purged_at", "state.*"), f"{target}/last", version)
    return True


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Every state of every attempt; the last one has no ``valid_to``, and ``purged_at`` if later exports lack the attempt."""
    version = store.latest_version(spark, f"{target}/last")
    none = F.lit(None).cast("timestamp_ntz")
    last = store.read_latest(spark, f"{target}/last").withColumn("valid_to", none).select(*COLUMNS)
    if not store.exists(spark, f"{target}/ended"):
        return last
    ended = spark.read.option("basePath", f"{target}/ended").parquet(f"{target}/ended/export=*")
    ended = ended.filter(F.col("export") <= version).withColumn("purged_at", none)
    return last.unionByName(ended.select(*COLUMNS))
