"""Session settings the reports are designed for.

The library never changes a session it is given; these are what a team would
put in ``spark-defaults.conf`` or pass to ``spark-submit`` for large logs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large run logs, with why each matters here.
RECOMMENDED_CONF: dict[str, str] = {
    # Re-plan joins from measured sizes: the reduced job history and report slices are broadcast
    # only when they turn out small, and a hot job name's join partition is split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Streaming joins and copy removal keep state for arbitrarily late partners.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpointed report slices are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Timestamps are wall-clock values without a zone; a fixed session zone keeps "now" stable.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "planwatch", checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` (plus ``extra``); ``checkpoint_dir`` must be shared on a cluster."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
