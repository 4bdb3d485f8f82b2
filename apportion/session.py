"""Spark settings this workload wants, and a builder that applies them.

Use :func:`recommended_conf` to merge into an existing application's settings,
or :func:`build_session` for a standalone job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for allocation jobs.

    - Adaptive execution re-plans joins with measured sizes (a broadcast only when
      a side really is small), coalesces small shuffle partitions and splits skewed
      ones; the library additionally salts hot usage keys itself.
    - Timestamps are handled in UTC.
    - Streaming state lives in RocksDB on local disk, so per-key sums and the
      de-duplication state of ingestion are not bounded by executor memory.
    - Kryo serializes the few RDD-level writes (checkpoints) compactly.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(
    app_name: str = "apportion", master: str | None = None, extra: dict[str, str] | None = None
) -> SparkSession:
    """A SparkSession with :func:`recommended_conf` plus ``extra`` settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
