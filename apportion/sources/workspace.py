"""Where jobs keep the tables they maintain: under the cluster's shared checkpoint folder.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, S3, ...).  Jobs that publish files, keep curated tables or run streams
put them in a sub-folder of it, keyed by the source folder they read, so a rerun
over the same sources resumes instead of starting over.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from the session's settings.

    When nothing is set and Spark runs in local mode (one machine), a fresh
    temporary folder is created and registered; on a cluster an unset folder is
    an error, since a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get(CONF, None) or spark.sparkContext.getConf().get(CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="apportion-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set(CONF, folder)
        return folder
    raise RuntimeError(f"set {CONF} to a folder shared by all executors")


def job_dir(spark: SparkSession, kind: str, source_dir: str) -> str:
    """A stable folder for ``kind`` over ``source_dir``: reruns find their earlier state."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/apportion/{kind}/{digest}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a new folder and read back, for a table that several steps of a job read."""
    folder = f"{shared_dir(df.sparkSession)}/apportion/{kind}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/apportion/rdd-checkpoints")
