"""Session defaults and the shared work folder used for checkpoints and staged tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "pitwall",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and skew handling switched on.

    On a cluster the master and the shuffle width come from spark-submit; locally
    they default to all cores and one shuffle partition per core. Checkpoints that
    no live DataFrame refers to any more are removed by Spark's cleaner, so a
    long-running stream that numbers rows in every batch does not pile them up.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Wide rows make methods that the JVM would not compile; Spark then splits the work instead.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder, reachable by the driver and every executor, for checkpoints and staged tables.

    It is the one that ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir`` names.
    Only a session on one machine may name none; it gets a fresh local folder. On a cluster
    that is an error, since executors do not see each other's local folders.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path and not context.master.startswith("local["):
        raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
    if not context.getCheckpointDir():
        path = path or tempfile.mkdtemp(prefix="pitwall-")
        context.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where two branches of a plan must see exactly the same rows in the same
    partitions (a recomputation could otherwise re-sample range bounds).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet in the shared folder, and read back.

    For large or frequent intermediate tables: a checkpoint works its rows out twice and does not
    compress them, and small files are read back in few tasks, which then write few shuffle files.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
