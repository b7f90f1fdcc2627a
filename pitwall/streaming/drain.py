"""Drain what is queued, stop, and resume from the checkpoint next time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import run_dir
from pitwall.streaming.topics import landed_topics


def drain_available(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Consume everything available now into Parquet, then stop.

    The file sink commits each micro-batch through its metadata log and the
    checkpoint records consumed offsets, so a killed run restarts where the last
    committed batch ended and no message is lost or written twice.
    """
    query = (stream.writeStream.format("parquet").option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
             .outputMode("append").start())
    query.awaitTermination()


def topic_drain_restart(spark: SparkSession, folder: str, runs: int = 2,
                        work_dir: str | None = None) -> DataFrame:
    """Drain the landed topics in ``runs`` consecutive runs over one checkpoint.

    The first run drains everything; later runs find nothing new and stop at
    once. Returns every consumed message exactly once. ``work_dir`` keeps the messages and
    the checkpoint, so a later process goes on there; without it, every call starts anew.
    """
    work = work_dir or run_dir(spark, "drain")
    sink, checkpoint = os.path.join(work, "messages"), os.path.join(work, "checkpoint")
    source = os.path.join(folder, "feed_messages.parquet")
    for _ in range(runs):
        drain_available(landed_topics(spark, source), sink, checkpoint)
    return spark.read.parquet(sink).select("topic", "partition", "offset", "value")
