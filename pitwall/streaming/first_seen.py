"""Streaming first-seen ledger of driver references.

The earliest occurrence of each reference is kept in Spark's streaming state. A micro-batch writes
only references that are new, or that it has an earlier message of, to a folder of its own, which a retried
batch rewrites. A reader takes the earliest row of each reference.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitwall.session import run_dir
from pitwall.sources import feed
from pitwall.streaming.topics import landed_topics

LEDGER_SCHEMA = ("driverRef string, first_timestamp timestamp, first_topic string, "
                 "first_partition int, first_offset bigint")


def driver_references(msgs: DataFrame) -> DataFrame:
    """Every driver reference in result and driver-standings messages with its position."""
    results = feed.result_rows(msgs, keep_flags=True).filter(F.col("result_index").isNotNull())
    from_results = results.select(F.col("driverRef"), "timestamp",
                                  F.lit(feed.RESULTS_TOPIC).alias("topic"), "partition", "offset")
    standings = feed.standings_rows(msgs).filter(F.col("topic") == feed.DRIVER_STANDINGS_TOPIC)
    from_standings = standings.select(F.col("entity_ref").alias("driverRef"), "timestamp", "topic",
                                      "partition", "offset")
    return from_results.unionByName(from_standings).filter(F.col("driverRef").isNotNull())


def earliest(refs: DataFrame) -> DataFrame:
    first = F.min(F.struct(F.col("first_timestamp"), F.col("first_topic"), F.col("first_partition"),
                           F.col("first_offset")))
    return refs.groupBy("driverRef").agg(first.alias("f")).select(
        "driverRef", F.col("f.first_timestamp").alias("first_timestamp"),
        F.col("f.first_topic").alias("first_topic"), F.col("f.first_partition").alias("first_partition"),
        F.col("f.first_offset").alias("first_offset"))


PLACE = "micros long, first_topic string, first_partition int, first_offset long"


def earlier_than_known(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest occurrence of one reference, if it is earlier than the one in ``state``."""
    known = tuple(state.get) if state.exists else None
    first = min([*filter(None, [known]), *(row for batch in batches for row in batch.drop(columns="driverRef").itertuples(
        index=False, name=None))])
    if first != known:
        state.update(first)
        yield pd.DataFrame([(*key, *first)], columns=["driverRef", *(c.split()[0] for c in PLACE.split(", "))])


def news(msgs: DataFrame) -> DataFrame:
    """A stream of ledger rows: each reference when it first appears, or appears with an earlier message."""
    places = driver_references(msgs).select(
        "driverRef", F.unix_micros("timestamp").alias("micros"), F.col("topic").alias("first_topic"),
        F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"))
    found = places.groupBy("driverRef").applyInPandasWithState(
        earlier_than_known, f"driverRef string, {PLACE}", PLACE, "append", GroupStateTimeout.NoTimeout)
    return found.select("driverRef", F.timestamp_micros("micros").alias("first_timestamp"), "first_topic",
                        "first_partition", "first_offset")


class Ledger:
    """The ledger's folder; called with what is new in a batch, it stores that."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch={batch_id}")

    def __call__(self, found: DataFrame, batch_id: int) -> None:
        found.write.mode("overwrite").parquet(self.path(batch_id))

    def finished(self) -> list[int]:
        """Batches that are complete: Spark marks a finished write with ``_SUCCESS``."""
        jvm = self.spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(self.root, "batch=*/_SUCCESS")
        fs = found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(found) or [])

    def latest(self) -> DataFrame:
        done = self.finished()
        if not done:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return earliest(self.spark.read.schema(LEDGER_SCHEMA).parquet(*map(self.path, done)))


def first_seen_drivers(spark: SparkSession, folder: str, runs: int = 2,
                       work_dir: str | None = None) -> DataFrame:
    """Each driver reference with its earliest occurrence on the topics.

    ``work_dir`` keeps the ledger and the checkpoint for later processes; without it, every
    call starts anew.
    """
    work = work_dir or run_dir(spark, "first-seen")
    ledger = Ledger(spark, os.path.join(work, "ledger"))
    source = os.path.join(folder, "feed_messages.parquet")
    for _ in range(runs):
        query = (news(landed_topics(spark, source)).writeStream.foreachBatch(ledger)
                 .option("checkpointLocation", os.path.join(work, "checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return ledger.latest()
