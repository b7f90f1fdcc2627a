"""Streaming runs: drain and resume, batch-split invariance, first-seen ledger."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pitwall.sources.tables import read_table
from pitwall.streaming.drain import topic_drain_restart
from pitwall.streaming.first_seen import first_seen_drivers


def _split_messages(spark, folder, target, parts=3):
    """Land the messages as several files so the stream sees several micro-batches."""
    msgs = read_table(spark, folder, "feed_messages")
    bucket = F.pmod(F.col("offset") + F.col("partition"), F.lit(parts))
    for i in range(parts):
        msgs.filter(bucket == i).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(target, f"part{i}"))
    return [os.path.join(target, f"part{i}") for i in range(parts)]


def test_drain_restart_consumes_each_message_once(spark, medium):
    got = topic_drain_restart(spark, medium, runs=3)
    src = read_table(spark, medium, "feed_messages")
    assert got.count() == src.count()
    assert got.select("topic", "partition", "offset").distinct().count() == src.count()


def test_first_seen_ledger_has_one_row_per_reference(spark, medium):
    got = first_seen_drivers(spark, medium)
    assert got.count() == got.select("driverRef").distinct().count() > 0
