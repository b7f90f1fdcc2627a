"""What a run stores, the next one finds: appended facts, ledgers and streamed standings."""

from __future__ import annotations

import datetime as dt
import json
import os

from pitwall.plans import feed_load
from pitwall.sources import feed
from pitwall.streaming.first_seen import Ledger, first_seen_drivers

NOW = dt.datetime(2026, 1, 1)
DRIVER = {"driverId": "d1", "givenName": "A", "familyName": "B", "dateOfBirth": "1990-01-02", "nationality": "X"}


def _race(offset, date):
    # Messages made up for the test.
    value = {"season": "2031", "round": "1", "raceName": "New Race", "date": date, "time": "N/A", "results": []}
    return feed.RESULTS_TOPIC, 0, offset, NOW, json.dumps(value)


def _standing(offset, driver=DRIVER):
    value = {"season": "2031", "round": "1", "driver_standings": [
        {"position": "1", "positionText": "1", "points": "25", "wins": "1", "driver": driver}]}
    return feed.DRIVER_STANDINGS_TOPIC, 0, offset, NOW, json.dumps(value)


def test_appending_twice_stores_nothing_new(spark, small, scratch):
    first = feed_load.append_driver_standings(spark, small, scratch)
    before = feed_load.AppendedRows(spark, small, scratch).tables()["wh_driver_standings"].count()
    assert first.count() > 0
    assert feed_load.append_driver_standings(spark, small, scratch).count() == 0
    assert feed_load.AppendedRows(spark, small, scratch).tables()["wh_driver_standings"].count() == before


def test_the_ledger_goes_on_in_its_folder(spark, scratch):
    inbox, work = os.path.join(scratch, "feed_messages.parquet"), os.path.join(scratch, "work")
    for offset, driver in enumerate(["d1", "d2", "d1"]):
        rows = [_standing(offset, DRIVER | {"driverId": driver})]
        spark.createDataFrame(rows, feed.MESSAGE_SCHEMA).write.mode("append").parquet(inbox)
        got = first_seen_drivers(spark, scratch, runs=1, work_dir=work)
    assert sorted((r.driverRef, r.first_offset) for r in got.collect()) == [("d1", 0), ("d2", 1)]


def test_a_ledger_batch_writes_only_what_is_new(spark, scratch):
    inbox, work = os.path.join(scratch, "feed_messages.parquet"), os.path.join(scratch, "work")
    for offset, driver in enumerate(["d1", "d2", "d1"]):
        rows = [_standing(offset, DRIVER | {"driverId": driver})]
        spark.createDataFrame(rows, feed.MESSAGE_SCHEMA).write.mode("append").parquet(inbox)
        first_seen_drivers(spark, scratch, runs=1, work_dir=work)
    ledger = Ledger(spark, os.path.join(work, "ledger"))
    written = [spark.read.parquet(ledger.path(k)).select("driverRef").collect() for k in ledger.finished()]
    assert [[r.driverRef for r in rows] for rows in written if rows] == [["d1"], ["d2"]]
