"""Hand-derived edge cases: race-time refresh, races without a circuit, feed metric nulls."""

from __future__ import annotations

import datetime as dt
import json
import os

from pitwall.plans import api_feeds
from pitwall.plans.feed_load import apply_messages, refresh_race_time
from pitwall.sources import feed
from pitwall.sources.warehouse import STORED_TABLES, empty_table

T0 = dt.datetime(2026, 1, 1)
D = dt.date(2024, 3, 1)


def _race_message(time="N/A", circuit=True):
    race = {"season": "2024", "round": "1", "raceName": "Test GP", "date": "2024-03-01",
            "time": time,
            "results": [{"positionText": "1", "points": "25",
                         "driver": {"driverId": "zed", "givenName": "Zed", "familyName": "Q",
                                    "dateOfBirth": "1990-01-01", "nationality": "X"},
                         "constructor": {"name": "Team", "nationality": "Y"}, "grid": "1",
                         "laps": "50", "status": "Finished", "time": "5400000",
                         "fastestLap": {"rank": "1", "lap": "3", "time": "1:23.456", "speed": "200"},
                         "averageLapSpeed": 90000.5, "totalPitStopDuration": 42000}]}
    if circuit:
        race["circuit"] = {"circuitName": "Ring", "location": {"lat": "1.5", "long": "2.5",
                                                               "locality": "Town", "country": "K"}}
    return json.dumps(race)


def _messages(spark, values):
    # Invented topic messages.
    return spark.createDataFrame([("race_results_topic", 0, i, T0, v) for i, v in enumerate(values)],
                                 feed.MESSAGE_SCHEMA)


def test_missing_incoming_time_overwrites_a_known_one(spark):
    races = spark.createDataFrame([(1, "Test GP", 1, "14:00:00", D), (2, "Other", 1, "10:00:00", D)],
                                  STORED_TABLES["wh_races"][1])
    objects = feed.race_rows(_messages(spark, [_race_message("N/A")]))
    got = {r.raceId: r.time for r in refresh_race_time(races, objects).collect()}
    assert got == {1: None, 2: "10:00:00"}
    kept = {r.raceId: r.time for r in refresh_race_time(races, objects, keep_known=True).collect()}
    assert kept == {1: "14:00:00", 2: "10:00:00"}


def test_last_time_in_message_order_wins(spark):
    races = spark.createDataFrame([(1, "Test GP", 1, "14:00:00", D)], STORED_TABLES["wh_races"][1])
    objects = feed.race_rows(_messages(spark, [_race_message("15:00:00Z"), _race_message("16:30:00Z")]))
    assert refresh_race_time(races, objects).first().time == "16:30:00"


def test_race_without_circuit_gives_null_circuit_and_location(spark):
    tables = {t: empty_table(spark, t) for t in STORED_TABLES}
    loaded = apply_messages(tables, _messages(spark, [_race_message("12:00:00Z", circuit=False)]))
    row = loaded.added["wh_race_results"].first()
    assert row.circuitId is None and row.locationId is None
    assert row.points == 25 and row.fastestLapTime == 83456 and row.pitStopDurationTotal == 42000
    assert loaded.tables["wh_circuits"].count() == 0 and loaded.tables["wh_locations"].count() == 0


BASE = "https://example.test/api/"


def _results_body(rnd, drivers):
    results = [{"positionText": str(i + 1), "points": "0", "grid": "1", "laps": str(laps),
                "status": "Finished", "Driver": {"driverId": d, "givenName": d, "familyName": d},
                "Constructor": {"constructorId": "c", "name": "C", "nationality": "N"}}
               for i, (d, laps) in enumerate(drivers)]
    race = {"season": "2025", "round": str(rnd), "raceName": f"R{rnd}", "date": "2025-03-01",
            "Results": results}
    return json.dumps({"MRData": {"RaceTable": {"Races": [race]}}})


def test_feed_metrics_tell_no_data_from_zero(spark, scratch):
    laps = {"MRData": {"offset": "0", "total": "2", "RaceTable": {"Races": [{"Laps": [
        {"number": "1", "Timings": [{"driverId": "d1", "position": "1", "time": "1:00.000"}]},
        {"number": "2", "Timings": [{"driverId": "d1", "position": "1", "time": "1:00.5"}]}]}]}}}
    pits = {"MRData": {"RaceTable": {"Races": [{"PitStops": [
        {"driverId": "d1", "stop": "1", "lap": "1", "duration": "21.000"},
        {"driverId": "d1", "stop": "2", "lap": "2", "duration": "21.000"}]}]}}}
    # Invented landed responses: race 1 has laps and stops, race 2 has neither.
    rows = [(BASE + "s/2025/1/results.json", 200, T0,
             _results_body(1, [("d1", 2), ("d2", 0), ("d3", 3)])),
            (BASE + "s/2025/2/results.json", 200, T0, _results_body(2, [("d1", 2)])),
            (BASE + "s/2025/1/laps.json?limit=1000&offset=0", 200, T0, json.dumps(laps)),
            (BASE + "s/2025/1/pitstops.json", 200, T0, json.dumps(pits))]
    spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, body string") \
        .write.mode("overwrite").parquet(os.path.join(scratch, "api_responses.parquet"))
    avg = {(r.round, r.driverId): r.average_lap_ms
           for r in api_feeds.feed_average_lap_time(spark, scratch).collect()}
    # 1:00.5 reads its fraction as a whole number: 60005 ms.
    assert avg == {(1, "d1"): 60002.5, (1, "d2"): 0.0, (1, "d3"): 0.0, (2, "d1"): None}
    pit = {(r.round, r.driverId): r.pit_total_ms
           for r in api_feeds.feed_pit_total(spark, scratch).collect()}
    assert pit == {(1, "d1"): 42000, (1, "d2"): 0, (1, "d3"): 0, (2, "d1"): None}
