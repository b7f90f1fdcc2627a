"""API response scanning and topic-message decoding on small invented inputs."""

from __future__ import annotations

import datetime as dt
from pitwall.plans.feed_load import apply_messages
from pitwall.sources import api, feed
from pitwall.sources.warehouse import STORED_TABLES, empty_table

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)
T1 = dt.datetime(2026, 1, 2, 10, 0, 0)
BASE = "https://example.test/api/"


def test_scan_keeps_latest_good_response_and_rejects_the_rest(spark):
    # Invented responses: a later failure must not hide an earlier good body.
    rows = [
        (BASE + "s1/2026/1/results.json", 200, T0, '{"MRData": {"offset": "0", "total": "3"}}'),
        (BASE + "s1/2026/1/results.json", 500, T1, "<html>error</html>"),
        (BASE + "s1/2026/2/results.json", 200, T1, '{"MRData": {"total": "1"'),
        (BASE + "s1/2026.json", 200, T0, '{"MRData": {}}'),
        (BASE + "s1/current/last/results.json", 200, T0, '{"MRData": {}}'),
        (BASE + "s1/2026/3.json", 200, T0, '{"MRData": {"a": 1}}'),
        (BASE + "s1/2026/3.json", 200, T0, '{"MRData": {"b": 1}}'),
        ("https://elevation.test/lookup?locations=1,2", 200, T0, '{"results": []}'),
    ]
    df = spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, body string")
    got = {r.url: r for r in api.payloads(df).collect()}
    assert set(got) == {BASE + "s1/2026/1/results.json", BASE + "s1/2026.json",
                        BASE + "s1/current/last/results.json", BASE + "s1/2026/3.json"}
    first = got[BASE + "s1/2026/1/results.json"]
    assert (first.series, first.season, first.round, first.resource, first.total) == \
        ("s1", 2026, 1, "results", 3)
    assert got[BASE + "s1/2026.json"].resource == "season"
    assert got[BASE + "s1/current/last/results.json"].resource == "last_results"
    assert got[BASE + "s1/2026/3.json"].resource == "race"
    assert '"b"' in got[BASE + "s1/2026/3.json"].mrdata
    reasons = {(r.url, r.status) for r in api.rejects(df).collect()}
    assert reasons == {(BASE + "s1/2026/1/results.json", 500), (BASE + "s1/2026/2/results.json", 200)}


RACE = ('{"season": "2024", "round": "1", "raceName": "Test GP", "date": "2024-03-01", '
        '"time": "N/A", "results": [{"positionText": "1", "points": "12.5", '
        '"driver": {"driverId": "zed", "givenName": "Zed ", "familyName": "Q", '
        '"dateOfBirth": "1990-01-01", "nationality": "X"}, '
        '"constructor": {"name": "Team", "nationality": "Y"}, "grid": "2", "laps": "50", '
        '"status": "Finished", "time": "N/A", "fastestLap": {"rank": "1", "lap": "3", '
        '"time": "1:23.4", "speed": "200.1"}, "averageLapSpeed": null, "totalPitStopDuration": 21000}]}')
STANDINGS = ('{"season": "2024", "round": "1", "driver_standings": [{"position": "1", '
             '"positionText": "1", "points": "25", "wins": "1", "driver": {"driverId": "zed", '
             '"givenName": "Zed ", "familyName": "Q", "dateOfBirth": "1990-01-01", "nationality": "X"}}]}')


def _messages(spark, rows):
    return spark.createDataFrame(rows, feed.MESSAGE_SCHEMA)


def test_one_race_object_or_an_array_decode_alike(spark):
    # Invented messages: a lone race object, an array of two, and a truncated value.
    msgs = _messages(spark, [
        ("race_results_topic", 0, 0, T0, RACE),
        ("race_results_topic", 0, 1, T0, f"[{RACE}, {RACE}]"),
        ("race_results_topic", 0, 2, T0, RACE[:40]),
    ])
    rows = feed.result_rows(msgs).collect()
    assert sorted((r.offset, r.race_index) for r in rows) == [(0, 1), (1, 1), (1, 2)]
    r = rows[0]
    assert r.givenName == "Zed " and r.duration_ms is None and r.time is None
    assert r.totalPitStopDuration == 21000 and r.averageLapSpeed is None
    assert [x.offset for x in feed.message_rejects(msgs).collect()] == [2]


def _wh(spark):
    return {t: empty_table(spark, t) for t in STORED_TABLES}


def test_applying_messages_twice_adds_nothing_the_second_time(spark):
    msgs = _messages(spark, [("race_results_topic", 0, 0, T0, RACE),
                             ("driver_standings_topic", 0, 1, T1, STANDINGS)])
    first = apply_messages(_wh(spark), msgs)
    tables = {t: spark.createDataFrame(df.collect(), df.schema) for t, df in first.tables.items()}
    assert tables["wh_races"].count() == 1 and tables["wh_sessions"].count() == 4
    assert tables["wh_race_results"].first().points == 13
    assert tables["wh_driver_standings"].count() == 1
    second = apply_messages(tables, msgs)
    for t in ["wh_race_results", "wh_driver_standings", "wh_drivers", "wh_races"]:
        assert second.added[t].count() == 0, t


def test_standings_without_a_race_are_held_back(spark):
    msgs = _messages(spark, [("driver_standings_topic", 0, 1, T1, STANDINGS)])
    loaded = apply_messages(_wh(spark), msgs)
    assert loaded.added["wh_driver_standings"].count() == 0
    assert loaded.headerless_standings.count() == 1
