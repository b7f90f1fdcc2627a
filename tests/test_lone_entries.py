"""A list with one entry may arrive as the entry alone; it counts all the same."""

from __future__ import annotations

import datetime as dt
import json
import os

from pitwall.plans import api_feeds
from pitwall.sources import feed

NOW = dt.datetime(2026, 1, 1)


def _driver():
    return {"driverId": "d1", "givenName": "A", "familyName": "B", "dateOfBirth": "1990-1-2",
            "nationality": "X"}


def test_lone_standings_in_responses(spark, scratch):
    # Responses made up for the test: one list and one entry, each without brackets, then an empty list.
    entry = {"position": "1", "positionText": "1", "points": "25.5", "wins": "1", "Driver": _driver()}
    lone = {"season": "2025", "round": "3", "DriverStandings": entry}
    bodies = {"s1/2025/3": {"StandingsLists": lone}, "s1/2025/4": {"StandingsLists": []},
              "s1/2025/5": {"StandingsLists": [lone | {"round": "5", "DriverStandings": [entry, entry]}]}}
    rows = [(f"https://example.test/api/{path}/driverStandings.json", 200, NOW,
             json.dumps({"MRData": {"StandingsTable": table}})) for path, table in bodies.items()]
    spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, body string").write.parquet(
        os.path.join(scratch, "api_responses.parquet"))
    got = sorted(map(tuple, api_feeds.driver_standings_by_round(spark, scratch).collect()))
    row = (1, "1", 25.5, 1, "d1", "A", "B", dt.date(1990, 1, 2), "X")
    assert got == [("s1", 2025, 3, *row), ("s1", 2025, 5, *row), ("s1", 2025, 5, *row)]
    flags = {r["round"]: r.has_data for r in api_feeds.nonempty_payloads(spark, scratch).collect()}
    assert flags == {3: True, 4: False, 5: True}


def test_lone_standing_in_a_message(spark):
    # Made up for the test.
    value = json.dumps({"season": "2025", "round": "3", "driver_standings": {
        "position": "2", "positionText": "2", "points": "18", "wins": "N/A", "driver": _driver()}})
    msgs = spark.createDataFrame([(feed.DRIVER_STANDINGS_TOPIC, 0, 7, NOW, value)], feed.MESSAGE_SCHEMA)
    row = feed.standings_rows(msgs).first()
    assert (row.offset, row.entry_index, row.position, row.points, row.wins, row.entity_ref) == (7, 1, 2, 18.0, None, "d1")
