"""Lap charts, lap records and requests to repeat, on small invented rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pitwall.plans import scrape
from pitwall.plans.lap_history import lap_chart, lap_records
from pitwall.sources.extract import EXTRACT_TYPES

DAY = dt.date


def _extract(spark, columns, rows):
    names = columns.split()
    cells = [[dict(zip(names, map(str, row))).get(c) for c, _ in EXTRACT_TYPES] for row in rows]
    return spark.createDataFrame(cells, ", ".join(f"{c} string" for c, _ in EXTRACT_TYPES))


def test_lap_chart_with_repeats_ties_and_a_missing_lap(spark):
    rows = [(1, 1, 10, 1, 100), (2, 1, 10, 1, 100), (3, 1, 10, 1, 90), (4, 1, 10, 2, 100),
            (5, 1, 20, 1, 100), (6, 1, 20, 2, 105), (7, 1, 30, 1, 103), (8, 1, 30, 3, 99),
            (9, 1, 40, 0, 50), (10, 1, "\\N", 1, 50), (11, 1, 40, 1, "\\N")]
    got = lap_chart(_extract(spark, "line_no raceId driverId lap milliseconds_laptimes", rows))
    assert got.columns[2:] == ["lap", "lap_ms", "elapsed_ms", "position", "gap_to_leader_ms", "gap_ahead_ms"]
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: (r[2], r[1])) == [
        (1, 10, 1, 100, 100, 1, 0, None), (1, 20, 1, 100, 100, 1, 0, None), (1, 30, 1, 103, 103, 3, 3, 3),
        (1, 10, 2, 100, 200, 1, 0, None), (1, 20, 2, 105, 205, 2, 5, 5), (1, 30, 3, 99, None, None, None, None)]


def test_lap_records_leave_out_equalled_ones(spark):
    rows = [(1, 7, "2020-05-01", 1, 10, 5, 900), (2, 7, "2020-05-01", 1, 20, 4, 900), (3, 7, "2021-05-01", 2, 10, 1, 900),
            (4, 7, "2021-05-11", 3, 10, 1, 850), (5, 7, "2021-05-21", 4, 10, 1, 0), (6, 8, "2021-05-21", 4, 10, 2, 70),
            (7, "\\N", "2021-05-21", 4, 10, 2, 70)]
    got = lap_records(_extract(spark, "line_no circuitId date raceId driverId lap milliseconds_laptimes", rows))
    assert sorted(map(tuple, got.collect())) == [
        (7, DAY(2020, 5, 1), 900, 1, 20, 4, None, 375), (7, DAY(2021, 5, 11), 850, 3, 10, 1, 50, None),
        (8, DAY(2021, 5, 21), 70, 4, 10, 2, None, None)]


def test_requests_are_repeated_until_a_valid_response_follows_the_race(spark, scratch):
    base, early, late = "https://example.test/api/s/2025", dt.datetime(2025, 3, 1, 23), dt.datetime(2025, 3, 2)
    calendar = {"MRData": {"RaceTable": {"Races": [{"season": "2025", "round": "1", "date": "2025-03-01"},
                                                   {"season": "2025", "round": "2", "date": "2027-03-01"}]}}}
    page = json.dumps({"MRData": {"limit": "30", "total": "61"}})
    rows = [(f"{base}.json", 200, late, json.dumps(calendar)), (f"{base}/1/results.json", 200, late, page),
            (f"{base}/1/driverStandings.json", 500, late, page), (f"{base}/1/pitstops.json", 200, early, page),
            (f"{base}/1/laps.json?limit=30", 200, late, page), (f"{base}/1/laps.json?limit=30&offset=60", 200, late, "cut {")]
    spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, body string").write.parquet(
        os.path.join(scratch, "api_responses.parquet"))
    got = scrape.refetch_requests(spark, scratch).collect()
    assert {r[:3] for r in got} == {("s", 2025, 1)}
    assert sorted(r[3:] for r in got) == [("constructorStandings", 0, "missing"), ("driverStandings", 0, "failed"),
                                          ("laps", 30, "missing"), ("laps", 60, "failed"), ("pitstops", 0, "early")]
