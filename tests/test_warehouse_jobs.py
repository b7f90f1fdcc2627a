"""Jobs over the whole stored warehouse, on small invented tables and responses."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pitwall.plans import api_feeds
from pitwall.sources.warehouse import STORED_TABLES, State, Warehouse

DAY = dt.date(2024, 5, 1)


def _result(result, race=1, driver=1, constructor=1, circuit=1, location=1, status=1, end="1", points=25, rank=2, laps=50):
    return (result, race, driver, constructor, circuit, location, status, 1, end, rank, points, laps, 100, 1, 1, 1.5, 2.5, 3)


@pytest.fixture()
def stored(spark, scratch):
    """A warehouse in which members, and then what names them, are stored twice."""
    rows = {
        "wh_drivers": [(1, "A", "B", DAY, "X"), (2, "A", "B", DAY, "X"), (3, "A", "B", None, "X"), (4, "A", "B", None, "X"),
                       (5, "A", "b", None, "X")],
        "wh_constructors": [(1, "T", None), (2, "T", None), (3, "T", "Y")],
        "wh_circuits": [(1, "C", 1.0, 2.0, 5), (2, "C", 1.0, 2.0, None)],
        "wh_locations": [(1, "L", "K"), (2, "L", "M")],
        "wh_statuses": [(1, "Finished"), (7, "Finished")],
        "wh_races": [(1, "R", 1, "10:00:00", DAY), (2, "R", 1, None, DAY), (3, "R", 2, None, dt.date(2025, 5, 1))],
        "wh_sessions": [(1, 1, "fp1", None, None), (2, 2, "fp1", None, None), (3, 2, "fp2", None, None)],
        "wh_race_results": [_result(1), _result(2, race=2, driver=2, constructor=2, circuit=2, status=7, rank=1),
                            _result(3, race=2, driver=4, end="R", points=None), _result(4, race=3, end="3", points=15, rank=1),
                            _result(5, race=3, location=2, end="10", points=None, laps=None), _result(6, race=None, driver=5)],
        "wh_driver_standings": [(1, 1, 2, 25.0, 1, 1), (2, 2, 1, 25.0, 1, 1), (3, 1, 1, 26.0, 1, 1)],
    }
    for table, values in rows.items():
        spark.createDataFrame(values, STORED_TABLES[table][1]).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    return scratch


def test_a_table_that_breaks_keys_does_not_take_effect(spark, stored):
    warehouse = Warehouse(spark, os.path.join(stored, "root"), stored)
    with pytest.raises(ValueError, match="audit"):
        warehouse.replace({"wh_races": warehouse.tables()["wh_races"].where("raceId = 1")})
    assert warehouse.state() == State() and warehouse.tables()["wh_races"].count() == 3


def _response(path, races=None, **table):
    body = {"MRData": {"RaceTable": {"Races": races}} if races is not None else table}
    return f"https://example.test/api/{path}.json", 200, dt.datetime(2026, 1, 1), json.dumps(body)


def _standings(path, season, rnd, kind, entries):
    return _response(path, StandingsTable={"StandingsLists": [{"season": season, "round": rnd, kind: entries}]})


def test_standings_are_held_against_results_and_missing_rounds(spark, scratch):
    # Made-up season: round 2 has no results, and driver b has none in round 3.
    def result(driver, place, points):
        return {"positionText": place, "points": points, "Driver": {"driverId": driver}, "Constructor": {"constructorId": "t"}}

    def standing(driver, points, wins):
        return {"position": "1", "points": points, "wins": wins, "Driver": {"driverId": driver}}

    calendar = [{"season": "2025", "round": str(r), "raceName": "R", "date": "2025-01-01"} for r in (1, 2, 3, 4)]
    rows = [
        _response("s/2025", calendar),
        _response("s/2025/1/results", [calendar[0] | {"Results": [result("a", "1", "25"), result("b", "2", None)]}]),
        _response("s/2025/3/results", [calendar[2] | {"Results": [result("a", "R", "0.5")]}]),
        _standings("s/2025/1/driverStandings", "2025", "1", "DriverStandings", [standing("a", "25", "1"), standing("b", "0", "0")]),
        _standings("s/2025/3/driverStandings", "2025", "3", "DriverStandings", [standing("a", "43.5", "2"), standing("b", "18", "0")]),
        _standings("s/2025/3/constructorStandings", "2025", "3", "ConstructorStandings",
                   {"position": "1", "points": "61.5", "wins": "2", "Constructor": {"constructorId": "t"}}),
    ]
    spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, body string").write.parquet(
        os.path.join(scratch, "api_responses.parquet"))
    got = sorted(tuple(r) for r in api_feeds.championship_reconcile(spark, scratch).collect())
    assert got == [
        ("constructor", "s", 2025, 3, "t", 61.5, 25.5, 36.0, 2, 1, 1),
        ("driver", "s", 2025, 1, "a", 25.0, 25.0, 0.0, 1, 1, 0), ("driver", "s", 2025, 1, "b", 0.0, 0.0, 0.0, 0, 0, 0),
        ("driver", "s", 2025, 3, "a", 43.5, 25.5, 18.0, 2, 1, 1), ("driver", "s", 2025, 3, "b", 18.0, 0.0, 18.0, 0, 0, 1)]
