"""Scrape planning on small invented API responses."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pitwall.plans import scrape
from pitwall.sources.warehouse import State, Warehouse

BASE = "https://example.test/api/"
T0 = dt.datetime(2026, 1, 1)


def _race(season, rnd, date, results=True):
    race = {"season": str(season), "round": str(rnd), "raceName": f"Race {rnd}", "date": date,
            "time": "12:00:00Z",
            "Circuit": {"circuitName": "C", "Location": {"lat": "1.5", "long": "2.5",
                                                         "locality": "L", "country": "K"}}}
    if results:
        race["Results"] = [{"positionText": "1", "points": "25", "grid": "1", "laps": "50",
                            "status": "Finished",
                            "Driver": {"driverId": "d1", "givenName": "A", "familyName": "B"},
                            "Constructor": {"constructorId": "c1", "name": "T", "nationality": "X"}}]
    return race


def _body(races):
    return json.dumps({"MRData": {"total": str(len(races)), "RaceTable": {"Races": races}}})


def _land(spark, folder, rows):
    # Invented landed responses of a results API.
    df = spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, body string")
    df.write.mode("overwrite").parquet(os.path.join(folder, "api_responses.parquet"))


@pytest.fixture()
def season(spark, scratch):
    """Series s1, season 2025: rounds 1-3 in the calendar; round 2's results fetch failed."""
    dates = {1: "2025-03-01", 2: "2025-04-01", 3: "2025-05-01"}
    rows = [(BASE + "s1/2025.json", 200, T0, _body([_race(2025, r, d, False) for r, d in dates.items()])),
            (BASE + "s1/2025/1/results.json", 200, T0, _body([_race(2025, 1, dates[1])])),
            (BASE + "s1/2025/2/results.json", 503, T0, ""),
            (BASE + "s1/2025/3/results.json", 200, T0, _body([_race(2025, 3, dates[3])])),
            (BASE + "s1/2026/1/results.json", 200, T0, _body([_race(2026, 1, "2026-01-10")])),
            (BASE + "s1/2026/2/results.json", 200, T0, _body([_race(2026, 2, "2026-13-01")])),
            (BASE + "s1/current/last/results.json", 200, T0, _body([_race(2026, 1, "2026-01-10")]))]
    _land(spark, scratch, rows)
    return scratch


def test_watermark_stops_before_the_first_failed_round(spark, season):
    got = scrape.advance_watermark(spark, season, mark=dt.date(2025, 1, 1),
                                   as_of=dt.date(2025, 12, 31)).first().new_mark
    assert got == dt.date(2025, 3, 1)


def test_watermark_stays_when_nothing_new(spark, season):
    got = scrape.advance_watermark(spark, season, mark=dt.date(2025, 6, 1),
                                   as_of=dt.date(2025, 12, 31)).first().new_mark
    assert got == dt.date(2025, 6, 1)


def test_races_after_mark_are_strict_span_seasons_and_reject_bad_dates(spark, season):
    got = scrape.races_after_mark(spark, season, mark=dt.date(2025, 5, 1))
    assert [(r.season, r.round) for r in got.collect()] == [(2026, 1)]
    bad = scrape.races_with_bad_dates(spark, season)
    assert [(r.season, r.round, r.date_text) for r in bad.collect()] == [(2026, 2, "2026-13-01")]


def test_load_mode(spark, season):
    mode = {r.series: r.mode for r in scrape.load_mode_decision(spark, season, None).collect()}
    assert mode == {"s1": "full"}
    mode = {r.series: r.mode for r in
            scrape.load_mode_decision(spark, season, dt.date(2025, 12, 1)).collect()}
    assert mode == {"s1": "incremental"}
    mode = {r.series: r.mode for r in
            scrape.load_mode_decision(spark, season, dt.date(2026, 1, 10)).collect()}
    assert mode == {"s1": "skip"}


def test_backfill_grid(spark, season):
    grid = scrape.backfill_requests(spark, season, as_of=dt.date(2025, 6, 1))
    rounds = sorted({(r.season, r.round) for r in grid.collect()})
    assert rounds[0] == (2023, 13) and rounds[-1] == (2025, 24)
    assert len(rounds) == 12 + 24 + 24
    assert grid.count() == 3 * len(rounds)


def test_packing_23_races_gives_10_10_3(spark):
    races = spark.createDataFrame([("s", 2024, r) for r in range(1, 24)],
                                  "series string, season int, round int")
    packed = scrape.pack(races).collect()
    sizes = {}
    for r in packed:
        sizes[r.message_no] = sizes.get(r.message_no, 0) + 1
    assert sizes == {0: 10, 1: 10, 2: 3}
    assert {(r.round, r.slot) for r in packed if r.message_no == 2} == {(21, 1), (22, 2), (23, 3)}


def test_fetched_rounds_are_good_only_with_a_valid_body(spark, season):
    got = {(r.season, r.round): (r.status, r.ok) for r in
           scrape.fetch_rounds(spark, season, as_of=dt.date(2025, 6, 1)).where("resource = 'results'").collect()}
    assert got[2025, 1] == (200, True) and got[2025, 2] == (503, False) and got[2025, 4] == (None, False)


def test_a_failing_request_does_not_stop_the_others(spark):
    def fetch(url):
        if url.endswith("bad"):
            raise OSError("no answer")
        return 200, url.upper()

    requests = spark.createDataFrame([("a",), ("a",), ("bad",)], "url string")
    got = sorted((r.url, r.status, r.body) for r in scrape.fetch_with(requests, fetch, 2).collect())
    assert got == [("a", 200, "A"), ("bad", None, "OSError: no answer")]


def test_an_unfinished_state_does_not_count(spark, season, scratch):
    warehouse = Warehouse(spark, scratch, season)
    warehouse.commit(State(3))
    os.makedirs(os.path.join(scratch, "states", "state-2"))  # a write that was cut short
    assert warehouse.state() == State(3)
    warehouse.commit(State(4))
    assert warehouse.state() == State(4) and warehouse.number() == 3
