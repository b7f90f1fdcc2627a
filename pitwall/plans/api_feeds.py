"""Jobs over landed API responses: flatten lists, calendars, results, standings,
laps and pit stops into typed rows, and derive the per-driver feed metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import (feed_clock_ms, read_bigint, read_date, read_double, read_int,
                               round_half_even, stopwatch_ms)
from pitwall.sources import api
from pitwall.sources.tables import read_table


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def valid_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return api.payloads(responses(spark, folder))


def payloads_of(spark: SparkSession, folder: str, resource: str, by_round: bool | None = None) -> DataFrame:
    """Latest good responses of one resource, of single rounds or of whole seasons if asked."""
    p = api.payloads(api.of_resource(responses(spark, folder), resource))
    if by_round is None:
        return p
    return p.filter(F.col("round").isNotNull() if by_round else F.col("round").isNull())


def clock_time(c: Column) -> Column:
    """HH:mm:ss with a trailing ``Z`` removed; empty text is null."""
    t = F.regexp_replace(c, "Z$", "")
    return F.when(t != "", t)


def race_header(r: Column) -> list[Column]:
    """raceName, date, time and circuit columns of a race struct."""
    return [r["raceName"].alias("raceName"), read_date(r["date"]).alias("date"),
            clock_time(r["time"]).alias("time"),
            r["Circuit"]["circuitName"].alias("circuitName"),
            read_double(r["Circuit"]["Location"]["lat"]).alias("lat"),
            read_double(r["Circuit"]["Location"]["long"]).alias("lng"),
            r["Circuit"]["Location"]["locality"].alias("locality"),
            r["Circuit"]["Location"]["country"].alias("country")]


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def _nonempty(arr: Column) -> Column:
    return F.coalesce(F.size(arr) > 0, F.lit(False))


# ---------------------------------------------------------------- scan

def api_response_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Latest good response per URL with its parsed path; see :func:`api_response_rejects`."""
    return valid_payloads(spark, folder).drop("mrdata")


def api_response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and unparseable responses, set aside with a reason."""
    return api.rejects(responses(spark, folder))


# ---------------------------------------------------------------- season lists

def api_driver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers of the season lists with ``list_position``, their place in the list."""
    p = payloads_of(spark, folder, "drivers", by_round=False)
    rows = p.select("series", "season", F.posexplode(
        api.parse(p, api.DRIVERS_SCHEMA)["DriverTable"]["Drivers"]).alias("list_position", "d"))
    return rows.select("series", "season", "list_position",
                       F.col("d.driverId").alias("driverId"),
                       F.col("d.givenName").alias("givenName"),
                       F.col("d.familyName").alias("familyName"),
                       read_date(F.col("d.dateOfBirth")).alias("dateOfBirth"),
                       F.col("d.nationality").alias("nationality"))


def flatten_api_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per driver of each season driver list."""
    return api_driver_rows(spark, folder).drop("list_position")


def flatten_api_constructors(spark: SparkSession, folder: str) -> DataFrame:
    p = payloads_of(spark, folder, "constructors", by_round=False)
    rows = p.select("series", "season", F.explode(
        api.parse(p, api.CONSTRUCTORS_SCHEMA)["ConstructorTable"]["Constructors"]).alias("c"))
    return rows.select("series", "season", F.col("c.constructorId").alias("constructorId"),
                       F.col("c.name").alias("name"), F.col("c.nationality").alias("nationality"))


def flatten_api_circuits(spark: SparkSession, folder: str) -> DataFrame:
    p = payloads_of(spark, folder, "circuits", by_round=False)
    rows = p.select("series", "season", F.explode(
        api.parse(p, api.CIRCUITS_SCHEMA)["CircuitTable"]["Circuits"]).alias("c"))
    return rows.select("series", "season", F.col("c.circuitId").alias("circuitId"),
                       F.col("c.circuitName").alias("circuitName"),
                       read_double(F.col("c.Location.lat")).alias("lat"),
                       read_double(F.col("c.Location.long")).alias("lng"),
                       F.col("c.Location.locality").alias("locality"),
                       F.col("c.Location.country").alias("country"))


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    p = payloads_of(spark, folder, "season")
    return p.select("series", F.explode(
        api.parse(p, api.CALENDAR_SCHEMA)["RaceTable"]["Races"]).alias("r"))


def flatten_api_races(spark: SparkSession, folder: str) -> DataFrame:
    """Every race of the season calendars, run or not, season and round from the race."""
    r = F.col("r")
    return _calendar(spark, folder).select(
        "series", read_int(r["season"]).alias("season"), read_int(r["round"]).alias("round"),
        *race_header(r))


def flatten_api_locations(spark: SparkSession, folder: str) -> DataFrame:
    r = F.col("r")
    return _calendar(spark, folder).select(
        "series", read_int(r["season"]).alias("season"), read_int(r["round"]).alias("round"),
        r["Circuit"]["Location"]["locality"].alias("locality"),
        r["Circuit"]["Location"]["country"].alias("country"))


# ---------------------------------------------------------------- race weekends

def _weekend_first_race(spark: SparkSession, folder: str) -> DataFrame:
    p = payloads_of(spark, folder, "race")
    races = api.parse(p, api.WEEKEND_SCHEMA)["RaceTable"]["Races"]
    return p.select("series", "season", "round", _first(races).alias("r")).filter(
        F.col("r").isNotNull())


def race_info(spark: SparkSession, folder: str) -> DataFrame:
    """Header and circuit of the first race of each race-weekend response."""
    return _weekend_first_race(spark, folder).select(
        "series", "season", "round", *race_header(F.col("r")))


SESSION_FIELDS = [("fp1", "FirstPractice"), ("fp2", "SecondPractice"),
                  ("fp3", "ThirdPractice"), ("quali", "Qualifying")]


def session_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Four rows per race weekend (fp1, fp2, fp3, quali), null when a session is absent."""
    r = F.col("r")
    sessions = F.array(*[
        F.struct(F.lit(t).alias("sessionType"),
                 read_date(r[field]["date"]).alias("sessionDate"),
                 clock_time(r[field]["time"]).alias("sessionTime"))
        for t, field in SESSION_FIELDS])
    return _weekend_first_race(spark, folder).select(
        "series", "season", "round", F.inline(sessions))


# ---------------------------------------------------------------- results

def _result_columns(res: Column) -> list[Column]:
    return [
        res["positionText"].alias("positionText"),
        read_double(res["points"]).alias("points"),
        read_int(res["grid"]).alias("grid"),
        read_int(res["laps"]).alias("laps"),
        res["status"].alias("status"),
        res["Driver"]["driverId"].alias("driverId"),
        res["Driver"]["givenName"].alias("givenName"),
        res["Driver"]["familyName"].alias("familyName"),
        read_date(res["Driver"]["dateOfBirth"]).alias("dateOfBirth"),
        res["Driver"]["nationality"].alias("nationality"),
        res["Constructor"]["name"].alias("constructorName"),
        res["Constructor"]["nationality"].alias("constructorNationality"),
        read_bigint(res["Time"]["millis"]).alias("duration_ms"),
        read_int(res["FastestLap"]["rank"]).alias("fastestLapRank"),
        read_int(res["FastestLap"]["lap"]).alias("fastestLap"),
        res["FastestLap"]["Time"]["time"].alias("fastestLapTime"),
        read_double(res["FastestLap"]["AverageSpeed"]["speed"]).alias("fastestLapSpeed"),
    ]


def race_results_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per result of each by-round results response, with the race header."""
    return round_results(spark, folder).drop("constructorId")


def round_results(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`race_results_by_round`, with the constructor's text reference too."""
    p = payloads_of(spark, folder, "results", by_round=True)
    races = api.parse(p, api.RESULTS_SCHEMA)["RaceTable"]["Races"]
    first = p.select("series", "season", "round", _first(races).alias("r")).filter(
        _nonempty(F.col("r.Results")))
    rows = first.select("series", "season", "round", "r",
                        F.posexplode(F.col("r.Results")).alias("pos", "res"))
    return rows.select("series", "season", "round", *race_header(F.col("r")),
                       (F.col("pos") + 1).alias("result_index"), *_result_columns(F.col("res")),
                       F.col("res.Constructor.constructorId").alias("constructorId"))


def race_results_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Every race of each season results response; a race without results keeps one null row."""
    p = payloads_of(spark, folder, "results", by_round=False)
    races = api.parse(p, api.RESULTS_SCHEMA)["RaceTable"]["Races"]
    per_race = p.select("series", "season", F.explode(races).alias("r"))
    rows = per_race.select("series", "season", "r",
                           F.posexplode_outer(F.col("r.Results")).alias("pos", "res"))
    return rows.select("series", "season", read_int(F.col("r.round")).alias("round"),
                       *race_header(F.col("r")), (F.col("pos") + 1).alias("result_index"),
                       *_result_columns(F.col("res")))


# ---------------------------------------------------------------- standings

def _standings_first_list(spark: SparkSession, folder: str, resource: str,
                          by_round: bool) -> DataFrame:
    p = payloads_of(spark, folder, resource, by_round=by_round)
    return p.select("url", "series", "season", _first(api.standings_lists(p)).alias("l")).filter(
        F.col("l").isNotNull())


def _driver_entries() -> Column:
    return api.one_or_many(F.col("l.DriverStandings"), api.DRIVER_STANDING)


def _constructor_entries() -> Column:
    return api.one_or_many(F.col("l.ConstructorStandings"), api.CONSTRUCTOR_STANDING)


def driver_standings_by_round(spark: SparkSession, folder: str) -> DataFrame:
    first = _standings_first_list(spark, folder, "driverStandings", by_round=True)
    rows = first.select("series", "l.season", "l.round", F.explode(_driver_entries()).alias("s"))
    s = F.col("s")
    return rows.select(
        "series", read_int(F.col("season")).alias("season"), read_int(F.col("round")).alias("round"),
        read_int(s["position"]).alias("position"), s["positionText"].alias("positionText"),
        read_double(s["points"]).alias("points"), read_int(s["wins"]).alias("wins"),
        s["Driver"]["driverId"].alias("driverId"), s["Driver"]["givenName"].alias("givenName"),
        s["Driver"]["familyName"].alias("familyName"),
        read_date(s["Driver"]["dateOfBirth"]).alias("dateOfBirth"),
        s["Driver"]["nationality"].alias("nationality"))


def constructor_standings_by_round(spark: SparkSession, folder: str) -> DataFrame:
    first = _standings_first_list(spark, folder, "constructorStandings", by_round=True)
    rows = first.select("series", "l.season", "l.round",
                        F.explode(_constructor_entries()).alias("s"))
    s = F.col("s")
    return rows.select(
        "series", read_int(F.col("season")).alias("season"), read_int(F.col("round")).alias("round"),
        read_int(s["position"]).alias("position"), s["positionText"].alias("positionText"),
        read_double(s["points"]).alias("points"), read_int(s["wins"]).alias("wins"),
        s["Constructor"]["constructorId"].alias("constructorId"),
        s["Constructor"]["name"].alias("name"), s["Constructor"]["nationality"].alias("nationality"))


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Current driver and constructor standings per season; round comes from the list."""
    parts = []
    for kind, resource, entries, entity, key in [
            ("driver", "driverStandings", _driver_entries(), "Driver", "driverId"),
            ("constructor", "constructorStandings", _constructor_entries(), "Constructor",
             "constructorId")]:
        first = _standings_first_list(spark, folder, resource, by_round=False)
        rows = first.select("series", "season", "l.round", F.explode(entries).alias("s"))
        s = F.col("s")
        parts.append(rows.select(
            F.lit(kind).alias("kind"), "series", "season", read_int(F.col("round")).alias("round"),
            s[entity][key].alias("entity_id"), read_int(s["position"]).alias("position"),
            read_double(s["points"]).alias("points"), read_int(s["wins"]).alias("wins")))
    return parts[0].unionByName(parts[1])


def nonempty_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each results or standings response carries data (the publish skip rule)."""
    p = api.payloads(api.of_resource(responses(spark, folder), "results", "driverStandings",
                                     "constructorStandings"))
    races = api.parse(p, api.races_schema("Results: ARRAY<STRING>"))["RaceTable"]["Races"]
    first_list = _first(api.standings_lists(p))
    standings = (_nonempty(api.one_or_many(first_list["DriverStandings"], "position: STRING"))
                 | _nonempty(api.one_or_many(first_list["ConstructorStandings"], "position: STRING")))
    by_round_results = _nonempty(races) & _nonempty(_first(races)["Results"])
    has_data = (F.when(F.col("resource") != "results", standings)
                .when(F.col("round").isNotNull(), by_round_results)
                .otherwise(_nonempty(races)))
    return p.select("url", "series", "season", "round", "resource", has_data.alias("has_data"))


def latest_race_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the date of the last race of its latest-results response."""
    p = payloads_of(spark, folder, "last_results")
    races = api.parse(p, api.CALENDAR_SCHEMA)["RaceTable"]["Races"]
    last = F.try_element_at(races, F.lit(-1))
    return p.select("series", read_date(last["date"]).alias("latest_date"))


# ---------------------------------------------------------------- laps and pit stops

def flatten_laps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per driver and lap over every page of each race's lap timings."""
    p = payloads_of(spark, folder, "laps", by_round=True)
    races = api.parse(p, api.LAPS_SCHEMA)["RaceTable"]["Races"]
    laps = p.select("series", "season", "round", F.explode(_first(races)["Laps"]).alias("lap"))
    timings = laps.select("series", "season", "round", F.col("lap.number").alias("number"),
                          F.explode("lap.Timings").alias("t"))
    return timings.select("series", "season", "round", read_int(F.col("number")).alias("lap"),
                          F.col("t.driverId").alias("driverId"),
                          read_int(F.col("t.position")).alias("position"),
                          F.col("t.time").alias("time"))


def flatten_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    p = payloads_of(spark, folder, "pitstops", by_round=True)
    races = api.parse(p, api.PIT_STOPS_SCHEMA)["RaceTable"]["Races"]
    per_race = p.select("series", "season", "round", F.explode(races).alias("r"))
    stops = per_race.select("series", "season", "round", F.explode("r.PitStops").alias("s"))
    return stops.select("series", "season", "round", F.col("s.driverId").alias("driverId"),
                        read_int(F.col("s.stop")).alias("stop"), read_int(F.col("s.lap")).alias("lap"),
                        F.col("s.time").alias("time"), F.col("s.duration").alias("duration"))


def feed_lap_time_to_ms(spark: SparkSession, folder: str) -> DataFrame:
    laps = flatten_laps(spark, folder)
    return laps.select("series", "season", "round", "lap", "driverId", "time",
                       feed_clock_ms(F.col("time")).alias("lap_ms"))


def pit_duration_to_ms(spark: SparkSession, folder: str) -> DataFrame:
    stops = flatten_pit_stops(spark, folder)
    return stops.select("series", "season", "round", "driverId", "stop", "duration",
                        stopwatch_ms(F.col("duration")).alias("duration_ms"))


RACE_KEY = ["series", "season", "round"]


def _races_with(spark: SparkSession, folder: str, resource: str, schema: str, flag: str) -> DataFrame:
    """(series, season, round) with a valid ``resource`` response whose Races is non-empty."""
    rows = payloads_of(spark, folder, resource, by_round=True)
    races = api.parse(rows, schema)["RaceTable"]["Races"]
    return rows.filter(_nonempty(races)).select(*RACE_KEY).distinct().withColumn(flag, F.lit(True))


def feed_average_lap_time(spark: SparkSession, folder: str) -> DataFrame:
    """Average lap time per result from lap timings: null without lap data, else 0 or sum/laps."""
    results = race_results_by_round(spark, folder).select(*RACE_KEY, "driverId", "laps")
    has_laps = _races_with(spark, folder, "laps", api.races_schema("Laps: ARRAY<STRING>"), "has_laps")
    totals = (feed_lap_time_to_ms(spark, folder)
              .groupBy(*RACE_KEY, "driverId")
              .agg(F.sum("lap_ms").alias("lap_sum")))
    joined = results.join(has_laps, RACE_KEY, "left").join(totals, [*RACE_KEY, "driverId"], "left")
    average = (F.when(F.col("has_laps").isNull(), F.lit(None).cast("double"))
               .when(F.coalesce(F.col("laps"), F.lit(0)) == 0, F.lit(0.0))
               .when(F.col("lap_sum").isNull(), F.lit(0.0))
               .otherwise(round_half_even(F.col("lap_sum") / F.col("laps"), 3)))
    return joined.select(*RACE_KEY, "driverId", "laps", average.alias("average_lap_ms"))


def feed_pit_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total pit time per result: null without a pit-stop race, 0 for no stops; all stops count."""
    results = race_results_by_round(spark, folder).select(*RACE_KEY, "driverId")
    has_pits = _races_with(spark, folder, "pitstops", api.races_schema("PitStops: ARRAY<STRING>"), "has_pits")
    totals = (pit_duration_to_ms(spark, folder)
              .groupBy(*RACE_KEY, "driverId")
              .agg(F.sum("duration_ms").alias("pit_sum")))
    joined = results.join(has_pits, RACE_KEY, "left").join(totals, [*RACE_KEY, "driverId"], "left")
    total = F.when(F.col("has_pits").isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("pit_sum"), F.lit(0)).cast("bigint"))
    return joined.select(*RACE_KEY, "driverId", total.alias("pit_total_ms"))


# ---------------------------------------------------------------- elevation

_LOCATIONS = r"[?&]locations=([^,&]+),([^&]+)"


def circuit_elevation_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation for each API circuit from the latest good lookup at its exact coordinates."""
    circuits = flatten_api_circuits(spark, folder).select("circuitName", "lat", "lng").distinct()
    lookups = read_table(spark, folder, "api_responses").filter(
        F.col("url").rlike(_LOCATIONS) & (F.col("status") == 200))
    parsed = lookups.select(
        "url", "fetched_at", "body",
        F.from_json("body", "results ARRAY<STRUCT<elevation: DOUBLE>>")["results"].alias("res"))
    good = parsed.filter(_nonempty(F.col("res")))
    latest = (good.groupBy("url")
              .agg(F.max_by(F.col("res"), F.struct("fetched_at", "body")).alias("res"),
                   F.max("fetched_at").alias("fetched_at"))
              .select(read_double(F.regexp_extract("url", _LOCATIONS, 1)).alias("lat"),
                      read_double(F.regexp_extract("url", _LOCATIONS, 2)).alias("lng"),
                      "fetched_at", _first(F.col("res"))["elevation"].alias("elevation")))
    per_point = (latest.groupBy("lat", "lng")
                 .agg(F.max_by("elevation", "fetched_at").alias("elevation")))
    out = circuits.join(per_point, ["lat", "lng"], "inner").filter(F.col("elevation").isNotNull())
    return out.select("circuitName", "lat", "lng", "elevation")


# ---------------------------------------------------------------- standings against results

def _results_so_far(stated: DataFrame, results: DataFrame) -> DataFrame:
    """``stated`` rows with the sums of ``results`` of their entity up to their round.

    Both go into one table, so that rounds without a result of their own get their sums too. A
    window holds one entity's season.
    """
    so_far = (Window.partitionBy("series", "season", "entity_id").orderBy("round")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    both = stated.unionByName(results, allowMissingColumns=True)
    return both.select(
        "*", F.coalesce(F.sum("points").over(so_far), F.lit(0.0)).alias("result_points"),
        F.count_if(F.col("positionText") == "1").over(so_far).cast("int").alias("result_wins")).where("kind IS NOT NULL")


def _missing_rounds(spark: SparkSession, folder: str, stated: DataFrame, results: DataFrame) -> DataFrame:
    """Per round with standings, how many calendar rounds up to it have no results."""
    key = ["series", "season", "round"]
    calendar = flatten_api_races(spark, folder).select(key).where("round IS NOT NULL").distinct()
    missing = calendar.join(results.select(key).distinct(), key, "left_anti").withColumn("missing", F.lit(1))
    rounds = stated.select(key).distinct().join(missing, key, "full")
    so_far = Window.partitionBy("series", "season").orderBy("round")
    return rounds.select(*key, F.coalesce(F.sum("missing").over(so_far), F.lit(0)).cast("int").alias("missing_rounds"))


def championship_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Every stated championship standing beside the sums of the results that it should follow from.

    ``points_gap`` is what the standing has more than the results so far; ``missing_rounds``
    counts the rounds whose absence may explain it.
    """
    results = round_results(spark, folder)
    sides = [
        ("driver", driver_standings_by_round(spark, folder), F.col("driverId"), "driverId"),
        ("constructor", constructor_standings_by_round(spark, folder), F.col("constructorId"), "constructorId")]
    parts = []
    for kind, standings, entity, result_entity in sides:
        stated = standings.select(F.lit(kind).alias("kind"), "series", "season", "round", entity.alias("entity_id"),
                                  F.col("points").alias("stated_points"), F.col("wins").alias("stated_wins"))
        earned = results.where(F.col(result_entity).isNotNull()).select(
            "series", "season", "round", F.col(result_entity).alias("entity_id"), "points", "positionText")
        parts.append(_results_so_far(stated, earned))
    rows = parts[0].unionByName(parts[1])
    missing = _missing_rounds(spark, folder, rows, results)
    return rows.join(missing, ["series", "season", "round"], "left").select(
        "kind", "series", "season", "round", "entity_id", "stated_points", "result_points",
        (F.col("stated_points") - F.col("result_points")).alias("points_gap"), "stated_wins", "result_wins",
        F.coalesce("missing_rounds", F.lit(0)).alias("missing_rounds"))
