"""Landed responses of the results API: ``(url, status, fetched_at, body)``.

A response is good when its status is 200 and its body is a JSON object holding
an ``MRData`` object. Per URL the latest good fetch wins (ties: the greater body
text). The URL path ``series/season[/round][/name].json`` gives the resource.
Bodies are parsed once shallowly here (to keep the ``MRData`` text) and then
once more, by the consumer, against the narrow schema of the resource it reads,
so Jackson skips every field that consumer does not need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import read_int
from pitwall.functions.cleaning import is_json_object

API_MARKER = "/api/"

_PATH = r"/api/([^?#]*)"
_SEASON = r"^([^/]+)/([0-9]+)\.json$"
_RACE = r"^([^/]+)/([0-9]+)/([0-9]+)\.json$"
_SEASON_RES = r"^([^/]+)/([0-9]+)/([A-Za-z]+)\.json$"
_ROUND_RES = r"^([^/]+)/([0-9]+)/([0-9]+)/([A-Za-z]+)\.json$"
_LAST = r"^([^/]+)/current/last/results\.json$"

# Text fields of the shapes the API returns (leaves are strings).
LOCATION = "lat: STRING, long: STRING, locality: STRING, country: STRING"
CIRCUIT = f"circuitId: STRING, circuitName: STRING, Location: STRUCT<{LOCATION}>"
DRIVER = "driverId: STRING, givenName: STRING, familyName: STRING, dateOfBirth: STRING, nationality: STRING"
CONSTRUCTOR = "constructorId: STRING, name: STRING, nationality: STRING"
SESSION = "date: STRING, time: STRING"
RESULT = (f"positionText: STRING, points: STRING, grid: STRING, laps: STRING, status: STRING, "
          f"Driver: STRUCT<{DRIVER}>, Constructor: STRUCT<{CONSTRUCTOR}>, "
          f"Time: STRUCT<millis: STRING, time: STRING>, "
          f"FastestLap: STRUCT<rank: STRING, lap: STRING, Time: STRUCT<time: STRING>, "
          f"AverageSpeed: STRUCT<speed: STRING>>")
STANDING = "position: STRING, positionText: STRING, points: STRING, wins: STRING"
RACE_HEADER = (f"season: STRING, round: STRING, raceName: STRING, date: STRING, time: STRING, "
               f"Circuit: STRUCT<{CIRCUIT}>")
WEEKEND = ", ".join(f"{s}: STRUCT<{SESSION}>" for s in
                    ["FirstPractice", "SecondPractice", "ThirdPractice", "Qualifying"])
LAPS = "Laps: ARRAY<STRUCT<number: STRING, Timings: ARRAY<STRUCT<driverId: STRING, position: STRING, time: STRING>>>>"
PIT_STOPS = "PitStops: ARRAY<STRUCT<driverId: STRING, lap: STRING, stop: STRING, time: STRING, duration: STRING>>"


def races_schema(*extra: str) -> str:
    """``RaceTable.Races`` with the race header plus ``extra`` fields."""
    fields = ", ".join([RACE_HEADER, *extra])
    return f"RaceTable STRUCT<Races: ARRAY<STRUCT<{fields}>>>"


RESULTS_SCHEMA = races_schema(f"Results: ARRAY<STRUCT<{RESULT}>>")
WEEKEND_SCHEMA = races_schema(WEEKEND)
LAPS_SCHEMA = races_schema(LAPS)
PIT_STOPS_SCHEMA = races_schema(PIT_STOPS)
CALENDAR_SCHEMA = races_schema()
DRIVERS_SCHEMA = f"DriverTable STRUCT<Drivers: ARRAY<STRUCT<{DRIVER}>>>"
CONSTRUCTORS_SCHEMA = f"ConstructorTable STRUCT<Constructors: ARRAY<STRUCT<{CONSTRUCTOR}>>>"
CIRCUITS_SCHEMA = f"CircuitTable STRUCT<Circuits: ARRAY<STRUCT<{CIRCUIT}>>>"
DRIVER_STANDING = f"{STANDING}, Driver: STRUCT<{DRIVER}>"
CONSTRUCTOR_STANDING = f"{STANDING}, Constructor: STRUCT<{CONSTRUCTOR}>"


def _mrdata(body: Column) -> Column:
    return F.from_json(body, "MRData STRING")["MRData"]


def path_fields(url: Column) -> list[Column]:
    """series, season, round and resource parsed from the URL path after ``/api/``."""
    path = F.regexp_extract(url, _PATH, 1)

    def grab(pattern: str, group: int) -> Column:
        return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, group))

    series = F.coalesce(grab(_LAST, 1), grab(_ROUND_RES, 1), grab(_RACE, 1),
                        grab(_SEASON_RES, 1), grab(_SEASON, 1))
    season = F.coalesce(grab(_ROUND_RES, 2), grab(_RACE, 2), grab(_SEASON_RES, 2), grab(_SEASON, 2))
    rnd = F.coalesce(grab(_ROUND_RES, 3), grab(_RACE, 3))
    resource = F.coalesce(F.when(path.rlike(_LAST), F.lit("last_results")), grab(_ROUND_RES, 4),
                          F.when(path.rlike(_RACE), F.lit("race")), grab(_SEASON_RES, 3),
                          F.when(path.rlike(_SEASON), F.lit("season")))
    return [series.alias("series"), read_int(season).alias("season"),
            read_int(rnd).alias("round"), resource.alias("resource")]


def api_rows(responses: DataFrame) -> DataFrame:
    """Responses of the results API only (elevation lookups are excluded)."""
    return responses.filter(F.contains(F.col("url"), F.lit(API_MARKER)))


def of_resource(responses: DataFrame, *resources: str) -> DataFrame:
    """Responses whose URL names one of ``resources``, told before any body is parsed."""
    return api_rows(responses).filter(path_fields(F.col("url"))[3].isin(*resources))


def latest_good(responses: DataFrame) -> DataFrame:
    """Per URL, the latest good response: ``url, fetched_at, mrdata``.

    The reduction is a ``groupBy(url)`` that keeps one body per URL and map task
    before the shuffle; ``MRData`` is taken out of the chosen bodies only.
    """
    good = api_rows(responses).filter(F.col("status") == 200).filter(is_json_object("body", "MRData"))
    return (good.groupBy("url").agg(F.max(F.struct("fetched_at", "body")).alias("w"))
            .select("url", "w.fetched_at", _mrdata(F.col("w.body")).alias("mrdata")))


def payloads(responses: DataFrame) -> DataFrame:
    """Latest good response per URL with its parsed path and page fields."""
    best = latest_good(responses)
    offset = F.get_json_object(F.col("mrdata"), "$.offset")
    total = F.get_json_object(F.col("mrdata"), "$.total")
    return best.select(
        "url", *path_fields(F.col("url")),
        F.coalesce(read_int(offset), F.lit(0)).alias("page_offset"),
        F.coalesce(read_int(total), F.lit(0)).alias("total"),
        "fetched_at", "mrdata")


def rejects(responses: DataFrame) -> DataFrame:
    """Every non-200 or unparseable API response with its URL, status and reason."""
    rows = api_rows(responses).select("url", "status", "fetched_at", "body")
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("http status "), F.col("status").cast("string")))
              .when(~is_json_object("body", "MRData"), F.lit("body is not a JSON object with MRData")))
    return rows.select("url", "status", "fetched_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def parse(df: DataFrame, schema: str) -> Column:
    """The ``mrdata`` text parsed against a narrow resource schema."""
    return F.from_json(df["mrdata"], schema)


def standings_lists(df: DataFrame) -> Column:
    """The standings lists of ``mrdata``, each with its entries still as text."""
    text = parse(df, "StandingsTable STRUCT<StandingsLists: STRING>")["StandingsTable"]["StandingsLists"]
    return one_or_many(text, "season: STRING, round: STRING, DriverStandings: STRING, "
                             "ConstructorStandings: STRING")


def one_or_many(text: Column, fields: str) -> Column:
    """JSON text as an array of objects; a lone object becomes an array of one."""
    return F.from_json(text, f"array<struct<{fields}>>")
