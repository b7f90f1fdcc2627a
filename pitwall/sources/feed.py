"""Topic messages: ``(topic, partition, offset, timestamp, value)`` with JSON values.

Result messages carry one race object or an array of them; standings messages
one round each. Absent values are the text ``N/A``. A value that does not parse
is set aside as a reject rather than failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import read_bigint, read_date, read_double, read_int
from pitwall.functions.cleaning import FEED_NULL, blank_to_null, is_json_array, is_json_object
from pitwall.sources.api import one_or_many

RESULTS_TOPIC = "race_results_topic"
DRIVER_STANDINGS_TOPIC = "driver_standings_topic"
CONSTRUCTOR_STANDINGS_TOPIC = "constructor_standings_topic"
TOPICS = [DRIVER_STANDINGS_TOPIC, CONSTRUCTOR_STANDINGS_TOPIC, RESULTS_TOPIC]

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"

_DRIVER = "driverId: STRING, givenName: STRING, familyName: STRING, dateOfBirth: STRING, nationality: STRING"
_RESULT = (f"positionText: STRING, points: STRING, driver: STRUCT<{_DRIVER}>, "
           "constructor: STRUCT<name: STRING, nationality: STRING>, grid: STRING, laps: STRING, "
           "status: STRING, time: STRING, "
           "fastestLap: STRUCT<rank: STRING, lap: STRING, time: STRING, speed: STRING>, "
           "averageLapSpeed: STRING, totalPitStopDuration: STRING")
RACE_MESSAGE = (
    "struct<season: STRING, round: STRING, raceName: STRING, date: STRING, time: STRING, "
    "circuit: STRUCT<circuitName: STRING, location: STRUCT<lat: STRING, long: STRING, "
    f"locality: STRING, country: STRING>>, results: ARRAY<STRUCT<{_RESULT}>>>")
_STANDING = "position: STRING, positionText: STRING, points: STRING, wins: STRING"
# Entries are read apart, since a message with one entry may hold it without a list.
STANDINGS_MESSAGE = "struct<season: STRING, round: STRING, driver_standings: STRING, constructor_standings: STRING>"
_DRIVER_STANDING = f"{_STANDING}, driver: STRUCT<{_DRIVER}>"
_CONSTRUCTOR_STANDING = f"{_STANDING}, constructor: STRUCT<constructorId: STRING, name: STRING, nationality: STRING>"


def na(c: Column) -> Column:
    """The feed's ``N/A`` placeholder as null."""
    return blank_to_null(c, (FEED_NULL,))


def race_time(c: Column) -> Column:
    t = F.regexp_replace(na(c), "Z$", "")
    return F.when(t != "", t)


def parsed_results(messages: DataFrame) -> DataFrame:
    """Result messages with ``races``: the value as an array (a lone object becomes one)."""
    rows = messages.filter(F.col("topic") == RESULTS_TOPIC)
    return rows.withColumn("races", F.when(
        is_json_object("value") | is_json_array("value"), F.from_json("value", f"array<{RACE_MESSAGE}>")))


def parsed_standings(messages: DataFrame) -> DataFrame:
    rows = messages.filter(F.col("topic").isin(DRIVER_STANDINGS_TOPIC, CONSTRUCTOR_STANDINGS_TOPIC))
    return rows.withColumn("s", F.when(
        is_json_object("value"), F.from_json("value", STANDINGS_MESSAGE)))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages on the three topics whose value does not parse as JSON of their shape."""
    results = parsed_results(messages).filter(F.col("races").isNull()).select(
        "topic", "partition", "offset", "value")
    standings = parsed_standings(messages).filter(F.col("s").isNull()).select(
        "topic", "partition", "offset", "value")
    return results.unionByName(standings).withColumn("reason", F.lit("value does not parse"))


def race_rows(messages: DataFrame) -> DataFrame:
    """One row per race object of the valid result messages, with its header."""
    p = parsed_results(messages).filter(F.col("races").isNotNull())
    races = p.select("partition", "offset", "timestamp",
                     F.posexplode("races").alias("race_pos", "r"))
    r = F.col("r")
    loc = r["circuit"]["location"]
    return races.select(
        "partition", "offset", "timestamp", (F.col("race_pos") + 1).alias("race_index"),
        read_int(na(r["season"])).alias("season"), read_int(na(r["round"])).alias("round"),
        na(r["raceName"]).alias("raceName"), read_date(na(r["date"])).alias("date"),
        race_time(r["time"]).alias("time"),
        r["circuit"].isNotNull().alias("has_circuit"),
        na(r["circuit"]["circuitName"]).alias("circuitName"),
        read_double(na(loc["lat"])).alias("lat"), read_double(na(loc["long"])).alias("lng"),
        na(loc["locality"]).alias("locality"), na(loc["country"]).alias("country"),
        r["results"].alias("results"))


RESULT_MESSAGE_COLUMNS = [
    "partition", "offset", "race_index", "result_index", "season", "round", "raceName", "date",
    "time", "circuitName", "lat", "lng", "locality", "country", "positionText", "points", "grid",
    "laps", "status", "driverRef", "givenName", "familyName", "dateOfBirth", "nationality",
    "constructorName", "constructorNationality", "duration_ms", "fastestLapRank", "fastestLap",
    "fastestLapTime", "fastestLapSpeed", "averageLapSpeed", "totalPitStopDuration",
]


def result_rows(messages: DataFrame, keep_flags: bool = False) -> DataFrame:
    """One typed row per result; a race with no results keeps one row of null results."""
    races = race_rows(messages)
    exploded = races.select("*", F.posexplode_outer("results").alias("res_pos", "x")).drop("results")
    x = F.col("x")
    out = exploded.select(
        "partition", "offset", "race_index",
        (F.col("res_pos") + 1).alias("result_index"),
        "season", "round", "raceName", "date", "time", "circuitName", "lat", "lng", "locality",
        "country",
        na(x["positionText"]).alias("positionText"), read_double(na(x["points"])).alias("points"),
        read_int(na(x["grid"])).alias("grid"), read_int(na(x["laps"])).alias("laps"),
        na(x["status"]).alias("status"),
        na(x["driver"]["driverId"]).alias("driverRef"),
        na(x["driver"]["givenName"]).alias("givenName"),
        na(x["driver"]["familyName"]).alias("familyName"),
        read_date(na(x["driver"]["dateOfBirth"])).alias("dateOfBirth"),
        na(x["driver"]["nationality"]).alias("nationality"),
        na(x["constructor"]["name"]).alias("constructorName"),
        na(x["constructor"]["nationality"]).alias("constructorNationality"),
        read_bigint(na(x["time"])).alias("duration_ms"),
        read_int(na(x["fastestLap"]["rank"])).alias("fastestLapRank"),
        read_int(na(x["fastestLap"]["lap"])).alias("fastestLap"),
        na(x["fastestLap"]["time"]).alias("fastestLapTime"),
        read_double(na(x["fastestLap"]["speed"])).alias("fastestLapSpeed"),
        read_double(na(x["averageLapSpeed"])).alias("averageLapSpeed"),
        read_bigint(na(x["totalPitStopDuration"])).alias("totalPitStopDuration"),
        "has_circuit", "timestamp")
    if keep_flags:
        return out
    return out.select(*RESULT_MESSAGE_COLUMNS)


STANDINGS_COLUMNS = ["topic", "partition", "offset", "entry_index", "season", "round", "position",
                     "positionText", "points", "wins", "entity_ref", "name", "surname", "dob",
                     "nationality"]


def _entry(e: Column, ref: Column, name: Column, surname: Column, dob: Column,
           nationality: Column) -> Column:
    return F.struct(e["position"].alias("position"), e["positionText"].alias("positionText"),
                    e["points"].alias("points"), e["wins"].alias("wins"), ref.alias("ref"),
                    name.alias("name"), surname.alias("surname"), dob.alias("dob"),
                    nationality.alias("nationality"))


def standings_rows(messages: DataFrame) -> DataFrame:
    """One typed row per standings entry of both standings topics.

    Driver and constructor entries are mapped to one entry shape with
    ``transform`` so both topics flatten in the same pass.
    """
    p = parsed_standings(messages).filter(F.col("s").isNotNull())
    none = F.lit(None).cast("string")
    drivers = F.transform(one_or_many(F.col("s.driver_standings"), _DRIVER_STANDING), lambda e: _entry(
        e, e["driver"]["driverId"], e["driver"]["givenName"], e["driver"]["familyName"],
        e["driver"]["dateOfBirth"], e["driver"]["nationality"]))
    constructors = F.transform(one_or_many(F.col("s.constructor_standings"), _CONSTRUCTOR_STANDING), lambda e: _entry(
        e, e["constructor"]["constructorId"], e["constructor"]["name"], none, none,
        e["constructor"]["nationality"]))
    entries = p.select(
        "topic", "partition", "offset", "timestamp", F.col("s.season").alias("season"),
        F.col("s.round").alias("round"),
        F.posexplode(F.when(F.col("topic") == DRIVER_STANDINGS_TOPIC, drivers)
                     .otherwise(constructors)).alias("pos", "e"))
    e = F.col("e")
    return entries.select(
        "topic", "partition", "offset", (F.col("pos") + 1).alias("entry_index"),
        read_int(na(F.col("season"))).alias("season"), read_int(na(F.col("round"))).alias("round"),
        read_int(na(e["position"])).alias("position"), na(e["positionText"]).alias("positionText"),
        read_double(na(e["points"])).alias("points"), read_int(na(e["wins"])).alias("wins"),
        na(e["ref"]).alias("entity_ref"), na(e["name"]).alias("name"),
        na(e["surname"]).alias("surname"), read_date(na(e["dob"])).alias("dob"),
        na(e["nationality"]).alias("nationality"), "timestamp")
