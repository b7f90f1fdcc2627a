"""Batch star-schema builders over the wide extract.

Each builder takes the extract after :func:`kept_rows` and returns one warehouse
table plus ``first_line``, the smallest ``line_no`` the row came from, which the
rebuild uses to keep the earliest row when two rows share a primary key.

Plan shape: every builder prunes the extract to its own columns (so the Parquet
scan reads only those) and reduces with ``groupBy``, which aggregates partially on
the map side before the shuffle. Facts reduce to result grain before they join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pitwall.functions.cleaning import try_cast

from pitwall.functions import (blank_to_null, clock_ms, contains_marker_to_null, read_bigint,
                               read_date, read_double, read_int, round_half_away,
                               round_half_even, strip_quotes)
from pitwall.operators.ids import dense_ids

FIRST_LINE = "first_line"

SESSION_TYPES = ["fp1", "fp2", "fp3", "quali", "sprint"]


def _text(name: str) -> Column:
    return blank_to_null(F.col(name))


def _num(name: str) -> Column:
    return strip_quotes(_text(name))


def read_key(name: str) -> Column:
    """An extract id column read as a bigint key (null when missing or unreadable)."""
    return read_bigint(_num(name))


def read_whole_int(c: Column) -> Column:
    """An int only when the text is a whole number ('7' or '7.0'); otherwise null."""
    dec = try_cast(c, "decimal(38,18)")
    return F.when(dec == F.floor(dec), try_cast(dec, "int"))


def distinct_texts(kept: DataFrame, *columns: str) -> DataFrame:
    """The distinct texts of some columns, each with the smallest ``line_no`` it stands in.

    The extract repeats them once per lap and stop; without the repeats, the costly reading
    of numbers and dates runs on few rows.
    """
    return kept.groupBy(*columns).agg(F.min("line_no").alias("line_no"))


def distinct_with_first_line(df: DataFrame) -> DataFrame:
    """Distinct rows (nulls equal) with the smallest ``line_no`` of each."""
    cols = [c for c in df.columns if c != "line_no"]
    return df.groupBy(*cols).agg(F.min("line_no").alias(FIRST_LINE))


def driver_rows(kept: DataFrame) -> DataFrame:
    texts = distinct_texts(kept, "driverId", "forename", "surname", "dob", "nationality")
    return (texts.select(
        "line_no",
        read_bigint(_num("driverId")).alias("driverId"),
        _text("forename").alias("name"),
        _text("surname").alias("surname"),
        read_date(_text("dob")).alias("dob"),
        _text("nationality").alias("nationality")))


def constructor_rows(kept: DataFrame) -> DataFrame:
    texts = distinct_texts(kept, "constructorId", "name", "nationality_constructors")
    return (texts.select(
        "line_no",
        read_bigint(_num("constructorId")).alias("constructorId"),
        _text("name").alias("name"),
        _text("nationality_constructors").alias("nationality")))


def circuit_rows(kept: DataFrame) -> DataFrame:
    columns = ["circuitId", "name_y", "lat", "lng", "alt"]
    cell = {c: contains_marker_to_null(F.col(c)) for c in columns}
    return (distinct_texts(kept, *columns).select(
        "line_no",
        read_bigint(strip_quotes(cell["circuitId"])).alias("circuitId"),
        cell["name_y"].alias("name"),
        read_double(strip_quotes(cell["lat"])).alias("lat"),
        read_double(strip_quotes(cell["lng"])).alias("lng"),
        read_whole_int(strip_quotes(cell["alt"])).alias("alt")))


def race_rows(kept: DataFrame) -> DataFrame:
    texts = distinct_texts(kept, "raceId", "name_x", "round", "time_races", "date")
    return (texts.select(
        "line_no",
        read_bigint(_num("raceId")).alias("raceId"),
        _text("name_x").alias("name"),
        read_int(_num("round")).alias("round"),
        _text("time_races").alias("time"),
        read_date(_text("date")).alias("date")))


def status_rows(kept: DataFrame) -> DataFrame:
    texts = distinct_texts(kept, "statusId", "status")
    return (texts.select(
        "line_no",
        read_bigint(_num("statusId")).alias("statusId"),
        _text("status").alias("status")))


def dim_location(kept: DataFrame) -> DataFrame:
    """Distinct (location, country) numbered from 0 by first appearance in the file."""
    pairs = distinct_with_first_line(kept.select(
        "line_no", _text("location").alias("location"), _text("country").alias("country")))
    numbered = dense_ids(pairs, [FIRST_LINE], "locationId", start=0)
    return numbered.select("locationId", "location", "country", FIRST_LINE)


def dim_session(kept: DataFrame) -> DataFrame:
    """Unpivot the five weekend sessions into rows numbered by type, then first line.

    A pair whose date or time field is empty is dropped before ``\\N`` is read as
    null, so a ``\\N`` pair survives as a row of nulls. One ``inline`` over an
    array of structs unpivots all five types in a single pass over the scan.
    """
    pairs = F.array(*[
        F.struct(F.lit(i).alias("type_rank"), F.lit(t).alias("sessionType"),
                 F.col(f"{t}_date").alias("d"), F.col(f"{t}_time").alias("t"))
        for i, t in enumerate(SESSION_TYPES)])
    texts = distinct_texts(kept, "raceId", *[f"{t}_{part}" for t in SESSION_TYPES for part in ("date", "time")])
    unpivoted = texts.select("line_no", "raceId", F.inline(pairs)).filter(
        F.col("d").isNotNull() & (F.col("d") != "") & F.col("t").isNotNull() & (F.col("t") != ""))
    typed = unpivoted.select(
        "line_no", "type_rank",
        read_bigint(_num("raceId")).alias("raceId"),
        "sessionType",
        read_date(blank_to_null(F.col("d"))).alias("sessionDate"),
        blank_to_null(F.col("t")).alias("sessionTime"))
    distinct = distinct_with_first_line(typed)
    numbered = dense_ids(distinct, ["type_rank", FIRST_LINE], "sessionId", start=0)
    return numbered.select("sessionId", "raceId", "sessionType", "sessionDate", "sessionTime",
                           FIRST_LINE)


def _standing(kept: DataFrame, prefix: str, entity: str, suffix: str, wins: str) -> DataFrame:
    texts = distinct_texts(kept, f"{prefix}StandingsId", "raceId", entity, f"points_{suffix}",
                           f"position_{suffix}", wins)
    return (texts.select(
        "line_no",
        read_bigint(_num(f"{prefix}StandingsId")).alias(f"{prefix}StandingId"),
        read_bigint(_num("raceId")).alias("raceId"),
        read_bigint(_num(entity)).alias(entity),
        read_double(_num(f"points_{suffix}")).alias("points"),
        read_whole_int(_num(f"position_{suffix}")).alias("position"),
        read_whole_int(_num(wins)).alias("wins")))


def driver_standing_rows(kept: DataFrame) -> DataFrame:
    return _standing(kept, "driver", "driverId", "driverstandings", "wins")


def constructor_standing_rows(kept: DataFrame) -> DataFrame:
    return _standing(kept, "constructor", "constructorId", "constructorstandings",
                     "wins_constructorstandings")


def first_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Per primary key, the row from the smallest ``line_no``.

    The extract repeats each row once per lap and stop. Those repeats go first, in a hash
    aggregation, so that only distinct rows are sorted by key.
    """
    others = [c for c in rows.columns if c not in (key, "line_no")]
    return (distinct_with_first_line(rows).groupBy(key)
            .agg(F.min_by(F.struct(*others), F.col(FIRST_LINE)).alias("__r"))
            .select(key, *[F.col(f"__r.{c}").alias(c) for c in others]))


def dim_driver(kept: DataFrame) -> DataFrame:
    return distinct_with_first_line(driver_rows(kept))


def dim_constructor(kept: DataFrame) -> DataFrame:
    return distinct_with_first_line(constructor_rows(kept))


def dim_circuit(kept: DataFrame) -> DataFrame:
    return distinct_with_first_line(circuit_rows(kept))


def dim_race(kept: DataFrame) -> DataFrame:
    return distinct_with_first_line(race_rows(kept))


def dim_status(kept: DataFrame) -> DataFrame:
    return distinct_with_first_line(status_rows(kept))


def fact_driver_standing(kept: DataFrame) -> DataFrame:
    return distinct_with_first_line(driver_standing_rows(kept))


def fact_constructor_standing(kept: DataFrame) -> DataFrame:
    return distinct_with_first_line(constructor_standing_rows(kept))


def lap_pit_totals(kept: DataFrame) -> DataFrame:
    """Per (raceId, driverId): total lap time and total pit time, fan-out safe.

    The extract repeats each lap once per pit stop and each stop once per lap, so
    laps are summed over distinct (lap, milliseconds) pairs and stops over
    distinct durations (two equally long stops count once). Laps and stops share
    one distinct set of rows, which is cut down on the map side and can spill, so a
    race and driver with any number of rows never has to fit in memory.
    """
    texts = kept.select("raceId", "driverId", F.inline(F.array(
        F.struct(F.lit(True).alias("is_lap"), F.col("lap"), F.col("milliseconds_laptimes").alias("ms")),
        F.struct(F.lit(False).alias("is_lap"), F.lit(None).cast("string").alias("lap"),
                 F.col("milliseconds_pitstops").alias("ms"))))).distinct()
    rows = texts.select(read_bigint(_num("raceId")).alias("raceId"), read_bigint(_num("driverId")).alias("driverId"),
                        "is_lap", read_int(_num("lap")).alias("lap"), read_bigint(_num("ms")).alias("ms"))
    return rows.distinct().groupBy("raceId", "driverId").agg(
        F.coalesce(F.sum(F.when(F.col("is_lap"), F.col("ms"))), F.lit(0)).cast("bigint").alias("total_lap_ms"),
        F.sum(F.when(~F.col("is_lap"), F.col("ms"))).alias("pit_total_ms"))


RESULT_COLUMNS = [
    "resultId", "raceId", "driverId", "constructorId", "circuitId", "locationId", "statusId",
    "startPosition", "endPosition", "rank", "points", "laps", "duration", "fastestLap",
    "fastestLapTime", "fastestLapSpeed", "averageLapTime", "pitStopDurationTotal",
]


def fact_race_results(kept: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per result with location key, lap and pit totals and average lap time.

    Results lacking a duration or any fastest-lap text are left out. Attributes
    come from the result's earliest line. Both inputs are reduced before they
    meet: totals to (race, driver) grain, attributes to result grain.
    """
    required = ["milliseconds", "fastestLap", "fastestLapTime", "fastestLapSpeed"]
    candidates = kept
    for c in required:
        candidates = candidates.filter(_text(c).isNotNull())
    texts = distinct_texts(candidates, "resultId", "raceId", "driverId", "constructorId", "circuitId", "location",
                           "country", "statusId", "grid", "positionText", "rank", "points", "laps", "milliseconds",
                           "fastestLap", "fastestLapTime", "fastestLapSpeed")
    attrs = texts.select(
        "line_no",
        read_bigint(_num("resultId")).alias("resultId"),
        read_bigint(_num("raceId")).alias("raceId"),
        read_bigint(_num("driverId")).alias("driverId"),
        read_bigint(_num("constructorId")).alias("constructorId"),
        read_bigint(_num("circuitId")).alias("circuitId"),
        _text("location").alias("location"),
        _text("country").alias("country"),
        read_bigint(_num("statusId")).alias("statusId"),
        read_int(_num("grid")).alias("startPosition"),
        _text("positionText").alias("endPosition"),
        read_int(_num("rank")).alias("rank"),
        round_half_away(F.coalesce(read_double(_num("points")), F.lit(0.0))).cast("int")
        .alias("points"),
        read_int(_num("laps")).alias("laps"),
        read_bigint(_num("milliseconds")).alias("duration"),
        read_int(_num("fastestLap")).alias("fastestLap"),
        clock_ms(_text("fastestLapTime")).alias("fastestLapTime"),
        read_double(_num("fastestLapSpeed")).alias("fastestLapSpeed"))
    per_result = first_row_per_key(attrs, "resultId")
    totals = lap_pit_totals(kept)
    loc = locations.select("locationId", "location", "country")
    joined = (per_result
              .join(totals, (per_result.raceId.eqNullSafe(totals.raceId))
                    & (per_result.driverId.eqNullSafe(totals.driverId)), "left")
              .drop(totals.raceId).drop(totals.driverId)
              .join(loc, per_result.location.eqNullSafe(loc.location)
                    & per_result.country.eqNullSafe(loc.country), "left"))
    average = F.when((F.col("laps").isNull()) | (F.col("laps") == 0), F.lit(None).cast("double")) \
        .otherwise(round_half_even(F.coalesce(F.col("total_lap_ms"), F.lit(0)) / F.col("laps"), 3))
    return joined.select(
        *[c for c in RESULT_COLUMNS[:5]], "locationId", *RESULT_COLUMNS[6:16],
        average.alias("averageLapTime"),
        F.col("pit_total_ms").cast("bigint").alias("pitStopDurationTotal"))


def lap_times(extract: DataFrame) -> DataFrame:
    """Per extract row: lap time and fastest-lap time in ms (``M:SS.fff`` only)."""
    return extract.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        clock_ms(_text("time_laptimes")).alias("lap_ms"),
        clock_ms(_text("fastestLapTime")).alias("fastest_lap_ms"))


def pit_outliers_removed(kept: DataFrame) -> DataFrame:
    """The kept rows with their key and pit-stop columns, text unchanged."""
    return kept.select(F.col("line_no").cast("bigint").alias("line_no"), "resultId", "raceId",
                       "driverId", "lap", "stop", "milliseconds_pitstops")
