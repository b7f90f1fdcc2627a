"""Named Parquet tables under one folder.

Known tables are read with their declared schema, so Spark does not launch a job
to read file footers just to infer it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_EXTRACT_TEXT = [
    "resultId", "raceId", "driverId", "constructorId", "grid", "positionText", "points", "laps",
    "milliseconds", "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed", "statusId", "year",
    "round", "circuitId", "name_x", "date", "time_races", "fp1_date", "fp1_time", "fp2_date",
    "fp2_time", "fp3_date", "fp3_time", "quali_date", "quali_time", "sprint_date", "sprint_time",
    "name_y", "location", "country", "lat", "lng", "alt", "forename", "surname", "dob",
    "nationality", "name", "nationality_constructors", "status", "lap", "milliseconds_laptimes",
    "time_laptimes", "stop", "milliseconds_pitstops", "driverStandingsId", "points_driverstandings",
    "position_driverstandings", "wins", "constructorStandingsId", "points_constructorstandings",
    "position_constructorstandings", "wins_constructorstandings",
]

INPUT_SCHEMAS: dict[str, str] = {
    "race_extract": "line_no bigint, " + ", ".join(f"`{c}` string" for c in _EXTRACT_TEXT),
    "api_responses": "url string, status int, fetched_at timestamp, body string",
    "feed_messages": "topic string, partition int, offset bigint, timestamp timestamp, value string",
}


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    schema = schema or INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))
