"""The wide results extract: one row per result x lap x pit stop.

Every column is text exactly as the file holds it; ``line_no`` orders the rows.
``typed_extract`` gives each column its warehouse type; ``kept_rows`` applies the
pit-stop outlier guard that runs before every batch table is built.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import (blank_to_null, read_bigint, read_date, read_double, read_int,
                               strip_quotes)

# Target type of each extract column, in file order.
EXTRACT_TYPES: list[tuple[str, str]] = [
    ("line_no", "bigint"), ("resultId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"),
    ("constructorId", "bigint"), ("grid", "int"), ("positionText", "string"),
    ("points", "double"), ("laps", "int"), ("milliseconds", "bigint"), ("fastestLap", "int"),
    ("rank", "int"), ("fastestLapTime", "string"), ("fastestLapSpeed", "double"),
    ("statusId", "bigint"), ("year", "int"), ("round", "int"), ("circuitId", "bigint"),
    ("name_x", "string"), ("date", "date"), ("time_races", "string"),
    ("fp1_date", "date"), ("fp1_time", "string"), ("fp2_date", "date"), ("fp2_time", "string"),
    ("fp3_date", "date"), ("fp3_time", "string"), ("quali_date", "date"),
    ("quali_time", "string"), ("sprint_date", "date"), ("sprint_time", "string"),
    ("name_y", "string"), ("location", "string"), ("country", "string"), ("lat", "double"),
    ("lng", "double"), ("alt", "int"), ("forename", "string"), ("surname", "string"),
    ("dob", "date"), ("nationality", "string"), ("name", "string"),
    ("nationality_constructors", "string"), ("status", "string"), ("lap", "int"),
    ("milliseconds_laptimes", "bigint"), ("time_laptimes", "string"), ("stop", "int"),
    ("milliseconds_pitstops", "bigint"), ("driverStandingsId", "bigint"),
    ("points_driverstandings", "double"), ("position_driverstandings", "int"), ("wins", "int"),
    ("constructorStandingsId", "bigint"), ("points_constructorstandings", "double"),
    ("position_constructorstandings", "int"), ("wins_constructorstandings", "int"),
]

PIT_LIMIT_MS = 999999


def _file_columns(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Files by the column names in their header line; only that line is read."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = pool.map(lambda file: tuple(spark.read.csv(file, header=True, escape='"').columns), files)
        groups: dict[tuple[str, ...], list[str]] = {}
        for file, columns in zip(files, headers):
            groups.setdefault(columns, []).append(file)
    return groups


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """The extract straight from its headed CSV files, every column as text.

    A quoted field may hold commas, doubled quotes and line breaks. Values stay as written, also
    ``\\N`` (sessions tell it apart from an empty field); only an empty field is null. Columns are
    found by name, so each file may order them in its own way; one that no file has is left out.

    ``line_no`` counts the records of all files from 1, in the order of the file names. Since a
    record can span lines, one task reads a whole file, in order; large extracts should come as many
    files. The numbers need one row per file to be put together: its count of records.
    """
    parts = []
    for columns, files in _file_columns(spark, spark.read.text(path).inputFiles()).items():
        schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
        raw = spark.read.schema(schema).csv(files, header=True, multiLine=True, escape='"', nullValue="", emptyValue="")
        parts.append(raw.select(*[f"`{c}`" for c, _ in EXTRACT_TYPES if c in columns and c != "line_no"],
                                F.col("_metadata.file_path").alias("__file"),
                                F.monotonically_increasing_id().alias("__at")))
    records = reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), parts)
    # Ids rise by one from record to record of a file, whichever task reads it.
    sizes = records.groupBy("__file").agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    earlier = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__file", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return records.join(F.broadcast(starts), "__file").select(
        (F.col("__at") + F.col("__shift")).alias("line_no"), *[c for c in records.columns if not c.startswith("__")])


def typed_value(name: str, kind: str, c: Column | None = None) -> Column:
    """One extract column in its target type; missing markers and bad text are null."""
    c = blank_to_null(F.col(name) if c is None else c)
    if kind == "string":
        return c
    if kind == "date":
        return read_date(c)
    if name == "line_no":
        return F.col(name).cast("bigint")
    c = strip_quotes(c)
    if kind == "bigint":
        return read_bigint(c)
    if kind == "int":
        return read_int(c)
    return read_double(c)


def typed_extract(extract: DataFrame) -> DataFrame:
    """Every extract row with each column cast to its target type.

    Spark would make one method of all columns, too long for the JVM to compile. It splits the work
    if a column goes through an array function, so the line number does.
    """
    columns = {n: typed_value(n, k) for n, k in EXTRACT_TYPES}
    columns["line_no"] = F.get(F.transform(F.array(columns["line_no"]), lambda number: number), F.lit(0))
    return extract.select(*[c.alias(n) for n, c in columns.items()])


def pit_ms(extract_col: str = "milliseconds_pitstops") -> Column:
    """The pit-stop duration read as a number, quotes removed."""
    return read_double(strip_quotes(blank_to_null(F.col(extract_col))))


def kept_rows(extract: DataFrame, limit: int = PIT_LIMIT_MS) -> DataFrame:
    """Rows whose pit-stop duration reads as a number of at most ``limit`` ms.

    A missing or non-numeric duration drops the row too: the guard runs before
    every batch table, so a result without any stop feeds none of them.

    Every table of a rebuild reads the extract through this guard, so plain whole numbers take a
    cheap cast; only other texts pay for the full reading.
    """
    text = F.col("milliseconds_pitstops")
    whole = text.try_cast("bigint")
    plain = F.when(whole.cast("string") == text, whole <= F.lit(limit))
    return extract.filter(F.coalesce(plain, pit_ms() <= F.lit(limit)))
