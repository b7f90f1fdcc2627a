"""Lap charts of races and the lap records of circuits, from the wide results extract.

The extract repeats a lap for each pit stop of its result, so laps are told apart by race, driver
and lap number before anything is added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.sources.extract import typed_extract
from pitwall.sources.tables import read_table


def lap_chart(extract: DataFrame) -> DataFrame:
    """Every driver's lap time, time so far, position and gaps after each lap of a race.

    If a lap has several times, the one on the earliest line counts. Once a driver's lap is
    missing, the time so far, the position and the gaps are null. Drivers with equal times share a position.
    """
    driver = ["raceId", "driverId"]
    laps = typed_extract(extract).where("lap >= 1").select(
        *driver, "lap", "line_no", F.col("milliseconds_laptimes").alias("ms")).dropna(subset=[*driver, "ms"])
    laps = laps.groupBy(*driver, "lap").agg(F.min(F.struct("line_no", "ms"))["ms"].alias("lap_ms"))
    so_far = Window.partitionBy(*driver).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laps = laps.withColumn("elapsed_ms", F.when(F.count("*").over(so_far) == F.col("lap"), F.sum("lap_ms").over(so_far)))
    field = Window.partitionBy("raceId", "lap")
    order = field.orderBy(F.col("elapsed_ms").asc_nulls_last())
    ahead = F.max("elapsed_ms").over(order.rangeBetween(Window.unboundedPreceding, -1))
    return laps.select(
        *driver, "lap", "lap_ms", "elapsed_ms",
        F.when(F.col("elapsed_ms").isNotNull(), F.rank().over(order)).alias("position"),
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(field)).alias("gap_to_leader_ms"),
        (F.col("elapsed_ms") - ahead).alias("gap_ahead_ms"))


def lap_records(extract: DataFrame) -> DataFrame:
    """Each lap that was faster than all on earlier dates at its circuit, and how long it stood.

    A circuit's first date always counts, an equalled record does not. Of equally fast laps on one
    date, that with the lowest lap number counts, then race, then driver.
    """
    who = ["lap", "raceId", "driverId"]
    laps = typed_extract(extract).where("milliseconds_laptimes > 0").select(
        "circuitId", "date", F.col("milliseconds_laptimes").alias("lap_ms"), *who).dropna()
    best = laps.groupBy("circuitId", "date").agg(F.min(F.struct("lap_ms", *who)).alias("best"))
    dates = Window.partitionBy("circuitId").orderBy("date")
    before = F.min("best.lap_ms").over(dates.rowsBetween(Window.unboundedPreceding, -1))
    records = best.select("circuitId", "date", "best.*", before.alias("before")).where("before IS NULL OR lap_ms < before")
    return records.select("circuitId", "date", "lap_ms", "raceId", "driverId", "lap", (F.col("before") - F.col("lap_ms")).alias("gain_ms"),
                          F.datediff(F.lead("date").over(dates), "date").alias("days_stood"))


def race_lap_chart(spark: SparkSession, folder: str) -> DataFrame:
    return lap_chart(read_table(spark, folder, "race_extract"))


def lap_record_history(spark: SparkSession, folder: str) -> DataFrame:
    return lap_records(read_table(spark, folder, "race_extract"))
