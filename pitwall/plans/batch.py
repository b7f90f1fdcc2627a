"""Batch jobs over the wide extract: typed reads, the ten star-schema tables and
the daily full rebuild. Each job takes the folder that holds the input tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import star
from pitwall.session import shared_dir
from pitwall.sources.extract import kept_rows, typed_extract
from pitwall.sources.tables import read_table
from pitwall.sources.warehouse import BATCH_NAMES, STORED_TABLES, State, Warehouse, audit, conform, write_tables


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "race_extract")


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return kept_rows(_extract(spark, folder))


def _drop_first_line(df: DataFrame) -> DataFrame:
    return df.drop(star.FIRST_LINE)


def extract_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract row with each column cast to its type; markers and bad text are null."""
    return typed_extract(_extract(spark, folder))


def extract_pit_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows that pass the pit-stop outlier guard, key and pit columns as text."""
    return star.pit_outliers_removed(_kept(spark, folder))


def lap_time_to_ms(spark: SparkSession, folder: str) -> DataFrame:
    """Lap and fastest-lap times of every extract row in milliseconds."""
    return star.lap_times(_extract(spark, folder))


def extract_lap_pit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total lap time and total pit time per race and driver."""
    return star.lap_pit_totals(_kept(spark, folder))


def dim_driver_build(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_first_line(star.dim_driver(_kept(spark, folder)))


def dim_constructor_build(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_first_line(star.dim_constructor(_kept(spark, folder)))


def dim_circuit_build(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_first_line(star.dim_circuit(_kept(spark, folder)))


def dim_race_build(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_first_line(star.dim_race(_kept(spark, folder)))


def dim_location_build(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_first_line(star.dim_location(_kept(spark, folder)))


def dim_status_build(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_first_line(star.dim_status(_kept(spark, folder)))


def dim_session_build(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_first_line(star.dim_session(_kept(spark, folder)))


def fact_driver_standing_build(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_first_line(star.fact_driver_standing(_kept(spark, folder)))


def fact_constructor_standing_build(spark: SparkSession, folder: str) -> DataFrame:
    return _drop_first_line(star.fact_constructor_standing(_kept(spark, folder)))


def fact_race_results_build(spark: SparkSession, folder: str) -> DataFrame:
    kept = _kept(spark, folder)
    return star.fact_race_results(kept, star.dim_location(kept))


def build_dimensions(kept: DataFrame) -> dict[str, DataFrame]:
    """The seven dimensions and two standings facts under their stored names.

    When two rows share a primary key the one from the earliest line is kept.
    """
    keyed_rows = {
        "wh_drivers": star.driver_rows(kept),
        "wh_constructors": star.constructor_rows(kept),
        "wh_circuits": star.circuit_rows(kept),
        "wh_races": star.race_rows(kept),
        "wh_statuses": star.status_rows(kept),
        "wh_driver_standings": star.driver_standing_rows(kept),
        "wh_constructor_standings": star.constructor_standing_rows(kept),
    }
    out = {t: conform(star.first_row_per_key(rows.filter(F.col(STORED_TABLES[t][0]).isNotNull()),
                                             STORED_TABLES[t][0]), t)
           for t, rows in keyed_rows.items()}
    out["wh_locations"] = conform(star.dim_location(kept), "wh_locations")
    out["wh_sessions"] = conform(star.dim_session(kept), "wh_sessions")
    return out


def build_results(kept: DataFrame, locations: DataFrame) -> DataFrame:
    """The results fact, keyed against an already built location dimension."""
    fact = star.fact_race_results(kept, locations).filter(F.col("resultId").isNotNull())
    return conform(fact, "wh_race_results")


# Extract column that carries each stored table's primary key.
KEY_SOURCES = {
    "wh_drivers": "driverId", "wh_constructors": "constructorId", "wh_circuits": "circuitId",
    "wh_races": "raceId", "wh_statuses": "statusId", "wh_driver_standings": "driverStandingsId",
    "wh_constructor_standings": "constructorStandingsId", "wh_race_results": "resultId",
}


def keyless_lines(kept: DataFrame) -> DataFrame:
    """Kept extract lines whose primary key for a table is missing or unreadable.

    Such rows cannot be stored under a key; they are reported instead of being
    loaded. One pass over the extract covers every table. Lines whose keys are all plain
    whole numbers are passed over first, by a cheap cast.
    """
    doubtful = reduce(Column.__or__, (F.col(src).try_cast("bigint").isNull() for src in KEY_SOURCES.values()))
    flags = F.array(*[F.when(star.read_key(src).isNull(), F.lit(table))
                      for table, src in KEY_SOURCES.items()])
    return kept.filter(doubtful).select(F.col("line_no").cast("bigint").alias("line_no"),
                                        F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("table_name"))


def warehouse_batch_rebuild(spark: SparkSession, folder: str, warehouse_dir: str | None = None,
                            extract: DataFrame | None = None) -> DataFrame:
    """Rebuild the whole warehouse from the extract and publish it.

    The extract is the table in ``folder``, or ``extract``, such as what
    :func:`pitwall.sources.extract.read_extract_csv` reads from the project's CSV files.

    Dimensions are written first (as concurrent jobs, they are independent), then
    the facts, to a fresh folder; the tables are audited there, and put in force by
    the state written last, which also clears the scrape high-water mark so the next
    scrape is a full one. A failed audit publishes nothing. Returns one row per table
    with its row count.
    """
    warehouse = Warehouse(spark, warehouse_dir or os.path.join(shared_dir(spark), "warehouse"), folder)
    version = warehouse.new_folder()
    kept = kept_rows(extract) if extract is not None else _kept(spark, folder)
    built = build_dimensions(kept)
    facts = ("wh_driver_standings", "wh_constructor_standings")
    paths = write_tables({t: df for t, df in built.items() if t not in facts}, version, parallel=4)
    locations = spark.read.schema(STORED_TABLES["wh_locations"][1]).parquet(*paths["wh_locations"])
    paths |= write_tables({"wh_race_results": build_results(kept, locations), **{t: built[t] for t in facts}},
                          version, parallel=3)
    keyless_lines(kept).write.parquet(os.path.join(version, "_rejects"))
    state = State(warehouse.state().version + 1, None, paths)
    stored = warehouse.tables(state)
    problems = audit(stored)
    if not problems.isEmpty():
        problems.write.parquet(os.path.join(version, "_audit"))
        raise ValueError(f"integrity audit failed; report written to {version}/_audit")
    warehouse.commit(state)
    counts = None
    for name, table in BATCH_NAMES.items():
        one = stored[table].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
