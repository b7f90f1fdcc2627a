"""Warehouse table names, keys and column types, and the stored state that all jobs share.

Plain Parquet cannot be updated in place or atomically. So each job writes changed tables to new
folders, parents first, has them audited, and then adds one state: a row that lists the folders of
every table, the version and the scrape's high-water mark. Readers follow the latest complete
state. A job that stops before that write leaves the old state, and all it refers to, as it was.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from dataclasses import replace as changed

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.audit import ForeignKey, integrity_audit
from pitwall.sources.tables import read_table

# Stored table name -> (primary key, column types), in load order (parents first).
STORED_TABLES: dict[str, tuple[str, str]] = {
    "wh_drivers": ("driverId", "driverId bigint, name string, surname string, dob date, nationality string"),
    "wh_constructors": ("constructorId", "constructorId bigint, name string, nationality string"),
    "wh_circuits": ("circuitId", "circuitId bigint, name string, lat double, lng double, alt int"),
    "wh_locations": ("locationId", "locationId bigint, location string, country string"),
    "wh_statuses": ("statusId", "statusId bigint, status string"),
    "wh_races": ("raceId", "raceId bigint, name string, round int, time string, date date"),
    "wh_sessions": ("sessionId", "sessionId bigint, raceId bigint, sessionType string, "
                    "sessionDate date, sessionTime string"),
    "wh_race_results": ("resultId", "resultId bigint, raceId bigint, driverId bigint, "
                        "constructorId bigint, circuitId bigint, locationId bigint, statusId bigint, "
                        "startPosition int, endPosition string, rank int, points int, laps int, "
                        "duration bigint, fastestLap int, fastestLapTime bigint, "
                        "fastestLapSpeed double, averageLapTime double, pitStopDurationTotal bigint"),
    "wh_driver_standings": ("driverStandingId", "driverStandingId bigint, raceId bigint, "
                            "driverId bigint, points double, position int, wins int"),
    "wh_constructor_standings": ("constructorStandingId", "constructorStandingId bigint, "
                                 "raceId bigint, constructorId bigint, points double, position int, "
                                 "wins int"),
}

STORED_FOREIGN_KEYS = [
    ForeignKey("wh_sessions", "raceId", "wh_races", "raceId"),
    ForeignKey("wh_race_results", "raceId", "wh_races", "raceId"),
    ForeignKey("wh_race_results", "driverId", "wh_drivers", "driverId"),
    ForeignKey("wh_race_results", "constructorId", "wh_constructors", "constructorId"),
    ForeignKey("wh_race_results", "circuitId", "wh_circuits", "circuitId"),
    ForeignKey("wh_race_results", "locationId", "wh_locations", "locationId"),
    ForeignKey("wh_race_results", "statusId", "wh_statuses", "statusId"),
    ForeignKey("wh_driver_standings", "raceId", "wh_races", "raceId"),
    ForeignKey("wh_driver_standings", "driverId", "wh_drivers", "driverId"),
    ForeignKey("wh_constructor_standings", "raceId", "wh_races", "raceId"),
    ForeignKey("wh_constructor_standings", "constructorId", "wh_constructors", "constructorId"),
]

# Warehouse names used by the batch rebuild, mapped to the stored tables.
BATCH_NAMES: dict[str, str] = {
    "DimensionDriver": "wh_drivers",
    "DimensionConstructor": "wh_constructors",
    "DimensionCircuit": "wh_circuits",
    "DimensionRace": "wh_races",
    "DimensionLocation": "wh_locations",
    "DimensionStatus": "wh_statuses",
    "DimensionSession": "wh_sessions",
    "Fact_DriverStanding": "wh_driver_standings",
    "Fact_ConstructorStanding": "wh_constructor_standings",
    "Fact_RaceResults": "wh_race_results",
}

def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the stored column types of ``table``.

    Result points are stored as whole numbers, so they are rounded half away from
    zero here, before any duplicate check compares them.
    """
    _, ddl = STORED_TABLES[table]
    cols = []
    for part in ddl.split(","):
        name, kind = part.split()
        c = F.col(name)
        if table == "wh_race_results" and name == "points":
            c = F.round(c.cast("double")).cast("int")
        cols.append(c.cast(kind).alias(name))
    return df.select(*cols)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], STORED_TABLES[table][1])


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The warehouse tables in ``folder``, conformed to their stored types.

    Only the constructor standings may not be there yet; any other missing table is an error,
    since all its members would be created anew.
    """
    out = {}
    for table, (_, ddl) in STORED_TABLES.items():
        try:
            out[table] = conform(read_table(spark, folder, table, ddl), table)
        except AnalysisException as err:
            if table != "wh_constructor_standings" or err.getCondition() != "PATH_NOT_FOUND":
                raise
            out[table] = empty_table(spark, table)
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_tables(tables: dict[str, DataFrame], folder: str, parallel: int = 1) -> dict[str, list[str]]:
    """Write the given tables under ``folder`` and return the folders of each.

    With ``parallel`` > 1 the writes are submitted as concurrent Spark jobs; pass
    only tables that do not depend on each other (all dimensions, then the facts).
    """
    paths = {t: os.path.join(folder, f"{t}.parquet") for t in STORED_TABLES if t in tables}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(tables[t].write.parquet, path) for t, path in paths.items()]:
            future.result()
    return {t: [path] for t, path in paths.items()}


@dataclass(frozen=True)
class State:
    """What is in force: how often the tables were replaced, the scrape's mark, and each table's folders."""
    version: int = 0
    high_water_mark: dt.date | None = None
    tables: dict[str, list[str]] | None = None


STATE = "version bigint, high_water_mark date, tables map<string, array<string>>"


class Warehouse:
    """The stored warehouse under ``root``; before its first state, the tables in ``folder`` count."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark, self.root, self.folder = spark, root, folder

    def _numbers(self, marker: str = "") -> list[int]:
        jvm = self.spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "states", "state-*", marker))
        fs = found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = (s.getPath().getParent() if marker else s.getPath() for s in fs.globStatus(found) or [])
        return sorted(int(f.getName().removeprefix("state-")) for f in folders)

    def number(self) -> int:
        """The number of the state in force; 0 before the first."""
        return max(self._numbers("_SUCCESS"), default=0)

    def state(self, number: int | None = None) -> State:
        number = self.number() if number is None else number
        if not number:
            return State()
        row = self.spark.read.schema(STATE).parquet(os.path.join(self.root, "states", f"state-{number}")).first()
        return State(*row)

    def commit(self, state: State) -> None:
        """Put ``state`` in force; this is the last write of a job.

        Two jobs that end at once can't both write the same number; the later one fails.
        """
        number = max(self._numbers(), default=0) + 1
        row = self.spark.createDataFrame([(state.version, state.high_water_mark, state.tables)], STATE)
        row.coalesce(1).write.parquet(os.path.join(self.root, "states", f"state-{number}"))

    def tables(self, state: State | None = None) -> dict[str, DataFrame]:
        """All tables of a state, by default the one in force, with their stored types."""
        paths = (state or self.state()).tables
        if paths is None:
            return stored_tables(self.spark, self.folder)
        return {t: conform(self.spark.read.schema(ddl).parquet(*paths[t]), t) if paths.get(t)
                else empty_table(self.spark, t) for t, (_, ddl) in STORED_TABLES.items()}

    def paths(self) -> dict[str, list[str]]:
        """The folders of each table in force."""
        given = {t: [os.path.join(self.folder, f"{t}.parquet")] for t in STORED_TABLES}
        return self.state().tables or {t: p for t, p in given.items() if _exists(self.spark, p[0])}

    def new_folder(self) -> str:
        return os.path.join(self.root, "versions", uuid.uuid4().hex)

    def check(self, new: dict[str, DataFrame], old: dict[str, DataFrame], folder: str) -> None:
        """Raise if ``new`` tables violate keys where the ``old`` ones did not; ``folder`` gets the report."""
        problems = audit(new)
        if problems.isEmpty() or (problems := problems.exceptAll(audit(old))).isEmpty():
            return
        problems.write.parquet(os.path.join(folder, "_audit"))
        raise ValueError(f"integrity audit failed; report written to {folder}/_audit")

    def replace(self, *steps: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store new versions of some tables, parents in the first step, and put them in force.

        Returns them as stored. Violations that the old tables did not have stop the run, and the
        old tables stay in force.
        """
        old, state, folder = self.tables(), self.state(), self.new_folder()
        paths: dict[str, list[str]] = {}
        for step in steps:
            paths |= write_tables({t: conform(df, t) for t, df in step.items()}, folder, parallel=4)
        state = changed(state, version=state.version + 1, tables=self.paths() | paths)
        new = self.tables(state)
        self.check(new, old, folder)
        self.commit(state)
        return {t: new[t] for t in paths}


def audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations of the warehouse's primary and foreign keys."""
    return integrity_audit(tables, {t: key for t, (key, _) in STORED_TABLES.items()}, STORED_FOREIGN_KEYS)
