"""Merge decoded topic messages into the warehouse.

The order of steps follows the dependencies between tables: races first (with
their four sessions), then race times, then late-arriving drivers, constructors,
statuses, circuits and locations, and finally the three facts, whose keys are
resolved against the dimensions as they stand after those inserts.

Every step is set-based (distinct, null-safe anti joins, ``max_by`` for "last in
message order"), so applying the messages in one batch or in many gives the
same rows, and re-applying a batch adds nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import feed_clock_ms, round_half_away
from pitwall.operators.ids import append_ids, first_per_key
from pitwall.operators.merge import absent, get_or_create, lookup_id
from pitwall.session import run_dir
from pitwall.sources import feed
from pitwall.sources.tables import read_table
from pitwall.sources.warehouse import STORED_TABLES, _exists, conform, stored_tables

MESSAGE_ORDER = ["partition", "offset", "race_index"]
RACE_PAIRS = [("raceName", "name"), ("round", "round"), ("date", "date")]
DRIVER_KEY = ["name", "surname", "dob", "nationality"]
SESSION_TYPES = ["fp1", "fp2", "fp3", "quali"]


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_messages")


def _last_race_times(races: DataFrame) -> DataFrame:
    """Per race natural key, the start time of its last race object in message order."""
    return (races.groupBy("raceName", "round", "date")
            .agg(F.max_by("time", F.struct(*MESSAGE_ORDER)).alias("time"))
            .select(F.col("raceName").alias("name"), "round", "date", "time"))


def race_time_log(race_objects: DataFrame) -> DataFrame:
    """The last race object of each race, reduced to its start time and its place among the messages."""
    return (race_objects.groupBy("raceName", "round", "date")
            .agg(F.max(F.struct(*MESSAGE_ORDER, "time")).alias("last"))
            .select("raceName", "round", "date", "last.*"))


def ensure_races(races: DataFrame, sessions: DataFrame, race_objects: DataFrame
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert races the feed names but the table lacks, each with four empty sessions.

    Returns ``(races, sessions, inserted races)``.
    """
    incoming = _last_race_times(race_objects)
    whole, inserted = get_or_create(races, incoming, ["name", "round", "date"], "raceId",
                                    order=["date", "name", "round"])
    new_sessions = inserted.select("raceId", F.posexplode(F.array(*[F.lit(t) for t in SESSION_TYPES]))
                                   .alias("type_rank", "sessionType"))
    new_sessions = new_sessions.withColumn("sessionDate", F.lit(None).cast("date")).withColumn(
        "sessionTime", F.lit(None).cast("string"))
    numbered = append_ids(new_sessions, sessions, "sessionId", ["raceId", "type_rank"])
    all_sessions = sessions.unionByName(numbered.select(*sessions.columns))
    return whole, all_sessions, inserted


def refresh_race_time(races: DataFrame, race_objects: DataFrame, keep_known: bool = False
                      ) -> DataFrame:
    """Set each matched race's time to the feed's last time for it, even a missing one.

    With ``keep_known`` a missing incoming time leaves the stored time in place.
    """
    latest = _last_race_times(race_objects).select(
        F.col("name").alias("__n"), F.col("round").alias("__r"), F.col("date").alias("__d"),
        F.col("time").alias("__t"), F.lit(True).alias("__m"))
    on = (races["name"].eqNullSafe(latest["__n"]) & races["round"].eqNullSafe(latest["__r"])
          & races["date"].eqNullSafe(latest["__d"]))
    joined = races.join(latest, on, "left")
    new_time = F.col("__t")
    if keep_known:
        new_time = F.coalesce(F.col("__t"), F.col("time"))
    return joined.select(*[F.when(F.col("__m"), new_time).otherwise(F.col("time")).alias("time")
                           if c == "time" else F.col(c) for c in races.columns])


def _with_result(results: DataFrame) -> DataFrame:
    return results.filter(F.col("result_index").isNotNull())


def named_drivers(results: DataFrame, standings: DataFrame) -> DataFrame:
    from_results = _with_result(results).select(
        F.col("givenName").alias("name"), F.col("familyName").alias("surname"),
        F.col("dateOfBirth").alias("dob"), "nationality")
    from_standings = standings.filter(F.col("topic") == feed.DRIVER_STANDINGS_TOPIC).select(
        "name", "surname", "dob", "nationality")
    return from_results.unionByName(from_standings)


def named_constructors(results: DataFrame, standings: DataFrame) -> DataFrame:
    from_results = _with_result(results).select(
        F.col("constructorName").alias("name"), F.col("constructorNationality").alias("nationality"))
    from_standings = standings.filter(F.col("topic") == feed.CONSTRUCTOR_STANDINGS_TOPIC).select(
        "name", "nationality")
    return from_results.unionByName(from_standings)


def ensure_drivers(drivers: DataFrame, results: DataFrame, standings: DataFrame):
    return get_or_create(drivers, named_drivers(results, standings), DRIVER_KEY, "driverId",
                         order=["surname", "name", "dob", "nationality"])


def ensure_constructors(constructors: DataFrame, results: DataFrame, standings: DataFrame):
    return get_or_create(constructors, named_constructors(results, standings),
                         ["name", "nationality"], "constructorId")


def ensure_statuses(statuses: DataFrame, results: DataFrame):
    named = _with_result(results).select("status").filter(F.col("status").isNotNull())
    return get_or_create(statuses, named, ["status"], "statusId")


def ensure_circuits(circuits: DataFrame, race_objects: DataFrame):
    named = race_objects.filter(F.col("has_circuit")).select(
        F.col("circuitName").alias("name"), "lat", "lng")
    return get_or_create(circuits, named, ["name", "lat", "lng"], "circuitId")


def ensure_locations(locations: DataFrame, race_objects: DataFrame):
    named = race_objects.filter(F.col("has_circuit")).select(
        F.col("locality").alias("location"), "country")
    return get_or_create(locations, named, ["location", "country"], "locationId")


def standings_messages(msgs: DataFrame) -> DataFrame:
    p = feed.parsed_standings(msgs).filter(F.col("s").isNotNull())
    return p.select("topic", "partition", "offset",
                    feed.read_int(feed.na(F.col("s.season"))).alias("season"),
                    feed.read_int(feed.na(F.col("s.round"))).alias("round"))


HEADER_COLUMNS = ["partition", "season", "round", "offset", "race_index", "raceName", "date", "time"]


def header_log(race_objects: DataFrame) -> DataFrame:
    """The latest race object per (partition, season, round): all a later header lookup needs."""
    return (race_objects.groupBy("partition", "season", "round")
            .agg(F.max_by(F.struct(*HEADER_COLUMNS[3:]), F.struct("offset", "race_index")).alias("h"))
            .select("partition", "season", "round", "h.*"))


def race_headers(race_objects: DataFrame) -> DataFrame:
    """Per (partition, season, round), the header of the latest race object."""
    return (race_objects.groupBy("partition", "season", "round")
            .agg(F.max_by(F.struct("raceName", "date", "time"), F.struct("offset", "race_index"))
                 .alias("h"))
            .select("partition", "season", "round", "h.raceName", "h.date", "h.time"))


def standings_headers(msgs: DataFrame, race_objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standings messages with their race header, and those without a known race."""
    sm = standings_messages(msgs)
    headers = race_headers(race_objects)
    matched = sm.join(headers, ["partition", "season", "round"], "inner").select(
        "topic", "partition", "offset", "season", "round", "raceName", "date", "time")
    missing = sm.join(headers, ["partition", "season", "round"], "left_anti")
    return matched, missing


def _standing_rows(entries: DataFrame, headers: DataFrame, races: DataFrame, entity: DataFrame,
                   pairs, id_col: str) -> DataFrame:
    with_header = entries.join(headers.select("topic", "partition", "offset", "raceName", "date"),
                               ["topic", "partition", "offset"], "inner")
    with_race = lookup_id(with_header, races, RACE_PAIRS, "raceId")
    return lookup_id(with_race, entity, pairs, id_col)


def same_races(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored fact rows of the races the incoming rows name (or of no race).

    The exact-repeat check only needs these, so the large stored fact is cut
    down by a semi join on the batch's few race ids before the null-safe anti
    join shuffles it.
    """
    races = incoming.select("raceId").distinct()
    return stored.join(races, stored["raceId"].eqNullSafe(races["raceId"]), "left_semi")


def append_standings(stored: DataFrame, rows: DataFrame, entity_id: str, id_col: str) -> DataFrame:
    key = ["raceId", entity_id, "position", "points", "wins"]
    tuples = rows.select(*key).dropDuplicates(key)
    new = absent(tuples, same_races(stored, tuples), [(k, k) for k in key])
    numbered = append_ids(new, stored, id_col, key)
    return numbered.select(*stored.columns)


RESULT_KEY = ["raceId", "driverId", "constructorId", "circuitId", "locationId", "startPosition",
              "endPosition", "laps", "duration", "points", "averageLapTime", "pitStopDurationTotal"]


def resolve_result_rows(results: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Result rows with the six surrogate ids looked up by natural key (null when unknown)."""
    rows = _with_result(results)
    rows = lookup_id(rows, tables["wh_races"], RACE_PAIRS, "raceId")
    rows = lookup_id(rows, tables["wh_drivers"], [("givenName", "name"), ("familyName", "surname"),
                                                  ("dateOfBirth", "dob"), ("nationality", "nationality")],
                     "driverId")
    rows = lookup_id(rows, tables["wh_constructors"], [("constructorName", "name"),
                                                       ("constructorNationality", "nationality")],
                     "constructorId")
    rows = lookup_id(rows, tables["wh_circuits"], [("circuitName", "name"), ("lat", "lat"),
                                                   ("lng", "lng")], "circuitId")
    rows = lookup_id(rows, tables["wh_locations"], [("locality", "location"), ("country", "country")],
                     "locationId")
    return lookup_id(rows, tables["wh_statuses"], [("status", "status")], "statusId")


def append_results(stored: DataFrame, results: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """New result rows: keys resolved, measures mapped, exact repeats of stored rows skipped."""
    resolved = resolve_result_rows(results, tables)
    if "has_circuit" in resolved.columns:
        no_circuit = ~F.coalesce(F.col("has_circuit"), F.lit(False))
        resolved = resolved.withColumn("circuitId", F.when(no_circuit, None).otherwise(F.col("circuitId")))
        resolved = resolved.withColumn("locationId", F.when(no_circuit, None).otherwise(F.col("locationId")))
    facts = resolved.select(
        *MESSAGE_ORDER, "result_index", "raceId", "driverId", "constructorId", "circuitId",
        "locationId", "statusId",
        F.col("grid").alias("startPosition"), F.col("positionText").alias("endPosition"),
        F.col("fastestLapRank").alias("rank"),
        round_half_away(F.col("points")).cast("int").alias("points"), "laps",
        F.col("duration_ms").alias("duration"), "fastestLap",
        feed_clock_ms(F.col("fastestLapTime")).alias("fastestLapTime"), "fastestLapSpeed",
        F.col("averageLapSpeed").alias("averageLapTime"),
        F.col("totalPitStopDuration").alias("pitStopDurationTotal"))
    first = first_per_key(facts, RESULT_KEY, [*MESSAGE_ORDER, "result_index"])
    new = absent(first, same_races(stored, first), [(k, k) for k in RESULT_KEY])
    numbered = append_ids(new, stored, "resultId", [*MESSAGE_ORDER, "result_index"])
    return conform(numbered, "wh_race_results")


Stage = Callable[[str, DataFrame], DataFrame]
T = TypeVar("T")


def no_stage(name: str, df: DataFrame) -> DataFrame:
    """Keep a step lazy (one plan for the whole load)."""
    return df


def all_at_once(stage: Stage, steps: dict[str, Callable[[], T]]) -> dict[str, T]:
    """What steps that do not depend on each other return, run concurrently when the stage allows.

    Most steps of a batch are small jobs that leave the cluster idle, numbering new members included.
    """
    workers = getattr(stage, "parallel", 1)
    if workers <= 1 or len(steps) <= 1:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def stage_all(stage: Stage, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage frames that do not depend on each other."""
    return all_at_once(stage, {name: partial(stage, name, df) for name, df in frames.items()})


@dataclass
class FeedLoad:
    """Tables after applying a set of messages, and what each step added."""
    tables: dict[str, DataFrame]
    added: dict[str, DataFrame]
    rejects: DataFrame
    headerless_standings: DataFrame


FACT_TABLES = ["wh_driver_standings", "wh_constructor_standings", "wh_race_results"]


# Per standings table: its topic, the member table with its natural key and id, and its own id.
STANDINGS = {
    "wh_driver_standings": (feed.DRIVER_STANDINGS_TOPIC, "wh_drivers", DRIVER_KEY, "driverId", "driverStandingId"),
    "wh_constructor_standings": (feed.CONSTRUCTOR_STANDINGS_TOPIC, "wh_constructors", ["name", "nationality"],
                                 "constructorId", "constructorStandingId"),
}


def standings_of(table: str, t: dict[str, DataFrame], standings: DataFrame, headers: DataFrame) -> DataFrame:
    """The rows that standings entries add to a standings table of ``t``."""
    topic, members, key, member_id, id_col = STANDINGS[table]
    rows = _standing_rows(standings.filter(F.col("topic") == topic), headers, t["wh_races"], t[members],
                          [(k, k) for k in key], member_id)
    return append_standings(t[table], rows, member_id, id_col)


def apply_messages(tables: dict[str, DataFrame], msgs: DataFrame, stage: Stage = no_stage,
                   earlier_races: DataFrame | None = None, earlier_times: DataFrame | None = None) -> FeedLoad:
    """Apply every step to ``msgs``; dimensions come first, facts last.

    ``stage`` receives each decoded input, the finished ``wh_races``, and the new rows of
    every other table (as ``added_<table>``).
    ``earlier_races`` are race objects of messages already applied, used only to
    find the race header of standings that arrive after their race. ``earlier_times`` is their
    :func:`race_time_log`; a start time from it stands if its message comes later than those in
    ``msgs``, so the times do not depend on which messages come together.
    """
    race_objects, results, standings = stage_all(stage, {
        "_race_objects": feed.race_rows(msgs), "_results": feed.result_rows(msgs, keep_flags=True),
        "_standings": feed.standings_rows(msgs)}).values()
    t = dict(tables)
    added: dict[str, DataFrame] = {}
    ensured = all_at_once(stage, {
        "wh_races": partial(ensure_races, t["wh_races"], t["wh_sessions"], race_objects),
        "wh_drivers": partial(ensure_drivers, t["wh_drivers"], results, standings),
        "wh_constructors": partial(ensure_constructors, t["wh_constructors"], results, standings),
        "wh_statuses": partial(ensure_statuses, t["wh_statuses"], results),
        "wh_circuits": partial(ensure_circuits, t["wh_circuits"], race_objects),
        "wh_locations": partial(ensure_locations, t["wh_locations"], race_objects)})
    races, sessions, added["wh_races"] = ensured.pop("wh_races")
    times = race_time_log(race_objects)
    if earlier_times is not None:
        times = times.unionByName(earlier_times)
    added["wh_sessions"] = sessions.join(added["wh_races"].select("raceId"), "raceId", "left_semi")
    added |= {table: inserted for table, (_, inserted) in ensured.items()}
    new = {f"added_{table}": rows for table, rows in added.items() if table != "wh_races"}
    staged = stage_all(stage, {"wh_races": refresh_race_time(races, times)} | new)
    t["wh_races"] = staged.pop("wh_races")
    for name, rows in staged.items():
        table = name.removeprefix("added_")
        added[table], t[table] = rows, t[table].unionByName(rows)
    known_races = race_objects.select(*HEADER_COLUMNS)
    if earlier_races is not None:
        known_races = known_races.unionByName(earlier_races.select(*HEADER_COLUMNS))
    headers, headerless = standings_headers(msgs, known_races)
    facts = {table: partial(standings_of, table, t, standings, headers) for table in STANDINGS}
    facts["wh_race_results"] = partial(append_results, t["wh_race_results"], results, t)
    added |= all_at_once(stage, {table: partial(lambda name, rows: stage(name, rows()), f"added_{table}", rows)
                                 for table, rows in facts.items()})
    for table in FACT_TABLES:
        t[table] = t[table].unionByName(added[table])
    return FeedLoad(t, added, feed.message_rejects(msgs), headerless)


# ---------------------------------------------------------------- jobs

def flatten_result_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per driver result of every valid race-results message."""
    return feed.result_rows(messages(spark, folder))


def flatten_standings_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per entry of every valid standings message."""
    return feed.standings_rows(messages(spark, folder)).select(*feed.STANDINGS_COLUMNS)


def feed_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feed.message_rejects(messages(spark, folder))


def resolve_result_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored surrogate ids for each result row by natural key; unknown members are null."""
    rows = resolve_result_rows(feed.result_rows(messages(spark, folder)),
                               stored_tables(spark, folder))
    return rows.select("partition", "offset", "race_index", "result_index", "raceId", "driverId",
                       "constructorId", "circuitId", "locationId", "statusId")


def standings_race_header(spark: SparkSession, folder: str) -> DataFrame:
    """Race name, date and time for each standings message with a known race."""
    msgs = messages(spark, folder)
    return standings_headers(msgs, feed.race_rows(msgs))[0]


def standings_without_race(spark: SparkSession, folder: str) -> DataFrame:
    """Standings messages whose race no result message names (the rejects)."""
    msgs = messages(spark, folder)
    return standings_headers(msgs, feed.race_rows(msgs))[1]


def ensure_races_job(spark: SparkSession, folder: str) -> DataFrame:
    t = stored_tables(spark, folder)
    return ensure_races(t["wh_races"], t["wh_sessions"], feed.race_rows(messages(spark, folder)))[0]


def ensure_race_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = stored_tables(spark, folder)
    return ensure_races(t["wh_races"], t["wh_sessions"], feed.race_rows(messages(spark, folder)))[1]


def refresh_race_time_job(spark: SparkSession, folder: str) -> DataFrame:
    t = stored_tables(spark, folder)
    return refresh_race_time(t["wh_races"], feed.race_rows(messages(spark, folder)))


def ensure_feed_drivers(spark: SparkSession, folder: str) -> DataFrame:
    msgs = messages(spark, folder)
    t = stored_tables(spark, folder)
    return ensure_drivers(t["wh_drivers"], feed.result_rows(msgs), feed.standings_rows(msgs))[0]


def ensure_feed_constructors(spark: SparkSession, folder: str) -> DataFrame:
    msgs = messages(spark, folder)
    t = stored_tables(spark, folder)
    return ensure_constructors(t["wh_constructors"], feed.result_rows(msgs),
                               feed.standings_rows(msgs))[0]


def ensure_feed_statuses(spark: SparkSession, folder: str) -> DataFrame:
    t = stored_tables(spark, folder)
    return ensure_statuses(t["wh_statuses"], feed.result_rows(messages(spark, folder)))[0]


def ensure_circuit_location(spark: SparkSession, folder: str) -> DataFrame:
    """Circuits and locations that feed races name but the warehouse lacks."""
    t = stored_tables(spark, folder)
    races = feed.race_rows(messages(spark, folder))
    circuits = ensure_circuits(t["wh_circuits"], races)[1].select(
        F.lit("circuit").alias("kind"), F.col("circuitId").alias("new_id"), "name",
        F.lit(None).cast("string").alias("country"), "lat", "lng")
    locations = ensure_locations(t["wh_locations"], races)[1].select(
        F.lit("location").alias("kind"), F.col("locationId").alias("new_id"),
        F.col("location").alias("name"), "country", F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lng"))
    return circuits.unionByName(locations)


class AppendedRows:
    """Rows that append jobs added to the warehouse tables of ``folder``, kept under ``root``.

    Every run adds files and rewrites none. A run that stops halfway leaves parents without
    facts; the next run finds the parents and adds the facts.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark, self.folder, self.root = spark, folder, root

    def _read(self, path: str, table: str) -> DataFrame:
        return (self.spark.read.schema(STORED_TABLES[table][1]).option("recursiveFileLookup", "true")
                .parquet(path))

    def tables(self) -> dict[str, DataFrame]:
        """All warehouse tables with the rows added so far."""
        out = stored_tables(self.spark, self.folder)
        for table in out:
            path = os.path.join(self.root, table)
            if _exists(self.spark, path):
                out[table] = out[table].unionByName(self._read(path, table))
        return out

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Store new rows of a table and return them as stored."""
        path = os.path.join(self.root, table, uuid.uuid4().hex)
        conform(rows, table).write.parquet(path)
        return self._read(path, table)


def _append(spark: SparkSession, folder: str, fact: str, root: str | None) -> DataFrame:
    """Add the feed's rows of one fact, after the members that it refers to."""
    store = AppendedRows(spark, folder, root or run_dir(spark, "appended"))
    t, msgs = store.tables(), messages(spark, folder)
    races, results, standings = feed.race_rows(msgs), feed.result_rows(msgs, keep_flags=True), feed.standings_rows(msgs)

    def add_members(table: str, new: DataFrame) -> None:
        t[table] = t[table].unionByName(store.add(table, new))

    _, sessions, new_races = ensure_races(t["wh_races"], t["wh_sessions"], races)
    new_sessions = sessions.join(new_races.select("raceId"), "raceId", "left_semi")
    add_members("wh_races", new_races)
    add_members("wh_sessions", new_sessions)
    if fact != "wh_constructor_standings":
        add_members("wh_drivers", ensure_drivers(t["wh_drivers"], results, standings)[1])
    if fact != "wh_driver_standings":
        add_members("wh_constructors", ensure_constructors(t["wh_constructors"], results, standings)[1])
    if fact == "wh_race_results":
        add_members("wh_statuses", ensure_statuses(t["wh_statuses"], results)[1])
        add_members("wh_circuits", ensure_circuits(t["wh_circuits"], races)[1])
        add_members("wh_locations", ensure_locations(t["wh_locations"], races)[1])
        return store.add(fact, append_results(t[fact], results, t))
    return store.add(fact, standings_of(fact, t, standings, standings_headers(msgs, races)[0]))


def append_driver_standings(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Store the feed's new driver standings and return them.

    ``store_dir`` keeps added rows for later runs, which then add only what is new. Without it,
    they go to a folder of this run.
    """
    return _append(spark, folder, "wh_driver_standings", store_dir)


def append_constructor_standings(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """As :func:`append_driver_standings`, for constructors."""
    return _append(spark, folder, "wh_constructor_standings", store_dir)


def append_race_results(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """As :func:`append_driver_standings`, for race results."""
    return _append(spark, folder, "wh_race_results", store_dir)
