"""Scrape planning and publishing: decide the load mode per series, choose the
rounds to fetch, turn results and standings into topic messages, and move the
high-water mark only after the messages are written.

Dates are parameters (``mark``, ``as_of``) rather than the wall clock, so a run
can be repeated and tested.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import read_int
from pitwall.functions.cleaning import is_json_object
from pitwall.plans import api_feeds
from pitwall.session import run_dir
from pitwall.sources import api
from pitwall.sources.feed import (CONSTRUCTOR_STANDINGS_TOPIC, DRIVER_STANDINGS_TOPIC,
                                  RESULTS_TOPIC)
from pitwall.sources.tables import read_table
from pitwall.sources.warehouse import Warehouse

DEFAULT_MARK = dt.date(2025, 9, 30)
DEFAULT_AS_OF = dt.date(2026, 8, 15)
MESSAGE_RACES = 10
PUBLISHED_RESOURCES = ["results", "driverStandings", "constructorStandings"]
# Full loads start at round 13 of 2023 and then take rounds 1-24 of every later season.
BACKFILL_FIRST_SEASON = 2023
BACKFILL_FIRST_ROUND = 13
ROUNDS_PER_SEASON = 24

RACE_KEY = ["series", "season", "round"]
CIRCUIT = ["circuitName", "lat", "lng", "locality", "country"]


def _date(d: dt.date | None) -> Column:
    return F.lit(d).cast("date")


def drop_future(races: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Races dated on or before ``as_of``; a race on that day stays, null dates go."""
    return races.filter(F.col("date") <= _date(as_of))


def drop_future_races(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    races = api_feeds.flatten_api_races(spark, folder)
    return drop_future(races, as_of).select(*RACE_KEY, "raceName", "date")


def load_mode_decision(spark: SparkSession, folder: str,
                       mark: dt.date | None = DEFAULT_MARK) -> DataFrame:
    """Per series: 'full' without a mark, 'incremental' when the latest race is newer, else 'skip'."""
    latest = api_feeds.latest_race_date(spark, folder)
    if mark is None:
        mode = F.lit("full")
    else:
        mode = F.when(F.col("latest_date") > _date(mark), F.lit("incremental")).otherwise(F.lit("skip"))
    return latest.select("series", mode.alias("mode"))


def api_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every series named in the API URLs (failed fetches included) with its base URL."""
    rows = api.api_rows(read_table(spark, folder, "api_responses"))
    return rows.select(
        F.regexp_extract("url", r"/api/([^/?#]+)", 1).alias("series"),
        F.regexp_extract("url", r"^(.*?/api/)", 1).alias("base")).filter(
        F.col("series") != "").groupBy("series").agg(F.min("base").alias("base"))


def request_grid(series: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rounds 13-24 of 2023 and 1-24 of each later season up to ``as_of``'s year, per series."""
    last = as_of.year
    seasons = F.sequence(F.lit(BACKFILL_FIRST_SEASON), F.greatest(F.lit(BACKFILL_FIRST_SEASON),
                                                                  F.lit(last)))
    per_season = series.select("*", F.explode(seasons).alias("season")).filter(
        F.col("season") <= F.lit(last))
    first_round = F.when(F.col("season") == BACKFILL_FIRST_SEASON, F.lit(BACKFILL_FIRST_ROUND)) \
        .otherwise(F.lit(1))
    rounds = per_season.select("*", F.explode(F.sequence(first_round, F.lit(ROUNDS_PER_SEASON)))
                               .alias("round"))
    return rounds.select("*", F.explode(F.array(*[F.lit(r) for r in PUBLISHED_RESOURCES]))
                         .alias("resource"))


def backfill_requests(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    grid = request_grid(api_series(spark, folder), as_of)
    return grid.select("series", "season", "round", "resource")


ROUND_RESOURCES = ["results", "driverStandings", "constructorStandings", "laps", "pitstops"]


def refetch_requests(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """The by-round requests to send again for all races up to ``as_of``, and why.

    A request is done once a valid response was fetched after the day of the race (UTC), even an
    empty one. Lap times come in pages: those that the highest stated total and page size ask for.
    """
    races = api_feeds.flatten_api_races(spark, folder).where(F.col("date") <= _date(as_of)).dropna(subset=RACE_KEY)
    races = races.groupBy(*RACE_KEY).agg(F.max("date").alias("date"))
    request = [*RACE_KEY, "resource"]
    responses = api.of_resource(read_table(spark, folder, "api_responses"), *ROUND_RESOURCES)
    valid = (F.col("status") == 200) & is_json_object("body", "MRData")
    offset = F.when(F.col("resource") == "laps", read_int(F.regexp_extract("url", r"[?&]offset=(\d+)", 1)))

    def stated(name: str) -> Column:
        return F.when(F.col("valid"), read_int(F.get_json_object("body", f"$.MRData.{name}"))).alias(name)

    landed = responses.select("*", *api.path_fields(F.col("url")), F.coalesce(valid, F.lit(False)).alias("valid")).select(
        *request, F.coalesce(offset, F.lit(0)).alias("page_offset"), "valid", "fetched_at", stated("limit"), stated("total"))
    pages = landed.where("resource = 'laps'").groupBy(*request).agg(F.max("limit").alias("limit"), F.max("total").alias("total"))
    more = F.when((F.col("limit") > 0) & (F.col("total") > 0), F.sequence(F.lit(0), F.col("total") - 1, F.col("limit")))
    needed = races.withColumn("resource", F.explode(F.array(*map(F.lit, ROUND_RESOURCES)))).join(pages, request, "left").select(
        *request, "date", F.explode(F.coalesce(more, F.array(F.lit(0)))).alias("page_offset"))
    fetched = landed.groupBy(*request, "page_offset").agg(F.max(F.when(F.col("valid"), F.unix_seconds("fetched_at"))).alias("at"), F.lit(True).alias("landed"))
    day_after = (F.unix_date("date") + 1).cast("long") * 86400
    return needed.join(fetched, [*request, "page_offset"], "left").where(F.col("at").isNull() | (F.col("at") < day_after)).select(
        *request, "page_offset", F.when(F.col("landed").isNull(), "missing").when(F.col("at").isNull(), "failed").otherwise("early").alias("reason"))


def _first_round_races(spark: SparkSession, folder: str) -> DataFrame:
    p = api_feeds.payloads_of(spark, folder, "results", by_round=True)
    races = api.parse(p, api.CALENDAR_SCHEMA)["RaceTable"]["Races"]
    first = F.try_element_at(races, F.lit(1))
    return p.filter(F.coalesce(F.size(races) > 0, F.lit(False))).select(
        *RACE_KEY, first["raceName"].alias("raceName"), first["date"].alias("date_text"),
        api_feeds.read_date(first["date"]).alias("date"))


def races_after(spark: SparkSession, folder: str, mark: dt.date | None = DEFAULT_MARK
                ) -> tuple[DataFrame, DataFrame]:
    """By-round result races dated after ``mark``, and those whose date does not parse."""
    races = _first_round_races(spark, folder)
    rejects = races.filter(F.col("date").isNull()).select(
        *RACE_KEY, "raceName", "date_text", F.lit("unparseable race date").alias("reason"))
    good = races.filter(F.col("date").isNotNull())
    if mark is not None:
        good = good.filter(F.col("date") > _date(mark))
    return good.select(*RACE_KEY, "raceName", "date"), rejects


def races_after_mark(spark: SparkSession, folder: str, mark: dt.date | None = DEFAULT_MARK
                     ) -> DataFrame:
    return races_after(spark, folder, mark)[0]


def races_with_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    return races_after(spark, folder, None)[1]


def incremental_extract(spark: SparkSession, folder: str, mark: dt.date | None = DEFAULT_MARK
                        ) -> DataFrame:
    """Rounds raced after the mark (every season) with each available by-round resource URL."""
    races = races_after_mark(spark, folder, mark)
    landed = api.of_resource(read_table(spark, folder, "api_responses"), *PUBLISHED_RESOURCES)
    p = api.payloads(landed).filter(F.col("round").isNotNull())
    return races.join(p.select(*RACE_KEY, "resource", "url"), RACE_KEY, "inner").select(
        *RACE_KEY, "date", "resource", "url")


def advance_watermark(spark: SparkSession, folder: str, mark: dt.date | None = DEFAULT_MARK,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The next mark: the latest requested race before the first failed round.

    Requested rounds are calendar races after the mark and not after ``as_of``,
    in (date, series, round) order. A round fails when its by-round results URL has
    no good response; a good but empty response is not a failure. Without any
    loaded round the mark stays.
    """
    cal = api_feeds.flatten_api_races(spark, folder).filter(
        F.col("date").isNotNull() & (F.col("date") <= _date(as_of)))
    if mark is not None:
        cal = cal.filter(F.col("date") > _date(mark))
    fetched = api_feeds.payloads_of(spark, folder, "results", by_round=True) \
        .select(*RACE_KEY).distinct().withColumn("ok", F.lit(True))
    rounds = cal.select(*RACE_KEY, "date").join(fetched, RACE_KEY, "left")
    position = F.struct("date", "series", "round")
    first_failed = rounds.filter(F.col("ok").isNull()).select(F.min(position)).scalar()
    before = rounds.filter(first_failed.isNull() | (position < first_failed))
    return before.agg(F.coalesce(F.max("date"), _date(mark)).alias("new_mark"))


def pack(races: DataFrame, size: int = MESSAGE_RACES) -> DataFrame:
    """Number each season's races by round into messages of at most ``size`` races.

    The window is partitioned by (series, season), so each task holds one season.
    """
    k = F.row_number().over(Window.partitionBy("series", "season").orderBy("round")) - 1
    return races.select(*RACE_KEY, F.floor(k / size).cast("int").alias("message_no"),
                        ((k % size) + 1).cast("int").alias("slot"))


def pack_result_messages(spark: SparkSession, folder: str) -> DataFrame:
    races = api_feeds.race_results_by_round(spark, folder).select(*RACE_KEY).distinct()
    return pack(races)


# ---------------------------------------------------------------- publishing

def _text(c: Column) -> Column:
    """Absent optional text becomes the placeholder ``N/A`` in published messages."""
    return F.coalesce(c.cast("string"), F.lit("N/A"))


def result_messages(results: DataFrame, average: DataFrame, pits: DataFrame,
                    packing: DataFrame) -> DataFrame:
    """Race-results messages: each is a JSON array of up to ten race objects."""
    metrics = average.select(*RACE_KEY, "driverId", "average_lap_ms").join(
        pits.select(*RACE_KEY, "driverId", "pit_total_ms"), [*RACE_KEY, "driverId"], "full")
    rows = results.join(metrics, [*RACE_KEY, "driverId"], "left")
    result = F.struct(
        _text(F.col("positionText")).alias("positionText"), _text(F.col("points")).alias("points"),
        F.struct(_text(F.col("driverId")).alias("driverId"),
                 _text(F.col("givenName")).alias("givenName"),
                 _text(F.col("familyName")).alias("familyName"),
                 _text(F.col("dateOfBirth")).alias("dateOfBirth"),
                 _text(F.col("nationality")).alias("nationality")).alias("driver"),
        F.struct(_text(F.col("constructorName")).alias("name"),
                 _text(F.col("constructorNationality")).alias("nationality")).alias("constructor"),
        _text(F.col("grid")).alias("grid"), _text(F.col("laps")).alias("laps"),
        _text(F.col("status")).alias("status"), _text(F.col("duration_ms")).alias("time"),
        F.struct(_text(F.col("fastestLapRank")).alias("rank"), _text(F.col("fastestLap")).alias("lap"),
                 _text(F.col("fastestLapTime")).alias("time"),
                 _text(F.col("fastestLapSpeed")).alias("speed")).alias("fastestLap"),
        F.col("average_lap_ms").alias("averageLapSpeed"),
        F.col("pit_total_ms").alias("totalPitStopDuration"))
    races = (rows.groupBy(*RACE_KEY, "raceName", "date", "time", "circuitName", "lat", "lng",
                          "locality", "country")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("result_index").alias("i"),
                                                       result.alias("r")))).alias("rs")))
    race = F.struct(
        F.col("season").cast("string").alias("season"), F.col("round").cast("string").alias("round"),
        _text(F.col("raceName")).alias("raceName"), _text(F.col("date")).alias("date"),
        F.when(F.col("time").isNotNull(), F.concat(F.col("time"), F.lit("Z")))
        .otherwise(F.lit("N/A")).alias("time"),
        F.when(F.array_size(F.array_compact(F.array(*[F.col(c).cast("string") for c in CIRCUIT]))) > 0, F.struct(
            _text(F.col("circuitName")).alias("circuitName"),
            F.struct(_text(F.col("lat")).alias("lat"), _text(F.col("lng")).alias("long"),
                     _text(F.col("locality")).alias("locality"),
                     _text(F.col("country")).alias("country")).alias("location"))).alias("circuit"),
        F.transform("rs", lambda x: x["r"]).alias("results"))
    packed = races.join(packing, RACE_KEY, "inner")
    msgs = (packed.groupBy("series", "season", "message_no")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("slot"), F.col("round"), race.alias("race"))))
                 .alias("rs")))
    return msgs.select(
        F.lit(RESULTS_TOPIC).alias("topic"), "series", "season", "message_no",
        F.transform("rs", lambda x: x["round"]).alias("rounds"),
        F.to_json(F.transform("rs", lambda x: x["race"]), {"ignoreNullFields": "false"}).alias("value"))


def standings_messages(driver: DataFrame, constructor: DataFrame) -> DataFrame:
    """One message per round and standings topic, entries in position order."""
    d_entry = F.struct(
        F.col("position").alias("p"),
        F.struct(_text(F.col("position")).alias("position"),
                 _text(F.col("positionText")).alias("positionText"),
                 _text(F.col("points")).alias("points"), _text(F.col("wins")).alias("wins"),
                 F.struct(_text(F.col("driverId")).alias("driverId"),
                          _text(F.col("givenName")).alias("givenName"),
                          _text(F.col("familyName")).alias("familyName"),
                          _text(F.col("dateOfBirth")).alias("dateOfBirth"),
                          _text(F.col("nationality")).alias("nationality")).alias("driver"))
        .alias("e"))
    c_entry = F.struct(
        F.col("position").alias("p"),
        F.struct(_text(F.col("position")).alias("position"),
                 _text(F.col("positionText")).alias("positionText"),
                 _text(F.col("points")).alias("points"), _text(F.col("wins")).alias("wins"),
                 F.struct(_text(F.col("constructorId")).alias("constructorId"),
                          _text(F.col("name")).alias("name"),
                          _text(F.col("nationality")).alias("nationality")).alias("constructor"))
        .alias("e"))
    out = []
    for df, entry, topic, field in [(driver, d_entry, DRIVER_STANDINGS_TOPIC, "driver_standings"),
                                    (constructor, c_entry, CONSTRUCTOR_STANDINGS_TOPIC,
                                     "constructor_standings")]:
        g = df.groupBy(*RACE_KEY).agg(F.array_sort(F.collect_list(entry)).alias("es"))
        value = F.to_json(F.struct(F.col("season").cast("string").alias("season"),
                                   F.col("round").cast("string").alias("round"),
                                   F.transform("es", lambda x: x["e"]).alias(field)),
                          {"ignoreNullFields": "false"})
        out.append(g.select(F.lit(topic).alias("topic"), "series", "season",
                            F.lit(0).alias("message_no"), F.array(F.col("round")).alias("rounds"),
                            value.alias("value")))
    return out[0].unionByName(out[1])


def selected_rounds(spark: SparkSession, folder: str, mark: dt.date | None,
                    as_of: dt.date) -> DataFrame:
    """(series, season, round) chosen by each series' load mode."""
    modes = load_mode_decision(spark, folder, mark)
    full = backfill_requests(spark, folder, as_of).select(*RACE_KEY).distinct().join(
        modes.filter(F.col("mode") == "full"), "series", "left_semi")
    incr = incremental_extract(spark, folder, mark).select(*RACE_KEY).distinct().join(
        modes.filter(F.col("mode") == "incremental"), "series", "left_semi")
    return full.unionByName(incr).distinct()


def publish_rounds(spark: SparkSession, folder: str, mark: dt.date | None, as_of: dt.date, out_dir: str,
                   send: Callable[[DataFrame], None] | None = None) -> tuple[DataFrame, dt.date | None]:
    """Write the chosen rounds' messages, and return them with the mark that may now be stored.

    Messages go to files by topic, which are then handed to ``send``, for example to put them on a
    broker. Rejected responses are written beside them.
    """
    chosen = selected_rounds(spark, folder, mark, as_of)
    has_data = api_feeds.nonempty_payloads(spark, folder).filter(
        F.col("round").isNotNull() & F.col("has_data")).select(*RACE_KEY, "resource")

    def published(resource: str) -> DataFrame:
        return chosen.join(has_data.filter(F.col("resource") == resource).drop("resource"),
                           RACE_KEY, "left_semi")

    results = api_feeds.race_results_by_round(spark, folder).join(published("results"), RACE_KEY,
                                                                  "left_semi")
    packing = pack(results.select(*RACE_KEY).distinct())
    res_msgs = result_messages(results, api_feeds.feed_average_lap_time(spark, folder),
                               api_feeds.feed_pit_total(spark, folder), packing)
    d = api_feeds.driver_standings_by_round(spark, folder)
    d_pub = published("driverStandings")
    c = api_feeds.constructor_standings_by_round(spark, folder)
    c_pub = published("constructorStandings")
    st_msgs = standings_messages(d.join(d_pub, RACE_KEY, "left_semi"),
                                 c.join(c_pub, RACE_KEY, "left_semi"))
    topics = os.path.join(out_dir, "topics")
    all_msgs = res_msgs.unionByName(st_msgs)
    all_msgs.write.mode("overwrite").partitionBy("topic").parquet(topics)
    api.rejects(read_table(spark, folder, "api_responses")).write.mode("overwrite").parquet(
        os.path.join(out_dir, "rejects"))
    written = spark.read.schema(all_msgs.schema).parquet(topics)  # there may be no file
    if send:
        send(written)
    return written, advance_watermark(spark, folder, mark, as_of).first()["new_mark"]


def scrape_and_publish(spark: SparkSession, folder: str, mark: dt.date | None = DEFAULT_MARK,
                       as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None,
                       warehouse_dir: str | None = None, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Publish the chosen rounds' results and standings as topic messages, then move the mark.

    Messages are written, and delivered by ``send`` if given, before the state with the new mark.
    So a failure leaves the old mark in place and the next run republishes.
    Returns one row per published race or round and topic.

    With ``warehouse_dir`` the mark is the one in that warehouse's state, which a rebuild
    clears; ``mark`` then counts only before the first state.
    """
    out_dir = out_dir or run_dir(spark, "scrape")
    warehouse = Warehouse(spark, warehouse_dir or out_dir, folder)
    if warehouse.number():
        mark = warehouse.state().high_water_mark
    written, new_mark = publish_rounds(spark, folder, mark, as_of, out_dir, send)
    warehouse.commit(replace(warehouse.state(), high_water_mark=new_mark))
    return written.select("topic", "series", "season", F.explode("rounds").alias("round"),
                          "message_no")


def published_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages a publish run wrote, as ``(topic, value)`` rows."""
    return spark.read.parquet(os.path.join(out_dir, "topics")).select("topic", "value")


# ---------------------------------------------------------------- fetching

Fetcher = Callable[[str], tuple[int, str]]


def request_urls(grid: DataFrame) -> DataFrame:
    return grid.select(*RACE_KEY, "resource", F.concat(
        F.col("base"), F.col("series"), F.lit("/"), F.col("season").cast("string"), F.lit("/"),
        F.col("round").cast("string"), F.lit("/"), F.col("resource"), F.lit(".json")).alias("url"))


def fetch_with(requests: DataFrame, fetch: Fetcher, partitions: int) -> DataFrame:
    """Call ``fetch(url) -> (status, body)`` for each request, spread over ``partitions`` tasks.

    A failing request yields its error instead of stopping the others; the
    responses are meant to be landed once and then read like any other table.
    """
    import pandas as pd

    def run(batches):
        for pdf in batches:
            statuses, bodies = [], []
            for url in pdf["url"]:
                try:
                    status, body = fetch(url)
                except Exception as err:
                    status, body = None, f"{type(err).__name__}: {err}"
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame({"url": pdf["url"], "status": pd.array(statuses, dtype="Int32"),
                                "body": bodies, "fetched_at": pd.Timestamp.now(tz="UTC")})

    urls = requests.select("url").distinct().repartition(partitions, "url")
    return urls.mapInPandas(run, "url string, status int, body string, fetched_at timestamp")


def fetch_rounds(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                 fetch: Fetcher | None = None) -> DataFrame:
    """Results and both standings for every backfill round, continuing past failed rounds.

    With a ``fetch`` callable the live API is called from the executors; without
    one, each request is answered from the landed responses table (the latest
    fetch of its URL), which is how the job runs offline.
    """
    requests = request_urls(request_grid(api_series(spark, folder), as_of))
    if fetch is not None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        answers = fetch_with(requests, fetch, partitions)
    else:
        landed = api.api_rows(read_table(spark, folder, "api_responses"))
        answers = (landed.groupBy("url")
                   .agg(F.max_by(F.struct("status", "body"), F.col("fetched_at")).alias("a"),
                        F.max("fetched_at").alias("fetched_at"))
                   .select("url", "a.status", "a.body", "fetched_at"))
    joined = requests.join(answers, "url", "left")
    ok = F.coalesce((F.col("status") == 200) & is_json_object("body", "MRData"), F.lit(False))
    return joined.select(*RACE_KEY, "resource", "url", "status", ok.alias("ok"), "fetched_at")
