"""Which stored driver each driver entry of the feeds means.

Feeds spell one driver in several ways: a corrected birth date, another nationality, a stray space.
Entries with one name are the same person if the rest of the key is equal, or if they share a
reference, or if a chain of such pairs links them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import read_date
from pitwall.plans import api_feeds, feed_load
from pitwall.session import materialize
from pitwall.sources.tables import read_table
from pitwall.sources.warehouse import stored_tables

KEY = ["name", "surname", "dob", "nationality"]


def driver_entries(spark: SparkSession, folder: str) -> DataFrame:
    """``(ref, name, surname, dob, nationality)`` of every driver that a season list or a message names."""
    lists = read_table(spark, folder, "driver_lists").select(F.explode("drivers").alias("d")).where("d IS NOT NULL")
    results = feed_load.flatten_result_messages(spark, folder).where("result_index IS NOT NULL")
    standings = feed_load.flatten_standings_messages(spark, folder).where("topic = 'driver_standings_topic'")
    sources = [
        api_feeds.flatten_api_drivers(spark, folder).select("driverId", "givenName", "familyName", "dateOfBirth", "nationality"),
        lists.select("d.driverId", "d.givenName", "d.familyName", read_date("d.dateOfBirth"), "d.nationality"),
        results.select("driverRef", "givenName", "familyName", "dateOfBirth", "nationality"),
        standings.select("entity_ref", *KEY)]
    return reduce(DataFrame.union, sources).toDF("ref", *KEY)


def match_identities(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per distinct key of ``entries(ref, *KEY)`` and ``stored(driverId, *KEY)``, with the person's stored driver.

    ``driverId`` is the lowest stored id of the person (null if none is stored), ``stored`` says whether the
    table has exactly this key, and ``key_count`` counts the person's keys. Within a name, each key starts as its
    own person and takes over the least one that it shares a reference or a key with, until none changes.
    That takes as many rounds as the longest chain has links, mostly two.
    """
    known = stored.select(F.lit(None).cast("string").alias("ref"), *KEY, "driverId")
    rows = entries.select("ref", *KEY, F.lit(None).cast("bigint").alias("driverId")).union(known).distinct()
    names = ["first", "last"]
    rows = materialize(rows.withColumns({
        "first": F.trim("name"), "last": F.trim("surname"), "person": F.struct("dob", "nationality")}))
    same_ref = Window.partitionBy(*names, "ref")
    same_key = Window.partitionBy(*names, "dob", "nationality")
    while True:
        by_ref = F.when(F.col("ref").isNull(), F.col("person")).otherwise(F.min("person").over(same_ref))
        moved = rows.withColumn("next", by_ref).withColumn("next", F.min("next").over(same_key))
        moved = materialize(moved.withColumn("changed", ~F.col("next").eqNullSafe(F.col("person"))))
        rows = moved.drop("person", "changed").withColumnRenamed("next", "person")
        if moved.where("changed").isEmpty():
            break
    keys = rows.groupBy(*names, "person", *KEY).agg(F.min("driverId").alias("own"))
    person = Window.partitionBy(*names, "person")
    return keys.select(*KEY, F.min("own").over(person).alias("driverId"), F.col("own").isNotNull().alias("stored"),
                       F.count("*").over(person).alias("key_count"))


def driver_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The stored driver behind every spelling of a driver in the API lists, driver lists and messages."""
    return match_identities(driver_entries(spark, folder), stored_tables(spark, folder)["wh_drivers"])
