"""Key derivation jobs over the stored driver dimension, and the warehouse audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import checksum_id, hash_key, json_key_text, key_seed
from pitwall.operators.audit import integrity_audit
from pitwall.sources.warehouse import STORED_FOREIGN_KEYS, STORED_TABLES, stored_tables

DRIVER_KEY = ["name", "surname", "dob", "nationality"]
AUDITED = ["wh_drivers", "wh_constructors", "wh_circuits", "wh_locations", "wh_statuses",
           "wh_races", "wh_sessions", "wh_race_results", "wh_driver_standings"]


def checksum_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Text-checksum ids of the driver natural keys, flagging every collision.

    A row collides when another row has the same checksum, or when its checksum
    is already some driver's id. Both tests are aggregations joined back, so no
    group is ever gathered into one task.
    """
    drivers = stored_tables(spark, folder)["wh_drivers"]
    seeded = drivers.select("driverId", key_seed(*DRIVER_KEY).alias("seed"))
    with_id = seeded.withColumn("checksum_id", checksum_id(F.col("seed")))
    counts = with_id.groupBy("checksum_id").agg(F.count(F.lit(1)).alias("__n"))
    taken = drivers.select(F.col("driverId").alias("__taken")).distinct()
    flagged = (with_id.join(counts, "checksum_id", "left")
               .join(taken, F.col("checksum_id").cast("bigint") == F.col("__taken"), "left"))
    collides = (F.col("__n") > 1) | F.col("__taken").isNotNull()
    return flagged.select("driverId", "seed", "checksum_id", collides.alias("collides"))


def hash_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic 60-bit keys: the first 15 hex digits of SHA-256 over the JSON key."""
    drivers = stored_tables(spark, folder)["wh_drivers"]
    keyed = drivers.select("driverId", json_key_text(*DRIVER_KEY).alias("key_text"))
    return keyed.withColumn("hash_key", hash_key(F.col("key_text")))


def warehouse_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every primary- and foreign-key violation in the stored warehouse tables."""
    tables = stored_tables(spark, folder)
    pks = {t: STORED_TABLES[t][0] for t in AUDITED}
    fks = [fk for fk in STORED_FOREIGN_KEYS if fk.table in AUDITED and fk.parent in AUDITED]
    return integrity_audit({t: tables[t] for t in AUDITED}, pks, fks)


