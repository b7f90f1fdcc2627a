"""Interleaving sources so that every stretch of the mix holds their target weights.

Pfair scheduling: a source with share w owes its i-th block (from 0) between its release,
i / w, and its deadline, (i + 1) / w. In each slot the released block with the earliest deadline
goes next. At any point, each source is then less than one block from its exact share.

Weights are whole numbers, so the schedule repeats exactly after as many slots as they sum to, and
no remainder is left to add up. One such cycle is planned beforehand. Everything that touches rows
is a join or a window over bounded groups.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import gcd, lcm

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.common import documents_of

BLOCK_ROWS = 32
CYCLE_SLOTS = 1000
LONGEST_CYCLE = 1_000_000
BUCKET_ROWS = 10_000
STRETCH_ROWS = 10_000
AFTER_ALL = 1 << 62
PLAN = "name string, turn long, release long, deadline long, slot long"

Weights = dict[str | None, int | float | Fraction]


def whole_weights(weights: Weights) -> dict[str | None, int]:
    """The same proportions in the smallest whole numbers; sources of weight 0 are left out.

    A float counts as the decimal number that it prints as. Weights whose cycle would have over
    ``LONGEST_CYCLE`` slots (and over 8 a source) are an error: round them with ``rounded_weights``.
    """
    exact = {name: Fraction(str(w)) for name, w in weights.items()}
    if any(w < 0 for w in exact.values()):
        raise ValueError("a weight is negative")
    unit = lcm(*(w.denominator for w in exact.values()))
    whole = {name: int(w * unit) for name, w in exact.items() if w}
    common = gcd(*whole.values()) or 1
    if sum(whole.values()) // common > max(LONGEST_CYCLE, 8 * len(whole)):
        raise ValueError("the weights are too fine to schedule; round them with rounded_weights")
    return {name: w // common for name, w in whole.items()}


def rounded_weights(weights: Weights, slots: int = CYCLE_SLOTS) -> dict[str | None, int]:
    """Whole numbers, each at least 1, near the weights' shares of ``slots`` (4 slots a source at least)."""
    slots, total = max(slots, 4 * len(weights)), sum(weights.values()) or 1
    return {name: max(1, round(w / total * slots)) for name, w in weights.items()}


def plan_cycle(units: dict[str | None, int]) -> list[tuple[str | None, int, int, int, int]]:
    """``(name, turn, release, deadline, slot)`` for every block of one cycle."""
    slots = sum(units.values())
    jobs = sorted(((turn * slots // n, -(-(turn + 1) * slots // n), str(name), turn, name)
                   for name, n in units.items() for turn in range(n)), key=lambda job: job[:4])
    plan, ready, following = [], [], 0
    for slot in range(slots):
        while following < len(jobs) and jobs[following][0] <= slot:
            release, deadline, label, turn, name = jobs[following]
            heapq.heappush(ready, (deadline, label, turn, release, following))
            following += 1
        deadline, _, turn, release, job = heapq.heappop(ready)
        name = jobs[job][4]
        plan.append((name, turn, release, deadline, slot))
    return plan


def source_weights(docs: DataFrame, power: float = 0.7) -> dict[str | None, int]:
    """Target weights that lift small sources: a source's row count to the given power, rounded.

    Every source has a weight of its own; rows without a source are one, named ``None``. The
    driver holds one number for each source.
    """
    counts = docs.groupBy("source").count().orderBy("source").collect()
    return rounded_weights({r["source"]: r["count"] ** power for r in counts})


def mix_sources(docs: DataFrame, weights: Weights, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each row of ``docs(doc_id, source, ...)`` with its place in the mix.

    Adds ``block`` (of its source, ``block_rows`` rows long), ``release``, ``deadline`` and ``slot``
    of that block, and ``place``, the row's number in it. Ordered by ``slot`` and ``place`` the rows
    are the mix. All rows stay: once a source is used up, its slots are left out and the others
    go on in their order. Sources without a weight come after all others, in slots from
    ``AFTER_ALL`` on, without release and deadline. Within a source, rows are in the order of a
    hash of ``doc_id``. Columns with the names of the added ones are replaced.
    """
    spark, units = docs.sparkSession, whole_weights(weights)
    plan = plan_cycle(units)
    cycle = len(plan)

    def sized(table: DataFrame) -> DataFrame:  # neither table has more rows than the cycle has slots
        return F.broadcast(table) if cycle <= LONGEST_CYCLE else table

    turns = sized(spark.createDataFrame(plan, PLAN))
    streams = sized(spark.createDataFrame(list(units.items()), "name string, units long"))
    buckets = max(1, docs.count() // BUCKET_ROWS)
    given = docs.select("doc_id", "source", F.struct("*").alias("given"))  # its columns may have any name
    weighted = F.col("units").isNotNull()
    rows = given.join(streams, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "given", "doc_id", "units", F.xxhash64("doc_id").alias("hash"),
        F.struct(weighted.alias("weighted"), F.when(weighted, F.col("source")).alias("name")).alias("stream"))
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    # A source is numbered bucket by bucket, so that no task sorts a whole source.
    sizes = rows.groupBy("stream", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("stream").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("stream", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("stream", "bucket").orderBy("hash", "doc_id")
    rows = rows.withColumn("row", F.row_number().over(inside) - 1).join(starts, ["stream", "bucket"])
    number = F.col("start") + F.col("row")
    rows = rows.select("given", "stream", "units", F.floor(number / block_rows).alias("block"),
                       (number % block_rows).alias("place"))
    placed = rows.join(turns, F.col("stream.weighted") & F.col("stream.name").eqNullSafe(F.col("name"))
                       & (F.col("block") % F.col("units") == F.col("turn")), "left")
    shift = F.floor(F.col("block") / F.col("units")) * cycle
    added = {"block": F.col("block"), "release": F.col("release") + shift, "deadline": F.col("deadline") + shift,
             "slot": F.coalesce(F.col("slot") + shift, F.col("block") + AFTER_ALL), "place": F.col("place")}
    return placed.select(*(F.col(f"given.`{c}`") for c in docs.columns if c not in added),
                         *(v.alias(k) for k, v in added.items()))


def in_mixed_order(docs: DataFrame, weights: Weights) -> DataFrame:
    """``docs`` written in the order of the mix; the same rows and columns."""
    places = mix_sources(docs.select("doc_id", "source"), weights).select("doc_id", "slot", "place")
    places = places.groupBy(F.col("doc_id").alias("_id")).agg(F.min(F.struct("slot", "place")).alias("_at"))
    given = docs.select("doc_id", F.struct("*").alias("_given"))
    return given.join(places, F.col("doc_id").eqNullSafe(F.col("_id")), "left").orderBy("_at").select("_given.*")


def stretch_of_mix(docs: DataFrame, rows: int = STRETCH_ROWS) -> Column:
    """The number of the stretch, of ``rows`` rows at most, that a row of a stored mix is in.

    ``docs`` is read from the Parquet files of ``in_mixed_order``. Spark may read files in any order, so the
    number comes from each row's file and place there. Other tables are cut in the order of their partitions.
    """
    try:
        stored = docs.metadataColumn("_metadata")
        part = F.regexp_extract(stored["file_name"], r"part-(\d+)", 1).try_cast("long")
        at = F.shiftleft(F.coalesce(part, F.lit(0)), 33) + stored["row_index"]
    except AnalysisException:
        at = F.monotonically_increasing_id()
    return F.floor(at / rows)


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    docs = documents_of(spark, folder).select("doc_id", "source")
    return mix_sources(docs, source_weights(docs))
