"""Surrogate id assignment.

``dense_ids`` numbers rows by an order without pulling them into one partition:
rows are range-partitioned on the order and sorted inside each partition, each
row's position inside its partition comes from ``monotonically_increasing_id``,
and a per-partition count (one row per partition, so its size is bounded by the
partition count) supplies the offsets. The only shuffle of the rows is the range
exchange. The tagged rows are checkpointed once, so the counts and the numbering
read the same partitions even if Spark would otherwise recompute the exchange
with freshly sampled range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import materialize

_PID = "__pid"
_POS = "__pos"


def _as_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_ids(df: DataFrame, order: Sequence[Column | str], id_col: str,
              start: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order``.

    ``order`` must be a total order over the rows (end it with a unique column) so
    that a recomputed partition numbers its rows the same way. Without ``partitions`` their
    number follows the size of the rows, so that a few rows take one task and not hundreds.
    """
    cols = _as_cols(order)
    ranged = materialize(df.repartitionByRange(*([partitions] if partitions else []), *cols)
                         .sortWithinPartitions(*cols)
                         .withColumn(_PID, F.spark_partition_id())
                         .withColumn(_POS, F.monotonically_increasing_id()
                                     - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (start_col + F.col("__off") + F.col(_POS)).cast("bigint"))
    return numbered.drop(_PID, _POS, "__off")


def next_id_base(existing: DataFrame, id_col: str) -> Column:
    """``max(id_col) + 1`` of the stored table as a scalar subquery (1 when empty)."""
    return existing.select((F.coalesce(F.max(id_col), F.lit(0)) + 1).cast("bigint")).scalar()


def append_ids(new_rows: DataFrame, existing: DataFrame, id_col: str,
               order: Sequence[Column | str]) -> DataFrame:
    """Number new rows after the stored maximum: max+1, max+2, ... in ``order``."""
    return dense_ids(new_rows, order, id_col, start=next_id_base(existing, id_col))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one that sorts first by ``order`` (nulls in keys are equal)."""
    others = [c for c in df.columns if c not in key]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*others), ordering).alias("__row"))
    return picked.select(*key, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)
