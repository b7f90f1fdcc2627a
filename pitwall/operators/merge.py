"""Null-safe key lookups and dimension merges expressed as joins and unions.

Stored Parquet has no ``MERGE``; each merge is a pure function
``(current table, incoming rows) -> next table`` that the caller writes to a new
version. Natural keys compare exactly (case, spaces, accents) with nulls equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ids import append_ids


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition: every (left column, right column) pair equal, nulls equal."""
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def lowest_ids(dim: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """One row per natural key with the lowest id among stored rows sharing it."""
    return dim.groupBy(*key).agg(F.min(id_col).alias(id_col))


def lookup_id(df: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]], id_col: str,
              out_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the lowest ``id_col`` of ``dim`` whose key equals the row's, else null.

    The dimension is first reduced to one row per key, so the join cannot fan
    out; Spark picks broadcast or sort-merge from the runtime size (AQE).
    """
    out_col = out_col or id_col
    dim_cols = [rc for _, rc in pairs]
    keys = lowest_ids(dim, dim_cols, id_col)
    renamed = keys.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(dim_cols)],
                          F.col(id_col).alias(out_col))
    on = null_safe_on(df, renamed, [(lc, f"__k{i}") for i, (lc, _) in enumerate(pairs)])
    joined = df.join(renamed, on, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(pairs))])


def absent(incoming: DataFrame, stored: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Incoming rows with no stored row of equal key (null-safe anti join)."""
    return incoming.join(stored, null_safe_on(incoming, stored, pairs), "left_anti")


def get_or_create(stored: DataFrame, incoming: DataFrame, key: Sequence[str], id_col: str,
                  order: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert the distinct incoming keys that are not stored yet.

    ``incoming`` carries the key columns (named as in ``stored``) and optionally
    more stored columns; new ids continue from the stored maximum in ``order``
    (default: the key). Returns ``(whole table, inserted rows)``; stored rows
    never change, duplicates among them included.
    """
    new = absent(incoming.dropDuplicates(list(key)), stored, [(k, k) for k in key])
    numbered = append_ids(new, stored, id_col, list(order or key))
    inserted = numbered.select(*[F.col(c) if c in numbered.columns else
                                 F.lit(None).cast(stored.schema[c].dataType).alias(c)
                                 for c in stored.columns])
    return stored.unionByName(inserted), inserted


def collapse_repeats(rows: DataFrame, group: Sequence[str], order: Sequence[str],
                     values: Sequence[str]) -> DataFrame:
    """Drop a row when the previous row of its group (in ``order``) has equal ``values``.

    In an order-dependent merge a row equal to its predecessor is always a skip
    (the predecessor leaves an equal row in the table), so this shortens every
    sequential fold to the number of actual changes.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    same = None
    for v in values:
        c = F.lag(F.col(v)).over(w).eqNullSafe(F.col(v))
        same = c if same is None else same & c
    first = F.row_number().over(w) == 1
    return rows.withColumn("__keep", first | ~same).filter("__keep").drop("__keep")


def _flag_stored_namesakes(rows: DataFrame, stored: DataFrame, key: Sequence[str],
                           values: Sequence[str], id_col: str) -> DataFrame:
    """Add ``__namesake``: a stored row other than its key's lowest-id one has equal values.

    Both steps are shuffles on the key or on key and values (a partial
    aggregate, then equi-joins), so a key with many stored rows is spread by
    value and split by adaptive skew handling rather than gathered into one task.
    """
    low = lowest_ids(stored, key, id_col).select(
        *[F.col(k).alias(f"__l{i}") for i, k in enumerate(key)], F.col(id_col).alias("__low"))
    others = (stored.join(low, null_safe_on(stored, low, [(k, f"__l{i}") for i, k in enumerate(key)]))
              .filter(F.col(id_col) != F.col("__low")))
    cols = [*key, *values]
    seen = (others.select(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(cols)]).distinct()
            .withColumn("__namesake", F.lit(True)))
    flagged = rows.join(seen, null_safe_on(rows, seen, [(c, f"__o{i}") for i, c in enumerate(cols)]),
                        "left")
    return flagged.select(*[rows[c] for c in rows.columns],
                          F.coalesce(F.col("__namesake"), F.lit(False)).alias("__namesake"))


def _ddl(df: DataFrame, cols: Sequence[str]) -> str:
    return ", ".join(f"{c}: {df.schema[c].dataType.simpleString()}" for c in cols)


def merge_by_change_count(stored: DataFrame, incoming: DataFrame, key: Sequence[str],
                          values: Sequence[str], id_col: str, order: Sequence[str]) -> DataFrame:
    """Order-dependent dimension merge on a match key.

    Incoming rows are applied one by one in ``order``, each seeing the effect of
    the ones before. Candidates are stored rows with an equal ``key``:

    * no candidate: insert the row;
    * a candidate equal in all ``values`` (nulls equal): skip;
    * else, against the lowest-id candidate: exactly one value differs, so set it
      there; more differ, so insert the row as a namesake.

    New ids continue from the stored maximum in the incoming order. The fold runs
    JVM-side with ``aggregate`` over each key's sorted rows, after consecutive
    repeats are dropped, so a key's sequence has one element per actual change.
    Stored rows other than the lowest-id candidate never change during the fold,
    so whether a row equals one of them is decided by a join beforehand; the fold
    carries only this batch's rows, however many rows a key already has stored.
    Replaying a batch is only safe from the table as it was before the batch.
    """
    inc = _flag_stored_namesakes(
        collapse_repeats(incoming.select(*key, *values, *order), key, order, values),
        stored, key, values, id_col)
    vals_ddl = _ddl(incoming, values)
    ord_ddl = _ddl(incoming, order)
    rows = (inc.groupBy(*key)
            .agg(F.array_sort(F.collect_list(F.struct(F.struct(*order).alias("o"), *values,
                                                      F.col("__namesake").alias("__namesake"))))
                 .alias("rows")))
    candidates = (stored.groupBy(*key)
                  .agg(F.min_by(F.struct(id_col, *values), F.col(id_col)).alias("c0")))
    on = null_safe_on(rows, candidates, [(k, k) for k in key])
    joined = rows.join(candidates, on, "left").select(*[rows[k] for k in key], "rows", "c0")

    fixed_type = f"array<struct<{vals_ddl}>>"
    inserts_type = f"array<struct<o: struct<{ord_ddl}>, {vals_ddl}>>"
    c0 = F.col("c0")
    init = F.struct(
        c0.isNotNull().alias("has_c"),
        c0[id_col].alias("c_id"),
        *[c0[v].alias(f"c_{v}") for v in values],
        F.lit(None).cast(f"struct<{ord_ddl}>").alias("c_new_ord"),
        F.array().cast(fixed_type).alias("fixed"),
        F.array().cast(inserts_type).alias("inserts"))

    def step(acc, r):
        same_c = acc["has_c"]
        for v in values:
            same_c = same_c & r[v].eqNullSafe(acc[f"c_{v}"])

        def equal_to_r(x):
            cond = F.lit(True)
            for v in values:
                cond = cond & x[v].eqNullSafe(r[v])
            return cond

        in_fixed = r["__namesake"] | F.exists(acc["fixed"], equal_to_r)
        diffs = sum(F.when(r[v].eqNullSafe(acc[f"c_{v}"]), 0).otherwise(1) for v in values)
        new_c = ~acc["has_c"]
        act = ~new_c & ~(same_c | in_fixed)
        update = act & (diffs == 1)
        insert = act & (diffs > 1)
        r_vals = F.struct(*[r[v].alias(v) for v in values])
        return F.struct(
            F.lit(True).alias("has_c"),
            acc["c_id"].alias("c_id"),
            *[F.when(new_c | update, r[v]).otherwise(acc[f"c_{v}"]).alias(f"c_{v}") for v in values],
            F.when(new_c, r["o"]).otherwise(acc["c_new_ord"]).alias("c_new_ord"),
            F.when(insert, F.concat(acc["fixed"], F.array(r_vals))).otherwise(acc["fixed"])
            .alias("fixed"),
            F.when(insert, F.concat(acc["inserts"], F.array(F.struct(
                r["o"].alias("o"), *[r[v].alias(v) for v in values]))))
            .otherwise(acc["inserts"]).alias("inserts"))

    folded = joined.select(*key, F.aggregate("rows", init, step).alias("s"))
    updates = folded.filter(F.col("s.c_id").isNotNull()).select(
        F.col("s.c_id").alias("__id"), *[F.col(f"s.c_{v}").alias(f"__{v}") for v in values])
    created = folded.filter(F.col("s.c_new_ord").isNotNull()).select(
        *key, F.col("s.c_new_ord").alias("o"), *[F.col(f"s.c_{v}").alias(v) for v in values])
    namesakes = folded.select(*key, F.explode("s.inserts").alias("i")).select(
        *key, F.col("i.o").alias("o"), *[F.col(f"i.{v}").alias(v) for v in values])
    new_rows = append_ids(created.unionByName(namesakes), stored, id_col, ["o"])
    kept = stored.join(updates, stored[id_col] == updates["__id"], "left")
    kept = kept.select(*[F.when(F.col("__id").isNotNull(), F.col(f"__{c}")).otherwise(F.col(c)).alias(c)
                         if c in values else F.col(c) for c in stored.columns])
    return kept.unionByName(new_rows.select(*stored.columns))
