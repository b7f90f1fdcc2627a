"""Id assignment, first-per-key, get-or-create and the change-count merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.operators.ids import append_ids, dense_ids, first_per_key
from pitwall.operators.merge import get_or_create, lookup_id, merge_by_change_count

D1, D2 = dt.date(1980, 1, 1), dt.date(1981, 2, 2)


def test_dense_ids_follow_order_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(13)
    got = dense_ids(df, ["k"], "n", start=5, partitions=7).collect()
    assert sorted((r.k, r.n) for r in got) == [(k, k + 5) for k in range(1000)]


def test_dense_ids_of_few_rows_take_one_task(spark):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("k")).repartition(5)
    numbered = dense_ids(df, ["k"], "n")
    assert numbered.rdd.getNumPartitions() == 1
    assert all(r.k == r.n for r in numbered.collect())


def test_append_ids_continue_after_stored_maximum(spark):
    stored = spark.createDataFrame([(7, "a"), (3, "b")], "id bigint, v string")
    new = spark.createDataFrame([("y",), ("x",)], "v string")
    got = append_ids(new, stored, "id", ["v"]).orderBy("id").collect()
    assert [(r.id, r.v) for r in got] == [(8, "x"), (9, "y")]
    empty = spark.createDataFrame([], "id bigint, v string")
    got = append_ids(new, empty, "id", ["v"]).orderBy("id").collect()
    assert [r.id for r in got] == [1, 2]


def test_first_per_key_keeps_earliest_and_groups_nulls(spark):
    df = spark.createDataFrame([(None, 5, "late"), (None, 2, "early"), (1, 9, "only")],
                               "k int, line long, v string")
    got = {(r.k, r.v) for r in first_per_key(df, ["k"], ["line"]).collect()}
    assert got == {(None, "early"), (1, "only")}


def test_get_or_create_is_idempotent_and_null_safe(spark):
    stored = spark.createDataFrame([(1, "X", None), (2, "X", None)], "id bigint, name string, nat string")
    incoming = spark.createDataFrame([("X", None), ("Y", "A"), ("Y", "A")], "name string, nat string")
    whole, inserted = get_or_create(stored, incoming, ["name", "nat"], "id")
    assert [(r.id, r.name, r.nat) for r in inserted.collect()] == [(3, "Y", "A")]
    again, inserted_again = get_or_create(whole, incoming, ["name", "nat"], "id")
    assert inserted_again.count() == 0
    assert again.count() == 3


def test_lookup_takes_lowest_id_and_nulls_match(spark):
    dim = spark.createDataFrame([(5, "a", None), (2, "a", None), (9, "b", "z")],
                                "id bigint, k1 string, k2 string")
    rows = spark.createDataFrame([("a", None), ("b", None)], "x string, y string")
    got = {(r.x, r.out) for r in lookup_id(rows, dim, [("x", "k1"), ("y", "k2")], "id", "out").collect()}
    assert got == {("a", 2), ("b", None)}


def _drivers(spark, rows):
    return spark.createDataFrame(rows, "driverId bigint, name string, surname string, dob date, nationality string")


def _incoming(spark, rows):
    return spark.createDataFrame([(n, s, d, nat, i) for i, (n, s, d, nat) in enumerate(rows)],
                                 "name string, surname string, dob date, nationality string, o int")


def _merge(stored, incoming):
    out = merge_by_change_count(stored, incoming, ["name", "surname"], ["dob", "nationality"],
                                "driverId", ["o"])
    return sorted((r.driverId, r.dob, r.nationality) for r in out.collect())


def test_change_count_merge_skip_update_insert(spark):
    stored = _drivers(spark, [(1, "A", "B", D1, "n1")])
    assert _merge(stored, _incoming(spark, [("A", "B", D1, "n1")])) == [(1, D1, "n1")]
    assert _merge(stored, _incoming(spark, [("A", "B", D2, "n1")])) == [(1, D2, "n1")]
    assert _merge(stored, _incoming(spark, [("A", "B", D2, "n2")])) == [(1, D1, "n1"), (2, D2, "n2")]
    assert _merge(stored, _incoming(spark, [("A", "B", D2, "n2"), ("A", "B", D2, "n2")])) == \
        [(1, D1, "n1"), (2, D2, "n2")]


def test_change_count_merge_chains_within_a_batch(spark):
    empty = _drivers(spark, [])
    batch = [("A", "B", D1, "n1"), ("A", "B", D2, "n1"), ("A", "B", D2, "n2")]
    once = _merge(empty, _incoming(spark, batch))
    assert once == [(1, D2, "n2")]
    # Replaying the batch on its own result is not a no-op: (d1, n1) differs in both.
    replay = merge_by_change_count(_drivers(spark, [(1, "A", "B", D2, "n2")]), _incoming(spark, batch),
                                   ["name", "surname"], ["dob", "nationality"], "driverId", ["o"])
    assert sorted((r.dob, r.nationality) for r in replay.collect()) == [(D1, "n1"), (D2, "n2")]


def test_change_count_merge_inserts_unknown_name(spark):
    stored = _drivers(spark, [(4, "A", "B", D1, "n1")])
    got = _merge(stored, _incoming(spark, [("C", "D", None, None)]))
    assert got == [(4, D1, "n1"), (5, None, None)]


def test_dense_ids_exact_on_a_sampled_range(spark):
    # Enough rows that range bounds come from a sample, not from every row.
    n = 300_000
    df = spark.range(0, n, numPartitions=12).select(
        ((F.col("id") * 7_654_321) % n).alias("k"), F.lit("x").alias("payload"))
    numbered = dense_ids(df, ["k"], "n", start=1, partitions=16)
    check = numbered.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("n").alias("ids"),
                         F.sum(F.abs(F.col("n") - F.col("k") - 1)).alias("off")).first()
    assert (check.rows, check.ids, check.off) == (n, n, 0)


def test_change_count_merge_skips_a_row_equal_to_a_stored_namesake(spark):
    stored = _drivers(spark, [(1, "A", "B", D1, "n1"), (2, "A", "B", D2, "n2"),
                              (3, "A", "B", D2, None)])
    got = _merge(stored, _incoming(spark, [("A", "B", D2, "n2"), ("A", "B", D2, None)]))
    assert got == [(1, D1, "n1"), (2, D2, "n2"), (3, D2, None)]


def _fold_one_by_one(stored, incoming):
    """The merge rule applied row by row in plain Python, for comparison."""
    table = [list(r) for r in stored]
    next_id = max((r[0] for r in table), default=0) + 1
    for name, surname, dob, nat, _ in sorted(incoming, key=lambda r: r[4]):
        cands = sorted((r for r in table if (r[1], r[2]) == (name, surname)), key=lambda r: r[0])
        if not cands:
            table.append([next_id, name, surname, dob, nat])
            next_id += 1
        elif any((r[3], r[4]) == (dob, nat) for r in cands):
            continue
        elif (cands[0][3] != dob) + (cands[0][4] != nat) == 1:
            cands[0][3], cands[0][4] = dob, nat
        else:
            table.append([next_id, name, surname, dob, nat])
            next_id += 1
    return sorted((r[0], r[3], r[4]) for r in table)


def test_change_count_merge_equals_a_row_by_row_fold(spark):
    import random

    rng = random.Random(7)
    names = [("A", "B"), ("A", "C"), (None, "B")]
    for _ in range(4):
        ids = rng.sample(range(1, 40), 8)
        stored = [(ids.pop(), *rng.choice(names), rng.choice([D1, D2, None]),
                   rng.choice(["n1", "n2", None])) for _ in range(rng.randint(0, 7))]
        incoming = [(*rng.choice(names), rng.choice([D1, D2, None]), rng.choice(["n1", "n2", None]), i)
                    for i in range(14)]
        got = _merge(_drivers(spark, stored), spark.createDataFrame(
            incoming, "name string, surname string, dob date, nationality string, o int"))
        assert got == _fold_one_by_one(stored, incoming)
