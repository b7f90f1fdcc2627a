"""The daily rebuild publishes the same tables every time it runs."""

from __future__ import annotations

import datetime as dt
import os

from pitwall.plans.batch import warehouse_batch_rebuild
from pitwall.sources.warehouse import STORED_TABLES, State, Warehouse


def _tables(spark, root):
    tables = Warehouse(spark, root, "").tables()
    return {t: sorted(map(tuple, tables[t].collect()), key=str) for t in STORED_TABLES}


def test_rebuild_twice_gives_identical_tables(spark, small, scratch):
    counts = {}
    for run in ("a", "b"):
        root = os.path.join(scratch, run)
        counts[run] = {r.table_name: r.row_count for r in
                       warehouse_batch_rebuild(spark, small, warehouse_dir=root).collect()}
    assert counts["a"] == counts["b"] and len(counts["a"]) == 10
    first, second = _tables(spark, os.path.join(scratch, "a")), _tables(spark, os.path.join(scratch, "b"))
    for t in STORED_TABLES:
        assert first[t] == second[t], t
    ids = [r[0] for r in first["wh_locations"]]
    assert sorted(ids) == list(range(len(ids)))


def test_rebuild_raises_the_version_and_clears_the_mark(spark, small, scratch):
    warehouse = Warehouse(spark, scratch, small)
    warehouse.commit(State(4, dt.date(2025, 1, 1)))
    warehouse_batch_rebuild(spark, small, warehouse_dir=scratch)
    assert (warehouse.state().version, warehouse.state().high_water_mark) == (5, None)
