"""The extract read straight from its headed CSV files."""

from __future__ import annotations

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.functions import read_date
from pitwall.plans import batch, star
from pitwall.sources.extract import EXTRACT_TYPES, kept_rows, pit_ms, read_extract_csv
from pitwall.sources.tables import read_table


def _write(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def test_csv_extract_keeps_marker_and_empty_apart(spark, scratch):
    # Invented three-line extract with only the columns the checks read.
    header = "resultId,raceId,driverId,fp1_date,fp1_time,sprint_date,sprint_time,milliseconds_pitstops,location,country"
    lines = [header,
             "1,10,100,2024-03-01,11:00:00,\\N,\\N,21000,Lopoa,Vaskelia",
             "2,10,101,2024-03-01,11:00:00,,,1000000,Lopoa,Vaskelia",
             "3,11,100,\\N,\\N,,,'22000',Urgor,Renenia"]
    df = read_extract_csv(spark, _write(scratch, extract="\n".join(lines) + "\n"))
    rows = df.orderBy("line_no").collect()
    assert [r.resultId for r in rows] == ["1", "2", "3"]
    assert rows[0].sprint_date == "\\N" and rows[1].sprint_date is None
    kept = kept_rows(df)
    assert sorted(r.resultId for r in kept.collect()) == ["1", "3"]
    sessions = star.dim_session(kept.select("*", *[
        F.lit(None).cast("string").alias(c)
        for c in ["fp2_date", "fp2_time", "fp3_date", "fp3_time", "quali_date", "quali_time"]]))
    got = sorted((r.raceId, r.sessionType, str(r.sessionDate)) for r in sessions.collect())
    assert got == [(10, "fp1", "2024-03-01"), (10, "sprint", "None"), (11, "fp1", "None")]


def test_records_that_span_lines_and_files_with_other_column_orders(spark, scratch):
    path = _write(scratch,
                  b='driverId,resultId,location\n00100,4," a, ""b"" "\n101,5,"two\nlines\r\nand a third"\n',
                  a='resultId,driverId,location\n1,NA,"one\n\nbreak"\n2,\'7,""\n3,nan,\n',
                  c='resultId,driverId,location\n', d='"location","extra","resultId"\n\\N,9,6\n x ,,7')
    got = [tuple(r) for r in read_extract_csv(spark, path).select(
        "line_no", "resultId", "driverId", "location").orderBy("line_no").collect()]
    assert got == [(1, "1", "NA", "one\n\nbreak"), (2, "2", "'7", None), (3, "3", "nan", None),
                   (4, "4", "00100", ' a, "b" '), (5, "5", "101", "two\nlines\r\nand a third"),
                   (6, "6", None, "\\N"), (7, "7", None, " x ")]


def test_rebuild_from_files_equals_rebuild_from_the_table(spark, small, scratch):
    columns = [c for c, _ in EXTRACT_TYPES[1:]]
    extract = read_table(spark, small, "race_extract")
    files = os.path.join(scratch, "csv")
    extract.repartitionByRange(3, "line_no").sortWithinPartitions("line_no").select(columns).write.csv(
        files, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    read = read_extract_csv(spark, files)
    assert read.count() == extract.count()
    ordered = extract.select(F.row_number().over(Window.orderBy("line_no")).cast("long").alias("line_no"), *columns)
    assert read.select("line_no", *columns).exceptAll(ordered).isEmpty()
    counts = [{r.table_name: r.row_count for r in batch.warehouse_batch_rebuild(
        spark, small, warehouse_dir=os.path.join(scratch, name), extract=source).collect()}
        for name, source in {"files": read, "table": None}.items()]
    assert counts[0] == counts[1]


def test_typed_columns_are_not_compiled_into_one_method(spark, small):
    plan = batch.extract_typed(spark, small)._jdf.queryExecution().executedPlan().toString()
    project = next(line for line in plan.splitlines() if "Project" in line)
    assert "*(" not in project


def test_dates_with_and_without_padding(spark):
    texts = {"2003-7-6": "2003-07-06", "2003-07-06": "2003-07-06", " 2003-07-06": None, "2003-07": None, "2003-02-30": None,
             "2003-07-06T": None, "0001-01-01": "0001-01-01"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", read_date("t").cast("string").alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts


def test_guard_reads_plain_durations_cheaply_and_others_in_full(spark, scratch):
    # Invented durations, some of them damaged.
    texts = ["21000", "999999", "1000000", "-5", "'21000'", "21000.5", " 7 ", "+7", "007", "\x7f7", "1e3", "5f", "NaN", "\\N", "", None]
    odd = spark.createDataFrame([(t,) for t in texts], "milliseconds_pitstops string")
    wanted = odd.filter(pit_ms() <= 999999).collect()
    assert kept_rows(odd).collect() == wanted and len(wanted) == 9

    spark.range(3_000_000).select((F.col("id") % 1_000_000).cast("string").alias("milliseconds_pitstops")).write.parquet(scratch)
    plain = spark.read.parquet(scratch)

    def seconds(rows):
        best = float("inf")
        for _ in range(4):
            start = time.perf_counter()
            assert rows.count() == 3_000_000
            best = min(best, time.perf_counter() - start)
        return best

    assert seconds(kept_rows(plain)) < 0.75 * seconds(plain.filter(pit_ms() <= 999999))
