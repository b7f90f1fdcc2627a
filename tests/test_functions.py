"""Scalar column rules on hand-made vectors, including odd shapes."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from pitwall.functions import (blank_to_null, checksum_id, contains_marker_to_null,
                               hash_key, json_key_text, key_seed, read_bigint,
                               read_date, read_double, read_int, round_half_away,
                               round_half_even)


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numeric_reads(spark):
    assert one_col(spark, ["12", "45.0", "-3.9", "abc", "", None], read_bigint) == \
        [12, 45, -3, None, None, None]
    assert one_col(spark, ["99999999999", "7"], read_int) == [None, 7]
    assert one_col(spark, ["6.5", "NaN", "Infinity", "x"], read_double) == [6.5, None, None, None]


def test_dates(spark):
    import datetime as dt
    got = one_col(spark, ["2024-01-05", "2024-1-5", "2025-02-30", "2024-13-01", "x"], read_date)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None]


def test_missing_markers(spark):
    assert one_col(spark, ["\\N", "", "x", None], blank_to_null) == [None, None, "x", None]
    assert one_col(spark, ["12\\N", "\\N", "3.5"], contains_marker_to_null) == [None, None, "3.5"]


def test_rounding(spark):
    assert one_col(spark, [12.5, -12.5, 2.4], lambda c: round_half_away(c), "double") == \
        [13.0, -13.0, 2.0]
    assert one_col(spark, [1440001 / 16], lambda c: round_half_even(c, 3), "double") == [90000.062]


def test_checksum_ids(spark):
    got = one_col(spark, ["ab", "ba", "Räikkönen", ""], checksum_id)
    assert got == [195, 195, 196, 0]


def test_key_seed_writes_null_as_none(spark):
    df = spark.createDataFrame([("A", None)], "a string, b string")
    assert df.select(key_seed("a", "b")).first()[0] == "A_None"


@pytest.mark.parametrize("parts", [["Kimi", "Räikkönen", "1979-10-17", "Finnish"],
                                   ["Lum", "Mirudrud", None, "Velian"]])
def test_hash_key_matches_sha256_of_json(spark, parts):
    df = spark.createDataFrame([tuple(parts)], "a string, b string, c string, d string")
    text, key = df.select(json_key_text("a", "b", "c", "d").alias("t")).select(
        "t", hash_key(F.col("t"))).first()
    expected_text = json.dumps(parts, ensure_ascii=False, separators=(",", ":"))
    assert text == expected_text
    assert key == int(hashlib.sha256(expected_text.encode("utf-8")).hexdigest()[:15], 16)
