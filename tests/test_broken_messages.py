"""Broken and odd texts in messages, API bodies and numbers; all of them are made up for the test."""

import os

import pytest
from pyspark.errors import AnalysisException

from pitwall.functions import read_double
from pitwall.sources.warehouse import stored_tables
from pitwall.sources import api, feed

BROKEN = ['{"season": "2024", "rou', "plain text", '{"season": "2024"} and more', "17", ""]


@pytest.mark.parametrize("topic", feed.TOPICS)
def test_broken_messages_are_set_aside(spark, topic):
    rows = [(topic, 0, i, None, value) for i, value in enumerate([*BROKEN, '{"season": "2024", "round": "1"}'])]
    messages = spark.createDataFrame(rows, feed.MESSAGE_SCHEMA)
    assert sorted(r["offset"] for r in feed.message_rejects(messages).collect()) == list(range(len(BROKEN)))


def test_api_bodies_need_an_object_with_mrdata(spark):
    bodies = ['{"MRData": {"total": "0"}}', '{"MRData": {"total": "0"}} x', '{"MRData": "{text"}', '{"MRData": {"to', None]
    rows = [(f"http://example.org/api/s/2025/{i}/results.json", 200, body) for i, body in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "url string, status int, body string").selectExpr(
        "url", "status", "timestamp'2025-01-01' AS fetched_at", "body")
    assert [r["url"] for r in api.latest_good(responses).collect()] == [rows[0][0]]
    assert api.rejects(responses).count() == 4


def test_only_decimal_text_is_a_number(spark):
    texts = {"5f": None, "21000d": None, "0x1p3": None, "NaN": None, "6.5": 6.5, "1e3": 1000.0, "-7": -7.0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", read_double("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts


def test_a_missing_warehouse_table_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        stored_tables(spark, scratch)
