"""What several corpus operators share: links to components, training splits, table reads."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import store
from pitwall.sources.tables import read_table


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents",
                      "doc_id bigint, text string, lang string, source string, n_chars bigint")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from all training: a fixed quarter, chosen by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its least node.

    Each round first hangs the larger neighbours of every node on its least neighbour, then
    does the same for the smaller ones, until only stars are left. Rounds grow with the
    logarithm of the longest chain. A node's least neighbour is an aggregate joined back, so
    a node with very many neighbours is never gathered in one place.
    """
    edges = store(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("hi != lo").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        before = state
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("peer")).union(
            edges.select("lo", "hi"))
        least = both.groupBy("node").agg(F.least("node", F.min("peer")).alias("least"))
        larger = both.join(least, "node").where("peer > node").select(
            F.col("peer").alias("hi"), F.col("least").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        moved = larger.join(least, "hi").where("lo != least").select(
            F.col("lo").alias("hi"), F.col("least").alias("lo"))
        edges = store(least.select("hi", F.col("least").alias("lo")).union(moved).distinct(), "links")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left[i]`` and ``right[i]`` in place.

    ``labels[i]`` is the smallest index in the group of ``i``, before and after.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up
