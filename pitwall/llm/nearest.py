"""Exact top-k search by inner product over vectors grouped by their length.

A task holds a range of lengths and goes through it in buckets, longest first. The k-th best
product that a query has so far, over the lengths of the query and of the bucket's longest
vector, is the cosine that a better match must reach there. Above 1 the bucket is skipped.
If it is high, one coordinate already rules out most vectors: the query's largest one, in which
a match can't be far away. If it is low, only vectors that are too short are left out. What
remains is multiplied exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.vectors import embeddings_of, is_usable, stack

BUCKET_ROWS = 1024
QUERY_ROWS = 16384
TASK_ROWS = 100_000
COORDINATE_COSINE = 0.8
SCALE = 256


class BestMatches:
    """The k best (score, id) of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.floor = np.full(queries, -np.inf)  # what a match must reach to count
        self.found = np.empty((3, 0), np.int64)  # query, score, id

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        if not len(query):
            return
        found = np.concatenate([self.found, np.stack([query, score.astype(np.int64), vec_id])], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(found.shape[1]) - first
        self.found = found[:, rank < self.k]
        last = found[:, rank == self.k - 1]
        self.floor[last[0]] = last[1]


def multiply(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors held as doubles, exact also beyond 2**53."""
    most = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    if most < 2.0 ** 53:
        return queries @ rows.T
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def search_bucket(best: BestMatches, queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray,
                  row_ids: np.ndarray) -> None:
    """Add the matches of one bucket, whose rows are sorted by falling length."""
    lengths, of_query = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = best.floor / (of_query * lengths[0])
    cosine[np.isnan(cosine)] = -np.inf  # a product with a zero vector is zero
    slack = 1e-7  # keeps rounding from ruling out an equal score
    by_coordinate = (cosine >= COORDINATE_COSINE) & (cosine <= 1 + slack)
    for q in np.nonzero(by_coordinate)[0]:
        axis = np.abs(queries[q]).argmax()
        # The angle to the axis differs from the query's by the angle between the two at most.
        angle, spread = np.arccos([np.clip(queries[q, axis] / of_query[q], -1, 1), min(cosine[q], 1)])
        least, most = np.cos(min(angle + spread, np.pi)) - slack, np.cos(max(angle - spread, 0)) + slack
        value = rows[:, axis] / np.maximum(lengths, 1e-300)
        some = np.nonzero((value >= least) & (value <= most))[0]
        score = multiply(queries[q:q + 1], rows[some])[0]
        keep = (score >= best.floor[q]) & (row_ids[some] != query_ids[q])
        best.add(np.full(keep.sum(), q), score[keep], row_ids[some][keep])
    rest = np.nonzero(cosine < COORDINATE_COSINE)[0]
    for start in range(0, len(rest), 2048):
        some = rest[start:start + 2048]
        shortest = np.min(np.where(best.floor[some] > 0, best.floor[some] / np.maximum(of_query[some], 1e-300), 0))
        long = rows[:np.searchsorted(-lengths, -shortest * (1 - slack), side="right")]
        if not len(long):
            continue
        score = multiply(queries[some], long)
        own = query_ids[some][:, None] == row_ids[None, :len(long)]
        floor = best.floor[some]
        if len(long) > best.k:  # one more than k, as the query itself may be among them
            floor = np.maximum(floor, np.partition(score, -best.k - 1, axis=1)[:, -best.k - 1])
        q, r = np.nonzero((score >= floor[:, None]) & ~own)
        best.add(some[q], score[q, r], row_ids[r])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows of ``vectors`` for each query.

    Both tables have ``vec_id`` and ``embedding``. Each component x counts as floor(256 x), and
    the score is the integer inner product. A query never finds its own ``vec_id``. Vectors that
    are null or hold null or non-finite components take no part; only vectors of the same
    number of components are compared. Queries go out in blocks of ``QUERY_ROWS``.
    """
    vectors, queries = (t.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding") for t in (vectors, queries))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    tasks = max(1, -(-vectors.count() // TASK_ROWS))
    ranges = vectors.withColumn("square", square).repartitionByRange(tasks, F.desc("square"), "vec_id")
    count = queries.count()
    blocks = max(1, -(-count // QUERY_ROWS))
    parts = []
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
        parts.append(ranges.mapInPandas(_search(block, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _search(block: pd.DataFrame, k: int):
    """The search of one block of queries in one range of vectors."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = block["embedding"].map(len)
        groups = {size: block[sizes == size] for size in sorted(set(sizes))}
        queries = {size: (np.floor(SCALE * stack(g["embedding"])), g["vec_id"].to_numpy()) for size, g in groups.items()}
        best = {size: BestMatches(len(ids), k) for size, (_, ids) in queries.items()}
        for batch in batches:
            of_size = batch["embedding"].map(len)
            for size in queries.keys() & set(of_size):
                some = batch[of_size == size]
                rows, ids = np.floor(SCALE * stack(some["embedding"])), some["vec_id"].to_numpy()
                order = np.argsort(-np.linalg.norm(rows, axis=1), kind="stable")
                for start in range(0, len(order), BUCKET_ROWS):
                    bucket = order[start:start + BUCKET_ROWS]
                    search_bucket(best[size], *queries[size], rows[bucket], ids[bucket])
        for size, found in best.items():
            query, score, vec_id = found.found
            yield pd.DataFrame({"query_id": queries[size][1][query], "vec_id": vec_id, "score": score})

    return search


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is divisible by 50."""
    vectors = embeddings_of(spark, folder)
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
