"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

Fingerprints are points in Hamming space. A tree built from a bounded sample deals them to
shards: at each node, points near its vantage point go one way, the others the other way. By
the triangle inequality, two points at most ``r`` bits apart differ by at most ``r`` in their
distance to any vantage point. So a point within ``r`` of a boundary also visits the other
side, and no close pair is lost. Only distinct fingerprints are compared, hence a group of
copies costs as much as one document, whatever its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import connected_components, documents_of, merge_labels
from pitwall.session import materialize

SHARD_ROWS = 8192
SAMPLE_ROWS = 1 << 17
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    ``A-Z`` are lower-cased; words are parted by ASCII white space. A text with fewer words
    than a shingle is one shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def unsigned(batch: pd.DataFrame) -> np.ndarray:
    """Fingerprints as unsigned numbers; of a signed one, numpy would count the bits of its absolute value."""
    return batch["fingerprint"].to_numpy(np.int64).view(np.uint64)


def grow_tree(sample: np.ndarray, depth: int, reach: int) -> tuple | None:
    """``(vantage point, radius, inner, outer)``, nested; ``None`` is a shard."""
    if depth == 0 or len(sample) < 4:
        return None
    best = None
    for vantage in sample[:: max(1, len(sample) // 8)][:8]:
        distance = np.bitwise_count(sample ^ vantage)
        radius = int(np.median(distance))
        inner = distance <= radius
        crossing = np.count_nonzero((distance > radius - reach) & (distance <= radius + reach))
        cost = max(inner.sum(), len(sample) - inner.sum()) + crossing / 2
        if not inner.all() and (best is None or cost < best[0]):
            best = cost, int(vantage), radius, inner
    if best is None:
        return None
    _, vantage, radius, inner = best
    return (vantage, radius, grow_tree(sample[inner], depth - 1, reach),
            grow_tree(sample[~inner], depth - 1, reach))


def route(tree: tuple | None, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, row numbers, whether the shard is their home)``; each row has one home."""
    todo = [(tree, 1, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, shard, rows, home = todo.pop()
        if not len(rows):
            continue
        if node is None:
            yield shard, rows, home
            continue
        vantage, radius, inner, outer = node
        distance = np.bitwise_count(points[rows] ^ np.uint64(vantage)).astype(np.int16)
        near = distance <= radius
        # Of a pair parted here, the outer point visits the inner side, where its partner stays.
        into = near | (distance <= radius + reach)
        out = ~near | (~home & (distance > radius - reach))
        todo.append((inner, 2 * shard, rows[into], home[into] & near[into]))
        todo.append((outer, 2 * shard + 1, rows[out], home[out] & ~near[out]))


def link_shard(points: np.ndarray, home: np.ndarray, reach: int) -> np.ndarray:
    """For each point the index of the first point of its group; pairs include a home point."""
    labels = np.arange(len(points))
    distance = np.bitwise_count(points ^ points[0]).astype(np.int16)
    order = np.argsort(distance, kind="stable")
    bounds = np.searchsorted(distance[order], np.arange(66 + reach))
    for d in range(65):
        own = order[bounds[d]:bounds[d + 1]]
        # A partner's distance to the pivot differs by reach at most; nearer ones had their turn.
        others = order[bounds[d]:bounds[d + reach + 1]]
        step = max(1, (1 << 21) // max(1, len(others)))
        for start in range(0, len(own), step):
            rows = own[start:start + step]
            i, j = np.nonzero(np.bitwise_count(points[rows][:, None] ^ points[others]) <= reach)
            i, j = rows[i], others[j]
            keep = (i != j) & (home[i] | home[j])
            merge_labels(labels, i[keep], j[keep])
    return labels


def link_fingerprints(prints: DataFrame, reach: int) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs at most ``reach`` bits apart.

    ``prints`` has one column ``fingerprint`` of distinct values. A shard gives back a star
    per group, not its pairs. Distinct values within a few bits of each other are few by
    nature, so the halving always ends in shards of bounded size.
    """
    total = prints.count()
    depth = max(0, math.ceil(math.log2(max(1, total) / SHARD_ROWS)))
    tree = None
    if depth:
        sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_ROWS)
        tree = grow_tree(unsigned(sample.toPandas()), depth, reach)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, rows, home in route(tree, unsigned(batch), reach):
                yield pd.DataFrame({"shard": shard, "fingerprint": batch["fingerprint"].to_numpy()[rows], "home": home})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("fingerprint")
        points = shard["fingerprint"].to_numpy()
        labels = link_shard(unsigned(shard), shard["home"].to_numpy(), reach)
        joined = labels != np.arange(len(labels))
        return pd.DataFrame({"a": points[labels[joined]], "b": points[joined]})

    return (prints.mapInPandas(deal, "shard long, fingerprint long, home boolean")
            .groupBy("shard").applyInPandas(link, "a long, b long"))


def simhash_components(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is a long. ``component_id`` is the smallest ``doc_id`` that can be reached
    over pairs of fingerprints at most ``reach`` bits apart, itself included. Texts without
    words share fingerprint 0 and are linked like any others. Rows without ``doc_id`` keep
    their fingerprint and get the component of the others; it is null if no row of it has an
    id. Repeated rows are repeated in the result; other columns play no part.
    """
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    rows = materialize(docs.select("doc_id", hashed("text").alias("fingerprint")))
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(link_fingerprints(first.select("fingerprint"), reach))
    joined = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    joined = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """``docs`` with one document of each SimHash group, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are one document and stay together; rows without one stay.
    """
    copies = simhash_components(docs, shingle, reach).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def documents_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and its group of near copies."""
    return simhash_components(documents_of(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
