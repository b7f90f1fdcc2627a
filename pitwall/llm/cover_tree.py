"""Near-duplicate embeddings: all pairs above a cosine, found with cover trees.

Distances are those between unit vectors. A tree's levels halve the radius within which a
node covers what lies below it. Two trees are walked at once: a pair of nodes farther apart
than the link distance plus both covering radii holds no link and is dropped; one that lies
within it by the same margin holds only links and is counted as a whole.

The first level is spread over the cluster: a large label is dealt to cells, each around a
centre from a bounded sample. A vector also visits every earlier cell whose covering radius it
comes close enough to, so each linked pair meets in exactly one cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import connected_components, merge_labels
from pitwall.llm.vectors import embeddings_of, is_usable, stack
from pitwall.session import materialize

CELL_ROWS = 4096
MAX_CELLS = 16384
SAMPLE_PER_CELL = 8
BLOCK_PAIRS = 1 << 20
SMALL_PAIRS = 4096
SLACK = 1e-7


@dataclass
class Node:
    """The points ``start`` to ``end`` in tree order, all within ``radius`` of point ``centre``."""

    start: int
    end: int
    centre: int
    radius: float
    children: list["Node"] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.end - self.start


def distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * np.asarray(cosine)))


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the number of a centre within ``radius``; centres are farther apart."""
    least = 1 - radius ** 2 / 2
    owner, centres = np.full(len(points), -1), []
    for start in range(0, len(points), 512):
        block = points[start:start + 512]
        own = owner[start:start + 512]
        if centres:
            near = block @ points[centres].T
            nearest = near.argmax(axis=1)
            inside = near[np.arange(len(block)), nearest] >= least
            own[inside] = nearest[inside]
        left = np.nonzero(own < 0)[0]
        among = block[left] @ block[left].T >= least
        for i, row in enumerate(left):
            if own[row] < 0:
                own[left[among[i] & (own[left] < 0)]] = len(centres)
                own[row] = len(centres)
                centres.append(start + row)
    return owner


def grow(points: np.ndarray) -> tuple[Node, np.ndarray]:
    """A cover tree and the order in which it holds the points."""
    order = np.arange(len(points))

    def build(start: int, end: int, radius: float) -> Node:
        rows = points[order[start:end]]
        node = Node(start, end, start, float(distance((rows @ rows[0]).min())))
        if end - start > 32 and node.radius > SLACK:
            owner = cover(rows, radius)
            by_owner = np.argsort(owner, kind="stable")
            order[start:end] = order[start:end][by_owner]
            edges = np.flatnonzero(np.diff(owner[by_owner], prepend=-1, append=-1))
            node.children = [build(start + int(a), start + int(b), radius / 2)
                             for a, b in zip(edges[:-1], edges[1:])]
            node.centre = start
            node.radius = float(distance((rows @ points[order[start]]).min()))
        return node

    return build(0, len(points), 1.0), order


def link_cell(vectors: np.ndarray, copies: np.ndarray, home: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector: the linked vectors (copies counted) and the first vector of its group.

    Pairs of two visitors are left to the cell where they meet. So only the home vectors form a tree;
    the visitors, of which a large label has many times more, meet them in blocks.
    """
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors / norms[:, None]
    inside, visitors = np.flatnonzero(home), np.flatnonzero(~home)
    root, order = grow(units[inside])
    order = np.concatenate([inside[order], visitors])
    vectors, norms, units, home, copies = vectors[order], norms[order], units[order], home[order], copies[order]
    at_home = np.concatenate([[0], np.cumsum(copies * home)])
    everyone = np.concatenate([[0], np.cumsum(copies)])
    links, labels, reach = np.zeros(len(order), np.int64), np.arange(len(order)), float(distance(least))

    def count(a: Node, b: Node) -> None:
        """All of a with all of b."""
        for x, y in ((a, b), (b, a)) if a is not b else ((a, a),):
            some = home[x.start:x.end]
            links[x.start:x.end] += np.where(some, everyone[y.end] - everyone[y.start], at_home[y.end] - at_home[y.start])
        if a is b:
            links[a.start:a.end] -= np.where(home[a.start:a.end], copies[a.start:a.end], 0)
        # A group is joined over its home points; two visitors need one of those between them.
        rows = np.r_[a.start:a.end, b.start:b.end]
        inner = rows[home[rows]]
        if len(inner):
            one, other = np.arange(a.start, a.end), np.arange(b.start, b.end)
            for left, right in ((one, other), (other, one)):
                hub = left[home[left]]
                if len(hub):
                    merge_labels(labels, np.full(len(right), hub[0]), right)
                    merge_labels(labels, hub, np.full(len(hub), right[0]))

    def compare(a: Node, others: np.ndarray) -> None:
        """Every point of a with each of the others, in blocks; pairs inside a count once."""
        step = max(1, BLOCK_PAIRS // len(others))
        for start in range(a.start, a.end, step):
            rows = slice(start, min(start + step, a.end))
            cosine = vectors[rows] @ vectors[others].T / (norms[rows, None] * norms[others])
            i, j = np.nonzero(cosine >= least)
            i, j = i + start, others[j]
            keep = (home[i] | home[j]) & ((j > i) | (j < a.start))
            i, j = i[keep], j[keep]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            merge_labels(labels, i, j)

    if len(visitors):
        compare(Node(root.end, len(order), root.end, 2.0), np.arange(root.end))
    todo = [(root, root)]
    while todo:
        a, b = todo.pop()
        apart = float(distance(units[a.centre] @ units[b.centre])) if a is not b else 0.0
        if apart > reach + a.radius + b.radius + SLACK:
            continue
        if a.size + b.size > 2 and apart + a.radius + b.radius < reach - SLACK:
            count(a, b)
            continue
        left, right = a.children or [a], b.children or [b]
        starts, sizes, radii, centres = (np.array([getattr(n, name) for n in right])
                                         for name in ("start", "size", "radius", "centre"))
        closed, middle = np.array([not n.children for n in right]), units[centres]
        for i, node in enumerate(left):
            first = i if a is b else 0
            gap = distance(middle[first:] @ units[node.centre])
            near = first + np.flatnonzero(gap <= reach + node.radius + radii[first:] + SLACK)
            small = (closed[near] & (not node.children)) | (node.size * sizes[near] <= SMALL_PAIRS)
            todo += [(node, right[j]) for j in near[~small]]
            some = near[small]
            if (total := int(sizes[some].sum())) > (node.size == 1 and a is b):
                before = np.cumsum(sizes[some]) - sizes[some]
                compare(node, np.repeat(starts[some] - before, sizes[some]) + np.arange(total))
    out_links, out_labels = np.empty_like(links), np.empty_like(labels)
    out_links[order], out_labels[order] = links, order[labels]
    return out_links, out_labels


def centres_of(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Cell centres, as unit vectors, for each label with more rows than one cell takes.

    They are spread out: each is the sampled vector farthest from those before it. All labels
    together have ``MAX_CELLS`` at most, so the cells of a very large table are larger.
    """
    sizes = vectors.groupBy("label", F.size("embedding").alias("size")).count()
    rows = max(CELL_ROWS, (vectors.count()) // MAX_CELLS)
    large = {(r["label"], r["size"]): math.ceil(r["count"] / rows) for r in sizes.where(F.col("count") > rows).collect()}
    centres = {}
    for (label, size), cells in large.items():
        sample = vectors.where((F.col("label") == label) & (F.size("embedding") == size)).orderBy(
            F.xxhash64("vec_id")).limit(SAMPLE_PER_CELL * cells).toPandas()
        points = stack(sample["embedding"])
        points /= np.linalg.norm(points, axis=1)[:, None]
        chosen, nearest = [0], points @ points[0]
        while len(chosen) < min(cells, len(points)):
            chosen.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, points @ points[chosen[-1]])
        centres[label, size] = points[chosen]
    return centres


def near_copies(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors of the same label are linked if their cosine is ``least`` or more. Vectors that
    are null or zero, hold null or non-finite components or have no label link with nothing;
    nor do vectors of different numbers of components. Equal vectors are compared once.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    usable = is_usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    distinct = materialize(rows.where(usable & F.col("vec_id").isNotNull()).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    centres, reach = centres_of(distinct), float(distance(least))

    def place(batch: pd.DataFrame) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
        """The rows of each label and their distances to its cells' centres."""
        for key, some in batch.groupby(["label", batch["embedding"].map(len)], sort=False):
            units = stack(some["embedding"])
            units /= np.linalg.norm(units, axis=1)[:, None]
            cells = centres.get(key)
            yield key, some.index.to_numpy(), distance(units @ cells.T) if cells is not None else np.zeros((len(some), 1))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size), _, gaps in place(batch):
                if (label, size) in centres:
                    yield pd.DataFrame({"label": label, "size": size, "cell": gaps.argmin(axis=1),
                                        "radius": gaps.min(axis=1)})

    radii = {}
    if centres:
        for r in distinct.mapInPandas(measure, "label int, size int, cell int, radius double").groupBy(
                "label", "size", "cell").agg(F.max("radius").alias("radius")).collect():
            radii[r["label"], r["size"], r["cell"]] = r["radius"]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.reset_index(drop=True)
            for (label, size), index, gaps in place(batch):
                own = gaps.argmin(axis=1)
                for cell in range(gaps.shape[1]):
                    visits = (own > cell) & (gaps[:, cell] <= radii.get((label, size, cell), -9) + reach + SLACK)
                    here = index[visits | (own == cell)]
                    yield batch.loc[here].assign(size=size, cell=cell, home=own[visits | (own == cell)] == cell)

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("vec_id")
        ids = cell["vec_id"].to_numpy()
        links, labels = link_cell(stack(cell["embedding"]), cell["copies"].to_numpy(), cell["home"].to_numpy(), least)
        return pd.DataFrame({"vec_id": ids, "peer": ids[labels], "links": links})

    fields = "label int, embedding array<float>, vec_id long, copies long"
    linked = materialize(distinct.mapInPandas(deal, f"{fields}, size int, cell int, home boolean")
                         .groupBy("label", "size", "cell").applyInPandas(link, "vec_id long, peer long, links long"))
    groups = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("peer").alias("b")))
    counted = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (distinct.join(counted, "vec_id").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "vec_id").alias("component")))
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("vec_id")), F.lit(True)).alias("kept"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of links, its group and whether it is the one to keep."""
    return near_copies(embeddings_of(spark, folder))
