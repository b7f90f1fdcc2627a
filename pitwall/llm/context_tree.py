"""How probable a text is under a byte model learnt from a corpus by context-tree weighting.

A byte is eight binary decisions. For each decision, every context, that is the last 0 to 5 bytes,
has counts and gives the Krichevsky-Trofimov estimate. Weighting mixes the estimates of all
depths: a context's weight says how much better it has predicted the corpus than the longer
contexts behind it. A context that the corpus lacks has no vote.

The model has a row for every run of 6 bytes in the corpus, so it may be larger than a task can
hold. The upper part of the tree is worked out by joins, the rest in groups of whole branches. Texts
are scored in blocks of bounded size: a block first lists its distinct runs and words, then gets
their values by joins, and adds them up text by text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import documents_of
from pitwall.session import materialize, run_dir

DEPTH = 5
BRANCH_DEPTH = 3  # a branch has at most 2**24 runs: two more bytes of context and the byte after it
BRANCH_RUNS = 1 << 18
BLOCK_BYTES = 24 << 20
SLICE_BYTES = 1 << 20
KEYS_AT_ONCE = 1 << 14
SORTED_PARTS = 8  # of a block's runs, sorted one after the other to save memory
DOC_BITS = 15  # a block has fewer documents than this allows, so a run and its document fit 63 bits
WORD = 1 << 62  # keys from here on are words, lower ones are byte runs
END = b"\n"  # no word holds a line break

SEEN = "block long, key long, n long"
NODES = "node long, zeros long, ones long, weighted double, own double"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, word_score double, score double"


def coded_text(text: str | None) -> bytes:
    """The bytes that are scored: a space after each word, a line break at the end.

    Words stand between ASCII white space and have ``A-Z`` lower-cased.
    """
    return b" ".join([*(text or "").encode("utf-8", "surrogatepass").lower().split(), END])


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of coded texts, each packed into one compressed value."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))
    rows: list[tuple[int, bool, bytes]] = []
    size = 0

    def packed() -> pa.RecordBatch:
        columns = [pa.array(cells, kind) for cells, kind in zip(zip(*rows), (pa.int64(), pa.bool_(), pa.binary()))]
        some = pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "coded"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, some.schema, options=options) as writer:
            writer.write_batch(some)
        return pa.RecordBatch.from_pydict({"texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for batch in batches:
        for doc_id, held_out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
            coded = coded_text(text.as_py())
            if rows and (size + len(coded) > BLOCK_BYTES or len(rows) == 1 << DOC_BITS):
                yield packed()
                rows, size = [], 0
            rows.append((doc_id, held_out, coded))
            size += len(coded)
    if rows:
        yield packed()


def byte_runs(data: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The runs that end at the places ``at`` of ``data``, with the number of their document in the lowest bits."""
    runs = data[at].astype(np.int64) << DOC_BITS | docs[at]
    for back in range(1, DEPTH + 1):
        runs |= data[at - back].astype(np.int64) << 8 * (DEPTH + 1 - back) + DOC_BITS
    return runs


def word_hashes(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words of ``data`` and where they start; the end of a text is a word of its own.

    The hash is a polynomial in an odd number, modulo 2**64, so sums over all bytes give every word's.
    """
    last = inside & ((data == 32) | (data == 10))
    starts = np.flatnonzero(inside & (np.concatenate([[True], last[:-1] | ~inside[:-1]])))
    ends = np.flatnonzero(last)
    ends = ends + (data[ends] == 10)
    factor = 0x9E3779B97F4A7C15
    powers, inverse = (np.cumprod(np.full(len(data), f, np.uint64)) for f in (factor, pow(factor, -1, 1 << 64)))
    letters = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[data] * powers)])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return ((hashes ^ hashes >> np.uint64(31)) >> np.uint64(2)).astype(np.int64) | WORD, starts


class Block:
    """The texts of one block, as its distinct ``keys`` and where they stand.

    Keys are byte runs, one per byte of a text (the byte in the lowest bits, above it the bytes
    before it, the nearest in the highest), and words, as 62-bit hashes. ``places`` gives the
    documents of the first key, then those of the second, and so on; ``starts`` where each begins.
    """

    def __init__(self, texts: pa.Scalar):
        rows = pa.ipc.open_stream(texts.as_buffer()).read_all()
        self.doc_ids, self.held_out = rows["doc_id"].to_pylist(), np.asarray(rows["held_out"])
        coded = rows["coded"].to_pylist()
        del rows
        ends = np.cumsum([0, *map(len, coded)])
        slices = np.unique(np.searchsorted(ends, [*range(0, ends[-1], SLICE_BYTES), ends[-1]]))

        def padded() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            """Some texts at a time, with zeros before each: the bytes, their documents, and which are no such zeros."""
            for start, end in zip(slices, slices[1:]):
                data = np.frombuffer(b"".join(bytes(DEPTH) + text for text in coded[start:end]), np.uint8)
                docs = np.repeat(np.arange(start, end), np.diff(ends[start:end + 1]) + DEPTH)
                inside = np.ones(len(data), bool)
                for back in range(DEPTH):
                    inside[ends[start:end] - ends[start] + DEPTH * np.arange(end - start) + back] = False
                yield data, docs, inside

        words, places, before = [], [], np.zeros(256, np.int64)
        for data, docs, inside in padded():
            hashes, first = word_hashes(data, inside)
            words.append(hashes)
            places.append(docs[first].astype(np.uint16))
            before += np.bincount(data[:-1][inside[1:]], minlength=256)
        words, places = np.concatenate(words), np.concatenate(places)
        order = np.argsort(words)
        words, self.word_places = words[order], places[order]
        self.word_starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        self.words = words[self.word_starts]
        del words, places, order  # the runs need the room
        # Runs are sorted by the byte before the last one, so parts by that byte can be sorted one by one.
        shares = np.searchsorted(np.cumsum(before), ends[-1] * np.arange(1, SORTED_PARTS) / SORTED_PARTS) + 1
        bounds = np.unique([0, *shares, 256])
        self.run_places, distinct, starts, done = np.empty(ends[-1], np.uint16), [], [], 0
        for low, high in zip(bounds, bounds[1:]):
            runs = np.concatenate([
                byte_runs(data, docs, np.flatnonzero(inside[1:] & (data[:-1] >= low) & (data[:-1] < high)) + 1)
                for data, docs, inside in padded()])
            runs.sort()
            np.bitwise_and(runs, (1 << DOC_BITS) - 1, out=self.run_places[done:done + len(runs)], casting="unsafe")
            runs >>= DOC_BITS
            new = np.flatnonzero(np.diff(runs, prepend=-1))
            distinct.append(runs[new])
            starts.append(new + done)
            done += len(runs)
        self.runs, self.run_starts = np.concatenate(distinct), np.concatenate(starts)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys and how often each occurs in the texts to learn from."""
        learnt = (~self.held_out).astype(np.uint8)

        def learnt_places(starts: np.ndarray, places: np.ndarray) -> np.ndarray:
            bounds = np.append(starts, len(places))
            return np.concatenate([  # some keys at a time, as numpy widens all that it adds up
                np.add.reduceat(learnt[places[some[0]:some[-1]]], some[:-1] - some[0], dtype=np.int64)
                for some in (bounds[first:first + KEYS_AT_ONCE + 1] for first in range(0, len(starts), KEYS_AT_ONCE))])

        return np.concatenate([self.runs, self.words]), np.concatenate([
            learnt_places(self.run_starts, self.run_places), learnt_places(self.word_starts, self.word_places)])

    def _per_doc(self, values: np.ndarray, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The sum, for each document, of the values of its keys; some keys at a time, to save memory."""
        total, bounds = np.zeros(len(self.doc_ids)), np.append(starts, len(places))
        for first in range(0, len(values), KEYS_AT_ONCE):
            some = bounds[first:first + KEYS_AT_ONCE + 1]
            total += np.bincount(places[some[0]:some[-1]], np.repeat(values[first:first + KEYS_AT_ONCE], np.diff(some)), len(total))
        return total

    def scores(self, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """One row per text, from the value of each key: the count of a word, the log10 probability of a run."""
        order = np.argsort(keys)
        logs, counts = np.split(values[order].astype(np.float64), [len(self.runs)])
        n_tokens = np.bincount(self.word_places, minlength=len(self.doc_ids))
        return pa.table({
            "doc_id": pa.array(self.doc_ids, pa.int64()), "held_out": self.held_out, "n_tokens": n_tokens,
            "n_known": self._per_doc(counts > 0, self.word_starts, self.word_places).astype(np.int64),
            "word_score": self._per_doc(np.log10(counts + 1), self.word_starts, self.word_places),
            "score": self._per_doc(logs, self.run_starts, self.run_places)})


def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, texts in zip(batch["block"], batch["texts"]):
            keys, counts = Block(texts).counts()
            yield pa.RecordBatch.from_pydict({"block": pa.repeat(number, len(keys)), "key": keys, "n": counts})


def score_block(block: pa.Table, values: pa.Table) -> pa.Table:
    return Block(block["texts"][0]).scores(*_columns(values, "key", "value"))


def log_estimate(zeros, ones, log):
    """The logarithm of the Krichevsky-Trofimov probability of so many decisions of either kind.

    For columns and arrays alike, with the ``log`` that fits them.
    """
    def log_gamma(x):  # Stirling's series from x + 6 on
        z = x + 6
        series = (z - 0.5) * log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
        return series - log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Branches:
    """The contexts below ``BRANCH_DEPTH`` for the decision on bit ``k`` of each run's last byte.

    ``levels`` goes from the longest contexts up: ``(zeros, ones, weighted, own, up)``, where ``own``
    is the weight of the context's own estimate against longer ones, and ``up`` gives the places
    of the level before in this one. ``nodes`` names the contexts of the last level.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray, k: int):
        byte, self.bit = runs & 255, runs >> (7 - k) & 1
        context = (byte >> (8 - k)) << 8 * DEPTH | runs >> 8
        self.order = np.argsort(context)
        context, counts, bit = context[self.order], counts[self.order], self.bit[self.order]
        zeros, ones, weighted, self.levels = counts * (1 - bit), counts * bit, None, []
        for depth in range(DEPTH, BRANCH_DEPTH - 1, -1):
            new = np.diff(context, prepend=-1) != 0
            starts, up = np.flatnonzero(new), np.cumsum(new) - 1
            zeros, ones = np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts)
            estimate = log_estimate(zeros, ones, np.log)
            if weighted is None:
                weighted, own = estimate, np.ones(len(starts))
            else:
                weighted = math.log(0.5) + np.logaddexp(estimate, np.add.reduceat(weighted, starts))
                own = np.exp(math.log(0.5) + estimate - weighted)
            self.levels.append((zeros, ones, weighted, own, up))
            self.nodes = (context[starts] & ((1 << 8 * depth) - 1)) << 8 | (1 << k) + (context[starts] >> 8 * depth)
            context = context[starts] >> 8

    def chances(self, above: dict[str, np.ndarray]) -> np.ndarray:
        """The probability of each run's bit, given the state of the mixture at ``nodes``."""
        total, left, last, own = (above[name] for name in ("sum", "left", "last", "own"))
        for (zeros, ones, _, weight, _), (*_, up) in zip(self.levels[-2::-1], self.levels[:0:-1]):
            total, left, last, own = total[up], left[up], last[up], own[up]
            seen = zeros + ones > 0
            total = np.where(seen, total + left * own * last, total)
            left = np.where(seen, left * (1 - own), left)
            last = np.where(seen, (ones + 0.5) / (zeros + ones + 1.0), last)
            own = np.where(seen, weight, own)
        one = np.empty(len(self.order))
        one[self.order] = (total + left * last)[self.levels[0][-1]]
        return np.where(self.bit == 1, one, 1 - one)


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [np.asarray(table[name]) for name in names]


def branch_nodes(group: pa.Table) -> pa.Table:
    """The decisions counted and weighted in the topmost contexts of a group of branches."""
    parts = []
    for k in range(8):
        branches = Branches(*_columns(group, "run", "n"), k)
        parts.append((branches.nodes, *branches.levels[-1][:4]))
    return pa.table(dict(zip(("node", "zeros", "ones", "weighted", "own"), map(np.concatenate, zip(*parts)))))


def branch_values(group: pa.Table, mixed: pa.Table) -> pa.Table:
    """The log10 probability of the last byte of every run in a group of branches."""
    runs, counts = _columns(group, "run", "n")
    nodes = np.asarray(mixed["node"])
    order = np.argsort(nodes)
    value = np.zeros(len(runs))
    for k in range(8):
        branches = Branches(runs, counts, k)
        places = order[np.searchsorted(nodes, branches.nodes, sorter=order)]
        value += np.log10(branches.chances({name: np.asarray(mixed[name])[places] for name in ("sum", "left", "last", "own")}))
    return pa.table({"run": runs, "value": value})


def mix_upper_levels(branches: DataFrame) -> DataFrame:
    """``(node, sum, left, last, own)``: the mixture along the path to each context of ``BRANCH_DEPTH``.

    From the shortest context on: what the contexts so far add up to, how much weight is left for
    longer ones, the last estimate, which gets all of that if there are none, and its own weight.
    """
    half, estimate = math.log(0.5), (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1.0)
    shorter = F.shiftleft(F.shiftright("node", 16), 8) + F.col("node").bitwiseAND(255)
    levels = [branches]
    for _ in range(BRANCH_DEPTH):
        level = levels[0].groupBy(shorter.alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("longer"))
        level = level.withColumn("estimate", log_estimate(F.col("zeros"), F.col("ones"), F.log))
        most, gap = F.greatest("estimate", "longer"), F.abs(F.col("estimate") - F.col("longer"))
        level = level.withColumn("weighted", half + most + F.log1p(F.exp(-gap)))
        levels.insert(0, level.withColumn("own", F.exp(half + F.col("estimate") - F.col("weighted"))))
    mixed = levels[0].select("node", F.lit(0.0).alias("sum"), F.lit(1.0).alias("left"), estimate.alias("last"), "own")
    for level in levels[1:]:
        above = mixed.select(F.col("node").alias("above"), "sum", "left", "last", F.col("own").alias("above_own"))
        seen = F.col("zeros") + F.col("ones") > 0
        mixed = level.join(above.hint("merge"), shorter == F.col("above")).select(
            "node",
            F.when(seen, F.col("sum") + F.col("left") * F.col("above_own") * F.col("last")).otherwise(F.col("sum")).alias("sum"),
            F.when(seen, F.col("left") * (1 - F.col("above_own"))).otherwise(F.col("left")).alias("left"),
            F.when(seen, estimate).otherwise(F.col("last")).alias("last"),
            F.when(seen, F.col("own")).otherwise(F.col("above_own")).alias("own"))
    return mixed


def run_values(runs: DataFrame) -> DataFrame:
    """``(run, value)``: the log10 probability of each run's last byte after the others.

    ``runs`` has every run to be valued once, with its count ``n`` in the corpus, which may be 0.
    """
    groups = runs.count() // BRANCH_RUNS + 1

    def by_branch(table: DataFrame, context: Column) -> GroupedData:
        return table.withColumn("branch", F.pmod(F.xxhash64(context), F.lit(groups))).groupBy("branch")

    grouped = by_branch(runs, F.shiftright("run", 8 * (DEPTH + 1 - BRANCH_DEPTH)))
    mixed = mix_upper_levels(materialize(grouped.applyInArrow(branch_nodes, NODES)))
    return grouped.cogroup(by_branch(mixed, F.shiftright("node", 8))).applyInArrow(branch_values, "run long, value double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of all rows of ``docs(doc_id, text, held_out)``, learnt from those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. ``score`` is
    the log10 probability of the text's words and its end; ``base_score`` is that of a model which
    knows only how frequent each word is. Null and empty texts have just an end. Repeated rows
    count and are scored each time; other columns play no part. With nothing to learn from, every
    binary decision is even. Words are told apart by 62-bit hashes.
    """
    blocks = materialize(docs.select("doc_id", "text", "held_out").mapInArrow(bundle, "texts binary")
                         .withColumn("block", F.monotonically_increasing_id()))
    folder = run_dir(docs.sparkSession, "context-tree")

    def stored(table: DataFrame, name: str) -> DataFrame:  # takes less room than a checkpoint
        table.write.parquet(os.path.join(folder, name), compression="zstd")
        return docs.sparkSession.read.schema(table.schema).parquet(os.path.join(folder, name))

    seen = stored(blocks.mapInArrow(list_blocks, SEEN), "seen")
    counts = stored(seen.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    words, runs = counts.where(F.col("key") >= WORD), counts.where(F.col("key") < WORD)
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = words.select("key", F.col("n").cast("double").alias("value")).union(run_values(runs.withColumnRenamed("key", "run")))
    # Stored tables compress well, so Spark would take them for small and broadcast them.
    values = seen.select("block", "key").join(values.hint("merge"), "key").withColumn("value", F.col("value").cast("float"))
    scored = blocks.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(score_block, SCORES)
    base = F.col("word_score") - F.col("n_tokens") * math.log10(tokens + distinct + 1)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         base.alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learnt from six sevenths of the documents, chosen by id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(documents_of(spark, folder).withColumn("held_out", held_out))
