"""Scores of the byte model against the plain recursion, on small invented texts."""

import math
import random
from collections import defaultdict

import pytest

from pitwall.llm import context_tree

DOCS = "doc_id long, text string, held_out boolean, n int, block string"


def coded(text):
    """Each byte of the text as a model sees it, with the bytes before it, the nearest first."""
    data = b" ".join([*(text or "").encode().lower().split(), b"\n"])
    padded = bytes(context_tree.DEPTH) + data
    for at, byte in enumerate(data):
        before = padded[at:at + context_tree.DEPTH][::-1]
        for k in range(8):
            yield before, (1 << k) + (byte >> (8 - k)), byte >> (7 - k) & 1


def scores_by_definition(docs):
    counts = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for _, text, held_out, *_ in docs:
        for before, step, bit in coded(text) if not held_out else ():
            for depth in range(context_tree.DEPTH + 1):
                counts[before[:depth], step][bit] += 1
                if depth:
                    longer[before[:depth - 1], step].add(before[:depth])

    def estimate(zeros, ones):
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    cache = {}

    def weighted(context, step):
        if (context, step) not in cache:
            own = estimate(*counts[context, step])
            rest = sum(weighted(more, step) for more in longer[context, step])
            most = max(own, rest)
            cache[context, step] = own if len(context) == context_tree.DEPTH else (
                math.log(.5) + most + math.log(math.exp(own - most) + math.exp(rest - most)))
        return cache[context, step]

    def chance_of_one(before, step, depth=0):
        zeros, ones = counts.get((before[:depth], step), (0, 0))
        here = (ones + .5) / (zeros + ones + 1)
        if depth == context_tree.DEPTH or (before[:depth + 1], step) not in counts:
            return here
        own = math.exp(math.log(.5) + estimate(zeros, ones) - weighted(before[:depth], step))
        return own * here + (1 - own) * chance_of_one(before, step, depth + 1)

    return [sum(math.log10(p if bit else 1 - p) for before, step, bit in coded(text)
                for p in [chance_of_one(before, step)]) for _, text, *_ in docs]


@pytest.mark.parametrize("block_bytes", [1 << 25, 300])
def test_scores_equal_the_plain_recursion(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "Then", "other", "été", "a", "tea\tno"], k=rng.randrange(1, 30))) for _ in range(24)]
    texts += [None, "", " \n", "unseen words 漢字", "the the", "the the"]
    docs = [(i if i < 29 else 28, text, i % 4 == 3, 7, "x") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(docs, DOCS).repartition(3)
    got = sorted(context_tree.score_texts(frame).collect(), key=lambda r: (r["doc_id"], r["held_out"]))
    assert [r["score"] for r in got] == pytest.approx(scores_by_definition(docs), rel=1e-6)

    tokens = [[*(text or "").lower().split(), None] for text in texts]
    learnt = [token for (_, _, held_out, *_), words in zip(docs, tokens) if not held_out for token in words]
    size, kinds = len(learnt), len(set(learnt))
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got] == [
        (len(words), sum(word in learnt for word in words), size) for words in tokens]
    assert [r["base_score"] for r in got] == pytest.approx(
        [sum(math.log10((learnt.count(word) + 1) / (size + kinds + 1)) for word in words) for words in tokens])


def test_tables_without_rows_or_without_texts_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "some words", True, 1, ""), (None, None, True, 1, "")], DOCS)
    assert context_tree.score_texts(frame.limit(0)).count() == 0
    got = {r["doc_id"]: r for r in context_tree.score_texts(frame).collect()}
    assert got[1]["score"] == pytest.approx(12 * 8 * math.log10(.5)) and got[1]["base_score"] == got[1]["n_known"] == 0
