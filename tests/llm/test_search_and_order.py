"""Vector search, source mixing and packing on small invented rows."""

import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import tokenizers

from pitwall.llm import mixing, nearest, packing


def test_best_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(400, 6)) * rng.uniform(0.1, 3, (400, 1))).astype(np.float32)
    points[50:60] = points[0]  # ties
    whole = np.floor(256 * points.astype(float)).astype(int)
    odd = [(900, None), (950, [float("inf")] * 6), (1000, [1.0])]
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<float>")
    got = nearest.top_products(frame, frame.where("vec_id % 50 = 0")).collect()
    expected = set()
    for q in range(0, 400, 50):
        ranked = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in got} == expected
    assert nearest.top_products(frame.limit(0), frame.limit(0)).count() == 0


def test_sources_stay_within_a_block_of_their_exact_weights_over_many_cycles(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.15, None: Fraction(1, 20)} | {f"s{i}": Fraction(1, 7) for i in range(5)}
    total = sum(Fraction(str(w)) for w in weights.values())
    slots = 10 * sum(mixing.whole_weights(weights).values())
    rows = [(name, i) for name, w in weights.items() for i in range(int(Fraction(str(w)) / total * slots) * 2)]
    docs = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(rows)], "doc_id long, source string")
    mixed = mixing.mix_sources(docs, weights, block_rows=2).where("place = 0").orderBy("slot").collect()
    assert [r["slot"] for r in mixed] == list(range(slots))
    seen = Counter()
    for slot, r in enumerate(mixed, 1):
        assert r["release"] < slot <= r["deadline"]
        seen[r["source"]] += 1
        assert all(abs(seen[k] - slot * Fraction(str(w)) / total) < 1 for k, w in weights.items())


def test_weights_keep_their_proportions():
    assert mixing.whole_weights({"a": 0.2, "b": 0.4, "c": 0}) == {"a": 1, "b": 2}
    assert mixing.whole_weights({}) == {} == mixing.rounded_weights({})
    for wrong in ({"a": 1 / 3, "b": 1}, {"a": -1}, {"a": float("nan")}):
        with pytest.raises(ValueError):
            mixing.whole_weights(wrong)
    many = mixing.rounded_weights({str(i): 1.0 for i in range(2000)})
    assert len(many) == 2000 and len(set(many.values())) == 1


def test_mix_keeps_all_rows_and_their_columns(spark):
    rows = [(i, "a" if i % 3 else "b", i) for i in range(300)] + [(None, None, 1), (5, "a", 5), (400, "new", 2)]
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows],
                                 "doc_id long, source string, slot int, stream int, units int, given int")
    mixed = mixing.mix_sources(docs, {"a": 1.0, "b": 1.0}, block_rows=10).orderBy("slot", "place").collect()
    assert Counter(r["doc_id"] for r in mixed) == Counter(r[0] for r in rows)
    assert sum(r["source"] == "b" for r in mixed[:100]) == 50
    assert {r["source"] for r in mixed[-2:]} == {None, "new"}
    ordered = mixing.in_mixed_order(docs, mixing.source_weights(docs))
    assert ordered.columns == docs.columns and ordered.count() == len(rows)
    assert mixing.in_mixed_order(docs.limit(0), mixing.source_weights(docs.limit(0))).count() == 0


def test_sequences_follow_the_stored_mix(spark, scratch):
    docs = spark.createDataFrame([(i, "common" if i % 10 else "rare", "word " * (200 if i % 10 else 20)) for i in range(2000)],
                                 "doc_id long, source string, text string")
    mixing.in_mixed_order(docs, {"common": 1, "rare": 1}).write.parquet(scratch)
    stored = spark.read.parquet(scratch)
    packed = packing.pack_documents(stored, stretch=mixing.stretch_of_mix(stored, 100))
    rare = [r["doc_id"] % 10 == 0 for r in packed.orderBy("sequence_id", "offset").collect()]
    assert len(rare) == 2000 and 150 <= sum(rare[:400]) and not any(rare[-1000:])
    assert packing.pack_documents(docs, stretch=mixing.stretch_of_mix(docs)).count() == 2000


def test_tokens_equal_those_of_the_tokenizer_and_pieces_join_up(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = ["It's a test,  with   gaps\n\n and\ttabs ", "Über 1234 œuvres… 漢字 🙂\r\n", "", None, "word " * 5000, "x" * 3000,
             "one<|endoftext|> two <|endoftext|>", "gap" + " " * 1_000_000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reference = tokenizers.Tokenizer.from_file(path)
    joined, pieces = {}, packing.token_pieces(docs, path).orderBy("doc_id", "piece").collect()
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 2048 and r["start"] == len(joined.setdefault(r["doc_id"], []))
        assert r["piece"] == 0 or len(ids) == 2048
        joined[r["doc_id"]] += ids
    assert joined == {i: reference.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(1)
    lengths = [rng.choice([rng.randint(1, 2048), rng.randint(1, 300)]) for _ in range(3000)] + [2048, 1]
    frame = spark.createDataFrame([(i, n, "x", 7) for i, n in enumerate(lengths)],
                                  "doc_id long, length long, offset string, shard int")
    rows = packing.pack(frame).orderBy("sequence_id", "offset").collect()
    filled = Counter()
    for r in rows:
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    assert max(filled.values()) <= 2048 and len(filled) <= 1.01 * sum(lengths) / 2048 + 1
