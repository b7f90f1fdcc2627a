"""Vector codes and spelling groups against plain recomputation on small invented rows."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np

from pitwall.llm import codes, spellings


def test_products_are_exact_beyond_the_range_of_doubles():
    rng = np.random.default_rng(1)
    for top in (3, 1 << 20, 1 << 29):
        left, right = (rng.integers(-top, top, (n, 8)) for n in (7, 5))
        exact = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in right] for x in left]
        assert codes.exact_products(left, right).tolist() == exact


def coded_by_hand(rows):
    """Codes, errors and codebook numbers of {id: vector}, by the plain definition."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(rows.items())}
    width = len(next(iter(whole.values()))) // 8
    parts = {i: [v[p * width:(p + 1) * width] for p in range(8)] for i, v in whole.items()}
    books = [[v[p] for v in list(parts.values())[:16]] for p in range(8)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(6):
        for p in range(8):
            taken = [nearest(v[p], books[p])[1] for v in parts.values()]
            for k in range(len(books[p])):
                mine = [v[p] for v, t in zip(parts.values(), taken) if t == k]
                if mine:
                    books[p][k] = [sum(column) // len(mine) for column in zip(*mine)]
    final = {i: [nearest(v[p], books[p]) for p in range(8)] for i, v in parts.items()}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in final.items()}, numbers


def test_codes_equal_plain_recomputation(spark, monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(codes, "embeddings_of", lambda spark, frame: frame)
    vectors = {int(i): np.round(v, 1).astype(np.float32).astype(float).tolist()
               for i, v in zip(rng.permutation(500)[:90], rng.normal(size=(90, 16)))}
    labels = {i: int(i) % 3 if i % 5 else None for i in vectors}
    odd = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [], None), (904, [1.0] * 8, 2)]
    frame = spark.createDataFrame([(i, v, labels[i]) for i, v in vectors.items()] + odd,
                                  "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r["vec_id"]: r for r in codes.embedding_codes(spark, frame.withColumn("code", frame["label"])).collect()}
    expected, numbers = coded_by_hand(vectors)
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == expected
    sums = Counter()
    for i, (_, error) in expected.items():
        sums[labels[i]] += error
    assert all(r["label_error"] == sums[labels[i]] for i, r in got.items())
    assert {r["codebooks_sha256"] for r in got.values()} == {hashlib.sha256(numbers.encode()).hexdigest()}
    few = codes.embedding_codes(spark, frame.where("vec_id = 903 or vec_id in (1, 2, 3)"))
    assert {r["error"] for r in few.collect()} <= {0}
    assert codes.embedding_codes(spark, frame.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spellings_equal_brute_force(spark):
    rng = random.Random(6)
    base = ["".join(rng.choices("abé", k=rng.randrange(7, 13))) for _ in range(25)]
    texts = []
    for doc in range(160):
        words = rng.choices(base, weights=[1 / (k + 1) ** 2 for k in range(25)], k=40)
        for at in rng.sample(range(40), 6):
            word, place = words[at], rng.randrange(len(words[at]))
            words[at] = word[:place] + rng.choice(["", "a", "é", word[place] + "b"]) + word[place + 1:]
        texts.append((doc, rng.choice([" ", "-", "1", "\n"]).join(words).replace("a", "A", 30)))
    texts += [(900, None), (901, ""), (902, "x" * 5000), (903, "x" * 5000), (904, "É" * 8), (905, "É" * 8), (905, "É" * 8)]
    counts = Counter()
    for doc, text in texts:
        run = ""
        for letter in (text or "") + " ":
            if "a" <= letter.lower() <= "z" and letter.isascii() or "À" <= letter <= "ÿ":
                run += letter.lower() if letter.isascii() else letter
            elif run:
                number = zlib.crc32(f"{doc}:{run}".encode())
                if number % 31 == 0:
                    run = run[:number % len(run)] + run[number % len(run) + 1:]
                counts[run] += 1
                run = ""
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "doc_id long, text string, n int, word string").repartition(4)
    got = {r["word"]: tuple(r) for r in spellings.group_spellings(docs).collect()}
    assert sum(map(bool, form.values())) > 20 and any(form[form[w]] for w in form if form[w])
    assert got == {w: (w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert spellings.group_spellings(docs.limit(0)).count() == 0
