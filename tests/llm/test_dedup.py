"""Near copies of documents, lines and vectors, against brute force on small invented rows."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitwall.llm import cover_tree, near_lines, simhash

DOCS = "doc_id long, text string, fingerprint string, component string"


def components(count, linked):
    """The smallest reachable index of each item, by a plain search."""
    least = list(range(count))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(least[i], least[j])
            changed |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    return least


def test_fingerprint_takes_the_majority_of_each_bit():
    text = "The cat\tsat on the Mat\nÄ"
    words = ["the", "cat", "sat", "on", "the", "mat", "Ä"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.fingerprint(text) % 2 ** 64 == expected
    assert simhash.fingerprint("Two words") % 2 ** 64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == simhash.fingerprint("") == 0


@pytest.mark.parametrize("shard_rows", [8192, 40])
def test_links_equal_brute_force_in_one_and_in_many_shards(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    rng = random.Random(3)
    points = [rng.getrandbits(64) for _ in range(150)]
    points += [p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in points for _ in range(rng.randrange(3))]
    points = sorted({p - 2 ** 64 if p >= 2 ** 63 else p for p in points})
    linked = [(i, j) for i in range(len(points)) for j in range(i) if ((points[i] ^ points[j]) % 2 ** 64).bit_count() <= 2]
    expected = components(len(points), linked)
    frame = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    links = simhash.link_fingerprints(frame, 2)
    got = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    assert [got.get(p, p) for p in points] == [points[i] for i in expected]


def test_near_copies_of_odd_documents(spark):
    rows = [(3, "a b c d", "x", "y"), (1, "A b c d", None, None), (5, None, "", ""), (4, " ", "", ""), (7, "other text", "", ""),
            (7, "other text", "", ""), (None, "a b c d", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r[0] or -1, r[2]) for r in simhash.simhash_components(docs).collect())
    assert got == [(-1, 1), (1, 1), (3, 1), (4, 4), (5, 4), (7, 7), (7, 7)]
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 4, 7, 7]
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def shingle_set(line):
    return {line[i:i + 5] for i in range(max(1, len(line) - 4))}


def test_lines_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    lines = [rng.choices(vocabulary, k=rng.randrange(12, 60)) for _ in range(40)]
    for base in lines[:20]:  # versions of a line, some of them too far from it to count
        for changes in (1, 2, 12):
            version = list(base)
            for at in rng.sample(range(len(base)), min(changes, len(base))):
                version[at] = rng.choice(vocabulary)
            lines.append(version)
    sets = [shingle_set(" ".join(line)) for line in lines]
    linked = [(i, j) for i in range(len(lines)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    expected = components(len(lines), linked)
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    got = {r["doc_id"]: r["first_doc"] for r in near_lines.judge_lines(docs).collect()}
    assert len(linked) > 30 and [got[i] for i in range(len(lines))] == expected


def test_one_changed_letter_leaves_a_line_similar(spark):
    rows = [(1, "今天下午我们沿着河边走到旧桥再从山路回到村子里吃晚饭然后大家坐在院子里讲故事直到月亮升起来才慢慢收拾碗筷回各自房间睡觉"),
            (2, "今天下午我们沿着河边走到旧桥再从山路回到村子里吃午饭然后大家坐在院子里讲故事直到月亮升起来才慢慢收拾碗筷回各自房间睡觉"),
            (3, "seven green boats left the old harbour before first light"), (4, "seven green boats left the oldarbour before first light"),
            (5, "🙂"), (6, "🙂🙂"), (7, "abc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["first_doc"] for r in near_lines.judge_lines(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7}


def test_templated_lines_with_many_fields_equal_brute_force(spark):
    rng = random.Random(8)
    lines = []
    for _ in range(4):
        words = [["".join(rng.choices("abcdefgh", k=6)) for _ in range(8 if at % 5 == 2 else 1)] for at in range(24)]
        lines += dict.fromkeys(" ".join(map(rng.choice, words)) for _ in range(300))
    sets = [shingle_set(line) for line in lines]
    linked = [(i, j) for i in range(len(lines)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r["doc_id"]: r["first_doc"] for r in near_lines.judge_lines(docs).collect()}
    assert len(linked) > 30 and [got[i] for i in range(len(lines))] == components(len(lines), linked)


def test_repeated_lines_go_and_odd_documents_stay(spark):
    rows = [(1, "one line here\n\nmenu"), (2, "menu\nanother line\nmenu"), (3, "menu"), (4, None), (5, ""), (6, " \n"), (None, "last")]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, hash string, kept int")
    kept = near_lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(1, "one line here\n\nmenu"), (2, "another line"), (4, None), (5, ""), (6, " \n"), (None, "last")], key=str)
    assert near_lines.drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("cell_rows", [4096, 60])
def test_vector_links_equal_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(cover_tree, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    points = np.concatenate([base + rng.normal(size=base.shape) * scale for scale in (0, 0.1, 0.25, 0.4)]).astype(np.float32)
    labels = [int(i) for i in rng.integers(0, 2, len(points))]
    vectors = points.astype(float)
    cosine = vectors @ vectors.T / np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = [(i, j) for i in range(len(points)) for j in range(i) if labels[i] == labels[j] and cosine[i, j] >= 0.93]
    expected = components(len(points), linked)
    counts = np.bincount(np.array(linked).ravel(), minlength=len(points))
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] + [1.0] * 7, 1), (903, vectors[0].tolist(), None), (904, [], 0)]
    rows = [(i, p.tolist(), label) for i, (p, label) in enumerate(zip(vectors, labels))] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: tuple(r)[1:] for r in cover_tree.near_copies(frame).collect()}
    assert len(linked) > 50 and len(got) == len(rows)
    assert [got[i] for i in range(len(points))] == [(counts[i], c, c == i) for i, c in enumerate(expected)]
    assert all(got[row[0]] == (0, row[0], True) for row in odd)


def test_short_lines_one_shingle_apart_are_similar(spark):
    rows = []
    for i in range(60):  # a line of 4 to 9 shingles and the same with a character more
        line = "".join(random.Random(i).sample("abcdefghijklmnopqrstuvwxyz", 8 + i % 6))
        rows += [(2 * i, line), (2 * i + 1, line + "0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r["first_doc"] == r["doc_id"] // 2 * 2 for r in near_lines.judge_lines(docs).collect())


def test_unlike_long_lines_of_one_band_are_told_apart_before_their_texts_are_read(spark, monkeypatch):
    rng = random.Random(4)
    base = [rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400) for _ in range(20)]
    lines = ["".join(line) for line in base] + ["".join(line[:200] + ["-"] + line[201:]) for line in base]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "hash long, line string")
    signed = near_lines.with_bands(frame.withColumn("shingles", F.sort_array(F.array_distinct(near_lines.shingles_of("line")))))
    members = signed.drop("bands").withColumns({"band": F.lit(1), "copies": F.lit(1)})
    compared, alike = [], near_lines.alike

    def counted(pairs, texts):
        compared.extend((r["a"], r["b"]) for r in pairs.collect())
        return alike(pairs, texts)

    monkeypatch.setattr(near_lines, "alike", counted)
    groups = {r["node"]: r["component"] for r in near_lines.link_members(members.drop("line"), frame).collect()}
    assert groups == {i: i % 20 for i in range(40)}
    assert set(compared) == {(i, i + 20) for i in range(20)}


def test_versions_of_one_text_are_told_apart_before_their_texts_are_read(spark, monkeypatch):
    rng = random.Random(12)
    base = rng.choices("abcdefghijklmnopqrstuvwxyz ", k=420)
    lines = []
    for _ in range(60):  # made-up versions, about 0.7 alike, and one of each that is much closer to it
        version = list(base)
        for at in rng.sample(range(420), 9):
            version[at] = rng.choice("0123456789")
        lines += ["".join(version), "".join(version[:200] + ["-"] + version[201:])]
    sets = [shingle_set(line) for line in lines]
    linked = {(j, i) for i in range(120) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    compared, alike = set(), near_lines.alike

    def counted(pairs, texts):
        compared.update((r["a"], r["b"]) for r in pairs.collect())
        return alike(pairs, texts)

    monkeypatch.setattr(near_lines, "alike", counted)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r["doc_id"]: r["first_doc"] for r in near_lines.judge_lines(docs).collect()}
    assert [got[i] for i in range(120)] == components(120, linked)
    assert len(linked) >= 60 and len(compared) < 1500  # of 7140 pairs


def test_only_the_vectors_at_home_in_a_cell_form_its_tree(monkeypatch):
    points = np.random.default_rng(6).normal(size=(90, 8))
    points[30:60] = points[:30] * 2
    sizes, grow = [], cover_tree.grow
    monkeypatch.setattr(cover_tree, "grow", lambda units: sizes.append(len(units)) or grow(units))
    links, labels = cover_tree.link_cell(points, np.ones(90, np.int64), np.arange(90) < 30, 0.999)
    assert sizes == [30]
    assert links.tolist() == [1] * 60 + [0] * 30 and (labels[:30] == labels[30:60]).all()
