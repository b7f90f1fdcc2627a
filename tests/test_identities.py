"""Entries that mean one driver, on small invented rows and against a plain search."""

from __future__ import annotations

import datetime as dt
import random

from pitwall.plans.identities import match_identities

ENTRY = "ref string, name string, surname string, dob date, nationality string"
STORED = "driverId long, name string, surname string, dob date, nationality string"
OLD, NEW = dt.date(1990, 1, 2), dt.date(1990, 2, 1)


def test_references_and_stray_spaces_lead_to_the_stored_driver(spark):
    stored = [(7, "Ana", "Roe", OLD, "Xan"), (4, "Ana", "Roe ", OLD, "Xan"), (9, "Bo", "Lund", None, None)]
    entries = [("roe", "Ana", "Roe", OLD, "Xan"), ("roe", " Ana", "Roe", NEW, "Xan"), ("roe", "Ana", "Roy", NEW, "Xan"),
               (None, "Ana", "Roe", NEW, "Ulm"), (None, "Bo", "Lund", None, None), ("b", "bo", "Lund", None, None)] * 2
    got = match_identities(spark.createDataFrame(entries, ENTRY), spark.createDataFrame(stored, STORED))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("Ana", "Roe", OLD, "Xan", 4, True, 3), ("Ana", "Roe ", OLD, "Xan", 4, True, 3), (" Ana", "Roe", NEW, "Xan", 4, False, 3),
        ("Ana", "Roy", NEW, "Xan", None, False, 1), ("Ana", "Roe", NEW, "Ulm", None, False, 1),
        ("Bo", "Lund", None, None, 9, True, 1), ("bo", "Lund", None, None, None, False, 1)], key=str)


def test_chains_equal_a_plain_search(spark):
    rng = random.Random(4)
    days = [None] + [dt.date(1990, 1, day) for day in range(1, 9)]
    entries = [(rng.choice([None, *"abcdefgh"]), rng.choice(["Al", "Al ", None]), "Orr", rng.choice(days), rng.choice("XYZ"))
               for _ in range(45)]
    keys = sorted({row[1:] for row in entries}, key=str)
    trimmed = [(key[0] and key[0].strip(), *key[1:]) for key in keys]
    refs = [{row[0] for row in entries if row[1:] == key and row[0]} for key in keys]
    person = list(range(len(keys)))
    for _ in keys:
        for i in range(len(keys)):
            for j in range(len(keys)):
                if trimmed[i] == trimmed[j] or trimmed[i][0] == trimmed[j][0] and refs[i] & refs[j]:
                    person[i] = person[j] = min(person[i], person[j])
    got = match_identities(spark.createDataFrame(entries, ENTRY), spark.createDataFrame([], STORED)).collect()
    assert {tuple(r)[:4]: r["key_count"] for r in got} == {key: person.count(p) for key, p in zip(keys, person)}
    assert len(got) == len(keys)
