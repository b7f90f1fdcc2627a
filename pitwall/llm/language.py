"""Language identification in two steps: the language family first, then the language in it.

Texts are described by the frequencies of their letter trigrams. Linear support vector
machines, one for every two families, vote for the family; inside it, one machine for every
two of its languages decides. Closely related languages are thus told apart by machines that
never had to spend weight on distant ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import documents_of, held_out

# Language families by ISO 639-1 code; a code that is not listed is a family of its own.
FAMILIES = {
    "austronesian": ("fj", "id", "jv", "mg", "mi", "ms", "sm", "su", "tl", "to", "ty"),
    "baltic": ("lt", "lv"),
    "bantu": ("kg", "ki", "lg", "ln", "nd", "nr", "ny", "rn", "rw", "sn", "ss", "st", "sw", "tn", "ts", "ve", "xh", "zu"),
    "celtic": ("br", "cy", "ga", "gd", "gv", "kw"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "li", "nb", "nl", "nn", "no", "sv", "yi"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "sa", "sd", "si", "ur"),
    "iranian": ("fa", "ku", "os", "ps", "tg"),
    "romance": ("an", "ca", "co", "es", "fr", "gl", "it", "la", "oc", "pt", "rm", "ro", "sc", "wa"),
    "semitic": ("am", "ar", "he", "mt", "ti"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "ba", "cv", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "uralic": ("et", "fi", "hu", "kv", "se"),
}
UNKNOWN = "und"
DIMENSIONS = 1 << 13
SAMPLE_PER_LANGUAGE = 500
SAMPLE_ROWS = 10_000
LEAST_PER_LANGUAGE = 20

_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def describe(texts: list[str]) -> np.ndarray:
    """One row of unit length per text: how often each hashed trigram of its bytes occurs."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts):
        data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b" ",
                             np.uint8).astype(np.uint32)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != 32]
        row += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(19), minlength=DIMENSIONS)
        row /= max(np.linalg.norm(row), 1e-9)
    return rows


def train_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by dual coordinate descent.

    ``y`` is 1 or -1. The smaller class weighs as much as the larger one.
    """
    upper = np.where(y > 0, np.mean(y < 0), np.mean(y > 0)) * 2 * cost
    alpha, weights = np.zeros(len(y)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            gradient = y[i] * (x[i] @ weights) - 1 + alpha[i] / (2 * upper[i])
            new = max(alpha[i] - gradient / (1 + 1 / (2 * upper[i])), 0)
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights


@dataclass
class LanguageModel:
    """Machines by pairs of names: ``pairs[k] = (a, b)``, column k of ``weights`` is positive for a."""

    families: dict[str, list[str]] = field(default_factory=dict)
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((DIMENSIONS, 0), np.float32))

    def _elect(self, names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The name that wins most duels, ties by margin, and its weakest duel as a probability."""
        if len(names) == 1:
            return names[0], 1.0
        duels = {name: [m if a == name else -m for (a, b), m in margins.items()
                        if name in (a, b) and a in names and b in names] for name in names}
        best = max(names, key=lambda name: (sum(m > 0 for m in duels[name]), sum(duels[name])))
        return best, 1 / (1 + np.exp(-4 * min(duels[best])))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        found = [(UNKNOWN, 0.0)] * len(texts)
        rows = [i for i, text in enumerate(texts) if self.families and text and any(map(str.isalpha, text))]
        for start in range(0, len(rows), 512):
            some = rows[start:start + 512]
            for i, values in zip(some, describe([texts[i] for i in some]) @ self.weights):
                margins = dict(zip(self.pairs, values.tolist()))
                family, sure = self._elect([f"family {f}" for f in self.families], margins)
                language, surer = self._elect(self.families[family[7:]], margins)
                found[i] = language, float(sure * surer)
        return found


def _sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The description of each text as the places and values that are not zero."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            some = batch.iloc[start:start + 256]
            rows = [(np.flatnonzero(row), row) for row in describe(list(some["text"]))]
            yield pd.DataFrame({"lang": some["lang"].array, "at": [at.astype("<u2").tobytes() for at, _ in rows],
                                "share": [row[at].astype("<f4").tobytes() for at, row in rows]})


def fit_language(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``: about ``per_language`` rows of each language.

    With many languages there are fewer rows of each, about ``SAMPLE_ROWS`` in all, but not below
    ``LEAST_PER_LANGUAGE``. The rows are drawn by a hash of their id. Whole texts are described where
    they are stored; the driver gets their descriptions alone, 32 kB each at most in memory.
    """
    rows = labelled.where(f"text is not null and lang is not null and lang != '{UNKNOWN}'")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    wanted = min(per_language, max(LEAST_PER_LANGUAGE, SAMPLE_ROWS // len(counts)))
    share = F.create_map(*(F.lit(v) for k, n in sorted(counts.items()) for v in (k, wanted / n)))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]
    sample = rows.where(drawn).select("lang", "text").mapInPandas(
        _sparse, "lang string, at binary, share binary").toPandas().sort_values(["lang", "at", "share"])
    if sample.empty:
        return LanguageModel()
    x, lang = np.zeros((len(sample), DIMENSIONS), np.float32), sample["lang"].to_numpy()
    for row, at, values in zip(x, sample["at"], sample["share"]):
        row[np.frombuffer(at, "<u2")] = np.frombuffer(values, "<f4")
    family = np.array([f"family {family_of(name)}" for name in lang])
    model = LanguageModel({f[7:]: sorted(set(lang[family == f])) for f in sorted(set(family))})
    columns = []
    for names, groups in [(sorted(set(family)), family), *((g, lang) for g in model.families.values())]:
        for a, b in combinations(names, 2):
            own = (groups == a) | (groups == b)
            model.pairs.append((a, b))
            columns.append(train_machine(x[own], np.where(groups[own] == a, 1.0, -1.0)))
    if columns:
        model.weights = np.array(columns, np.float32).T
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged from the whole text alone.

    A text that is null or has no letter gets ``und`` and 0, as does every text if the model
    had nothing to learn from. Columns of these names are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.predict(list(texts)), columns=["lang", "score"])

    found = docs.select(F.struct("*").alias("row"), identified("text").alias("found"))
    return found.select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in ("lang_pred", "score")),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents outside the held-out quarter."""
    docs = documents_of(spark, folder)
    model = fit_language(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
