"""Text quality from compression: does a text look more like good or like bad training text?

Two zstandard dictionaries are built, from text labelled good and from text labelled bad. A
text compresses better with the dictionary of its own kind. The difference of the two sizes
over their sum is calibrated to a probability on labelled rows that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import documents_of, held_out
from pitwall.sources.tables import read_table

SAMPLE_PER_CLASS = 3000
PIECE_CHARS = 4096
DICTIONARY_PIECES = 1024
DICTIONARY_BYTES = 1 << 20
LEVEL = 12
THRESHOLD = 0.7


@dataclass
class QualityModel:
    """Dictionaries for bad and good text, and the slope and offset of the calibration."""

    bad: bytes
    good: bytes
    weights: np.ndarray

    def differences(self, batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
        """By how much each text compresses better as a good one, from -1 to 1."""
        bad, good = _compressor(self.bad), _compressor(self.good)
        for texts in batches:
            data = [(text or "").encode("utf-8", "replace") for text in texts]
            sizes = np.array([(len(bad.compress(d)), len(good.compress(d))) for d in data], float).reshape(-1, 2)
            yield (sizes[:, 0] - sizes[:, 1]) / sizes.sum(axis=1)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(**options)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **options)


def _inputs(differences: np.ndarray) -> np.ndarray:
    return np.stack([10 * differences, np.ones(len(differences))], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly held towards zero."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, x.T @ (p - y) + 0.01 * weights)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Learn from the texts of ``docs`` and ``labels(doc_id, quality)``, 1 for good and 0 for bad.

    At most ``per_class`` documents of each label are drawn by a hash of their id, so that a
    rerun draws the same ones. Three quarters of them give the dictionaries, which take pieces from
    anywhere in a text; the others, as whole texts, give the calibration. Rows with a null
    text, id or label are passed over; of two labels for one document, the lower one counts.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    drawn = [known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for label in (0, 1)]
    # At most 2 x per_class rows: small enough to send to every executor.
    ids = F.broadcast(drawn[0].union(drawn[1]))
    sample = docs.select("doc_id", "text").where("text is not null").join(ids, "doc_id").withColumn(
        "calibrates", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4)) == 0)
    starts = F.sequence(F.lit(0), F.floor(F.length("text") / PIECE_CHARS))
    pieces = sample.where("not calibrates").select("doc_id", "quality", "text", F.explode(starts).alias("number")).select(
        "quality", F.xxhash64("doc_id", "number").alias("turn"),
        F.expr(f"substring(text, cast(number * {PIECE_CHARS} + 1 as int), {PIECE_CHARS})").alias("piece"))

    def dictionary(label: int) -> bytes:
        some = pieces.where(F.col("quality") == label).orderBy("turn", "piece").limit(DICTIONARY_PIECES).collect()
        return "\n".join(r["piece"] for r in some).encode("utf-8", "replace")[-DICTIONARY_BYTES:]

    model = QualityModel(dictionary(0), dictionary(1), np.zeros(2))
    rest = sample.where("calibrates").select("quality", _difference(model)("text").alias("difference")).toPandas()
    if len(rest):
        model.weights = _calibrate(_inputs(rest["difference"].to_numpy()), rest["quality"].to_numpy(float))
    return model


def _difference(model: QualityModel):
    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from map(pd.Series, model.differences(batches))

    return difference


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good, from 0 to 1, in ``column``.

    Whole texts are scored; a null text counts as empty. Without labelled rows to learn from,
    every score is 0.5.
    """
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for differences in model.differences(batches):
            yield pd.Series(_sigmoid(_inputs(differences) @ model.weights))

    return docs.withColumn(column, scored("text"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels of documents outside the held-out quarter."""
    labels = read_table(spark, folder, "labels", "doc_id bigint, quality int")
    return labels.where(~held_out(F.col("doc_id")))


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and the decision at the threshold."""
    docs = documents_of(spark, folder).select("doc_id", "text")
    model = fit_quality(docs, training_labels(spark, folder))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
