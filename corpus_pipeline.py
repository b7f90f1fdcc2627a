"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and is stored before the next one
starts, so a run can be inspected or taken up again at any stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import mixing, near_lines, packing, quality, simhash
from pitwall.llm.common import documents_of
from pitwall.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in ``sf_dir``."""
    model = quality.fit_quality(documents_of(spark, sf_dir), quality.training_labels(spark, sf_dir))
    scored = quality.score_quality(docs.select("text", F.struct("*").alias("given")), model)
    return scored.where(F.col("score") >= quality.THRESHOLD).select("given.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that stand, equal or similar, in an earlier document."""
    return near_lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in an order that holds each source's target weight throughout."""
    return mixing.in_mixed_order(docs, mixing.source_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence; sequences follow the mix."""
    return packing.pack_documents(docs, stretch=mixing.stretch_of_mix(docs))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the packed pieces."""
    folder, docs = run_dir(spark, "corpus"), documents_of(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
