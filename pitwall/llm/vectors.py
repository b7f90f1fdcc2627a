"""Checks and conversions for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.tables import read_table


def embeddings_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings", "vec_id bigint, embedding array<float>, label int")


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def stack(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return np.stack([np.asarray(v, np.float64) for v in vectors]) if len(vectors) else np.empty((0, 0))
