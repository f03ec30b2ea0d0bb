"""Checks and conversions that operators on embeddings share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 4_000


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of the vectors that have an id and a direction: not
    null, not zero, and without null or non-finite components."""
    ok = F.expr("""vec_id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x ->
        x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('infinity'))""")
    return rows.select(F.col(id_col).cast("bigint").alias("vec_id"),
                       F.col(vector_col).cast("array<double>").alias("vector")).where(ok)


def matrix(column: pd.Series) -> np.ndarray:
    """Rows of equal length as one array of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample_units(vectors: DataFrame, size: int = SAMPLE) -> np.ndarray:
    """Unit vectors of a bounded sample, the same one on every run."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).toPandas()
    return unit(matrix(rows["vector"])) if len(rows) else np.zeros((0, 0))
