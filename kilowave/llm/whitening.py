"""Whitening of embeddings along their principal components.

Vectors are put on a grid of whole numbers, so repeated vectors are recognised
exactly and count once, and differences from the mean have no rounding error.
Tasks add up centred products; the eigenvectors of the small covariance matrix
are found on the driver and sent to the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm.eigen import EPS, leading_eigenvectors
from kilowave.llm.storage import read_table, stored, tidy

STEPS = 64
COMPONENTS = 16
LARGEST = 2 ** 63 - 1


def on_grid(rows: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``vec_id`` and whole-number ``grid`` entries of the usable vectors, and
    their dimensions.  A shorter vector ends in zeros."""
    usable = rows.select(F.col(id_col).cast("bigint").alias("vec_id"),
                         F.col(vector_col).cast("array<double>").alias("v")).where("v IS NOT NULL AND forall(v, "
                         "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('infinity'))")
    width = usable.agg(F.max(F.size("v"))).first()[0] or 0
    grid = F.transform("v", lambda x: F.floor(x * STEPS))
    return usable.select("vec_id", F.concat(grid, F.array_repeat(F.lit(0).cast("bigint"), width - F.size("v"))).alias("grid")), width


def added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of ``measure`` (an array of ``size`` numbers) over all batches.

    Every task adds up its own rows first, and Spark the tasks' sums."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + measure(np.stack(batch["grid"].to_numpy()))
        if not np.isscalar(total):
            yield pd.DataFrame({"entry": np.arange(size), "value": total.ravel()})

    rows = vectors.select("grid").mapInPandas(partial, f"entry bigint, value {kind}")
    sums = rows.groupBy("entry").agg(F.sum("value").alias("value")).toPandas()  # ``size`` rows
    found = np.zeros(size, dtype=np.int64 if kind == "bigint" else float)
    found[sums["entry"]] = sums["value"]
    return found


@dataclass
class Whitening:
    """``vectors`` distinct vectors with ``totals`` per dimension; ``directions``
    are unit components (columns) over the root of their ``variances``."""

    vectors: int
    totals: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Differences from the mean times ``vectors``, as exact whole numbers."""
        n, totals = self.vectors, self.totals
        if np.abs(grid.astype(float)).max(initial=0) * n < LARGEST / 4 and all(abs(t) < LARGEST // 4 for t in totals):
            return grid * n - np.array(totals, dtype=np.int64)
        return grid.astype(object) * n - np.array(totals, dtype=object)

    def deviations(self, centred: np.ndarray) -> list[int | None]:
        """Sums of squares; None where one exceeds a 64-bit number."""
        if centred.dtype == object or (centred.astype(float) ** 2).sum(axis=1).max(initial=0) > LARGEST / 4:
            sums = (centred.astype(object) ** 2).sum(axis=1)
            return [int(s) if s <= LARGEST else None for s in sums]
        return (centred ** 2).sum(axis=1).tolist()

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(float) / self.vectors @ self.directions


def fit(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from each distinct grid vector once.

    Directions without variance are left out, so there may be fewer than
    ``components``.
    """
    distinct = stored(vectors.select("grid").distinct(), "distinct")
    # Halves of 32 bits cannot overflow while they are added up.
    halves = added_up(distinct, lambda g: np.concatenate([(g >> 32).sum(axis=0), (g & 0xFFFFFFFF).sum(axis=0)]),
                      2 * width, "bigint")
    totals = [(int(high) << 32) + int(low) for high, low in zip(halves[:width], halves[width:])]
    model = Whitening(distinct.count(), totals, np.zeros((width, 0)), np.zeros(0), 0.0)
    if not model.vectors or not width:
        return model

    def products(rows: np.ndarray) -> np.ndarray:
        return rows.T @ rows / model.vectors

    def centred_products(grid: np.ndarray) -> np.ndarray:
        return products(model.centred(grid).astype(float) / model.vectors)

    covariance = added_up(distinct, centred_products, width * width, "double").reshape(width, width)
    variances, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
    real = variances > 8 * width * EPS * max(variances[0], 0)
    model.variances, model.total_variance = variances[real], float(np.trace(covariance))
    model.directions = directions[:, real] / np.sqrt(variances[real])
    k = len(model.variances)
    if k:
        whitened = added_up(distinct, lambda grid: products(model.project(model.centred(grid))), k * k, "double")
        model.identity_error = float(np.abs(whitened.reshape(k, k) - np.eye(k)).max())
    return model


def whiten(rows: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> tuple[DataFrame, Whitening]:
    """Project every usable vector on the leading principal components, each
    scaled to variance 1 over the distinct vectors.

    Returns ``vec_id, deviation, whitened`` and the whitening.  ``whitened`` has
    one number per component, ``deviation`` is the exact squared distance from
    the mean, in grid steps times the number of distinct vectors, or null if it
    exceeds 64 bits.  Vectors that are null or hold null or non-finite entries
    are left out, zero vectors are not.  Repeated rows and rows without an id are
    each answered; an empty table gives no rows.
    """
    vectors, width = on_grid(rows, id_col, vector_col)
    model = fit(vectors, width, components)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                centred = model.centred(np.stack(batch["grid"].to_numpy()))
                yield pd.DataFrame({"vec_id": batch["vec_id"],
                                    "deviation": pd.array(model.deviations(centred), dtype="Int64"),
                                    "whitened": list(model.project(centred))})

    return vectors.mapInPandas(project, "vec_id bigint, deviation bigint, whitened array<double>"), model


@tidy
def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on up to 16 whitened components, one row for each."""
    rows, model = whiten(read_table(spark, source_dir, "embeddings"))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.vectors).cast("bigint").alias("n"), "deviation",
        "whitened", explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
