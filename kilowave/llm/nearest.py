"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a unit vector to the cells of a few random projections.  A
neighbour often lies just across the border of a cell, so a query visits the
perturbed cells too, in the order in which they are likely to hold a neighbour,
until the share of neighbours that the table should find is reached.  The
candidates of all tables are merged and ranked by their exact cosine.  Where
neighbours are so far away that too many cells would be needed, the query is
compared with all vectors instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.llm.storage import read_table, stored
from kilowave.llm.vectors import matrix, sample_units, unit, usable_vectors

TABLES = 2
RECALL = 0.96
CELL_WIDTH = 1.0
BUCKET_ROWS = 2_000
GROUP_ROWS = 10_000
MOST_PROBES = 4_096


@dataclass
class Hashing:
    """Random projections of each table and the distance of neighbours sought."""

    lines: np.ndarray  # tables x dimensions x functions
    shifts: np.ndarray  # tables x functions
    distance: float
    share: float

    def places(self, units: np.ndarray, table: int) -> np.ndarray:
        return units @ self.lines[table] / CELL_WIDTH + self.shifts[table]

    def probes(self, place: np.ndarray) -> np.ndarray:
        """Cells to visit for one query, the most promising first.

        There are none if ``MOST_PROBES`` cells do not reach the wanted share.
        """
        reach = math.ceil(3 * self.distance / CELL_WIDTH)
        steps = np.arange(-reach, reach + 1)
        cells, chance = np.zeros((1, 0), dtype=np.int64), np.ones(1)
        for at in place:
            borders = (np.append(steps, reach + 1) + math.floor(at) - at) * CELL_WIDTH
            below = np.array([math.erf(b / self.distance / math.sqrt(2)) for b in borders]) / 2
            chance = (chance[:, None] * np.diff(below)[None, :]).ravel()
            cells = np.column_stack([np.repeat(cells, len(steps), axis=0),
                                     np.tile(steps + math.floor(at), len(cells))])
            best = np.argsort(-chance, kind="stable")[:MOST_PROBES]
            cells, chance = cells[best], chance[best]
        reached = np.cumsum(chance)
        return cells[:int(np.searchsorted(reached, self.share)) + 1 if reached[-1] >= self.share else 0]


def fit_hashing(sample: np.ndarray, rows: int) -> Hashing:
    """More functions for more rows, so that buckets keep their size.

    The distance of neighbours is that of nearest ones within the sample.
    """
    functions = max(0, math.ceil(math.log(max(1, rows / BUCKET_ROWS), 3)))
    near = sample[:200] @ sample.T
    near[np.arange(len(near)), np.arange(len(near))] = -1
    distance = math.sqrt(max(0.02, 2 - 2 * float(np.median(near.max(axis=1)))))
    rng = np.random.default_rng(11)
    return Hashing(rng.normal(size=(TABLES, sample.shape[1], functions)),
                   rng.random((TABLES, functions)), distance, 1 - (1 - RECALL) ** (1 / TABLES))


def hashed(vectors: DataFrame, hashing: Hashing, probing: bool) -> DataFrame:
    """``bucket, vec_id, vector``: one row per table, or per probe of a query."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = unit(matrix(batch["vector"]))
            for table in range(len(hashing.lines)):
                places = hashing.places(units, table)
                cells = ([hashing.probes(p) for p in places] if probing
                         else np.floor(places).astype(np.int64)[:, None, :])
                counts = [len(c) for c in cells]
                if not sum(counts):
                    continue
                rows = batch.loc[batch.index.repeat(counts), ["vec_id", "vector"]]
                rows["bucket"] = [",".join(map(str, (table, *c))) for cs in cells for c in cs.tolist()]
                yield rows[["bucket", "vec_id", "vector"]]

    return vectors.select("vec_id", "vector").mapInPandas(
        assign, "bucket string, vec_id bigint, vector array<double>")


def search(rows: DataFrame, queries: str, k: int = 5, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of each query.

    ``queries`` is a condition on ``vec_id``; candidates are all rows but the
    query's own.  The score is the cosine in double precision, ties go to the
    smaller id.  Of equal vectors the ``k + 1`` smallest ids are indexed, which
    no result can exceed.  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without an id.  A query whose
    buckets hold fewer than ``k`` candidates, or that needs too many buckets, is
    compared with all vectors.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    same = Window.partitionBy("vector").orderBy("vec_id")
    index = stored(vectors.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
                   .groupBy("vector").agg(F.min("vec_id").alias("vec_id"),
                                          F.sort_array(F.collect_list("vec_id")).alias("ids")), "index")
    schema = "query_id bigint, vec_id bigint, score double"
    sample = sample_units(index)
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    count = index.count()
    hashing = fit_hashing(sample, count)

    buckets = stored(hashed(index, hashing, probing=False), "buckets")
    shares = buckets.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("shares"))
    held = buckets.join(shares, "bucket").withColumn("share", F.pmod(F.xxhash64("vec_id"), "shares")).drop("shares")
    asked = (hashed(vectors.where(queries), hashing, probing=True).join(shares, "bucket")
             .withColumn("share", F.explode(F.expr("sequence(0L, shares - 1)"))).drop("shares"))

    def nearest(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, y = unit(matrix(asked["vector"])), unit(matrix(held["vector"]))
        keep = min(k + 1, len(y))  # the query's own vector may be among them
        found = []
        for at in range(0, len(x), 512):
            near = x[at:at + 512] @ y.T
            best = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
            worst = np.take_along_axis(near, best, axis=1).min(axis=1)
            i, j = np.nonzero(near >= worst[:, None] - 1e-12)  # ties included
            found.append(pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[at + i],
                                       "vec_id": held["vec_id"].to_numpy()[j],
                                       "score": np.einsum("ij,ij->i", x[at + i], y[j])}))
        return pd.concat(found)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(asked: DataFrame, held: DataFrame, *keys: str) -> DataFrame:
        found = (asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(nearest, schema)
                 .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
        return (found.join(index.select("vec_id", "ids"), "vec_id")
                .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    found = stored(ranked(asked, held, "bucket", "share"), "nearest")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    lacking = stored(vectors.where(queries).join(full, "vec_id", "left_anti"), "lacking")
    if lacking.isEmpty():
        return found
    # Each block of queries meets each block of vectors in a group of its own.
    blocks, parts = -(-count // GROUP_ROWS), -(-lacking.count() // GROUP_ROWS)

    def dealt(rows: DataFrame, own: str, into: int, other: str, among: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(among - 1)))))

    everything = ranked(dealt(lacking, "part", parts, "share", blocks),
                        dealt(index, "share", blocks, "part", parts), "part", "share")
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(everything)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    return search(read_table(spark, source_dir, "embeddings"), "vec_id % 50 = 0")
