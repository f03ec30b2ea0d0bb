"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are rotated to the principal directions of a sample and sorted by
the cells of a grid, as wide as the largest distance of a linked pair, on the
leading ones.  The sorted sequence is cut into blocks with known bounds.
Pairs of blocks whose bounds are further apart than that distance are dropped;
the others are compared by matrix products.  Blocks are read again for each
comparison and never shuffled, so the disk that a join takes grows with the
vectors and not with the pairs.  Each task returns numbers of links and a
spanning forest, never the linked pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm.components import connected_components
from kilowave.llm.storage import read_table, stored, tidy
from kilowave.llm.vectors import matrix, sample_units, unit, usable_vectors
from kilowave.operators.ordering import with_positions

BLOCK = 2_048
#: Bytes of vectors that a task holds of one side of its comparisons.
TILE_BYTES = 32 << 20
LEAST_TILES = 5
#: Links that a task gathers before it merges them.
GATHERED = 1_000_000
GRID_DIRECTIONS = 8
DOUBTFUL = 1e-5
BOUNDS = [f"{end}{k}" for end in ("low", "high") for k in range(GRID_DIRECTIONS)]


def principal_directions(sample: np.ndarray) -> np.ndarray:
    """Orthonormal columns along which the sample varies most."""
    _, vectors = np.linalg.eigh(np.cov(sample.T).reshape(sample.shape[1], -1))
    return vectors[:, ::-1][:, :GRID_DIRECTIONS]


def gridded(vectors: DataFrame, directions: np.ndarray, width: float) -> DataFrame:
    @F.pandas_udf("array<int>")
    def cells(column: pd.Series) -> pd.Series:
        places = np.floor(unit(matrix(column)) @ directions / width).astype(np.int32)
        return pd.Series(list(places))

    return vectors.withColumn("cell", cells("vector"))


def blocks_of(ordered: DataFrame, directions: np.ndarray, tiles: int) -> DataFrame:
    """One row per block, in ``tiles`` parts: its bounds, ids, copies and vectors
    as bytes."""
    bounds = ", ".join(f"{b} double" for b in BOUNDS)

    def gather(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy())
        places = np.zeros((len(vectors), GRID_DIRECTIONS))
        places[:, :directions.shape[1]] = unit(vectors.astype(np.float64)) @ directions
        return pd.DataFrame([[key[0], *places.min(axis=0), *places.max(axis=0),
                              rows["vec_id"].to_numpy(np.int64).tobytes(),
                              rows["copies"].to_numpy(np.int64).tobytes(), vectors.tobytes(), vectors.dtype.str]])

    return ordered.repartition(tiles, "block").groupBy("block").applyInPandas(
        gather, f"block bigint, {bounds}, ids binary, copies binary, vectors binary, kind string")


def close_blocks(blocks: DataFrame, width: float) -> DataFrame:
    """Pairs of blocks ``x <= y`` whose bounds are within ``width``, as columns
    ``x_*`` and ``y_*``."""
    gap = " + ".join(f"pow(greatest(0, x_low{k} - y_high{k}, y_low{k} - x_high{k}), 2)"
                     for k in range(GRID_DIRECTIONS))
    x, y = (blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in "xy")
    near = F.expr(f"x_block <= y_block AND {gap} <= {(width + 1e-9) ** 2!r}")
    return x.join(y.hint("shuffle_replicate_nl"), near).drop(*[f"{side}_{b}" for side in "xy" for b in BOUNDS])


def forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that it reaches by the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, root[i], low)
        np.minimum.at(after, root[j], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def block_arrays(ids: bytes, copies: bytes, vectors: bytes, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, copies and unit vectors of a block."""
    ids = np.frombuffer(ids, np.int64)
    rows = np.frombuffer(vectors, kind).reshape(len(ids), -1)
    return ids, np.frombuffer(copies, np.int64), unit(rows.astype(np.float64))


def compare_blocks(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], cosine: float) -> pd.DataFrame:
    """Links of two blocks, or within one: ``node, links, root``."""
    ids, copies, units = zip(*blocks)
    x, y = units[0], units[-1]
    near = x.astype(np.float32) @ y.astype(np.float32).T
    i, j = np.nonzero(near >= cosine - DOUBTFUL)
    sure = near[i, j] >= cosine + DOUBTFUL
    unsure = np.flatnonzero(~sure)
    sure[unsure] = np.einsum("ij,ij->i", x[i[unsure]], y[j[unsure]]) >= cosine
    i, j = i[sure], j[sure]
    if len(units) == 1:
        i, j = i[i != j], j[i != j]
        links = np.bincount(i, copies[0][j], len(ids[0]))
    else:
        links = np.concatenate([np.bincount(i, copies[1][j], len(ids[0])),
                                np.bincount(j, copies[0][i], len(ids[1]))])
        j = j + len(ids[0])
    nodes = np.concatenate(ids)
    order = np.argsort(nodes)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    root = nodes[order][forest(len(nodes), place[i], place[j])][place]
    has = links > 0
    return pd.DataFrame({"node": nodes[has], "links": links[has].astype(np.int64), "root": root[has]})


def merge_links(found: list[pd.DataFrame]) -> pd.DataFrame:
    """The links of several comparisons with one row per node."""
    rows = pd.concat(found)
    nodes, place = np.unique(rows["node"].to_numpy(), return_inverse=True)
    root = forest(len(nodes), place, np.searchsorted(nodes, rows["root"].to_numpy()))
    links = np.zeros(len(nodes), np.int64)
    np.add.at(links, place, rows["links"].to_numpy())
    return pd.DataFrame({"node": nodes, "links": links, "root": nodes[root]})


def compare_pairs(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Links of all pairs of blocks that a task has."""
    found, gathered = [], 0
    for pairs in batches:
        for pair in pairs.itertuples():
            sides = [block_arrays(pair.x_ids, pair.x_copies, pair.x_vectors, pair.x_kind)]
            if pair.x_block != pair.y_block:
                sides.append(block_arrays(pair.y_ids, pair.y_copies, pair.y_vectors, pair.y_kind))
            found.append(compare_blocks(sides, cosine))
            gathered += len(found[-1])
            if gathered > GATHERED:
                found, gathered = [merge_links(found)], 0
    if found:
        yield merge_links(found)


def checksum() -> Column:
    """Equal for equal vectors, whatever the sign of their zeros."""
    return F.md5(F.concat_ws(",", F.transform("vector", lambda x: (x + F.lit(0.0)).cast("string")))).alias("checksum")


@tidy
def join_vectors(rows: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Vectors link at a cosine of at least ``cosine``.  Equal vectors are compared
    once and count as often as they occur.  Null and zero vectors and those with
    null or non-finite components link with nothing.  All vectors must have one
    length, and ids must be unique; rows without one are left out.  An empty
    table gives an empty result.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    if dict(rows.dtypes)[vector_col] == "array<float>":
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<float>"))
    everyone = rows.select(F.col(id_col).cast("bigint").alias("vec_id")).where("vec_id IS NOT NULL")
    distinct = stored(vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id"),
                                                    F.count(F.lit(1)).alias("copies")), "distinct")
    sample = sample_units(distinct)
    if not len(sample):
        return everyone.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                               F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = math.sqrt(2 - 2 * cosine)
    directions = principal_directions(sample) if len(sample) > 1 else np.eye(sample.shape[1])[:, :1]
    ordered = with_positions(gridded(distinct, directions, width), ["cell", "vec_id"])
    size = distinct.count() * sample.shape[1] * 8
    blocks = stored(blocks_of(ordered.withColumn("block", F.floor(F.col("position") / BLOCK)), directions,
                              max(LEAST_TILES, -(-size // TILE_BYTES))), "blocks")
    found = stored(close_blocks(blocks, width).mapInPandas(
        lambda pairs: compare_pairs(pairs, cosine), "node bigint, links bigint, root bigint"), "links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (distinct.join(links.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select(checksum(), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "vec_id").alias("component_id")))
    linked = vectors.select("vec_id", checksum()).join(known, "checksum").select("vec_id", "n_links", "component_id")
    return everyone.join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def vector_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and component of near-duplicate vectors for every embedding."""
    return join_vectors(read_table(spark, source_dir, "embeddings"))
