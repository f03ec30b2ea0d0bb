"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two similar sets must share tokens among their rarest ones.  Shingles are put in
one global order, rarest first, by counts over the whole corpus, and documents
that share a shingle of their basic prefixes are candidates.  A document whose
prefix holds frequent shingles meets many of them: its prefix is lengthened, and
a pair has to share correspondingly more of it before whole texts are compared.

Documents with equal sets count as one.  Candidates are first compared with the
most typical document that shares a prefix shingle with them; only documents
that this leaves in different components are then paired with each other.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.llm.components import connected_components
from kilowave.llm.shingles import shingle_hashes
from kilowave.llm.storage import near_marks, read_table, stored, tidy

#: Counters for shingle frequencies, one byte each: 16 MB, whatever the corpus holds.
COUNTER_BITS = 24
COUNTERS = 1 << COUNTER_BITS
#: The count that each value of such a byte stands for: eight steps per doubling.
COUNT_OF = 2 ** (np.arange(256) / 8) - 1
SEGMENTS = 64
FAN_IN = 64
#: Shingles that more documents hold are aggregated before they are shuffled.
FREQUENT = 100_000


def cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def packed(counts: np.ndarray) -> bytes:
    """Counts with their low bytes together, then the next ones: most are small."""
    planes = counts.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zlib.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """About how many documents hold a shingle of each counter, over all
    documents, as indexes of ``COUNT_OF``."""
    width = COUNTERS // SEGMENTS
    schema = "segment int, share bigint, counts binary"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, dtype=np.uint16)
        for batch in batches:
            for text in batch["text"]:
                own = cells(shingle_hashes(text))
                total[own] = np.minimum(total[own], 65534) + 1
        yield pd.DataFrame({"segment": range(SEGMENTS), "share": TaskContext.get().partitionId(), "counts": [
            packed(part) for part in total.reshape(SEGMENTS, width)]})

    def added(rows: pd.DataFrame) -> np.ndarray:
        total = np.zeros(width, dtype=np.uint64)
        for part in rows["counts"]:
            total += unpacked(part)
        return np.minimum(total, 2 ** 32 - 1)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "share": rows["share"].iloc[:1] // FAN_IN,
                             "counts": [packed(added(rows))]})

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        steps = np.minimum(np.rint(8 * np.log2(1.0 + added(rows))), 255).astype(np.uint8)
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "counts": [steps.tobytes()]})

    parts = docs.mapInPandas(count, schema)
    for _ in range(2):  # each pass adds up the counts of FAN_IN neighbouring tasks
        parts = parts.groupBy("segment", F.floor(F.col("share") / FAN_IN)).applyInPandas(add, schema)
    total = np.zeros((SEGMENTS, width), dtype=np.uint8)
    for row in parts.groupBy("segment").applyInPandas(finish, "segment int, counts binary").collect():
        total[row["segment"]] = np.frombuffer(row["counts"], dtype=np.uint8)
    return total.ravel()


def matches_needed(frequency: np.ndarray, usual: float, n: int, overlap: int) -> int:
    """More shared shingles the more candidates the basic prefix would meet."""
    cost = np.maximum(frequency[:n - overlap + 1] - usual, 0).sum()
    return int(min(overlap, max(4, n // 32) * (1 + min(3, math.log2(1 + cost / 64)))))


def indexed_sets(docs: DataFrame, shared: Broadcast, percent: int, frequent: int) -> DataFrame:
    """Per document: set size, a 64-bit name of the set, and its prefix.

    A task writes the prefix of equal sets once.  ``typical`` is high for sets
    made of shingles that others hold too; the first ``rare`` shingles of a
    prefix are in at most ``frequent`` documents by the ``shared`` counts.
    """
    mean = sum(COUNT_OF[part].sum() for part in shared.value.reshape(SEGMENTS, -1)) / COUNTERS
    usual = mean + 3 * math.sqrt(mean)
    fields = [("doc_id", pa.int64()), ("n", pa.int64()), ("name", pa.int64()), ("needed", pa.int32()),
              ("rare", pa.int32()), ("typical", pa.float64()), ("prefix", pa.list_(pa.int64()))]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, seen = shared.value, set()
        for batch in batches:
            rows, tokens, ends = [], [np.zeros(0, dtype=np.int64)], [0]
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = shingle_hashes(text)
                n, name, about = len(own), None, (None, None, None)
                if n:
                    digest = hashlib.blake2b(own.tobytes(), digest_size=8).digest()
                    name = int.from_bytes(digest, "little", signed=True)
                if n and name not in seen:
                    seen.add(name)
                    often = frequencies[cells(own)]
                    order = np.argsort(often, kind="stable")
                    often = COUNT_OF[often[order]]
                    overlap = -(-percent * n // 100)
                    needed = matches_needed(often, usual, n, overlap)
                    often = often[:n - overlap + needed]
                    about = needed, int((often <= frequent).sum()), float(often.mean())
                    tokens.append(own[order[:len(often)]].view(np.int64))
                rows.append((doc_id, n, name, *about))
                ends.append(ends[-1] + (len(tokens[-1]) if about[0] else 0))
            columns = [pa.array([r[k] for r in rows], type=t) for k, (_, t) in enumerate(fields[:-1])]
            columns.append(pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), np.concatenate(tokens)))
            yield pa.RecordBatch.from_arrays(columns, names=[f for f, _ in fields])

    return docs.mapInArrow(index, "doc_id bigint, n bigint, name bigint, needed int, rare int, "
                                  "typical double, prefix array<bigint>")


def shared_postings(indexed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``token, name, place, n, centre, n_centre``: shingles of basic prefixes
    that different sets share, with the most typical of these sets."""
    postings = indexed.where("needed IS NOT NULL").select("name", "rare", F.posexplode(F.expr(
        f"slice(prefix, 1, int(n - ceil({percent} * n / 100.0D)) + 1)")).alias("place", "token"))
    rare, frequent = (postings.where(c).drop("rare") for c in ("place < rare", "place >= rare"))
    of_token = Window.partitionBy("token")
    rare = (rare.withColumns({"low": F.min("name").over(of_token), "high": F.max("name").over(of_token)})
            .where("low != high").drop("low", "high"))
    frequent = frequent.join(frequent.groupBy("token").agg(F.min("name").alias("low"), F.max("name").alias("high"))
                             .where("low != high").select("token"), "token")
    shared = stored(rare.unionByName(frequent).distinct().join(sets.drop("doc_id"), "name"), "shared")
    centres = shared.groupBy("token").agg(F.max(F.struct("typical", "name", "n")).alias("centre"))
    return shared.join(centres, "token").select(
        "token", "name", "place", "n", F.col("centre.name").alias("centre"), F.col("centre.n").alias("n_centre"))


def promising(pairs: DataFrame, indexed: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose lengthened prefixes share as much as they must.

    Only 31 bits of each shingle travel.  Two shingles of a set that agree in
    them are ``clashes``, and a pair may share that many fewer.
    """
    def side(name: str) -> DataFrame:
        near, _ = near_marks(indexed.where("needed IS NOT NULL"), pairs.select(F.col(name).alias("name")), "name")
        near = near.withColumn("prefix", F.expr("transform(prefix, token -> int(token & 2147483647L))"))
        near = near.withColumn("clashes", F.expr("size(prefix) - size(array_distinct(prefix))"))
        return near.groupBy("name").agg(*[F.first(c).alias(f"{c}_{name}") for c in (
            "n", "needed", "clashes", "prefix")]).withColumnRenamed("name", name)

    overlap = f"ceil({percent} * (n_a + n_b) / {100 + percent}.0D)"
    a, b = (f"slice(prefix_{k}, 1, int(n_{k} - {overlap}) + least(needed_a, needed_b))" for k in "ab")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(f"size(array_intersect({a}, {b})) >= least(needed_a, needed_b) - clashes_a").select("a", "b"))


@lru_cache(maxsize=64)
def cached_shingles(text: str) -> np.ndarray:
    return shingle_hashes(text)


def linked_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set names whose whole texts are similar enough.

    Few other documents' texts are shuffled: see ``near_marks``.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = np.zeros(len(batch), dtype=bool)
            for i, (one, two) in enumerate(zip(batch["text_a"], batch["text_b"])):
                one, two = cached_shingles(one), cached_shingles(two)
                both = len(np.intersect1d(one, two, assume_unique=True))
                linked[i] = 100 * both >= percent * (len(one) + len(two) - both)
            yield batch.loc[linked, ["a", "b"]]

    for k in "ab":
        pairs = pairs.join(sets.select(F.col("name").alias(k), F.col("doc_id").alias(f"doc_{k}")), k)
    pairs = texts = stored(pairs, "pairs")
    for k in "ab":
        near, _ = near_marks(docs, pairs.select(F.col(f"doc_{k}").alias("doc_id")), "doc_id")
        texts = texts.join(near.select(F.col("doc_id").alias(f"doc_{k}"), F.col("text").alias(f"text_{k}")),
                           f"doc_{k}")
    return texts.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a bigint, b bigint")


@tidy
def shingle_components(docs: DataFrame, percent: int = 75, id_col: str = "doc_id",
                       text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` in 100; a component is named by its
    smallest id.  A text with fewer words is one shingle; null, empty and blank
    texts have none and link with nothing.  Ids must be unique; rows without one
    are left out.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))
    indexed = stored(indexed_sets(docs, counts, percent, frequent), "indexed")
    counts.destroy()
    sets = stored(indexed.where("name IS NOT NULL").groupBy("name").agg(
        F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.max("typical").alias("typical")), "sets")
    postings = stored(shared_postings(indexed, sets, percent), "postings")

    # Each set against the most typical one it shares a shingle with.
    best = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    stars = (postings.select(F.col("name").alias("a"), F.col("centre").alias("b"), "n", "n_centre")
             .where(f"a != b AND 100 * least(n, n_centre) >= {percent} * greatest(n, n_centre)")
             .groupBy("a", "b").count().withColumn("nth", F.row_number().over(best)).where("nth = 1"))
    stars = promising(stored(stars.select("a", "b"), "stars"), indexed, percent)
    edges = stored(linked_pairs(stars, sets, docs, percent), "links")
    roots = connected_components(edges)

    # Pairs across components; within one, nothing is left to find.
    postings = postings.drop("centre", "n_centre").join(
        roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    sizes = postings.groupBy("token", "root").agg(F.count(F.lit(1)).alias("members"))
    largest = sizes.groupBy("token").agg(F.max(F.struct("members", "root"))["root"].alias("main"),
                                         F.count(F.lit(1)).alias("roots"))
    postings = stored(postings.join(largest.where("roots > 1"), "token"), "crossing")
    overlap = f"ceil({percent} * (x.n + y.n) / {100 + percent}.0D)"
    pairs = (postings.where("root != main").alias("x").join(postings.alias("y"), F.expr(f"""
        x.token = y.token AND x.root != y.root AND (y.root = y.main OR x.name < y.name)
        AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)
        AND x.place <= x.n - {overlap} AND y.place <= y.n - {overlap}"""))
             .select(F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b")).distinct())
    pairs = promising(stored(pairs, "crossing_pairs"), indexed, percent)
    roots = connected_components(edges.unionByName(linked_pairs(pairs, sets, docs, percent)))

    named = sets.join(roots.withColumnRenamed("node", "name"), "name", "left").select(
        "name", "doc_id", F.coalesce("root", "name").alias("root"))
    firsts = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(firsts, "root").select("name", "component_id")
    return indexed.join(named, "name", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of near-duplicate documents for every document."""
    return shingle_components(read_table(spark, source_dir, "documents"))
