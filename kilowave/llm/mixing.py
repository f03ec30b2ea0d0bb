"""Mixing of sources to target weights by balanced sampling.

Every source gets a target share of all words.  How often one of its documents
is taken on average is the target over the source's own words; the whole part
is taken for certain and the cube method decides the fractional part.  It moves
the inclusion probabilities of a few documents at a time along the null space
of the balance equations, which keeps the source's expected words and documents
exactly, until each probability but the last few has become 0 or 1.  Groups of
bounded size do this side by side; what they leave undecided, together with one
group held back per source, is the landing problem that one last group solves.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm.storage import read_table, stored, tidy
from kilowave.operators.ordering import with_positions

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 5_000
NEARLY = 1e-9
ROW_SCHEMA = ("doc_id bigint, size bigint, source_size bigint, target double, "
              "place bigint, whole int, p double")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, most_repeats: int) -> DataFrame:
    """Target words per source: weights 1, 2, 3, repeating, over the sources in
    code-point order, null last; no target is above ``most_repeats`` times what
    the source has, and the excess goes to the others by weight."""
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                           F.count(F.lit(1)).alias("docs"))
               .withColumn("no_source", F.col("source").isNull()))
    sources = stored(with_positions(sources, ["no_source", "source"], name="place")
                     .withColumn("weight", F.col("place") % 3 + 1)
                     .withColumn("most", most_repeats * F.col("source_size")), "sources")
    # Words per unit of weight; it rises while sources that reach their most
    # leave words to the rest, and stands still once none is above it.
    totals = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    words, level, before = totals[0] or 0, (totals[0] or 0) / (totals[1] or 1), -1.0
    while level > before:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        held, weight = sources.agg(F.sum(F.when(full, F.col("most"))),
                                   F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, max(level, (words - (held or 0)) / weight if weight else level)
    return sources.select("source", "source_size", "docs", "place", F.least(
        F.col("most").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def fly(p: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1 and keep their sum and the expected size.

    Three undecided documents have one direction in which both totals stay: it
    is followed, forwards or backwards, until one of the three is decided.  At
    most two documents remain undecided.
    """
    p, sizes = p.tolist(), size.tolist()
    waiting = iter([i for i, x in enumerate(p) if NEARLY < x < 1 - NEARLY])
    open_ = list(islice(waiting, 3))
    draws = iter(rng.random(2 * len(p) + 8).tolist())
    while len(open_) == 3:
        a, b, c = (sizes[i] for i in open_)
        step = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        ahead = min((1 - p[i]) / u if u > 0 else -p[i] / u for i, u in zip(open_, step) if u)
        back = min(p[i] / u if u > 0 else (p[i] - 1) / u for i, u in zip(open_, step) if u)
        move = ahead if next(draws) * (ahead + back) < back else -back
        for i, u in zip(open_, step):
            p[i] += move * u
        still = [i for i in open_ if NEARLY < p[i] < 1 - NEARLY]
        if len(still) == 3:  # rounding kept a document just short of its bound
            nearest = min(still, key=lambda i: min(p[i], 1 - p[i]))
            still.remove(nearest)
        open_ = still + list(islice(waiting, 3 - len(still)))
    p = np.array(p)
    return np.where(p <= NEARLY, 0.0, np.where(p >= 1 - NEARLY, 1.0, p))


def land(copies: np.ndarray, size: np.ndarray, wanted: float, most_repeats: int) -> np.ndarray:
    """Bring the words taken back to ``wanted`` after the last probabilities were rounded.

    Largest documents first, a document is taken once more or once less
    wherever that lowers the difference.
    """
    copies = copies.copy()
    missing = wanted - float(np.dot(copies, size))
    for i in np.argsort(-size, kind="stable").tolist():
        change = 1 if missing > 0 else -1
        if abs(missing - change * size[i]) < abs(missing) and 0 <= copies[i] + change <= most_repeats:
            copies[i] += change
            missing -= float(change * size[i])
    return copies


@tidy
def mix(docs: DataFrame, most_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", seed: int = 7) -> DataFrame:
    """How often to take each document so that sources meet their targets.

    Returns per input row ``doc_id, size, source_size, target, taken, copies``;
    sizes and targets are in words.  Null and empty texts have size 0 and take
    no words.  Documents without a source form one.  Ties in size are broken by
    id, so reruns agree.  Rows without an id are left out.  An empty table gives
    an empty result.
    """
    sized = stored(docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                               F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")).where("doc_id IS NOT NULL"), "sizes")
    targets = source_targets(sized, most_repeats)
    mean = F.when(F.col("source_size") > 0, F.least(
        F.col("target") / F.col("source_size"), F.lit(float(most_repeats)))).otherwise(0.0)
    rest = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .withColumn("whole", F.floor(mean + NEARLY).cast("int"))
            .withColumn("p", F.greatest(mean - F.col("whole"), F.lit(0.0)))
            .select("doc_id", "size", "source_size", "target", "place", "whole", "p"))
    largest = targets.agg(F.max("docs")).first()[0] or 0
    decided = []

    def flight(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=False, kind="stable")
        rng = np.random.default_rng([seed, *(int(k) for k in key)])
        return rows.assign(p=fly(rows["p"].to_numpy(), rows["size"].to_numpy(), rng)).drop(
            columns="share")

    def landing(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=False, kind="stable")
        p, size, whole = (rows[c].to_numpy() for c in ("p", "size", "whole"))
        flown = fly(p, size, np.random.default_rng([seed, int(key[0])]))
        copies = land(whole + np.rint(flown).astype(np.int64), size, float(np.dot(whole + p, size)),
                      most_repeats)
        return rows.assign(whole=copies, p=0.0)

    while largest > 2 * GROUP_ROWS:
        shares = -(-largest // GROUP_ROWS)
        dealt = rest.withColumn("share", F.pmod(F.xxhash64("doc_id", F.lit(len(decided))),
                                                F.lit(shares)))
        flown = stored(dealt.where("share > 0").groupBy("place", "share")
                       .applyInPandas(flight, ROW_SCHEMA), "flown")
        undecided = (F.col("p") > 0) & (F.col("p") < 1)
        decided.append(flown.where(~undecided))
        rest = stored(dealt.where("share = 0").drop("share").unionByName(flown.where(undecided)),
                      "undecided")
        largest = rest.groupBy("place").count().agg(F.max("count")).first()[0] or 0
    result = rest.groupBy("place").applyInPandas(landing, ROW_SCHEMA)
    for part in decided:
        result = result.unionByName(part)
    copies = F.col("whole") + F.col("p").cast("int")
    return result.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the words that the weighted mix takes from it."""
    return mix(read_table(spark, source_dir, "documents"))
