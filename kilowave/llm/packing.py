"""Packing of tokenised documents into fixed windows with little padding.

Every document is cut into full windows and one tail.  The tails' lengths form
a histogram of at most ``window - 1`` counts, whatever the corpus holds.  From
it the packer enumerates combinations of two or three lengths that fill a
window exactly, solves by non-negative least squares how often to repeat each,
rounds, and packs what is left greedily.  Tails that no combination takes
without noticeable padding are cut into powers of two, which always fill
windows exactly.  Tails then find their places by their rank among tails of
equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.llm.storage import read_table, stored
from kilowave.llm.tokens import ChunkEncoder, byte_bpe_path

END_OF_DOCUMENT = 0
ROUNDS = 200
COMMON_LENGTHS = 64
PIECE_SCHEMA = "doc_id bigint, start bigint, length int, ids binary, doc_tokens bigint, task int, nth bigint"
PACKED_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, "
                 "doc_tokens bigint, sequence_id bigint, offset bigint")


@lru_cache(maxsize=2)
def id_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path, lambda ids: np.asarray(ids, dtype="<u4").tobytes())


def binary_parts(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


def cut_document(doc_id: int, ids: bytes, window: int) -> Iterator[tuple]:
    """Full windows, then the tail."""
    total = len(ids) // 4
    for start in range(0, total, window):
        piece = ids[4 * start:4 * (start + window)]
        yield doc_id, start, len(piece) // 4, piece, total


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int) -> DataFrame:
    """Tokenise whole texts and cut them; ``nth`` numbers the pieces of one
    ``length`` and ``task`` from 0."""
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = id_encoder(tokenizer_path)
        task, seen = TaskContext.get().partitionId(), np.zeros(window + 1, dtype=np.int64)
        for batch in batches:
            rows = [row for doc_id, values in zip(batch["doc_id"].tolist(),
                                                  encoder.values(batch["text"].tolist()))
                    for row in cut_document(doc_id, b"".join([*values, end]), window)]
            pieces = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            length = pieces["length"].to_numpy(dtype=np.int64)
            yield pieces.assign(task=task, nth=seen[length] + pieces.groupby("length").cumcount())
            seen += np.bincount(length, minlength=window + 1)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, PIECE_SCHEMA)


def filling_combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths (0 for none) present in ``counts`` that fill a window.

    All pairs are listed, and all triples with one of the most common lengths.
    """
    have = np.flatnonzero(counts)
    there = counts > 0
    pairs = have[(window - have <= have)]
    pairs = pairs[there[window - pairs]]
    rows = [np.stack([pairs, window - pairs, np.zeros_like(pairs)], axis=1)]
    common = have[np.argsort(-counts[have], kind="stable")[:COMMON_LENGTHS]]
    for third in common:
        rest = window - third
        first = have[(have < rest) & (rest - have <= have)]
        first = first[there[rest - first]]
        rows.append(np.stack([first, rest - first, np.full_like(first, third)], axis=1))
    found = np.sort(np.concatenate(rows), axis=1)[:, ::-1]
    return np.unique(found, axis=0)


def solve_repeats(combos: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats whose lengths add up to ``counts``.

    Multiplicative updates keep every repeat count at or above zero.
    """
    def spread(x: np.ndarray) -> np.ndarray:
        total = np.bincount(combos.ravel(), np.repeat(x, 3), minlength=len(counts))
        total[0] = 0
        return total

    def gather(h: np.ndarray) -> np.ndarray:
        return h[combos].sum(axis=1)

    target = counts.astype(float)
    target[0] = 0
    wanted = gather(target)
    x = np.full(len(combos), target.sum() / max(1, 3 * len(combos)))
    for _ in range(ROUNDS):
        x *= wanted / np.maximum(gather(spread(x)), 1e-12)
    return x


@dataclass
class Plan:
    """Where tails go: rows of (length, first rank, repeats of the length in a
    combination, first sequence, offset), and from which rank on tails of a
    length are cut into powers of two."""

    places: np.ndarray
    cut_from: np.ndarray
    sequences: int


def plan_tails(counts: np.ndarray, window: int, most_padding: int) -> Plan:
    """Plan the packing of ``counts[length]`` tails of each length."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    used = np.zeros_like(left)
    places: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in dict.fromkeys(lengths):
            per = lengths.count(length)
            places.append((length, int(used[length]), per, sequences, offset))
            used[length] += per * times
            left[length] -= per * times
            offset += per * length
        sequences += times

    combos = filling_combinations(left, window)
    if len(combos):
        repeats = np.rint(solve_repeats(combos, left)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 1:
                break
            lengths = [int(x) for x in combos[k] if x]
            times = min(int(repeats[k]), *(int(left[x]) // lengths.count(x) for x in lengths))
            if times > 0:
                place(lengths, times)

    cut = np.zeros_like(left)
    while len(have := np.flatnonzero(left)):
        longest = int(have[-1])
        lengths, gap = [longest], window - longest
        for length in have[::-1].tolist():
            while 0 < length <= gap and left[length] > lengths.count(length):
                lengths.append(length)
                gap -= length
        if gap <= most_padding:
            place(lengths, min(int(left[x]) // lengths.count(x) for x in lengths))
        else:
            cut[longest] += left[longest]
            left[longest] = 0
    return Plan(np.array(sorted(places), dtype=np.int64).reshape(-1, 5), counts - cut, sequences)


def ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... among pieces of equal length.

    Pieces are numbered within the task that cut them, so only the tasks' counts
    have to be added up; the ids stay where they are while that table is small.
    """
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("length", "task").count().select(
        "length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(stored(before, "counts"), ["length", "task"])
            .withColumn("rank", F.col("before") + F.col("nth")).drop("task", "nth", "before"))


def pack(docs: DataFrame, tokenizer_path: str, window: int = 1024, most_padding: int = 16,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens.

    ``window`` is a power of two.  Each document's ids end with id 0, so a null
    or empty text is one piece of one id.  Returns one row per piece: its
    document, start and length there, its token ids, the document's tokens, the
    sequence and the offset in it.  ``ids`` holds four bytes per token, which
    ``numpy.frombuffer(ids, "<u4")`` reads.  Repeated rows are each packed; rows
    without an id are left out.  An empty table gives no pieces.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    pieces = stored(token_pieces(docs, tokenizer_path, window), "pieces")
    counts = np.zeros(window + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``window`` rows
        counts[length] = n
    full, tails = int(counts[window]), counts[:window]
    plan = plan_tails(tails, window, most_padding)

    cut = tails - plan.cut_from
    sizes = np.array(binary_parts(window - 1))
    has = (np.arange(window)[:, None] & sizes) > 0
    before = np.cumsum(has * cut[:, None], axis=0) - has * cut[:, None]
    held = (has * cut[:, None]).sum(axis=0) * sizes
    first_at = np.cumsum(held) - held
    key = plan.places[:, 0] << 40 | plan.places[:, 1]

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            is_full = length == window
            whole = ~is_full & (rank < plan.cut_from[length % window])
            rows = batch[is_full].assign(sequence_id=rank[is_full], offset=0)
            yield rows[names]

            at = np.searchsorted(key, length[whole].astype(np.int64) << 40 | rank[whole],
                                 side="right") - 1
            _, first_rank, per, sequence, offset = plan.places[at].T
            nth = rank[whole] - first_rank
            rows = batch[whole].assign(sequence_id=full + sequence + nth // np.maximum(per, 1),
                                       offset=offset + nth % np.maximum(per, 1) * length[whole])
            yield rows[names]

            rows = batch[~is_full & ~whole]
            length = rows["length"].to_numpy()
            rank = rows["rank"].to_numpy() - plan.cut_from[length % window]
            taken = np.zeros(len(rows), dtype=np.int64)
            for k, size in enumerate(sizes.tolist()):
                own = has[length % window, k]
                at = first_at[k] + (before[length[own], k] + rank[own]) * size
                ids = [x[4 * i:4 * (i + size)] for x, i in zip(rows["ids"][own], taken[own].tolist())]
                yield rows[own].assign(
                    start=rows["start"][own] + taken[own], length=size, ids=ids,
                    sequence_id=full + plan.sequences + at // window, offset=at % window)[names]
                taken[own] += size

    return ranked(pieces).mapInPandas(put, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens, with a
    checksum in place of each piece's ids."""
    pieces = pack(read_table(spark, source_dir, "documents"), byte_bpe_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
