"""Alignment of the tokens that two tokenizers make of the same texts.

Documents are handled in blocks, as Arrow arrays.  Token lists are flattened,
and the running totals of their tokens' bytes are where they end.  Both sides of
a document have the same bytes, so the totals agree at every document's end, and
an end means the same place on both sides.  A hash join on the ends finds where
both sides cut; between two neighbouring ends lies exactly one overlap of a token
of one side with a token of the other.  Each block counts its pairs of linked
ids, and Spark adds these partial counts up over the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm.storage import read_table, stored, tidy
from kilowave.llm.tokens import ChunkEncoder, by_bytes, byte_bpe_path, byte_level_encoding

BLOCK_BYTES = 1 << 21
#: A pair of ids as one number: the id of the first side times this, plus the other.
SECOND_IDS = 1 << 31
#: A row is a document (``place`` in its block, its tokens and ``links``) or, if
#: ``place`` is null, one pair of ids with the block's documents that link it.
ALIGNED_SCHEMA = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.large_string()), ("links", pa.large_binary()),
    ("number", pa.int32()), ("pair", pa.int64()), ("docs", pa.int64())])
ALIGNED_DDL = ("block bigint, place int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
               "groups string, links binary, number int, pair bigint, docs bigint")


class Side:
    """One tokenizer: the ids of whole texts, the bytes of each id, and each id
    as a decimal number with each possible sign behind it."""

    def __init__(self, path: str, lead: str, inner: str, last: str) -> None:
        self.encoder = ChunkEncoder(path, lambda ids: np.asarray(ids, dtype="<u4").tobytes(), plain=True)
        self.lead = lead
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.piece_size())]
            tokens = [bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()
                      for piece, is_byte in pieces]
        else:
            ranks = byte_level_encoding(path)
            if ranks is None:
                raise ValueError(f"{path} is not a plain byte-level tokenizer")
            known = {ranks.encode_single_token(b): b for b in ranks.token_byte_values()}
            tokens = [known.get(i, b"") for i in range(ranks.n_vocab)]
        self.size = len(tokens)
        self.tokens = pa.array(tokens, pa.large_binary())
        self.numbers = pa.array([f"{i}{sign}" for sign in (inner, last) for i in range(self.size)], pa.large_string())

    def lists(self, texts: list[str]) -> pa.LargeListArray:
        """The ids of each text."""
        ids = [np.frombuffer(b"".join(values), dtype="<u4")
               for values in self.encoder.values([self.lead + t for t in texts])]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.LargeListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int64))

    def joined(self, lists: pa.LargeListArray) -> list[memoryview]:
        """The bytes of each list's tokens behind each other."""
        tokens = self.tokens.take(pc.list_flatten(lists))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy())])[lists.offsets.to_numpy()]
        data = memoryview(tokens.buffers()[2] or b"").cast("B")[np.frombuffer(tokens.buffers()[1], np.int64)[0]:]
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def ends(self, lists: pa.LargeListArray, name: str) -> pa.Table:
        """Each token's id and document, and the running total of bytes at its end."""
        ids = pc.list_flatten(lists)
        return pa.table({"end": pc.cumulative_sum(pc.binary_length(self.tokens.take(ids)).cast(pa.int64())),
                         name: ids, f"doc_{name}": pc.list_parent_indices(lists)})


@lru_cache(maxsize=1)
def sides(path_a: str, path_b: str) -> tuple[Side, Side]:
    # A piece model puts a space before each text itself.
    return tuple(Side(path, "" if path.endswith(".model") else " ", ",", last)
                 for path, last in ((path_a, "|"), (path_b, ";")))


def group_texts(a: Side, b: Side, of_a: pa.Table, of_b: pa.Table, cuts: np.ndarray, docs: int) -> pa.Array:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    end_a, end_b = of_a["end"].to_numpy(), of_b["end"].to_numpy()
    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    before_b = np.searchsorted(group_b, group_a)  # tokens of b in earlier groups
    before_a = np.searchsorted(group_a, group_b, side="right")
    is_last_a, is_last_b = cuts[group_a] == end_a, cuts[group_b] == end_b
    written = np.empty(len(end_a) + len(end_b), dtype=np.int64)
    written[np.arange(len(end_a)) + before_b] = of_a["a"].to_numpy() + a.size * is_last_a
    written[np.arange(len(end_b)) + before_a] = 2 * a.size + of_b["b"].to_numpy() + b.size * is_last_b
    numbers = pa.concat_arrays([a.numbers, b.numbers]).take(pa.array(written))
    tokens = np.bincount(of_a["doc_a"].to_numpy(), minlength=docs) + np.bincount(of_b["doc_b"].to_numpy(), minlength=docs)
    # The numbers lie behind each other already: a document's text is from its first to its last one.
    ends = np.frombuffer(numbers.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(tokens)])]
    return pc.ascii_rtrim(pa.LargeStringArray.from_buffers(docs, pa.py_buffer(ends), numbers.buffers()[2]), ";")


def align_block(ids: list[int | None], texts: list[str | None], a: Side, b: Side, block: int) -> pa.Table:
    """The rows of ``ALIGNED_SCHEMA`` of one block of documents."""
    texts = [t or "" for t in texts]
    lists = [side.lists(texts) for side in (a, b)]
    whole = [bool(t) and x == y == f" {t}".encode()
             for t, x, y in zip(texts, *(side.joined(found) for side, found in zip((a, b), lists)))]
    lists = [pc.if_else(pa.array(whole), found, pa.scalar([], found.type)) for found in lists]
    of_a, of_b = a.ends(lists[0], "a"), b.ends(lists[1], "b")

    # One row per place where either side cuts: the overlap that ends there.
    cuts = of_a.join(of_b, "end", join_type="full outer", use_threads=False).sort_by("end")
    both = pc.and_(cuts["a"].is_valid(), cuts["b"].is_valid())
    links = pa.table({"doc": pc.fill_null_backward(cuts["doc_a"]), "pair": pc.add(
        pc.multiply(pc.fill_null_backward(cuts["a"]), SECOND_IDS), pc.fill_null_backward(cuts["b"]))})
    linked = links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    pairs = linked.group_by("pair", use_threads=False).aggregate([([], "count_all")])
    order = np.argsort(linked["doc"].to_numpy(), kind="stable")
    number = pc.index_in(linked["pair"], pairs["pair"].combine_chunks()).to_numpy()[order]
    held = np.stack([number, linked["count_all"].to_numpy()[order]], axis=1).astype("<i4")

    def per_doc(docs: pa.ChunkedArray) -> np.ndarray:
        return np.bincount(docs.to_numpy(), minlength=len(texts))

    link_ends = np.cumsum(per_doc(linked["doc"]))
    documents = pa.table({
        "place": np.arange(len(texts), dtype=np.int32), "doc_id": pa.array(ids, pa.int64()),
        "n_a": per_doc(of_a["doc_a"]), "n_b": per_doc(of_b["doc_b"]),
        "n_groups": per_doc(links["doc"].filter(both)), "n_links": per_doc(links["doc"]),
        "groups": group_texts(a, b, of_a, of_b, cuts["end"].filter(both).to_numpy(), len(texts)),
        "links": [x.tobytes() for x in np.split(held, link_ends[:-1])]})
    counts = pa.table({"number": np.arange(len(pairs), dtype=np.int32), "pair": pairs["pair"], "docs": pairs["count_all"]})
    rows = pa.concat_tables([documents, counts], promote_options="permissive")
    rows = rows.append_column("block", pa.array(np.full(len(rows), block)))
    return rows.select(ALIGNED_SCHEMA.names).cast(ALIGNED_SCHEMA)


def align_texts(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every whole text under two tokenizer files (see ``ALIGNED_SCHEMA``).

    No special tokens are added, and their strings in a text are ordinary text.
    Texts that are null or empty, or whose tokens' bytes are not those of the text
    with a space before it, have no tokens, groups or links.  Repeated rows and rows
    without an id each have a row of their own; an empty table gives none.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = sides(path_a, path_b)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, at = batch[0].to_pylist(), batch[1].to_pylist(), 0
            for group in by_bytes([t or "" for t in texts], BLOCK_BYTES):
                yield from align_block(ids[at:at + len(group)], group, a, b, block).combine_chunks().to_batches()
                at, block = at + len(group), block + 1

    return stored(docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(align, ALIGNED_DDL), "aligned")


def link_strengths(aligned: DataFrame) -> DataFrame:
    """``block, place, n_best, count_sum`` of each document.

    The count of a pair of ids is how many documents of the corpus link it.
    ``count_sum`` adds it up over a document's links; ``n_best`` counts the links
    whose count is the highest that their first id has, ties included.
    """
    partial = aligned.where("pair IS NOT NULL").select("block", "number", "pair", "docs")
    counts = stored(partial.groupBy("pair").agg(F.sum("docs").alias("count")), "pair-counts")
    first = F.floor(F.col("pair") / SECOND_IDS)
    highest = counts.groupBy(first.alias("first")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, first == F.col("first")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    wanted = partial.join(counts, "pair").select(F.col("block").alias("for_block"), "number", "count", "best")

    def add_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        count, best = np.zeros(len(counts), dtype=np.int64), np.zeros(len(counts), dtype=np.int64)
        at = counts["number"].to_numpy()
        count[at], best[at] = counts["count"].to_numpy(), counts["best"].to_numpy()
        links = [np.frombuffer(x, "<i4").reshape(-1, 2) for x in documents["links"].to_pylist()]
        return pa.table({"block": documents["block"], "place": documents["place"],
                         "n_best": pa.array([int(best[x[:, 0]] @ x[:, 1]) for x in links], pa.int64()),
                         "count_sum": pa.array([int(count[x[:, 0]] @ x[:, 1]) for x in links], pa.int64())})

    documents = aligned.where("place IS NOT NULL").select("block", "place", "links")
    return documents.groupBy("block").cogroup(wanted.groupBy("for_block")).applyInArrow(
        add_up, "block bigint, place int, n_best bigint, count_sum bigint")


@tidy
def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align the byte-level and the piece tokens of every document; the groups
    are given as a checksum."""
    folder = os.path.dirname(byte_bpe_path())
    aligned = align_texts(read_table(spark, source_dir, "documents"), byte_bpe_path(),
                          os.path.join(folder, "piece_bpe_32k.model"))
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    documents = aligned.where("place IS NOT NULL").select(
        "block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", checksum.alias("groups_sha256"))
    return documents.join(link_strengths(aligned), ["block", "place"]).drop("block", "place")
