"""Token counts of whole texts under a public tokenizer file.

Long texts are cut at boundaries where the tokenizer itself always splits, the
parts are encoded in batches of similar size in bytes, and each text adds up the
lengths of its parts.  Only lengths leave the Arrow function.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kilowave.llm.storage import read_table

#: Characters beside which a single space always starts a new token: visible
#: ASCII, and letters of the Latin and Cyrillic blocks.
SOLID = "[!-~À-ɏЀ-ӿ]"
SAFE_CUT = re.compile(f" (?<={SOLID} )(?={SOLID})")

BATCH_BYTES = 1 << 20
CACHED_CHUNKS = 400_000
LONGEST_CACHED = 64


def by_bytes(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Group texts, in order, into lists of about ``limit`` bytes each."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= limit:
            yield group
            group, held = [], 0
    if group:
        yield group


def long_parts(text: str, limit: int = BATCH_BYTES) -> Iterator[str]:
    """Cut a text longer than ``limit`` before the next space that is safe."""
    at = 0
    while len(text) - at > limit and (cut := SAFE_CUT.search(text, at + limit)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


#: How byte-level files with a plain set-up split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that byte-level files write for each byte: itself if it is
    visible in Latin-1, else one of the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def byte_level_encoding(path: str) -> tiktoken.Encoding | None:
    """A byte-level ``.json`` file for the rank-based library, which gives the
    same ids several times faster; None if the file asks for more than that."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content["pre_tokenizer"] or {}
    vocab, added = model.get("vocab"), content["added_tokens"]
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges") or ()]
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
             and not content["normalizer"] and not model["dropout"] and not model["continuing_subword_prefix"]
             and not model["end_of_word_suffix"] and not model.get("ignore_merges")
             and not any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in added))
    if not plain:
        return None
    special = {a["content"]: a["id"] for a in added}
    made = [vocab[m.replace(" ", "")] for m in merges]
    if made != sorted(set(made)) or len(made) + 256 != len(vocab.keys() - special.keys()):
        return None
    characters = byte_characters()
    ranks = {bytes(characters[c] for c in token): rank for token, rank in vocab.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class ChunkEncoder:
    """Encodes texts part by part.

    ``measure`` turns the ids of a part into the value kept for it: ``len``
    for counts, or bytes for the ids themselves.  Byte-level files encode whole
    texts, only very long ones in parts.  For other files, texts are cut into
    small chunks, and what frequent chunks give is remembered.  A tokenizer that
    does not split at the safe boundaries (found by a probe when it is loaded)
    gets whole texts instead.  With ``plain``, the strings of special tokens
    are ordinary text.
    """

    def __init__(self, path: str, measure: Callable[[Sequence[int]], object], plain: bool = False) -> None:
        self.measure = measure
        self.ranks = None if path.endswith(".model") else byte_level_encoding(path)
        if self.ranks is not None:
            self.special = set() if plain else "all"
            return
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: pieces.encode(texts, num_threads=1)
            self.joint = ""  # the library puts the space before each text itself
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = plain
            self.encode = lambda texts: [
                e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self.joint = " "
        self.heads: dict[str, object] = {}
        self.tails: dict[str, object] = {}
        probe = "Ab, cd 12 (e) fg's"
        whole = self.encode([probe])[0]
        words = probe.split(" ")
        parts = self.encode(words[:1] + [self.joint + w for w in words[1:]])
        self.cuts = whole == list(chain.from_iterable(parts))

    def _learn(self, known: dict[str, object], joint: str, chunks: Iterable[str]) -> dict:
        """Encode the chunks not known yet; very long ones serve this call only."""
        if len(known) > CACHED_CHUNKS:
            known.clear()
        chunks = set(chunks)
        once = {}
        for group in by_bytes(sorted(c for c in chunks if c not in known)):
            for chunk, ids in zip(group, self.encode([joint + c for c in group])):
                (known if len(chunk) <= LONGEST_CACHED else once)[chunk] = self.measure(ids)
        return once

    def values(self, texts: list[str]) -> Iterator[list[object]]:
        """For each text, the measured values of its parts in order."""
        if self.ranks is not None:
            for text in texts:
                yield [self.measure(self.ranks.encode_to_numpy(part, allowed_special=self.special, disallowed_special=()))
                       for part in long_parts(text)]
            return
        for group in by_bytes(texts, 4 * BATCH_BYTES):
            cut = [SAFE_CUT.split(t) if self.cuts else [t] for t in group]
            long_heads = self._learn(self.heads, "", (c[0] for c in cut))
            long_tails = self._learn(self.tails, self.joint,
                                     (w for c in cut for w in c[1:]))
            heads, tails = self.heads, self.tails
            for chunks in cut:
                first, rest = chunks[0], chunks[1:]
                head = heads[first] if first in heads else long_heads[first]
                if long_tails:
                    yield [head, *(tails[w] if w in tails else long_tails[w] for w in rest)]
                else:
                    yield [head, *map(tails.__getitem__, rest)]


@lru_cache(maxsize=2)
def length_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path, len)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text; a null text counts as empty.

    ``tokenizer_path`` names a ``.json`` or ``.model`` file that every
    executor can open.  No begin, end or other special tokens are added;
    special strings inside a text are read as the tokenizer's default does.
    """
    @F.pandas_udf(LongType())
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = length_encoder(tokenizer_path)
        for texts in batches:
            yield pd.Series([sum(v) for v in encoder.values(texts.tolist())], dtype="int64")

    return lengths(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes, tokens and whether the tokens exceed ``limit``, per document.

    One row per input row, repeated rows included; null and empty texts have 0
    bytes and 0 tokens; an empty table gives an empty result.  Other columns
    are not read.
    """
    return (docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col(text_col), tokenizer_path).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit))


def byte_bpe_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document, flagging those over 1024 tokens."""
    return count_tokens(read_table(spark, source_dir, "documents"), byte_bpe_path())
