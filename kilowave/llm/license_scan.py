"""Licenses that texts name, grant or quote.

Signature rules are tried in order of priority, each only on texts that hold its
keyword.  Of overlapping findings the one that contains the others stays, so a
version's full name wins over the family's; of partly overlapping ones, the
earlier rule's.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm.license_rules import NAMES, PHRASES, WORDINGS, rows
from kilowave.llm.storage import read_table

FOUND = "n_words bigint, found array<struct<label:string, start:bigint, end:bigint, score:double, phrase:boolean>>"
#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates words.
WORD_BYTES = bytes(b + 32 if chr(b).isupper() and b < 128 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

GRANT = (r"(?:licen[cs]ed|released|distributed|available|provided|published|redistributed|made available|covered)(?: \S+){0,3}? "
         r"(?:under|by)(?: the)?(?: terms of)?(?: the)? ")
TAG = r"spdx license identifier "


@dataclass(frozen=True)
class Rule:
    """``rank`` is the priority, lowest first; ``phrase`` rules always count."""

    rank: int
    label: str
    keyword: bytes
    pattern: re.Pattern
    score: float
    phrase: bool = False


@lru_cache(maxsize=4)
def rules_by_keyword(phrases: tuple[tuple[str, str], ...]) -> dict[bytes, list[Rule]]:
    """Every rule under the word that a text must hold for it."""
    signatures = [(label, phrase.split()[-1], phrase, 1.0, True) for phrase, label in phrases]
    signatures += [(label, word, text, 1.0, False) for label, word, text in rows(WORDINGS)]
    for lead, score in ((TAG, 1.0), (GRANT, 0.95), ("", 0.7)):
        signatures += [(label, word, f"{lead}(?:{name})", score, False) for label, word, name in rows(NAMES)]
    rules = defaultdict(list)
    for rank, (label, word, text, score, phrase) in enumerate(signatures):
        # A phrase is looked for ahead of each word, so that places may overlap.
        text = f" (?=({re.escape(text)}) )" if phrase else f" ({text})(?= )"
        rules[word.encode()].append(Rule(rank, label, word.encode(), re.compile(text.encode()), score, phrase))
    return dict(rules)


def resolve(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop findings that lie in another one or partly overlap one of higher
    priority."""
    kept: list[tuple[int, int, Rule]] = []
    for start, end, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2].rank)):
        if not kept or start >= kept[-1][1]:
            kept.append((start, end, rule))
        elif end > kept[-1][1] and rule.rank < kept[-1][2].rank:
            kept[-1] = start, end, rule
    return kept


def scan_text(text: str | None, rules: Mapping[bytes, list[Rule]]) -> tuple[int, list[dict]]:
    """The number of words, and the findings by place in words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    keywords = rules.keys() & set(words)
    if not keywords:
        return len(words), []
    joined = b" " + b" ".join(words) + b" "
    matches = [(m.start(1), m.end(1), rule) for k in keywords for rule in rules[k] for m in rule.pattern.finditer(joined)]
    if not matches:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = np.searchsorted(spaces, [m[0] for m in matches]) - 1
    ends = np.searchsorted(spaces, [m[1] for m in matches])
    found = [(int(a), int(b), rule) for a, b, (_, _, rule) in zip(starts, ends, matches)]
    kept = [f for f in found if f[2].phrase] + resolve([f for f in found if not f[2].phrase])
    return len(words), [{"label": rule.label, "start": a, "end": b, "score": rule.score, "phrase": rule.phrase}
                        for a, b, rule in sorted(kept, key=lambda f: (*f[:2], f[2].rank))]


def licenses(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """``n_words`` of each whole text and what was ``found`` in it: license label,
    first word, the word after the last, how sure the rule is, and whether it is
    one of ``phrases`` (lower-case words to labels), which always count."""
    always = tuple(phrases.items())

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rules = rules_by_keyword(always)
        for texts in batches:
            yield pd.DataFrame([scan_text(t, rules) for t in texts], columns=["n_words", "found"])

    return scan(text)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, found`` for each row (see ``licenses``).

    A null or empty text has no words and no findings.  Repeated rows and rows
    without an id are each answered; an empty table gives no rows.
    """
    return docs.select(F.col(id_col).alias("doc_id"), licenses(F.col(text_col), phrases).alias("x")).select(
        "doc_id", "x.n_words", "x.found")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses of every document, with the places of the certain phrases."""
    def joined_labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    certain = F.filter("found", lambda x: x["phrase"])
    return scan_licenses(read_table(spark, source_dir, "documents")).withColumn("certain", certain).select(
        "doc_id", "n_words", F.size("certain").cast("bigint").alias("n_base"),
        F.array_min("certain.start").alias("first_word"), F.array_max("certain.start").alias("last_word"),
        joined_labels(F.col("certain")).alias("base_labels"), joined_labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"))
