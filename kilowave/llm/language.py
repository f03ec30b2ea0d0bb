"""Language identification with string kernels.

Two texts are as similar as the letter sequences (of one to three letters) that
both contain, each counted once.  A sample of labelled texts trains one ridge
regression per language on the similarities to a few landmark texts.  Because
the kernel is an inner product of presence vectors, the landmarks fold into one
weight per sequence and language, and batches of texts are scored by a matrix
product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.llm.storage import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 15
LONGEST_SEQUENCE = 3
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-3
BATCH = 128
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads hashes


@cache
def letter_table() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), dtype=bool, count=0x110000)


def mark_presence(text: str | None, row: np.ndarray) -> bool:
    """Set ``row`` at each letter sequence of the text; False without letters."""
    if not text:
        return False
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = letter_table()[codes]
    if not letters.any():
        return False
    follows = np.empty_like(letters)
    follows[0], follows[1:] = True, letters[:-1]
    codes = np.where(letters, codes, np.uint32(32))[letters | follows].astype(np.uint64)
    codes = np.concatenate([[np.uint64(32)], codes, [np.uint64(32)]])
    hashed = np.zeros(len(codes), dtype=np.uint64)
    for n in range(LONGEST_SEQUENCE):
        hashed = (hashed[:len(codes) - n] + codes[n:] + np.uint64(1)) * MIX
        row[(hashed >> np.uint64(49)).astype(np.int64)] = 1
        hashed = hashed[:-1]
    return True


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row of 0 and 1 for each text, and whether it has a letter."""
    rows = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    return rows, np.array([mark_presence(t, r) for t, r in zip(texts, rows)], dtype=bool)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1."""
        names, scores = [], []
        for k in range(0, len(texts), BATCH):
            rows, readable = presence(texts[k:k + BATCH])
            if not self.languages:
                readable[:] = False
                values = np.zeros((len(rows), 1))
            else:
                norms = np.sqrt(np.maximum(rows.sum(axis=1), 1))
                values = rows @ self.weights / norms[:, None]
            best = values.argmax(axis=1)
            names += [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, readable)]
            scores.append(np.where(readable, np.clip(values.max(axis=1), 0, 1), 0.0))
        return names, np.concatenate(scores).astype(float) if scores else np.zeros(0)


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Kernel ridge regression of each language against the rest."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1), dtype=np.float32))
    rng = np.random.default_rng(1)
    chosen = rng.permutation(len(texts))[:LANDMARKS]
    marks, _ = presence([texts[i] for i in chosen])
    marks /= np.sqrt(np.maximum(marks.sum(axis=1), 1))[:, None]
    near = marks @ marks.T
    similar = []
    for k in range(0, len(texts), BATCH):
        rows, _ = presence(texts[k:k + BATCH])
        similar.append(rows @ marks.T / np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None])
    similar = np.concatenate(similar).astype(float)
    wanted = np.array(labels)[:, None] == np.array(languages)[None, :]
    each = 1 / np.maximum(wanted.sum(axis=0), 1)[wanted.argmax(axis=1)]  # languages weigh alike
    left = (similar * each[:, None]).T @ similar + RIDGE * (near + np.eye(len(near)))
    alpha = np.linalg.solve(left, (similar * each[:, None]).T @ wanted.astype(float))
    return LanguageModel(languages, (marks.T @ alpha).astype(np.float32))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` distinct whole texts of each language.

    Which texts are used depends on a hash of the text alone.  Rows without a
    text or a label teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           F.xxhash64(text_col).alias("key")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy("key")
    last = (rows.select("lang", "key").distinct().withColumn("n", F.row_number().over(order))
            .where(F.col("n") <= per_language).groupBy("lang").agg(F.max("key").alias("last")))
    # One row per language, as the model itself holds: small enough to broadcast.
    sample = (rows.join(F.broadcast(last), "lang").where("key <= last").groupBy("lang", "key")
              .agg(F.first("text").alias("text")).orderBy("lang", "key").collect())
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(text: Column, model: LanguageModel) -> Column:
    """Predicted language and score of each whole text, as a struct."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for each row, repeated rows included.

    A text that is null, empty or has no letter is ``und`` with score 0; so is
    every text if the model has seen no language.  Of equal scores the first
    language by name wins.
    """
    return docs.select(F.col(id_col).alias("doc_id"), identify(F.col(text_col), model).alias("x")
                       ).select("doc_id", "x.lang_pred", "x.score")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, kept from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out."""
    docs = read_table(spark, source_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
