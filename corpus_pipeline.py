"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a table; ``run``
writes it as Parquet and gives the reread table to the next stage.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm import language, line_dedup, mixing, packing, shingle_join, tokens
from kilowave.llm.storage import near_marks, read_table, stored

#: Texts that resemble no learned language at all score below this.
LEAST_LANGUAGE_SCORE = 0.2


def nested(docs: DataFrame) -> DataFrame:
    """Each document as one column ``doc``, so that no other column's name can
    clash with those of the documents."""
    return docs.select(F.struct("*").alias("doc"))


def keep_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those in no recognisable language.

    Languages are learned from the labels in ``lang``.  If no text with letters
    has one, no language can be told, and all documents with letters stay.
    """
    model = language.train(docs)
    if not model.weights.any():
        return docs.where(r"text RLIKE '\\p{L}'")
    # Only texts go through Python, and only checksums of rejected ones come back.
    judged = docs.where("text IS NOT NULL").select(F.md5("text").alias("checksum"),
                                                   language.identify(F.col("text"), model).alias("found"))
    rejected = stored(judged.where((F.col("found.lang_pred") == language.UNDETERMINED)
                                   | (F.col("found.score") < LEAST_LANGUAGE_SCORE))
                      .select("checksum").distinct(), "rejected")
    near, far = near_marks(nested(docs.where("text IS NOT NULL")), rejected, "checksum", F.md5("doc.text"))
    near = near.join(rejected, F.md5("doc.text") == F.col("checksum"), "left_anti")
    return near.unionByName(far).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove line runs that an earlier document holds, and documents that
    consist of nothing else.  Documents without an id go."""
    cleaned = line_dedup.remove_repeated_lines(docs).where(r"removed_lines = 0 OR text RLIKE '\\S'")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return nested(docs.drop("text")).join(cleaned, F.col("doc.doc_id") == F.col("doc_id")).select(
        *[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.  Documents
    without an id go."""
    copies = stored(shingle_join.shingle_components(docs).where("doc_id != component_id").select("doc_id"), "copies")
    near, far = near_marks(nested(docs.where("doc_id IS NOT NULL")), copies, "doc_id", F.col("doc.doc_id"))
    near = near.join(copies, F.col("doc.doc_id") == F.col("doc_id"), "left_anti")
    return near.unionByName(far).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents as often as the mix of their sources wants them."""
    copies = mixing.mix(docs).where("copies > 0").select("doc_id", "copies")
    return (nested(docs).join(copies, F.col("doc.doc_id") == F.col("doc_id"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the mix into sequences of at most 1024 tokens."""
    return packing.pack(docs, tokens.byte_bpe_path())


STAGES = [
    ("language", keep_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
