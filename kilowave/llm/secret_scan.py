"""Secrets in texts: candidates by form, false positives removed by a forest.

Any long run of letters, digits and key characters that holds a digit or many
capitals may be a secret.  A random forest, trained on labelled findings, looks at the length,
the transitions between kinds of characters, how much of the candidate common
words and syllables cover, whether it is part of a path, and the words before
it.  Everything runs as SQL expressions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm.storage import read_table

CANDIDATE = r"[A-Za-z0-9+/_-]{12,}"
TELLING = "[0-9]|[A-Z]{16}"
#: Words that announce a secret, and words that announce another code.
SECRET_WORDS = "password|passwd|pwd|secret|token|api.?key|credential|auth|private"
CODE_WORDS = "commit|sha|md5|hash|checksum|digest|revision|order|invoice|isbn|build|version|card|id"
#: Common English words and syllables.
COMMON = "the|and|ing|tion|ent|for|ver|able|ment|ness|file|user|data|test|name|type|list|code|page|this|with"
TREES, DEPTH = 40, 8
EXAMPLES = 6_000


def features(value: Column, before: Column) -> dict[str, Column]:
    """What the forest sees of a candidate and the text just before it."""
    size = F.length(value)

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    return {
        "size": size.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "hexadecimal": share("[0-9a-fA-F]"),
        "transitions": share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), COMMON, "")) / size,
        "path": (value.contains("/") | before.rlike(r"[/.\\@]$")).cast("double"),
        "secret_word": before.rlike(f"(?i)({SECRET_WORDS})[^A-Za-z0-9]*$").cast("double"),
        "code_word": before.rlike(f"(?i)\\b({CODE_WORDS})[^A-Za-z0-9]*$").cast("double"),
    }


def labelled_findings(spark: SparkSession, size: int = EXAMPLES) -> DataFrame:
    """``value, before, label``: invented findings, half of them secrets.

    Secrets are access keys, and random texts after a word that announces one.
    The others are checksums, numbers, paths, names with digits and the like.
    """
    code = F.sha2(F.col("id").cast("string"), 256)
    letters = F.translate(code, "0123456789", "ghijklmnop")
    number = F.translate(code, "abcdef", "123456")
    length = (18 + F.col("id") % 23).cast("int")
    syllables = F.array(*map(F.lit, COMMON.upper().split("|")))
    word = F.concat(*[F.element_at(syllables, (F.pmod(F.hash("id", F.lit(k)), F.size(syllables)) + 1)
                                   .cast("int")) for k in range(6)])
    forms = [
        (F.concat(F.lit("AKIA"), F.upper(F.translate(F.substring(code, 1, 16), "01", "XZ"))), "of", 1),
        (F.concat(F.lit("AKIA"), F.upper(F.substring(F.base64(F.unhex(code)), 3, 16))), "", 1),
        (F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))), "the ", 1),
        (F.substr(code, F.lit(1), length), "password=", 1),
        (F.substr(code, F.lit(1), length), 'token = "', 1),
        (F.substr(F.base64(F.unhex(code)), F.lit(1), length), "secret: ", 1),
        (F.substr(code, F.lit(1), F.lit(40)), "commit ", 0),
        (F.substr(code, F.lit(1), F.lit(32)), "md5 ", 0),
        (F.substring(number, 1, 16), "of", 0),
        (F.concat(F.lit("data/"), F.substring(letters, 1, 8), F.lit("/file"), F.substring(number, 1, 3)), "in ", 0),
        (F.concat(F.substring(letters, 1, 14), F.substring(number, 1, 2)), "the ", 0),
        (word, "the ", 0),
    ]
    kind = F.col("id") % len(forms)
    value, before, label = F.lit(None), F.lit(None), F.lit(None)
    for k, (made, context, truth) in enumerate(forms):
        value = F.when(kind == k, made).otherwise(value)
        before = F.when(kind == k, F.lit(context)).otherwise(before)
        label = F.when(kind == k, F.lit(float(truth))).otherwise(label)
    return spark.range(size).select(value.alias("value"), before.alias("before"), label.alias("label"))


def train(findings: DataFrame) -> PipelineModel:
    """Fit the forest on labelled findings: ``value, before, label``."""
    columns = features(F.col("value"), F.col("before"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5)
    return Pipeline(stages=[VectorAssembler(inputCols=list(columns), outputCol="features"), forest]
                    ).fit(findings.select("label", *[c.alias(n) for n, c in columns.items()]))


def scan_secrets(docs: DataFrame, model: PipelineModel, threshold: float = 0.5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, place, secret, before, probability``: one row per secret.

    ``place`` counts the words between white space from 0.  Candidates below
    ``threshold`` are false positives and left out.  Null and empty texts have
    no secrets; repeated rows are each answered; an empty table gives an empty
    result.
    """
    word = F.expr(f"""filter(transform(words, (w, i) -> struct(i AS place, w AS word,
        concat_ws(' ', slice(words, greatest(i - 1, 1), least(i, 2))) AS previous)),
        x -> x.word rlike '{TELLING}' AND x.word rlike '{CANDIDATE}')""")
    found = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
             .where(F.col("text").rlike(TELLING))
             .select("doc_id", F.split("text", r"\s+").alias("words"))
             .select("doc_id", F.explode(word).alias("x")).select("doc_id", "x.*")
             .withColumn("value", F.explode(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))))
             .where(F.col("value").rlike(TELLING))
             .withColumn("before", F.concat_ws(" ", "previous", F.expr("substring_index(word, value, 1)"))))
    columns = features(F.col("value"), F.col("before"))
    scored = model.transform(found.select("doc_id", "place", F.col("value").alias("secret"), "before",
                                          *[c.alias(n) for n, c in columns.items()]))
    return (scored.withColumn("likely", vector_to_array("probability")[1])
            .where(F.col("likely") >= threshold)
            .select("doc_id", "place", "secret", "before", F.col("likely").alias("probability")))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, source_dir, "documents"), train(labelled_findings(spark)))
