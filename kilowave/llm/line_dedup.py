"""Removal of line runs that repeat within and across documents.

Lines are named by a hash of their content.  A suffix array over the line
sequences is built by prefix doubling: suffixes that agree in their first
``2**k`` lines are one interval of the array, and each round orders an interval
by the rank of what follows those lines.  Suffixes alone in their interval
repeat nothing longer and leave.  Any longer run is covered by two overlapping
intervals of the largest power of two inside it, so that intervals of exactly
the wanted common prefix follow from ranks already known.  Of each repeated run
the first copy stays and the lines of later ones go.

Everything is DataFrame work on one small row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.llm.storage import near_marks, read_table, stored, tidy

WORD = r"[^\\x20\\x09-\\x0D]+"
FEWEST_WORDS = 50


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id, place, at, name, words``: each line with a word, by its place
    among those lines and its position ``at`` among all of the text."""
    found = F.expr(f"""filter(transform(split(text, '\\n', -1), (line, i) -> struct(
        i AS at, xxhash64(trim(BOTH ' \\t\\r' FROM line)) AS name,
        regexp_count(line, '{WORD}') AS words)), line -> line.words > 0)""")
    return docs.select("doc_id", F.posexplode(found).alias("place", "line")).select(
        "doc_id", "place", "line.*")


def with_depth(lines: DataFrame, fewest_words: int) -> DataFrame:
    """Add ``depth``: how many lines from here on hold ``fewest_words`` words,
    and ``most``: how many still do so only thanks to this line.

    A maximal run is covered by its stretches of ``depth`` to ``most`` lines.
    Lines after which the document ends too soon get null.
    """
    own = Window.partitionBy("doc_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("doc_id").orderBy("before").rangeBetween(0, fewest_words - 1)
    in_order, whole = Window.partitionBy("doc_id").orderBy("place"), Window.partitionBy("doc_id")
    return (lines.withColumn("before", F.coalesce(F.sum("words").over(own), F.lit(0)).cast("bigint"))
            .withColumn("last", F.last(F.struct("place", (F.col("before") + F.col("words"))
                                                .alias("through"))).over(ahead))
            .withColumn("depth", F.when(F.col("last.through") - F.col("before") >= fewest_words,
                                        F.col("last.place") - F.col("place") + 1))
            .withColumn("next", F.lead("depth").over(in_order))
            .withColumn("most", F.when(F.col("depth").isNotNull(), F.greatest("depth", F.coalesce(
                "next", F.max("place").over(whole) - F.col("place") + 1))))
            .drop("before", "last", "words", "next"))


def doubled(ranks: DataFrame, length: int) -> DataFrame:
    """From ranks by the first ``length`` lines to ranks by twice as many.

    A rank is the first line's name and the number of repeated suffixes that
    start with the same line and sort before.
    """
    after = Window.partitionBy("doc_id").orderBy("place").rangeBetween(length, length)
    ahead = stored(ranks.withColumn("next", F.first(F.struct("name", "rank")).over(after))
                   .where("next IS NOT NULL"), "ahead")
    smaller = Window.partitionBy("name", "rank").orderBy("next").rowsBetween(
        Window.unboundedPreceding, -1)
    intervals = (ahead.groupBy("name", "rank", "next").count().where("count > 1")
                 .withColumn("new", F.col("rank") + F.coalesce(F.sum("count").over(smaller), F.lit(0)))
                 .drop("count"))
    return ahead.join(intervals, ["name", "rank", "next"]).select(
        "doc_id", "place", "depth", "most", "name", F.col("new").alias("rank"))


def later_copies(ranks: DataFrame, length: int) -> DataFrame:
    """``doc_id, first, last``: places of later copies of runs of ``length`` to
    below twice as many lines."""
    starts = ranks.where(f"most >= {length} AND depth < {2 * length}").withColumn("depth", F.explode(
        F.sequence(F.greatest("depth", F.lit(length)), F.least("most", F.lit(2 * length - 1)))))
    ends = ranks.select("doc_id", (F.col("place") + length).alias("end"),
                        F.struct("name", "rank").alias("tail"))
    runs = (starts.withColumn("end", F.col("place") + F.col("depth")).join(ends, ["doc_id", "end"])
            .select("doc_id", "place", "end", "depth", "name", "rank", "tail"))
    run = ["depth", "name", "rank", "tail"]
    firsts = (runs.groupBy(*run).agg(F.min(F.struct("doc_id", "place", "end")).alias("kept"),
                                     F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    # A copy that overlaps the first one only loses what lies beyond it.
    first = F.when(F.col("doc_id") == F.col("kept.doc_id"),
                   F.greatest("place", "kept.end")).otherwise(F.col("place"))
    return (runs.join(firsts, run).where("place != kept.place OR doc_id != kept.doc_id")
            .select("doc_id", first.alias("first"), (F.col("end") - 1).alias("last"))
            .where("first <= last"))


@tidy
def repeated_lines(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """``doc_id, at``: positions of the lines that later copies of a run cover.

    A run counts when it holds at least ``fewest_words`` words.
    """
    lines = stored(with_depth(lines_of(docs), fewest_words), "lines")
    repeated = lines.groupBy("name").count().where("count > 1").select("name")
    ranks = stored(lines.join(repeated, "name").select(
        "doc_id", "place", "depth", "most", "name", F.lit(0).cast("bigint").alias("rank")), "ranks")
    length, found = 1, None
    while deepest := ranks.agg(F.max("most")).first()[0]:
        copies = later_copies(ranks, length)
        found = copies if found is None else found.unionByName(copies)
        if deepest < 2 * length:
            break
        ranks = stored(doubled(ranks, length), "ranks")
        length *= 2
    if found is None:
        return lines.select("doc_id", "at").limit(0)
    places = found.select("doc_id", F.explode(F.sequence("first", "last")).alias("place")).distinct()
    return places.join(lines, ["doc_id", "place"]).select("doc_id", "at")


def remove_repeated_lines(docs: DataFrame, fewest_words: int = FEWEST_WORDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, removed_lines`` of every document.

    Lines end at ``\\n``; blank lines never break a run nor count.  Only whole
    equal lines count, not a passage's parts of its first and last line.  Copies are
    ordered by id, then position.  A text that consists of later copies only
    becomes empty; null and empty texts stay as they are.  Ids must be unique;
    rows without one are left out.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    gone = repeated_lines(docs, fewest_words)
    # Neighbouring removed lines form one gap; what lies between gaps is kept.
    order = Window.partitionBy("doc_id").orderBy("at")
    gaps = (gone.withColumn("gap", F.col("at") - F.row_number().over(order))
            .groupBy("doc_id", "gap").agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("gaps")))
    gaps = stored(gaps, "gaps")
    kept = F.expr("""array_join(flatten(transform(sequence(0, size(gaps)), i -> slice(
        lines, IF(i = 0, 0, gaps[i - 1].last + 1) + 1,
        IF(i = size(gaps), size(lines), gaps[i].first) - IF(i = 0, 0, gaps[i - 1].last + 1)))), '\\n')""")
    near, far = near_marks(docs, gaps, "doc_id")
    near = (near.join(gaps, "doc_id", "left")
            .withColumn("lines", F.when(F.col("gaps").isNotNull(), F.split("text", "\n", -1)))
            .select("doc_id", F.when(F.col("gaps").isNull(), F.col("text")).otherwise(kept).alias("text"),
                    F.expr("coalesce(aggregate(gaps, 0, (n, g) -> n + g.last - g.first + 1), 0)")
                    .cast("bigint").alias("removed_lines")))
    return near.unionByName(far.withColumn("removed_lines", F.lit(0).cast("bigint")))


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one already holds."""
    return remove_repeated_lines(read_table(spark, source_dir, "documents"))
