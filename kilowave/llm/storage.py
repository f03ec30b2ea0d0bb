"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.session import run_root


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


#: Folders that the running operator has written, see ``tidy``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and never a
    recomputation, and every later pass sees the same rows.
    """
    path = run_root(df.sparkSession, label)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store an operator's result, then remove the tables it made on the way."""
    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        token = _written.set(written := [])
        try:
            result = stored(operator(*args, **kwargs), "result")
            written.pop()
            return result
        finally:
            _written.reset(token)
            jvm = SparkSession.active()._jvm
            conf = SparkSession.active()._jsc.hadoopConfiguration()
            for path in map(jvm.org.apache.hadoop.fs.Path, written):
                path.getFileSystem(conf).delete(path, True)

    return run


#: Most rows of a table of marks, and so the size of its broadcast.
MARKS = 1 << 20


def near_marks(rows: DataFrame, wanted: DataFrame, key: str,
               own_key: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``own_key`` (by default ``key``) may be a
    ``key`` of ``wanted``, and the rest, whose surely is none.

    Keys are hashed to a fixed number of marks; their table has a bounded size
    and is broadcast, so a join on the first part shuffles few rows in vain.
    """
    def mark(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(MARKS)).alias("_mark")

    marks = F.broadcast(wanted.select(mark(F.col(key))).distinct())
    marked = rows.select("*", mark(F.col(key) if own_key is None else own_key))
    return (marked.join(marks, "_mark", "left_semi").drop("_mark"),
            marked.join(marks, "_mark", "left_anti").drop("_mark"))
