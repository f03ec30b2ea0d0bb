"""The keyed message log: decoding, landing and consumer positions.

A log message is addressed by ``(log_partition, log_offset)``; its key and
body travel base64-encoded.  Consumer positions live in an append-only
commit log.  Everything here is a DataFrame transformation, so a log of any
size is decoded and deduplicated in parallel instead of on one machine.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

POSITION = ("log_partition", "log_offset")


def _utf8_or_null(b: Column) -> Column:
    text = b.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_key(msg_key: Column) -> Column:
    """Key text: NULL when missing, empty after decoding, or not UTF-8."""
    raw = F.unbase64(msg_key)
    return F.when(F.octet_length(raw) > 0, _utf8_or_null(raw))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every delivered message, redelivered copies included.

    ``raw_bytes`` is the decoded body; ``raw_value`` its UTF-8 text, NULL when
    the bytes are not UTF-8 (the message is kept so validation can reject
    it).  Nothing is trimmed or normalised.
    """
    raw = F.unbase64("msg_value")
    return messages.select(
        "log_partition", "log_offset",
        decode_key(F.col("msg_key")).alias("stream_key"),
        _utf8_or_null(raw).alias("raw_value"),
        raw.alias("raw_bytes"),
        "published_at",
    )


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per log position; redelivered copies of a position are equal.

    Deduplicates before decoding so the shuffle carries the compact wire form.
    """
    return messages.dropDuplicates(list(POSITION))


def to_bronze(decoded: DataFrame) -> DataFrame:
    """Rename decoded messages to Bronze columns.

    ``ingested_at`` is the log's acceptance time, so reruns give equal rows.
    """
    return decoded.select(
        F.col("log_partition").alias("stream_partition"),
        F.col("log_offset").alias("stream_offset"),
        "stream_key", "raw_value", "raw_bytes",
        F.col("published_at").alias("ingested_at"),
        F.col("raw_value").alias("payload_json"),
    )


def land_bronze(messages: DataFrame) -> DataFrame:
    """Bronze rows of raw log messages: one per distinct position, decoded."""
    return to_bronze(decode_messages(distinct_positions(messages)))


def same_range(messages: DataFrame) -> Column:
    """A condition on Bronze rows that holds for each position of ``messages``:
    the range of offsets of each log partition."""
    ranges = messages.groupBy("log_partition").agg(F.min("log_offset"), F.max("log_offset")).collect()
    return reduce(or_, [(F.col("stream_partition") == p) & F.col("stream_offset").between(low, high)
                        for p, low, high in ranges], F.lit(False))


def broker_messages(records: DataFrame) -> DataFrame:
    """A broker's records as log messages.

    Records have the columns ``key`` and ``value`` (binary), ``topic``,
    ``partition``, ``offset`` and ``timestamp``, as Spark's Kafka source gives them.
    """
    return records.select(
        F.col("partition").cast("string").alias("log_partition"), F.col("offset").alias("log_offset"),
        F.base64("key").alias("msg_key"), F.base64("value").alias("msg_value"),
        F.col("timestamp").alias("published_at"))


def latest_offsets(commits: DataFrame) -> DataFrame:
    """Each consumer group's position per partition from the commit log.

    The commit with the newest ``committed_at`` wins, the larger offset on a
    tie, so a manual rewind counts.  Offsets are digit text in the log.
    """
    off = F.col("last_offset").cast("bigint")
    latest = F.max_by(F.struct(off.alias("last_offset"), F.col("committed_at")),
                      F.struct(F.col("committed_at"), off))
    return (commits.groupBy("consumer_group", "log_partition")
            .agg(latest.alias("c"))
            .select("consumer_group", "log_partition", "c.last_offset", "c.committed_at"))


def group_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Positions of one consumer group: ``log_partition, last_offset``."""
    return (latest_offsets(commits.where(F.col("consumer_group") == group))
            .select("log_partition", "last_offset"))


def read_after_offsets(messages: DataFrame, commits: DataFrame, group: str,
                       partitions: Iterable[str] | None = None,
                       max_per_partition: int | None = None) -> DataFrame:
    """Distinct messages after the group's committed offset, lowest first.

    Partitions without a commit are read from the oldest message.  Without
    ``partitions`` all are read, and without ``max_per_partition`` all of their
    messages.  Committed messages are dropped before anything is shuffled: the
    offsets are one row per log partition.  A cap first finds the last offset to
    read in each partition, from the offsets alone, so that bodies beyond it are
    never shuffled, however long the log.
    """
    if partitions is not None:
        messages = messages.where(F.col("log_partition").isin([str(p) for p in partitions]))
    offsets = F.broadcast(group_offsets(commits, group))
    after = (messages.join(offsets, "log_partition", "left")
             .where(F.col("last_offset").isNull() | (F.col("log_offset") > F.col("last_offset")))
             .drop("last_offset"))
    if max_per_partition is not None:
        rank = F.dense_rank().over(Window.partitionBy("log_partition").orderBy("log_offset"))
        ends = (after.select(*POSITION, rank.alias("_n")).where(F.col("_n") <= max_per_partition)
                .groupBy("log_partition").agg(F.max("log_offset").alias("_end")))
        after = after.join(F.broadcast(ends), "log_partition").where("log_offset <= _end").drop("_end")
    return decode_messages(distinct_positions(after))


def commit_rows(batch: DataFrame, group: str, partition_col: str = "log_partition",
                offset_col: str = "log_offset") -> DataFrame:
    """Commit rows for a landed batch: the last offset per partition read.

    Offsets are written as plain decimal digits; ``committed_at`` is the time
    of the commit.  An empty batch gives no row.
    """
    return (batch.groupBy(F.col(partition_col).alias("log_partition"))
            .agg(F.max(offset_col).alias("_last"))
            .select(F.lit(group).alias("consumer_group"), "log_partition",
                    F.col("_last").cast("string").alias("last_offset"),
                    F.current_timestamp().alias("committed_at")))
