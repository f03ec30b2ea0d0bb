"""Consumer-position jobs over the message log and its commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.operators import monitors as M
from kilowave.session import use_utc
from kilowave.sources import log as L
from kilowave.sources.files import read_table

ALL_PARTITIONS = tuple(str(p) for p in range(16))
READ_GROUP = "bronze-ingest-a"
NEW_GROUP = "bronze-ingest-new"
MAX_PER_PARTITION = 100_000


def _tables(spark: SparkSession, source_dir: str):
    use_utc(spark)
    return read_table(spark, source_dir, "meter_messages"), read_table(spark, source_dir,
                                                                        "consumer_commits")


def latest_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return L.latest_offsets(read_table(spark, source_dir, "consumer_commits"))


def read_after_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    msgs, commits = _tables(spark, source_dir)
    return L.read_after_offsets(msgs, commits, READ_GROUP, ALL_PARTITIONS, MAX_PER_PARTITION)


def commit_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the whole log as one batch for a new group, then append its
    commit rows; returns the commit rows as stored.

    The commit is appended only after the Bronze write has succeeded, so a
    failure in between leaves the batch uncommitted and it is read again.
    """
    from kilowave.plans.refresh import BRONZE_KEYS, new_lakehouse
    use_utc(spark)
    msgs = read_table(spark, source_dir, "meter_messages")
    lake = new_lakehouse(spark, "commit")
    lake.insert_if_absent("bronze", "meter_reading", L.land_bronze(msgs), BRONZE_KEYS)
    lake.append("bronze", "stream_consumer_checkpoint", L.commit_rows(msgs, NEW_GROUP))
    return lake.table("bronze", "stream_consumer_checkpoint").where(
        F.col("consumer_group") == NEW_GROUP)


def consumer_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    msgs, commits = _tables(spark, source_dir)
    return M.consumer_lag(msgs, commits, 10_000)


# Reference SQL (DuckDB, input tables as views) stating what latest_offsets returns.
LATEST_OFFSETS_SQL = """
SELECT consumer_group, log_partition, off AS last_offset, committed_at
FROM (
  SELECT consumer_group, log_partition, CAST(last_offset AS BIGINT) AS off, committed_at,
         row_number() OVER (PARTITION BY consumer_group, log_partition
                            ORDER BY committed_at DESC, CAST(last_offset AS BIGINT) DESC) AS rn
  FROM consumer_commits)
WHERE rn = 1
"""
