"""Head-end export jobs: enrich reads, encode them and publish to the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.functions.enrich import derive_current as _current
from kilowave.functions.enrich import derive_device_events as _device_events
from kilowave.functions.ids import stable_event_id
from kilowave.functions.time import tariff_band as _tariff
from kilowave.session import run_root, use_utc
from kilowave.sources import publish as PB
from kilowave.sources.files import read_table


def reads(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "head_end_reads")


def align_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return PB.aligned(reads(spark, source_dir)).select(
        "read_id", "meter_id", "read_at", "interval_start_utc", "interval_end_utc")


def tariff_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return PB.aligned(reads(spark, source_dir)).select(
        "read_id", "interval_start_utc", _tariff("interval_start_utc").alias("tariff_code"))


def stable_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return PB.aligned(reads(spark, source_dir)).select(
        "read_id",
        stable_event_id("meter_id", "interval_start_utc", PB.EVENT_NAMESPACE).alias("event_id"))


def derive_device_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return reads(spark, source_dir).select(
        "read_id", _device_events("outage_minutes", "tamper_flag").alias("device_events"))


def derive_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return reads(spark, source_dir).select(
        "read_id", _current("kw", "voltage_v", "power_factor").alias("current_a"))


def encode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return PB.encode_messages(reads(spark, source_dir)).select("read_id", "msg_key", "msg_value")


def assign_log_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    placed = PB.assign_log_partitions(PB.encode_messages(reads(spark, source_dir)))
    return placed.select("read_id", "msg_key", "log_partition", "position")


def check_publish_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    placed = PB.assign_log_partitions(PB.encode_messages(reads(spark, source_dir)))
    return PB.check_publish_limits(placed)


def publish_head_end_reads(spark: SparkSession, source_dir: str,
                           destination: str | None = None) -> DataFrame:
    """Encode, place, check and write head-end reads to a log destination.

    Returns the messages that the destination now holds, with their offsets.
    """
    placed = PB.assign_log_partitions(PB.encode_messages(reads(spark, source_dir)))
    placed = placed.checkpoint()
    ok = PB.publishable(placed, PB.check_publish_limits(placed))
    destination = destination or f"{run_root(spark, 'log')}/meter_messages"
    placed = PB.write_log(ok, destination)
    written = spark.read.parquet(destination).select(
        "log_partition", "log_offset", "msg_key", "msg_value")
    return (placed.select("read_id", "msg_key", "msg_value", "log_partition", "log_offset")
            .join(written.select("log_partition", "log_offset"), ["log_partition", "log_offset"],
                  "left_semi")
            .select("read_id", "msg_key", "msg_value", "log_partition", "log_offset"))


# Reference SQL (DuckDB, input tables as views) for the read enrichments.
ALIGN_INTERVALS_SQL = """
SELECT read_id, meter_id, read_at,
       make_timestamp(CAST(floor((epoch_us(read_at) - 900000000) / 900000000) AS BIGINT)
                      * 900000000) AS interval_start_utc,
       make_timestamp(CAST(floor((epoch_us(read_at) - 900000000) / 900000000) AS BIGINT)
                      * 900000000 + 900000000) AS interval_end_utc
FROM head_end_reads
"""

TARIFF_BAND_SQL = """
SELECT read_id, interval_start_utc,
       CASE WHEN hour(interval_start_utc) BETWEEN 17 AND 21 THEN 'PEAK'
            WHEN hour(interval_start_utc) BETWEEN 7 AND 16 THEN 'SHOULDER'
            ELSE 'OFF_PEAK' END AS tariff_code
FROM (
  SELECT read_id,
         make_timestamp(CAST(floor((epoch_us(read_at) - 900000000) / 900000000) AS BIGINT)
                        * 900000000) AS interval_start_utc
  FROM head_end_reads)
"""

DERIVE_DEVICE_EVENTS_SQL = """
SELECT read_id,
       list_filter([CASE WHEN outage_minutes > 0 THEN 'OUTAGE_RESTORED' END,
                    CASE WHEN tamper_flag THEN 'TAMPER_ALERT' END], lambda x: x IS NOT NULL)
         AS device_events
FROM head_end_reads
"""
