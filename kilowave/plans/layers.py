"""Jobs that compute one layer table from the log and store it.

Every job writes to ``lake``, by default a new lakehouse, and returns the
stored rows.  Running it again on the same lakehouse leaves the same rows, run
times apart.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kilowave.plans import readings
from kilowave.plans.refresh import BRONZE_KEYS, QUARANTINE_KEYS, new_lakehouse
from kilowave.sources.tables import Lakehouse


def _insert(lake: Lakehouse, layer: str, table: str, rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    lake.insert_if_absent(layer, table, rows, keys)
    return lake.table(layer, table).select(*rows.columns)


def _upsert(lake: Lakehouse, layer: str, table: str, rows: DataFrame, key: str) -> DataFrame:
    lake.upsert(layer, table, rows, [key])
    return lake.table(layer, table).select(*rows.columns)


def _overwrite(lake: Lakehouse, layer: str, table: str, rows: DataFrame) -> DataFrame:
    lake.overwrite(layer, table, rows)
    return lake.table(layer, table).select(*rows.columns)


def land_bronze(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Add the log positions that Bronze does not hold yet."""
    return _insert(lake or new_lakehouse(spark, "bronze"), "bronze", "meter_reading",
                   readings.land_bronze(spark, source_dir), BRONZE_KEYS)


def quarantine_rows(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Add the messages that fail validation to quarantine."""
    return _insert(lake or new_lakehouse(spark, "quarantine"), "bronze", "meter_reading_quarantine",
                   readings.quarantine_rows(spark, source_dir), QUARANTINE_KEYS)


def quarantine_late(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Add failing messages and late readings to quarantine."""
    return _insert(lake or new_lakehouse(spark, "late"), "bronze", "meter_reading_quarantine",
                   readings.quarantine_late(spark, source_dir), QUARANTINE_KEYS)


def silver_readings(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Upsert clean readings into Silver by event."""
    return _upsert(lake or new_lakehouse(spark, "silver"), "silver", "interval_reading",
                   readings.silver_readings(spark, source_dir), "event_id")


def device_dimension(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Upsert each device's latest state."""
    return _upsert(lake or new_lakehouse(spark, "devices"), "silver", "device",
                   readings.device_dimension(spark, source_dir), "device_id")


def service_point_dimension(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Upsert each service point's latest state."""
    return _upsert(lake or new_lakehouse(spark, "points"), "silver", "service_point",
                   readings.service_point_dimension(spark, source_dir), "service_point_id")


def device_events(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Add device events that are not stored yet."""
    return _insert(lake or new_lakehouse(spark, "events"), "silver", "device_event",
                   readings.device_events(spark, source_dir), ["event_id", "device_event_type"])


def interval_usage(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Overwrite the interval Gold table."""
    return _overwrite(lake or new_lakehouse(spark, "intervals"), "gold", "meter_interval_usage",
                      readings.interval_usage(spark, source_dir))


def daily_usage(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Overwrite the daily Gold table."""
    return _overwrite(lake or new_lakehouse(spark, "days"), "gold", "service_point_daily_usage",
                      readings.daily_usage(spark, source_dir))
