"""Silver dimensions (device, service point) and the device-event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEVICE_EVENT_COLUMNS = ("event_id", "meter_id", "device_id", "service_point_id",
                        "interval_start_utc", "device_event_type", "ingested_at",
                        "reading_date")


def newest_values(*cols: str) -> Column:
    """Values of the newest reading: greatest interval start, then event id.

    One ``max_by`` over a struct keeps the aggregate partial (map-side) and
    takes NULLs from the winning row as they are.
    """
    return F.max_by(F.struct(*cols), F.struct("interval_start_utc", "event_id"))


def device_dimension(silver: DataFrame, now: Column | None = None) -> DataFrame:
    """Latest meter, service point, firmware and status per device."""
    now = F.current_timestamp() if now is None else now
    latest = newest_values("meter_id", "service_point_id", "service_point_type",
                     "firmware_version", "meter_status", "event_id")
    return (silver.where(F.col("device_id").isNotNull())
            .groupBy("device_id")
            .agg(latest.alias("l"),
                 F.min("interval_start_utc").alias("first_seen_at"),
                 F.max("interval_start_utc").alias("last_seen_at"))
            .select("device_id", "l.meter_id", "l.service_point_id", "l.service_point_type",
                    "l.firmware_version", "l.meter_status", "first_seen_at", "last_seen_at",
                    F.col("l.event_id").alias("last_event_id"), now.alias("updated_at")))


def service_point_dimension(silver: DataFrame, now: Column | None = None) -> DataFrame:
    """Latest meter and network placement per service point."""
    now = F.current_timestamp() if now is None else now
    latest = newest_values("service_point_type", "meter_id", "region_code", "feeder_id",
                     "transformer_id", "customer_segment")
    return (silver.where(F.col("service_point_id").isNotNull())
            .groupBy("service_point_id")
            .agg(latest.alias("l"),
                 F.min("interval_start_utc").alias("first_seen_at"),
                 F.max("interval_start_utc").alias("last_seen_at"))
            .select("service_point_id", "l.service_point_type",
                    F.col("l.meter_id").alias("latest_meter_id"),
                    "l.region_code", "l.feeder_id", "l.transformer_id", "l.customer_segment",
                    "first_seen_at", "last_seen_at", now.alias("updated_at")))


def device_events(silver: DataFrame) -> DataFrame:
    """One row per reading and distinct non-NULL device event it carries.

    Deduplication happens inside each array, so no shuffle is needed.
    """
    events = F.array_distinct(F.array_compact(F.col("device_events")))
    return (silver.select("event_id", "meter_id", "device_id", "service_point_id",
                          "interval_start_utc", "ingested_at", "reading_date",
                          F.explode(events).alias("device_event_type"))
            .select(*DEVICE_EVENT_COLUMNS))


def latest_reading_per_meter(silver: DataFrame) -> DataFrame:
    """Each meter's newest reading (greatest start, then greatest event id)."""
    latest = newest_values("event_id", "interval_start_utc", "consumption_kwh", "quality_code",
                     "meter_status")
    return (silver.where(F.col("meter_id").isNotNull())
            .groupBy("meter_id").agg(latest.alias("l"))
            .select("meter_id", "l.event_id", "l.interval_start_utc", "l.consumption_kwh",
                    "l.quality_code", "l.meter_status"))
