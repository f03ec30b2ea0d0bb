"""Gold rollups: meter intervals and service-point days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowave.contract import INTERVAL_MINUTES

INTERVAL_KEYS = ("reading_date", "interval_start_utc", "meter_id", "service_point_id",
                 "region_code", "feeder_id", "transformer_id", "customer_segment",
                 "tariff_code")
DAILY_KEYS = ("reading_date", "service_point_id", "region_code", "feeder_id",
              "transformer_id")


def _count_when(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def interval_usage(silver: DataFrame, now: Column | None = None) -> DataFrame:
    """Per meter interval and network context: energy, demand, quality counts.

    NULL is a grouping value of its own.  Sums and maxima skip NULLs; NaN
    propagates through sums and means and is the largest value for max.
    """
    now = F.current_timestamp() if now is None else now
    c = F.col
    return (silver.groupBy(*INTERVAL_KEYS).agg(
        F.sum("consumption_kwh").alias("consumption_kwh"),
        F.max("demand_kw").alias("demand_kw"),
        F.avg("voltage_v").alias("avg_voltage_v"),
        F.avg("power_factor").alias("avg_power_factor"),
        F.count(F.lit(1)).alias("reading_count"),
        _count_when(c("is_actual")).alias("actual_reading_count"),
        _count_when(c("quality_code") == "SUSPECT").alias("suspect_reading_count"),
        _count_when(c("tamper_flag")).alias("tamper_reading_count"),
        _count_when(c("outage_minutes") > 0).alias("outage_reading_count"),
    ).withColumn("refreshed_at", now))


def daily_usage(intervals: DataFrame, now: Column | None = None) -> DataFrame:
    """Per service-point day: total, peak and off-peak energy, demand, outages.

    ``SHOULDER`` energy is only in the total; outage minutes are outage
    readings times the interval length, not the reported minutes.
    """
    now = F.current_timestamp() if now is None else now
    c = F.col
    kwh = c("consumption_kwh")
    return (intervals.groupBy(*DAILY_KEYS).agg(
        F.sum(kwh).alias("total_kwh"),
        F.sum(F.when(c("tariff_code") == "PEAK", kwh).otherwise(F.lit(0.0))).alias("peak_kwh"),
        F.sum(F.when(c("tariff_code") == "OFF_PEAK", kwh).otherwise(F.lit(0.0))).alias("off_peak_kwh"),
        F.max("demand_kw").alias("max_demand_kw"),
        F.count(F.lit(1)).alias("interval_count"),
        F.sum("actual_reading_count").cast("bigint").alias("actual_interval_count"),
        F.sum("tamper_reading_count").cast("bigint").alias("tamper_interval_count"),
        (F.sum("outage_reading_count") * INTERVAL_MINUTES).cast("bigint").alias("outage_minutes"),
    ).withColumn("refreshed_at", now))


def energy_reconciliation(silver: DataFrame, intervals: DataFrame,
                          daily: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per date: energy and reading counts of Silver and both Gold tables.

    Each table is first reduced to one row per date, so the joins are tiny.
    """
    s = silver.groupBy("reading_date").agg(F.sum("consumption_kwh").alias("silver_kwh"),
                                           F.count(F.lit(1)).alias("silver_rows"))
    i = intervals.groupBy("reading_date").agg(
        F.sum("consumption_kwh").alias("interval_kwh"),
        F.sum("reading_count").cast("bigint").alias("interval_readings"))
    d = daily.groupBy(F.col("reading_date").alias("_d_date")).agg(
        F.sum("total_kwh").alias("daily_kwh"))
    i = i.withColumnRenamed("reading_date", "_i_date")
    out = (s.join(i, s["reading_date"].eqNullSafe(i["_i_date"]), "left")
           .join(d, s["reading_date"].eqNullSafe(d["_d_date"]), "left"))

    def close(a: Column, b: Column) -> Column:
        scale = F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))
        return (a == b) | (F.abs(a - b) <= F.lit(rel_tol) * scale)

    agree = (F.coalesce(close(F.col("silver_kwh"), F.col("interval_kwh")), F.lit(False))
             & F.coalesce(close(F.col("silver_kwh"), F.col("daily_kwh")), F.lit(False))
             & F.coalesce(F.col("silver_rows") == F.col("interval_readings"), F.lit(False)))
    return out.select("reading_date", "silver_kwh", "interval_kwh", "daily_kwh",
                      "silver_rows", "interval_readings", agree.alias("agree"))
