"""Reports for customer advice, tariff design and service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave import contract as C
from kilowave.functions.time import is_weekend, utc_date, utc_hour
from kilowave.operators.quantiles import group_quantiles, join_groups

PROMPT_SECONDS = 900


def data_freshness(checked: DataFrame) -> DataFrame:
    """How long readings take from the end of their interval to the log, per day
    and region.  Only an event's first delivery counts."""
    order = Window.partitionBy("event_id").orderBy("ingested_at", "stream_offset", F.col("stream_partition").cast("bigint"))
    first = (checked.where("validation_reason = ''")
             .select("event_id", "region_code", "interval_start_utc", "ingested_at", F.row_number().over(order).alias("_rank"))
             .where("_rank = 1"))
    delay = (F.unix_micros("ingested_at") - F.unix_micros("interval_start_utc")) / 1e6 - C.INTERVAL_SECONDS
    delays = first.select(utc_date("interval_start_utc").alias("reading_date"), "region_code", delay.alias("delay"))
    keys = ["reading_date", "region_code"]
    totals = delays.groupBy(*keys).agg(F.count(F.lit(1)).alias("readings"),
                                       F.count_if(F.col("delay") <= PROMPT_SECONDS).alias("prompt_readings"),
                                       F.max("delay").alias("max_delay_s"))
    middle = group_quantiles(delays, keys, "delay", {"median_delay_s": 50, "p95_delay_s": 95})
    return join_groups(totals, middle, keys).select(*keys, "readings", "prompt_readings", "median_delay_s",
                                                    "p95_delay_s", "max_delay_s")


def customer_benchmark(silver: DataFrame) -> DataFrame:
    """Each service point's load and share of peak-tariff energy beside those of
    its customer segment."""
    kwh = F.col("consumption_kwh")
    newest = F.max_by("customer_segment", F.struct("interval_start_utc", "event_id"))
    peak = F.coalesce(F.sum(F.when(F.col("tariff_code") == "PEAK", kwh)), F.lit(0.0))
    points = (silver.where("service_point_id IS NOT NULL").groupBy("service_point_id")
              .agg(newest.alias("customer_segment"), F.sum(kwh).alias("total_kwh"),
                   (4 * F.avg(kwh)).alias("mean_load_kw"), peak.alias("_peak")))
    keys = ["customer_segment"]
    segments = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("segment_points"),
                                         F.try_divide(F.sum("_peak"), F.sum("total_kwh")).alias("segment_peak_share"))
    loads = group_quantiles(points, keys, "mean_load_kw", {}, median="segment_load_kw")
    return join_groups(join_groups(points, segments, keys), loads, keys).select(
        "service_point_id", "customer_segment", "total_kwh", "mean_load_kw",
        F.try_divide("_peak", "total_kwh").alias("peak_share"), "segment_points", "segment_load_kw", "segment_peak_share")


def segment_load_profiles(silver: DataFrame) -> DataFrame:
    """The typical day of each customer segment by hour, weekends apart."""
    start = "interval_start_utc"
    rows = silver.select("customer_segment", is_weekend(start).alias("is_weekend"), utc_hour(start).alias("hour"),
                         "meter_id", (4 * F.col("consumption_kwh")).alias("load"))
    keys = ["customer_segment", "is_weekend", "hour"]
    hours = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("meter_id").alias("meters"),
                                    F.avg("load").alias("mean_load_kw"))
    day = F.sum("mean_load_kw").over(Window.partitionBy(*keys[:2]))  # at most 24 rows
    return join_groups(hours, group_quantiles(rows, keys, "load", {}, median="median_load_kw"), keys).select(
        *keys, "readings", "meters", "mean_load_kw", "median_load_kw", F.try_divide("mean_load_kw", day).alias("day_share"))
