"""Load and outage reports per feeder and transformer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.contract import INTERVAL_MINUTES
from kilowave.functions.numeric import exact_avg, exact_sum
from kilowave.operators.dimensions import newest_values
from kilowave.operators.forecasts import latest_stored
from kilowave.session import checkpoint_root

INTERVALS_PER_HOUR = 60 // INTERVAL_MINUTES


def network_peaks(silver: DataFrame) -> DataFrame:
    """The highest interval load of every feeder and transformer per day.

    Load is the average power of all meters together in one interval; the
    earliest interval wins a tie.  Readings without an id of one kind count
    for the other kind only.
    """
    assets = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("asset_type"), F.col(column).alias("asset_id"))
        for kind, column in (("FEEDER", "feeder_id"), ("TRANSFORMER", "transformer_id"))]))
    intervals = (silver.select(assets.alias("a"), "reading_date", "interval_start_utc",
                               "meter_id", "consumption_kwh")
                 .where("a.asset_id IS NOT NULL")
                 .groupBy("a.asset_type", "a.asset_id", "reading_date", "interval_start_utc")
                 .agg(exact_sum("consumption_kwh").alias("kwh"),
                      F.count_distinct("meter_id").alias("meters")))
    load = F.col("kwh") * INTERVALS_PER_HOUR
    peak = F.max_by(F.struct("interval_start_utc", load.alias("load"), "meters"),
                    F.struct("kwh", -F.unix_micros("interval_start_utc")))
    return (intervals.groupBy("asset_type", "asset_id", "reading_date")
            .agg(peak.alias("peak"), exact_sum("kwh").alias("total_kwh"),
                 exact_avg(load).alias("mean_load_kw"))
            .select("asset_type", "asset_id", "reading_date",
                    F.col("peak.interval_start_utc").alias("peak_interval_utc"),
                    F.col("peak.load").alias("peak_load_kw"),
                    F.col("peak.meters").alias("peak_meters"), "total_kwh", "mean_load_kw"))


def outage_triage(silver: DataFrame, outage_hours: int = 24, silent_hours: int = 1) -> DataFrame:
    """Affected service points per transformer, counted back from the newest reading.

    A service point is affected by reported outage minutes within
    ``outage_hours``, by an inactive meter, or by no reading for
    ``silent_hours``.  It belongs to the transformer of its newest reading.
    The readings are needed twice, so the columns used are stored first.
    """
    checkpoint_root(silver.sparkSession)
    silver = (silver.where("service_point_id IS NOT NULL")
              .select("service_point_id", "event_id", "interval_start_utc", "transformer_id", "meter_status",
                      "outage_minutes").checkpoint())
    newest = silver.agg(F.max("interval_start_utc")).scalar()
    start = F.col("interval_start_utc")
    minutes = F.when((F.col("outage_minutes") > 0)
                     & (start > newest - F.make_dt_interval(hours=F.lit(outage_hours))),
                     F.col("outage_minutes"))
    outage, inactive, silent = (F.col(c) for c in ("outage", "inactive", "silent"))
    points = (silver.groupBy("service_point_id")
              .agg(newest_values("transformer_id", "meter_status").alias("last"),
                   F.max(start).alias("last_start"), F.sum(minutes).alias("minutes"))
              .select(F.col("last.transformer_id").alias("transformer_id"), "minutes",
                      F.col("minutes").isNotNull().alias("outage"),
                      F.coalesce(F.col("last.meter_status") != "ACTIVE", F.lit(False)).alias("inactive"),
                      (F.col("last_start") < newest - F.make_dt_interval(hours=F.lit(silent_hours)))
                      .alias("silent")))
    return (points.groupBy("transformer_id")
            .agg(F.count(F.lit(1)).alias("service_points"),
                 F.count_if(outage | inactive | silent).alias("affected_points"),
                 F.count_if(outage).alias("outage_points"),
                 F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("outage_minutes"),
                 F.count_if(inactive).alias("inactive_points"),
                 F.count_if(silent).alias("silent_points"))
            .where("affected_points > 0"))


def feeder_capacity_forecast(predictions: DataFrame, silver: DataFrame) -> DataFrame:
    """Stored forecasts added up per feeder, against its highest load before.

    Meters are on the feeder of their newest reading; forecasts of meters
    without any form a group without a feeder.  Loads and forecasts are reduced
    to one row per feeder and interval before a running maximum joins them.
    """
    feeders = (silver.where("meter_id IS NOT NULL").groupBy("meter_id")
               .agg(newest_values("feeder_id")["feeder_id"].alias("feeder_id")))
    forecasts = (latest_stored(predictions).join(feeders, "meter_id", "left")
                 .groupBy("model_version", "feeder_id", "interval_start_utc")
                 .agg(F.count(F.lit(1)).alias("meters"),
                      exact_sum("prediction_kwh").alias("forecast_kwh")))
    loads = (silver.where("feeder_id IS NOT NULL").groupBy("feeder_id", "interval_start_utc")
             .agg(exact_sum("consumption_kwh").alias("load_kwh")))
    before = (Window.partitionBy("feeder_id").orderBy(F.unix_micros("interval_start_utc"))
              .rangeBetween(Window.unboundedPreceding, -1))
    return (forecasts.unionByName(loads, allowMissingColumns=True)
            .withColumn("past_peak_kwh", F.max("load_kwh").over(before))
            .where("meters IS NOT NULL")
            .select("model_version", "feeder_id", "interval_start_utc", "meters", "forecast_kwh",
                    "past_peak_kwh", F.coalesce(F.col("forecast_kwh") > F.col("past_peak_kwh"),
                                                F.lit(False)).alias("new_peak")))
