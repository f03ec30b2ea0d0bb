"""The way of every message into Silver, Gold and the next forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.functions.time import forecast_slot
from kilowave.operators import quality as Q
from kilowave.operators import rollups as R
from kilowave.operators.forecasts import latest_stored


def trace_messages(checked: DataFrame, predictions: DataFrame, version: str) -> DataFrame:
    """What became of every Bronze row: its outcome, the Silver reading that holds
    its event, that reading's interval and daily totals, and the forecast for the
    interval after it."""
    def total(keys: tuple[str, ...]):
        return F.sum("consumption_kwh").over(Window.partitionBy(*keys))

    forecasts = latest_stored(predictions.where(F.col("model_version") == version)).select(
        "meter_id", F.col("interval_start_utc").alias("_next"), F.col("prediction_kwh").alias("forecast_kwh"))
    stored = (Q.silver_readings(checked)
              .select("*", total(R.INTERVAL_KEYS).alias("interval_kwh"), total(R.DAILY_KEYS).alias("daily_kwh"),
                      forecast_slot("interval_start_utc").alias("_next"))
              .join(forecasts, ["meter_id", "_next"], "left")
              .select("event_id", "meter_id", "interval_start_utc", F.col("stream_partition").alias("silver_partition"),
                      F.col("stream_offset").alias("silver_offset"), "interval_kwh", "daily_kwh", "forecast_kwh"))
    position = ["stream_partition", "stream_offset"]
    is_stored = (F.col("stream_partition") == F.col("silver_partition")) & (F.col("stream_offset") == F.col("silver_offset"))
    traced = (checked.where("validation_reason = ''").select(*position, "event_id").join(stored, "event_id")
              .withColumn("outcome", F.when(is_stored, "SILVER").otherwise("SUPERSEDED"))
              .withColumn("validation_reason", F.lit(None).cast("string")))
    quarantined = checked.where("validation_reason != ''").select(
        *position, "validation_reason", F.lit("QUARANTINED").alias("outcome"))
    return traced.unionByName(quarantined, allowMissingColumns=True).select(
        *position, "outcome", "validation_reason", *stored.columns)
