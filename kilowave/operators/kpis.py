"""Operational KPIs and dashboard feeds of every layer.

Global KPIs are single-pass aggregates; the text catalog unpivots those one-row
results, so each layer table is scanned once however many KPIs it feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilowave.functions.numeric import decimal_text, exact_avg, exact_sum, round_half_up
from kilowave.operators.quality import raw_fields, typed_field

TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _sum_when(cond: Column) -> Column:
    """Rows meeting ``cond``; NULL over an empty input, 0 when none match."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def latest_interval(df: DataFrame, ts: str = "interval_start_utc") -> DataFrame:
    """Rows at the table-wide greatest ``ts`` (not each meter's own newest).

    The maximum is a one-row aggregate, so the join against it is a
    broadcast hash join with a size bound of exactly one row.
    """
    newest = df.agg(F.max(ts).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(ts) == F.col("_newest"), "left_semi")


def trailing(df: DataFrame, as_of: dt.datetime, hours: int = 24,
             ts: str = "interval_start_utc", date_col: str | None = "reading_date") -> DataFrame:
    """Rows with ``ts`` at or after ``as_of`` minus ``hours``, no upper bound.

    The implied date predicate lets a date-partitioned table prune.
    """
    start = as_of - dt.timedelta(hours=hours)
    out = df.where(F.col(ts) >= F.lit(start))
    if date_col and date_col in df.columns:
        out = out.where(F.col(date_col) >= F.lit(start.date()))
    return out


def bronze_kpis(bronze: DataFrame) -> DataFrame:
    """Events received, distinct keys, partitions and latest ingest time."""
    return bronze.agg(
        F.count(F.lit(1)).alias("events_received"),
        F.count_distinct("stream_key").alias("active_meters"),
        F.count_distinct("stream_partition").alias("stream_partitions"),
        F.max("ingested_at").alias("latest_ingest"),
    )


def silver_kpis(silver: DataFrame) -> DataFrame:
    """The eleven Silver KPIs over all validated history."""
    c = F.col
    return silver.agg(
        F.count(F.lit(1)).alias("validated_readings"),
        F.count_distinct("meter_id").alias("meters_covered"),
        F.count_distinct("interval_start_utc").alias("intervals"),
        round_half_up(exact_avg("consumption_kwh"), 4).alias("avg_kwh"),
        round_half_up(F.max("consumption_kwh"), 4).alias("max_kwh"),
        round_half_up(exact_avg("voltage_v"), 2).alias("avg_voltage"),
        round_half_up(exact_avg("power_factor"), 4).alias("avg_power_factor"),
        _sum_when(c("quality_code") == "ACTUAL").alias("actual_readings"),
        _sum_when(c("quality_code") == "SUSPECT").alias("suspect_readings"),
        _sum_when(c("tamper_flag")).alias("tamper_signals"),
        _sum_when(c("outage_minutes") > 0).alias("outage_signals"),
    )


def gold_kpis(intervals: DataFrame) -> DataFrame:
    """The six Gold KPIs over the newest interval of interval Gold."""
    newest = latest_interval(intervals)
    return newest.agg(
        round_half_up(exact_sum("consumption_kwh"), 2).alias("latest_interval_kwh"),
        round_half_up(F.max("demand_kw"), 2).alias("peak_demand_kw"),
        F.count_distinct("feeder_id").alias("feeders_covered"),
        F.count_distinct("transformer_id").alias("transformers_covered"),
        F.sum("tamper_reading_count").cast("bigint").alias("tamper_signals"),
        F.sum("outage_reading_count").cast("bigint").alias("outage_signals"),
    )


def forecast_kpis(predictions: DataFrame) -> DataFrame:
    """The eight forecast KPIs over all stored predictions and versions.

    ``model_version`` is the greatest version by plain text order.
    """
    return predictions.agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_distinct("meter_id").alias("meters_forecast"),
        round_half_up(exact_avg("prediction_kwh"), 4).alias("avg_forecast_kwh"),
        round_half_up(F.min("prediction_kwh"), 4).alias("min_forecast_kwh"),
        round_half_up(F.max("prediction_kwh"), 4).alias("max_forecast_kwh"),
        F.max("model_version").alias("model_version"),
        F.min("interval_start_utc").alias("first_forecast_interval"),
        F.max("interval_start_utc").alias("last_forecast_interval"),
    )


def _count_text(c: str) -> Column:
    return F.col(c).cast("string")


def _ts_text(c: str) -> Column:
    return F.date_format(F.col(c), TS_TEXT)


# The KPI catalog: (layer, label, source column, rendering) in display order.
KPI_CATALOG = (
    ("BRONZE", "Events received", "events_received", "count"),
    ("BRONZE", "Active meters", "active_meters", "count"),
    ("BRONZE", "Stream partitions", "stream_partitions", "count"),
    ("BRONZE", "Latest ingest", "latest_ingest", "instant"),
    ("SILVER", "Validated readings", "validated_readings", "count"),
    ("SILVER", "Meters covered", "meters_covered", "count"),
    ("SILVER", "15-minute intervals", "intervals", "count"),
    ("SILVER", "Average kWh", "avg_kwh", 4),
    ("SILVER", "Maximum kWh", "max_kwh", 4),
    ("SILVER", "Average voltage", "avg_voltage", 2),
    ("SILVER", "Average power factor", "avg_power_factor", 4),
    ("SILVER", "Actual readings", "actual_readings", "count"),
    ("SILVER", "Suspect readings", "suspect_readings", "count"),
    ("SILVER", "Tamper signals", "tamper_signals", "count"),
    ("SILVER", "Outage signals", "outage_signals", "count"),
    ("GOLD", "Latest interval energy kWh", "latest_interval_kwh", 2),
    ("GOLD", "Peak demand kW", "peak_demand_kw", 2),
    ("GOLD", "Feeders covered", "feeders_covered", "count"),
    ("GOLD", "Transformers covered", "transformers_covered", "count"),
    ("GOLD", "Tamper signals", "tamper_signals", "count"),
    ("GOLD", "Outage signals", "outage_signals", "count"),
    ("ML", "Predictions", "predictions", "count"),
    ("ML", "Meters forecast", "meters_forecast", "count"),
    ("ML", "Average forecast kWh", "avg_forecast_kwh", 4),
    ("ML", "Minimum forecast kWh", "min_forecast_kwh", 4),
    ("ML", "Maximum forecast kWh", "max_forecast_kwh", 4),
    ("ML", "Model version", "model_version", "text"),
    ("ML", "First forecast interval", "first_forecast_interval", "instant"),
    ("ML", "Last forecast interval", "last_forecast_interval", "instant"),
)


def _render(col: str, kind) -> Column:
    if kind == "count":
        return _count_text(col)
    if kind == "instant":
        return _ts_text(col)
    if kind == "text":
        return F.col(col)
    return decimal_text(col, kind)


def _unpivot(one_row: DataFrame, layer: str) -> DataFrame:
    """Turn one KPI row into (layer, kpi, value) text rows, in catalog order."""
    entries = [e for e in KPI_CATALOG if e[0] == layer]
    structs = [F.struct(F.lit(layer).alias("layer"), F.lit(label).alias("kpi"),
                        _render(col, kind).alias("value"), F.lit(i).alias("_pos"))
               for i, (_, label, col, kind) in enumerate(entries)]
    return one_row.select(F.inline(F.array(*structs)))


LAYER_ORDER = ("BRONZE", "SILVER", "GOLD", "ML")


def layer_kpis(bronze: DataFrame, silver: DataFrame, intervals: DataFrame,
               predictions: DataFrame, layer: str | None = None) -> DataFrame:
    """The 29-row KPI catalog as text, optionally one layer only."""
    parts = {"BRONZE": lambda: bronze_kpis(bronze), "SILVER": lambda: silver_kpis(silver),
             "GOLD": lambda: gold_kpis(intervals), "ML": lambda: forecast_kpis(predictions)}
    layers = [layer] if layer else list(LAYER_ORDER)
    out = None
    for i, name in enumerate(layers):
        part = _unpivot(parts[name](), name).withColumn("_layer_pos", F.lit(i))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("_layer_pos", "_pos").drop("_layer_pos", "_pos")


def layer_counts(bronze: DataFrame, silver: DataFrame, predictions: DataFrame) -> DataFrame:
    """Row counts of Bronze, Silver and stored predictions as one row."""
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    p = predictions.agg(F.count(F.lit(1)).alias("prediction_rows"))
    return b.select("bronze_rows", F.lit(s.scalar()).alias("silver_rows"),
                    F.lit(p.scalar()).alias("prediction_rows"))


def dashboard_metrics(bronze: DataFrame, silver: DataFrame, intervals: DataFrame,
                      predictions: DataFrame) -> DataFrame:
    """The one-row headline table of the animated dashboard.

    Each layer's KPIs are one-row aggregates joined as scalar subqueries.
    """
    b = bronze_kpis(bronze)
    s = silver_kpis(silver)
    g = gold_kpis(intervals)
    m = forecast_kpis(predictions)

    def pick(df: DataFrame, col: str) -> Column:
        return df.select(col).scalar()

    return b.select(
        F.col("events_received").alias("bronze_events"),
        F.col("active_meters").alias("bronze_active_meters"),
        F.col("latest_ingest").alias("latest_ingested"),
        pick(s, "validated_readings").alias("silver_readings"),
        pick(s, "meters_covered").alias("active_meters"),
        pick(s, "intervals").alias("intervals"),
        pick(g, "peak_demand_kw").alias("peak_kw"),
        pick(m, "model_version").alias("model_version"),
        pick(m, "predictions").alias("prediction_count"),
        pick(m, "avg_forecast_kwh").alias("avg_prediction_kwh"),
    )


CATEGORIES = ("service_point_type", "customer_segment")


def bronze_categories(bronze: DataFrame) -> DataFrame:
    """Messages and distinct keys per service-point type and segment.

    Only the two needed fields are parsed from each raw body.
    """
    raw = bronze.select("stream_key", raw_fields(F.col("raw_value"), CATEGORIES).alias("_raw"))
    return (raw.select("stream_key", *[typed_field(F.col(f"_raw.{c}"), T.StringType()).alias(c) for c in CATEGORIES])
            .groupBy("service_point_type", "customer_segment")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("stream_key").alias("active_meters"))
            .orderBy(F.col("events").desc(), "service_point_type", "customer_segment"))


def dashboard_segments(intervals: DataFrame) -> DataFrame:
    """Segment panel at the newest interval of interval Gold, highest kWh first."""
    return (latest_interval(intervals).groupBy("customer_segment")
            .agg(F.count_distinct("meter_id").alias("meters"),
                 F.sum("consumption_kwh").alias("kwh"),
                 F.max("demand_kw").alias("peak_kw"))
            .orderBy(F.col("kwh").desc(), "customer_segment"))


def latest_summary(silver: DataFrame) -> DataFrame:
    """Headline figures of the newest Silver interval; one row even when empty."""
    c = F.col
    return latest_interval(silver).agg(
        F.max("interval_start_utc").alias("interval_start_utc"),
        F.count_distinct("meter_id").alias("meters"),
        F.count(F.lit(1)).alias("readings"),
        round_half_up(exact_sum("consumption_kwh"), 2).alias("total_kwh"),
        round_half_up(F.max("demand_kw"), 2).alias("peak_kw"),
        _sum_when(c("tamper_flag")).alias("tamper_readings"),
        _sum_when(c("outage_minutes") > 0).alias("outage_readings"),
    )


def consumption_trend(silver: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Fleet energy and peak demand per interval of the trailing window."""
    return (trailing(silver, as_of, hours).groupBy("interval_start_utc")
            .agg(round_half_up(exact_sum("consumption_kwh"), 2).alias("total_kwh"),
                 round_half_up(F.max("demand_kw"), 2).alias("peak_kw"))
            .orderBy("interval_start_utc"))


def segment_breakdown(silver: DataFrame) -> DataFrame:
    """The newest Silver interval by segment; ``meters`` counts rows."""
    return (latest_interval(silver).groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("meters"),
                 round_half_up(exact_sum("consumption_kwh"), 2).alias("total_kwh"),
                 round_half_up(F.max("demand_kw"), 2).alias("peak_kw"))
            .orderBy("customer_segment"))


