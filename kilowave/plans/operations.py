"""Jobs that keep a filled lakehouse current: dashboards, scoring, and the run that
takes new messages through every layer.

They read the stored layer tables, never the message log, and only the dates that
a figure needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowave.operators import features as FT
from kilowave.operators import forecaster as M
from kilowave.operators import forecasts as FC
from kilowave.operators import kpis as K
from kilowave.operators.dimensions import latest_reading_per_meter
from kilowave.plans.refresh import BRONZE_KEYS, refine
from kilowave.sources import log as L
from kilowave.sources.tables import Lakehouse

PREDICTIONS = ("ml", "meter_predictions")
KPI_TABLE = "layer_kpis"
DASHBOARD_VERSION = "gbt-v10"
CANDIDATE_VERSION = "candidate-v1"


def newest_day(lake: Lakehouse, layer: str, table: str) -> DataFrame:
    """The rows of a table's newest date; the catalog tells which one that is."""
    partitions = lake.spark.sql(f"SHOW PARTITIONS {lake.name(layer, table)}").collect()
    newest = max((r[0].split("=", 1)[1] for r in partitions), default=None)
    return lake.table(layer, table).where(F.col("reading_date") == F.lit(newest).cast("date"))


def dashboard_tables(lake: Lakehouse, version: str = DASHBOARD_VERSION) -> dict[str, DataFrame]:
    """The five dashboard tables as the stored layers give them."""
    bronze, silver = lake.table("bronze", "meter_reading"), lake.table("silver", "interval_reading")
    newest, predictions = newest_day(lake, "gold", "meter_interval_usage"), lake.table(*PREDICTIONS)
    return {
        KPI_TABLE: K.layer_kpis(bronze, silver, newest, predictions),
        "dashboard_metrics": K.dashboard_metrics(bronze, silver, newest, predictions),
        "dashboard_bronze_categories": K.bronze_categories(bronze),
        "dashboard_segments": K.dashboard_segments(newest),
        "dashboard_predictions": FC.dashboard_predictions(predictions, version),
    }


def refresh_dashboards(lake: Lakehouse) -> DataFrame:
    """Overwrite the dashboard tables and return the KPIs with their previous
    values, NULL on the first run."""
    name = lake.name("gold", KPI_TABLE)
    known = lake.spark.catalog.tableExists(name)
    before = [tuple(r) for r in lake.spark.table(name).select("layer", "kpi", "value").collect()] if known else []
    for table, rows in dashboard_tables(lake).items():
        lake.replace_table("gold", table, rows)
    previous = lake.spark.createDataFrame(before, "layer string, kpi string, previous_value string")
    return (lake.spark.table(name).join(F.broadcast(previous), ["layer", "kpi"], "left")  # one row per KPI
            .select("layer", "kpi", "value", "previous_value"))


def score(lake: Lakehouse, model_path: str, version: str) -> DataFrame:
    """Forecast every eligible meter's next interval from stored Silver with a
    saved model, and upsert the forecasts.  Returns them."""
    usable = FT.usable_readings(lake.table("silver", "interval_reading"))
    forecasts = M.score(M.load_model(model_path), FT.scoring_features(usable), version)
    forecasts = forecasts.select(*FC.PREDICTION_COLUMNS).checkpoint()
    lake.upsert(*PREDICTIONS, forecasts, list(FC.PREDICTION_KEYS), affected=[version])
    return forecasts


def score_into_predictions(lake: Lakehouse, model_path: str, version: str = DASHBOARD_VERSION) -> DataFrame:
    """``score``, reported over the whole predictions table: whether this run wrote
    a row, and what was forecast under its key before."""
    keys = list(FC.PREDICTION_KEYS)
    before = (lake.table(*PREDICTIONS).where(F.col("model_version") == version)
              .select(*keys, F.col("prediction_kwh").alias("previous_kwh")).checkpoint())
    written = score(lake, model_path, version).select(*keys, F.lit(True).alias("scored"))
    after = lake.table(*PREDICTIONS).select(*FC.PREDICTION_COLUMNS)
    others = after.where(F.col("model_version") != version).select(
        "*", F.lit(False).alias("scored"), F.col("prediction_kwh").alias("previous_kwh"))
    own = after.where(F.col("model_version") == version).join(written, keys, "left").join(before, keys, "left")
    return others.unionByName(own.select(*FC.PREDICTION_COLUMNS, F.coalesce("scored", F.lit(False)).alias("scored"),
                                         "previous_kwh"))


def process_messages(lake: Lakehouse, messages: DataFrame, model_path: str,
                     version: str = CANDIDATE_VERSION) -> DataFrame:
    """Take new messages through the lakehouse in one run: land and refine them,
    score the next interval, refresh the dashboards.  Returns each meter's newest
    reading with the forecast for the interval after its history, if it has one.

    A second run with the same messages changes nothing but run times.
    """
    landed = L.land_bronze(messages).checkpoint()
    lake.insert_if_absent("bronze", "meter_reading", landed, BRONZE_KEYS, near=L.same_range(messages))
    refine(lake, landed, full=False)
    forecasts = score(lake, model_path, version)
    refresh_dashboards(lake)
    return (latest_reading_per_meter(lake.table("silver", "interval_reading"))
            .select("meter_id", F.col("interval_start_utc").alias("last_interval_utc"), F.col("consumption_kwh").alias("last_kwh"))
            .join(forecasts.select("meter_id", F.col("interval_start_utc").alias("forecast_interval_utc"),
                                   F.col("prediction_kwh").alias("forecast_kwh")), "meter_id", "left"))
