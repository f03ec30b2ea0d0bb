"""KPI, dashboard and stored-forecast jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.operators import forecasts as FC
from kilowave.operators import kpis as K
from kilowave.operators import monitors as M
from kilowave.operators import quality as Q
from kilowave.operators import rollups as R
from kilowave.plans.readings import TRAILING_AS_OF, bronze, checked, silver
from kilowave.session import use_utc
from kilowave.sources.files import read_table

DASHBOARD_VERSION = "gbt-v10"


def publish(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a Gold dashboard table with ``df`` (rows and schema) in a
    fresh lakehouse folder and return the stored rows."""
    from kilowave.sources.tables import Lakehouse
    from kilowave.session import run_root
    root = run_root(spark, "dashboards")
    lake = Lakehouse(spark, "kw_" + root.rsplit("-", 1)[-1], root)
    return lake.replace_table("gold", table, df)


def forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "meter_forecasts")


def bronze_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.bronze_kpis(bronze(spark, source_dir))


def silver_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.silver_kpis(silver(spark, source_dir))


def gold_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.gold_kpis(R.interval_usage(silver(spark, source_dir)))


def forecast_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.forecast_kpis(forecasts(spark, source_dir))


def refresh_layer_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 29-row text KPI catalog of every layer."""
    s = silver(spark, source_dir)
    kpis = K.layer_kpis(bronze(spark, source_dir), s, R.interval_usage(s),
                        forecasts(spark, source_dir))
    order = {(layer, label): i for i, (layer, label, _, _) in enumerate(K.KPI_CATALOG)}
    stored = publish(spark, "layer_kpis", kpis)
    rank = F.create_map(*[x for (layer, label), i in order.items()
                          for x in (F.lit(f"{layer}|{label}"), F.lit(i))])
    return stored.orderBy(rank[F.concat_ws("|", "layer", "kpi")]).select("layer", "kpi", "value")


def layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.layer_counts(bronze(spark, source_dir), silver(spark, source_dir),
                          forecasts(spark, source_dir))


def dashboard_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver(spark, source_dir)
    return publish(spark, "dashboard_metrics",
                   K.dashboard_metrics(bronze(spark, source_dir), s, R.interval_usage(s),
                                       forecasts(spark, source_dir)))


def bronze_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = publish(spark, "dashboard_bronze_categories",
                     K.bronze_categories(bronze(spark, source_dir)))
    return stored.orderBy(F.col("events").desc(), "service_point_type", "customer_segment")


def dashboard_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = publish(spark, "dashboard_segments",
                     K.dashboard_segments(R.interval_usage(silver(spark, source_dir))))
    return stored.orderBy(F.col("kwh").desc(), "customer_segment")


def latest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.latest_summary(silver(spark, source_dir))


def consumption_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.consumption_trend(silver(spark, source_dir), TRAILING_AS_OF)


def segment_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.segment_breakdown(silver(spark, source_dir))


def quarantine_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    b = bronze(spark, source_dir)
    return M.quarantine_rate(b, Q.quarantine_rows(checked(spark, source_dir)))


def dashboard_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, "dashboard_predictions",
                   FC.dashboard_predictions(forecasts(spark, source_dir), DASHBOARD_VERSION))


def recent_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.recent_predictions(forecasts(spark, source_dir), 25)


def top_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.top_forecasts(forecasts(spark, source_dir), 100)


def preview_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.preview_forecasts(forecasts(spark, source_dir), 100)


def persistence_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persistence baseline forecasts, upserted into the predictions table
    on (model version, meter, interval); returns that version's rows."""
    from kilowave.operators.features import usable_readings
    from kilowave.plans.refresh import new_lakehouse
    baseline = FC.persistence_forecasts(usable_readings(silver(spark, source_dir)))
    lake = new_lakehouse(spark, "baseline")
    lake.upsert("ml", "meter_predictions", baseline, list(FC.PREDICTION_KEYS))
    return (lake.table("ml", "meter_predictions")
            .where(F.col("model_version") == FC.PERSISTENCE_VERSION)
            .select(*FC.PREDICTION_COLUMNS))


def forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    return FC.forecast_error(forecasts(spark, source_dir), silver(spark, source_dir), 1.5)


# Reference SQL (DuckDB, input tables as views) for the stored-forecast views.
FORECAST_KPIS_SQL = """
SELECT count(*) AS predictions, count(DISTINCT meter_id) AS meters_forecast,
       round(avg(prediction_kwh), 4) AS avg_forecast_kwh,
       round(min(prediction_kwh), 4) AS min_forecast_kwh,
       round(max(prediction_kwh), 4) AS max_forecast_kwh,
       max(model_version) AS model_version,
       min(interval_start_utc) AS first_forecast_interval,
       max(interval_start_utc) AS last_forecast_interval
FROM meter_forecasts
"""

TOP_FORECASTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY prediction_kwh DESC, model_version, meter_id,
                                        interval_start_utc, scored_at) AS INTEGER) AS rank,
       model_version, meter_id, interval_start_utc, prediction_kwh, scored_at
FROM meter_forecasts
ORDER BY rank
LIMIT 100
"""

PREVIEW_FORECASTS_SQL = """
SELECT meter_id, model_version, interval_start_utc, prediction_kwh, scored_at
FROM meter_forecasts
ORDER BY meter_id, model_version, interval_start_utc, scored_at, prediction_kwh
LIMIT 100
"""

RECENT_PREDICTIONS_SQL = """
SELECT model_version, meter_id, interval_start_utc, round(prediction_kwh, 4) AS prediction_kwh,
       scored_at
FROM meter_forecasts
ORDER BY scored_at DESC, model_version, meter_id, interval_start_utc, prediction_kwh DESC
LIMIT 25
"""

DASHBOARD_PREDICTIONS_SQL = """
SELECT meter_id, prediction_kwh, interval_start_utc
FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id
                               ORDER BY interval_start_utc DESC, scored_at DESC,
                                        prediction_kwh DESC) AS rn
  FROM meter_forecasts
  WHERE model_version = 'gbt-v10')
WHERE rn = 1
"""
