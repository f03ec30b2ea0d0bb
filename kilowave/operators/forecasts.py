"""Stored forecasts: dashboard views, the persistence baseline and error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.functions.enrich import clamp_forecast
from kilowave.functions.numeric import round_half_up
from kilowave.functions.time import forecast_slot, utc_date

PREDICTION_COLUMNS = ("model_version", "meter_id", "interval_start_utc", "prediction_kwh",
                      "scored_at")
PREDICTION_KEYS = ("model_version", "meter_id", "interval_start_utc")
PERSISTENCE_VERSION = "persistence-v1"


def dashboard_predictions(predictions: DataFrame, version: str) -> DataFrame:
    """Each meter's newest forecast of one model version."""
    newest = F.max_by(F.struct("prediction_kwh", "interval_start_utc"),
                      F.struct("interval_start_utc", "scored_at", "prediction_kwh"))
    return (predictions.where(F.col("model_version") == version)
            .groupBy("meter_id").agg(newest.alias("p"))
            .select("meter_id", "p.prediction_kwh", "p.interval_start_utc"))


def recent_predictions(predictions: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` most recently scored forecasts, kWh at 4 decimals (top-k)."""
    order = [F.col("scored_at").desc(), "model_version", "meter_id", "interval_start_utc",
             F.col("prediction_kwh").desc()]
    return (predictions.orderBy(*order).limit(n)
            .select("model_version", "meter_id", "interval_start_utc",
                    round_half_up("prediction_kwh", 4).alias("prediction_kwh"), "scored_at"))


def top_forecasts(predictions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest forecasts ranked from 1; limit first, then rank."""
    order = [F.col("prediction_kwh").desc(), F.col("model_version"), F.col("meter_id"),
             F.col("interval_start_utc"), F.col("scored_at")]
    top = predictions.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), *PREDICTION_COLUMNS).orderBy("rank")


def preview_forecasts(predictions: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` forecasts in meter order (code-point text order)."""
    order = ["meter_id", "model_version", "interval_start_utc", "scored_at", "prediction_kwh"]
    return (predictions.orderBy(*order).limit(n)
            .select("meter_id", "model_version", "interval_start_utc", "prediction_kwh",
                    "scored_at"))


def persistence_forecasts(usable: DataFrame, version: str = PERSISTENCE_VERSION) -> DataFrame:
    """Each usable reading's kWh as the forecast of the meter's next interval.

    Among readings of one meter and start the greatest event id wins.
    """
    pick = F.max_by(F.struct("consumption_kwh", "interval_end_utc"), F.col("event_id"))
    return (usable.where(F.col("meter_id").isNotNull())
            .groupBy("meter_id", "interval_start_utc").agg(pick.alias("r"))
            .select(F.lit(version).alias("model_version"), "meter_id",
                    forecast_slot("interval_start_utc").alias("interval_start_utc"),
                    clamp_forecast(F.col("r.consumption_kwh")).alias("prediction_kwh"),
                    F.col("r.interval_end_utc").alias("scored_at")))


def latest_stored(predictions: DataFrame) -> DataFrame:
    """One forecast per key: the latest ``scored_at``, then the larger value."""
    pick = F.max_by(F.struct("prediction_kwh", "scored_at"),
                    F.struct("scored_at", "prediction_kwh"))
    return (predictions.groupBy(*PREDICTION_KEYS).agg(pick.alias("p"))
            .select(*PREDICTION_KEYS, "p.prediction_kwh", "p.scored_at"))


def compare_versions(candidate: DataFrame, predictions: DataFrame, mean_target: float) -> DataFrame:
    """A new model beside every stored version, on the readings both forecast.

    ``candidate`` holds the new model's ``prediction`` and the true
    ``target_next_kwh`` per meter and interval start.  Versions without a common
    reading give no row; ``mean_mae`` is the error of always saying ``mean_target``.
    """
    new = candidate.select("meter_id", forecast_slot("interval_start_utc").alias("interval_start_utc"),
                           clamp_forecast(F.col("prediction")).alias("candidate_kwh"), "target_next_kwh")
    pairs = latest_stored(predictions).join(new, ["meter_id", "interval_start_utc"])
    stored, fresh = (F.col(c) - F.col("target_next_kwh") for c in ("prediction_kwh", "candidate_kwh"))
    return (pairs.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.abs(stored)).alias("stored_mae"), F.sqrt(F.avg(stored * stored)).alias("stored_rmse"),
                 F.avg(F.abs(fresh)).alias("candidate_mae"), F.sqrt(F.avg(fresh * fresh)).alias("candidate_rmse"),
                 F.avg(F.abs(F.col("target_next_kwh") - F.lit(mean_target))).alias("mean_mae"))
            .withColumn("candidate_better", F.col("candidate_mae") < F.col("stored_mae")))


def forecast_error(predictions: DataFrame, silver: DataFrame,
                   drift_factor: float = 1.5) -> DataFrame:
    """MAE, RMSE and bias per model version and UTC day, with drift flags.

    Actuals are summed per meter and interval before the equi-join, and the
    previous day's error comes from a join on the shifted date, so a missing
    day never compares against an older one.
    """
    actual = (silver.groupBy("meter_id", "interval_start_utc")
              .agg(F.sum("consumption_kwh").alias("actual")))
    pairs = latest_stored(predictions).join(actual, ["meter_id", "interval_start_utc"])
    err = F.col("prediction_kwh") - F.col("actual")
    daily = (pairs.groupBy("model_version",
                           utc_date(F.col("interval_start_utc")).alias("forecast_date"))
             .agg(F.count(F.lit(1)).alias("pairs"),
                  F.avg(F.abs(err)).alias("mae"),
                  F.sqrt(F.avg(err * err)).alias("rmse"),
                  F.avg(err).alias("bias")))
    prev = daily.select(F.col("model_version").alias("_v"),
                        F.date_add("forecast_date", 1).alias("_d"),
                        F.col("mae").alias("_prev_mae"))
    joined = daily.join(prev, (daily["model_version"] == prev["_v"])
                        & (daily["forecast_date"] == prev["_d"]), "left")
    drift: Column = F.coalesce(F.col("mae") > F.lit(drift_factor) * F.col("_prev_mae"),
                               F.lit(False))
    return joined.select("model_version", "forecast_date", "pairs", "mae", "rmse", "bias",
                         drift.alias("drift"))
