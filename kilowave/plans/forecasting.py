"""Forecasting jobs: features, split, training, evaluation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.operators import features as FT
from kilowave.operators import forecaster as M
from kilowave.operators.forecasts import PREDICTION_COLUMNS, PREDICTION_KEYS, compare_versions
from kilowave.operators.quality import check_bronze, silver_readings
from kilowave.plans.readings import messages, silver
from kilowave.plans.refresh import new_lakehouse
from kilowave.session import checkpoint_root
from kilowave.sources.files import read_table
from kilowave.sources.log import land_bronze
from kilowave.sources.tables import Lakehouse

CANDIDATE_VERSION = "candidate-v1"


def _usable(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.usable_readings(silver(spark, source_dir))


def _stored_features(lake: Lakehouse, features: DataFrame) -> DataFrame:
    lake.overwrite("ml", "meter_features", features)
    return M.require_rows(lake.table("ml", "meter_features"), "feature table").select(*FT.FEATURE_COLUMNS)


def training_features(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Overwrite the 17-column training table; an empty one fails the job."""
    return _stored_features(lake or new_lakehouse(spark, "features"),
                            FT.training_features(_usable(spark, source_dir)))


def time_lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table with lags by the clock; an empty one fails the job."""
    return _stored_features(new_lakehouse(spark, "time-lags"), FT.time_lag_features(_usable(spark, source_dir)))


def forecast_backtest(spark: SparkSession, source_dir: str, log: str = "archived_messages") -> DataFrame:
    """Day-by-day error of the forecaster and of persistence over a log."""
    checkpoint_root(spark)
    usable = FT.usable_readings(silver(spark, source_dir, log))
    return M.backtest(FT.training_features(usable, keep=["consumption_kwh"]).checkpoint())


def time_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut epoch and train/test sizes; fails when a side would be empty."""
    out = M.split_point(FT.training_features(_usable(spark, source_dir)))
    bad = (F.col("train_rows") == 0) | (F.col("test_rows") == 0)
    return out.select(
        F.when(bad, F.raise_error(F.lit("time split left one side empty")))
        .otherwise(F.col("cutoff_epoch")).cast("bigint").alias("cutoff_epoch"),
        "train_rows", "test_rows")


def fit(lake: Lakehouse, usable: DataFrame):
    """Write the feature table, split it, train, and save the model.

    Returns (run id, model path, model, train, test).
    """
    train, test, _ = M.time_split(_stored_features(lake, FT.training_features(usable)))
    model = M.train_forecaster(train)
    rid = M.run_id()
    path = M.save_model(model, f"{lake.root}/models", rid)
    return rid, path, model, train, test


def train_forecaster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, evaluate and save the forecaster; one row of run facts."""
    lake = new_lakehouse(spark, "train")
    rid, path, model, train, test = fit(lake, _usable(spark, source_dir))
    metrics = M.holdout_metrics(model, train, test).first()
    n_train = train.count()
    return spark.createDataFrame(
        [(rid, path, n_train, metrics.test_rows, metrics.mae, metrics.rmse)],
        "run_id string, model_path string, train_rows bigint, test_rows bigint, "
        "mae double, rmse double")


def forecast_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out MAE and RMSE of a freshly trained model, with the baseline."""
    lake = new_lakehouse(spark, "holdout")
    _, path, _, train, test = fit(lake, _usable(spark, source_dir))
    model = M.load_model(path)
    return M.holdout_metrics(model, train, test)


def scoring_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.scoring_features(_usable(spark, source_dir))


def score_next_interval(spark: SparkSession, source_dir: str, model_path: str | None) -> DataFrame:
    """Score every eligible meter with a saved model and upsert forecasts.

    The scored version is ``candidate-v1``.  Without a model path the job
    fails before it reads anything.
    """
    if not model_path:
        raise ValueError("scoring needs the path of a saved model")
    lake = new_lakehouse(spark, "score")
    usable = _usable(spark, source_dir)
    model = M.load_model(model_path)
    forecasts = M.score(model, FT.scoring_features(usable), CANDIDATE_VERSION)
    lake.upsert("ml", "meter_predictions", forecasts, list(PREDICTION_KEYS))
    return (lake.table("ml", "meter_predictions")
            .where(F.col("model_version") == CANDIDATE_VERSION).select(*PREDICTION_COLUMNS))


def promotion_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a model on all days but the newest, and compare it on that day with
    every stored version.

    The model is saved under its run id; nothing is promoted.  Both logs count, a
    position that is in both once.
    """
    lake = new_lakehouse(spark, "promotion")
    log = messages(spark, source_dir).unionByName(messages(spark, source_dir, "archived_messages"))
    usable = FT.usable_readings(silver_readings(check_bronze(land_bronze(log))))
    features = _stored_features(lake, FT.time_lag_features(usable))
    newest = features.agg(F.max("reading_date")).first()[0]
    train, test = features.where(F.col("reading_date") < newest), features.where(F.col("reading_date") == newest)
    model = M.train_forecaster(M.require_rows(train, "training period"))
    path = M.save_model(model, f"{lake.root}/models", M.run_id())
    mean_target = train.agg(F.avg(M.LABEL)).first()[0]
    return compare_versions(M.load_model(path).transform(test), read_table(spark, source_dir, "meter_forecasts"),
                            mean_target)
