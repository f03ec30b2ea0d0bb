"""The fleet-wide next-interval kWh forecaster (Spark ML).

One gradient-boosted tree ensemble is trained for all meters on the feature
table, split in time at the approximate 80th percentile of interval start.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowave.functions.enrich import clamp_forecast
from kilowave.functions.time import forecast_slot
from kilowave.operators.features import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS

GBT_ITERATIONS = 75
GBT_DEPTH = 6
SEED = 42
SPLIT_QUANTILE = 0.8
SPLIT_ACCURACY = 10_000


class EmptyInputError(ValueError):
    """Raised when a training or scoring step has no rows to work on."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when ``df`` is empty (one row is enough to pass)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty")
    return df


def split_point(features: DataFrame, q: float = SPLIT_QUANTILE,
                accuracy: int = SPLIT_ACCURACY) -> DataFrame:
    """One row: the approximate ``q`` quantile of interval start in epoch
    seconds, and the row counts below it (train) and at or above it (test).

    The quantile is a mergeable sketch (``percentile_approx``), so the cut is
    found in one distributed pass with rank error at most n / accuracy.
    """
    e = F.unix_seconds("interval_start_utc")
    cutoff = features.agg(F.percentile_approx(e, q, accuracy).alias("c")).scalar()
    return features.agg(
        cutoff.cast("bigint").alias("cutoff_epoch"),
        F.count(F.when(e < cutoff, 1)).alias("train_rows"),
        F.count(F.when(e >= cutoff, 1)).alias("test_rows"),
    )


def time_split(features: DataFrame, q: float = SPLIT_QUANTILE,
               accuracy: int = SPLIT_ACCURACY) -> tuple[DataFrame, DataFrame, int]:
    """Train (before the cut) and test (at or after it) sets and the cut."""
    row = split_point(features, q, accuracy).first()
    if row is None or row.cutoff_epoch is None:
        raise EmptyInputError("feature table is empty")
    if row.train_rows == 0 or row.test_rows == 0:
        raise EmptyInputError("time split left one side empty")
    e = F.unix_seconds("interval_start_utc")
    return features.where(e < row.cutoff_epoch), features.where(e >= row.cutoff_epoch), \
        row.cutoff_epoch


def feature_stages() -> list:
    """Index the two codes (unseen values kept) and assemble the 13 inputs."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL_INPUTS]
    assembler = VectorAssembler(
        inputCols=list(NUMERIC_INPUTS) + [f"{c}_idx" for c in CATEGORICAL_INPUTS],
        outputCol="features")
    return [*indexers, assembler]


def train_forecaster(train: DataFrame, iterations: int = GBT_ITERATIONS,
                     depth: int = GBT_DEPTH, seed: int = SEED) -> PipelineModel:
    """Fit the pipeline; the training set is persisted across boosting passes."""
    gbt = GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                       maxIter=iterations, maxDepth=depth, seed=seed)
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[*feature_stages(), gbt]).fit(cached)
    finally:
        cached.unpersist()


def holdout_metrics(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows, MAE, RMSE of unclamped predictions, and the MAE of always
    predicting the train mean, in one aggregate."""
    mean = train.agg(F.avg(LABEL)).scalar()
    scored = model.transform(test)
    err = F.col("prediction") - F.col(LABEL)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(F.col(LABEL) - mean)).alias("baseline_mae"),
    )


def backtest(features: DataFrame, parallelism: int = 4) -> DataFrame:
    """The forecaster's error on each date, trained anew on all dates before it.

    ``features`` also hold ``consumption_kwh``, the forecast of the persistence
    baseline.  A date's result is one row; ``parallelism`` models train at once.
    """
    err = F.col("consumption_kwh") - F.col(LABEL)

    def test(date: dt.date) -> tuple:
        train, held_out = features.where(F.col("reading_date") < date), features.where(F.col("reading_date") == date)
        model = holdout_metrics(train_forecaster(train), train, held_out).first()
        baseline = held_out.agg(F.avg(F.abs(err)), F.sqrt(F.avg(err * err))).first()
        return (date, train.count(), model.test_rows, model.mae, model.rmse, *baseline, model.baseline_mae)

    dates = sorted(r[0] for r in features.select("reading_date").distinct().collect())
    with ThreadPoolExecutor(parallelism) as pool:
        rows = list(pool.map(inheritable_thread_target(features.sparkSession)(test), dates[1:]))
    return features.sparkSession.createDataFrame(
        rows, "reading_date date, train_rows bigint, test_rows bigint, model_mae double, model_rmse double, "
              "persistence_mae double, persistence_rmse double, mean_mae double")


def run_id(now: dt.datetime | None = None) -> str:
    """UTC run id such as ``20260309T000000Z``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def save_model(model: PipelineModel, root: str, rid: str) -> str:
    path = f"{root.rstrip('/')}/{rid}"
    model.write().save(path)
    return path


def load_model(path: str | None) -> PipelineModel:
    if not path:
        raise ValueError("a model path is required for scoring")
    return PipelineModel.load(path)


def score(model: PipelineModel, scoring: DataFrame, version: str) -> DataFrame:
    """Forecast each meter's next interval, clamped at zero."""
    return (model.transform(scoring)
            .select(F.lit(version).alias("model_version"), "meter_id",
                    forecast_slot("interval_start_utc").alias("interval_start_utc"),
                    clamp_forecast(F.col("prediction")).alias("prediction_kwh"),
                    F.current_timestamp().alias("scored_at")))
