"""Whole-table invariants over the sf0.01 fixture."""

from pyspark.sql import functions as F

from kilowave.operators import features as FT
from kilowave.operators import forecaster as M
from kilowave.plans import readings as P
from kilowave.plans import refresh as RF


def test_every_bronze_row_is_accounted_for(spark, sf001):
    rows = P.bronze_reconciliation(spark, sf001).collect()
    assert rows and all(r.balanced for r in rows)
    assert sum(r.bronze_rows for r in rows) == P.land_bronze(spark, sf001).count()


def test_energy_agrees_across_layers(spark, sf001):
    rows = P.energy_reconciliation(spark, sf001).collect()
    assert rows and all(r.agree for r in rows)


def test_scheduled_refresh_equals_batch_silver(spark, sf001):
    stored = RF.refine_silver_gold(spark, sf001)
    batch = P.silver_readings(spark, sf001)
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


def test_incremental_gold_equals_full_refresh(spark, sf001):
    keys = ["reading_date", "service_point_id", "region_code", "feeder_id", "transformer_id"]
    inc = RF.incremental_gold_refresh(spark, sf001).alias("i")
    full = P.daily_usage(spark, sf001).alias("f")
    joined = inc.join(full, [inc[k].eqNullSafe(full[k]) for k in keys], "full_outer")
    diff = joined.where(
        F.col("i.total_kwh").isNull() | F.col("f.total_kwh").isNull()
        | (F.abs(F.col("i.total_kwh") - F.col("f.total_kwh")) > 1e-9)
        | (F.col("i.interval_count") != F.col("f.interval_count")))
    assert diff.count() == 0
    assert inc.count() == full.count()


def test_forecaster_beats_mean_predictor(spark, sf001):
    usable = FT.usable_readings(P.silver(spark, sf001))
    feats = FT.training_features(usable)
    train, test, cut = M.time_split(feats)
    assert train.count() > 0 and test.count() > 0
    model = M.train_forecaster(train, iterations=10, depth=4)
    m = M.holdout_metrics(model, train, test).first()
    assert m.mae < m.baseline_mae and m.mae <= m.rmse
