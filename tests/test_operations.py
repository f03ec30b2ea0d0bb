"""Jobs over a filled lakehouse; the model is a stand-in that forecasts 0.25 kWh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kilowave.plans import operations, refresh
from tests.helpers import UTC, bronze_rows, reading


@pytest.fixture
def lake(spark, monkeypatch):
    lake = refresh.new_lakehouse(spark, "operations")
    rows = bronze_rows(spark, [reading(event_id="a"), reading(event_id="b", meter_id="MTR-2"), "{broken"])
    lake.insert_if_absent("bronze", "meter_reading", rows, refresh.BRONZE_KEYS)
    refresh.refine(lake)
    at = dt.datetime(2026, 3, 6, 0, 15, tzinfo=UTC)
    lake.append(*operations.PREDICTIONS, spark.createDataFrame(
        [("MTR-1", at, 9.0, at, "gbt-v10"), ("MTR-9", at, 3.0, at, "gbt-v10"), ("MTR-1", at, 5.0, at, "old")],
        "meter_id string, interval_start_utc timestamp, prediction_kwh double, scored_at timestamp, model_version string"))
    monkeypatch.setattr(operations.M, "load_model", lambda path: path)
    monkeypatch.setattr(operations.FT, "scoring_features", lambda usable: usable)
    monkeypatch.setattr(operations.M, "score", lambda model, rows, version: rows.select(
        F.lit(version).alias("model_version"), "meter_id", F.col("interval_end_utc").alias("interval_start_utc"),
        F.lit(0.25).alias("prediction_kwh"), F.current_timestamp().alias("scored_at")))
    return lake


def test_dashboards_show_previous_values(spark, lake):
    assert {r["previous_value"] for r in operations.refresh_dashboards(lake).collect()} == {None}
    more = bronze_rows(spark, [reading(event_id="c", meter_id="MTR-3")], start_offset=10)
    lake.insert_if_absent("bronze", "meter_reading", more, refresh.BRONZE_KEYS)
    refresh.refine(lake, more, full=False)
    kpis = {(r["layer"], r["kpi"]): (r["previous_value"], r["value"]) for r in operations.refresh_dashboards(lake).collect()}
    assert len(kpis) == 29
    assert kpis["BRONZE", "Events received"] == ("3", "4") and kpis["SILVER", "Meters covered"] == ("2", "3")
    again = operations.refresh_dashboards(lake).collect()
    assert all(r["value"] == r["previous_value"] == kpis[r["layer"], r["kpi"]][1] for r in again)


def test_scoring_replaces_only_its_own_keys(lake):
    for previous in (9.0, 0.25):
        rows = {(r["model_version"], r["meter_id"]): (r["prediction_kwh"], r["scored"], r["previous_kwh"])
                for r in operations.score_into_predictions(lake, "model").collect()}
        assert rows == {("gbt-v10", "MTR-1"): (0.25, True, previous), ("gbt-v10", "MTR-9"): (3.0, False, 3.0),
                        ("gbt-v10", "MTR-2"): (0.25, True, None if previous == 9.0 else 0.25), ("old", "MTR-1"): (5.0, False, 5.0)}
