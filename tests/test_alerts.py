"""Device alerts over several batches, and a new model beside stored ones."""

import datetime as dt
import json

from kilowave.operators.forecasts import compare_versions
from kilowave.plans.refresh import new_lakehouse
from kilowave.sources.tables import ALERT_TABLES
from kilowave.streaming import alerts as AL
from tests.helpers import UTC, b64, reading
from tests.test_log import MSG_SCHEMA

T0 = dt.datetime(2026, 3, 7, 0, 30, tzinfo=UTC)


def messages(spark, *rows):
    return spark.createDataFrame([("0", offset, None, b64(json.dumps(body).encode()), T0 + dt.timedelta(minutes=m))
                                  for offset, m, body in rows], MSG_SCHEMA)


def test_each_alert_reaches_active_subscriptions_once(spark):
    lake = new_lakehouse(spark, "alerts")
    lake.create(ALERT_TABLES)
    handle = AL.alert_handler(lake)
    tamper = reading(event_id="a", device_events=["TAMPER_ALERT", None, "TAMPER_ALERT", "LOW_BATTERY"])
    batch = messages(spark, (5, 20, tamper), (6, 21, reading(event_id="b", device_events=["OUTAGE_RESTORED"])),
                     (7, 22, reading(event_id="c", meter_id=None, device_events=["TAMPER_ALERT"])))
    handle(batch, 0)
    handle(batch, 0)  # delivered again
    # An earlier copy arrives last; a correction without the event withdraws nothing.
    handle(messages(spark, (1, 10, tamper | {"meter_id": "MTR-9"}), (8, 40, reading(event_id="b"))), 1)
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    subscriptions = spark.createDataFrame([
        ("ops", "alert.*", minute(0), None), ("fraud", "alert.tamper", minute(15), None),
        ("grid", "alert.outage.*", minute(0), minute(21))],
        "subscriber string, pattern string, subscribed_at timestamp, unsubscribed_at timestamp")
    rows = AL.alert_deliveries(lake, subscriptions).collect()
    assert sorted((r.event_id, r.device_event_type, r.subscriber, r.topic, r.meter_id) for r in rows) == [
        ("a", "LOW_BATTERY", "ops", "alert.device", "MTR-9"), ("a", "TAMPER_ALERT", "ops", "alert.tamper", "MTR-9"),
        ("b", "OUTAGE_RESTORED", "ops", "alert.outage.restored", "MTR-1")]


def test_alerts_are_found_without_shuffling_messages(spark):
    batch = messages(spark, (5, 20, reading(event_id="a", device_events=["TAMPER_ALERT", "LOW_BATTERY"])),
                     (6, 21, reading(event_id="b")), (7, 22, reading(event_id="c", device_events=None)))
    raised = AL.raised_alerts(batch)
    assert "Exchange" not in raised._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.event_id, r.device_event_type) for r in raised.collect()) == [
        ("a", "LOW_BATTERY"), ("a", "TAMPER_ALERT")]


def test_versions_are_compared_on_common_readings(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    candidate = spark.createDataFrame([("m", at(0), -1.0, 1.0), ("m", at(15), 2.0, 4.0), ("n", at(0), 5.0, 5.0)],
                                      "meter_id string, interval_start_utc timestamp, prediction double, target_next_kwh double")
    stored = spark.createDataFrame([("v1", "m", at(15), 9.0, at(1)), ("v1", "m", at(15), 4.0, at(2)),
                                    ("v1", "m", at(30), 4.0, at(2)), ("v2", "m", at(15), 1.5, at(2)),
                                    ("v3", "m", at(0), 1.0, at(2))],
                                   "model_version string, meter_id string, interval_start_utc timestamp, "
                                   "prediction_kwh double, scored_at timestamp")
    rows = {r.model_version: r for r in compare_versions(candidate, stored, 2.0).collect()}
    assert {v: (r.pairs, r.stored_mae, r.candidate_mae, r.mean_mae, r.candidate_better) for v, r in rows.items()} == {
        "v1": (2, 1.5, 1.5, 1.5, False), "v2": (1, 0.5, 1.0, 1.0, False)}
    assert rows["v1"].candidate_rmse == 2.5 ** 0.5 and rows["v1"].stored_rmse == 4.5 ** 0.5
