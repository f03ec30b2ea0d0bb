"""A batch that stops between two writes and is delivered again."""

import json

import pytest

from kilowave.operators import quality as Q
from kilowave.plans import forecasting, refresh
from kilowave.plans.refresh import new_lakehouse
from kilowave.sources.tables import Lakehouse
from kilowave.streaming import refine as streaming_refine
from kilowave.streaming.refine import refine_handler
from tests.helpers import UTC, b64, bronze_rows, normalise, reading
from tests.test_log import MSG_SCHEMA, T0

TABLES = [("bronze", "meter_reading"), ("bronze", "meter_reading_quarantine"), ("silver", "interval_reading"),
          ("silver", "device"), ("silver", "device_event"), ("gold", "meter_interval_usage"),
          ("gold", "service_point_daily_usage")]
RUN_TIMES = ("refreshed_at", "updated_at", "quarantined_at")


def contents(lake):
    return {t: normalise(lake.table(*t).drop(*RUN_TIMES).collect()) for t in TABLES}


@pytest.fixture(scope="module")
def batch(spark):
    bodies = [reading(event_id="a", device_events=["TAMPER"]), reading(event_id="b", meter_id="MTR-2"), {"x": 1}]
    return spark.createDataFrame([("0", k, None, b64(json.dumps(b).encode()), T0.astimezone(UTC))
                                  for k, b in enumerate(bodies)], MSG_SCHEMA)


@pytest.fixture(scope="module")
def expected(spark, batch):
    lake = new_lakehouse(spark, "whole")
    refine_handler(lake, "g")(batch, 0)
    found = contents(lake)
    assert all(found.values())
    return found


@pytest.mark.parametrize("writes", [1, 3, 6])
def test_redelivered_batch_completes_every_layer(spark, batch, expected, monkeypatch, writes):
    lake, left = new_lakehouse(spark, "stopped"), [writes]
    with monkeypatch.context() as patched:
        for name in ("append", "_insert_overwrite"):
            def write(self, *args, original=getattr(Lakehouse, name)):
                if not left[0]:
                    raise ConnectionError("stopped between two writes")
                left[0] -= 1
                original(self, *args)
            patched.setattr(Lakehouse, name, write)
        with pytest.raises(ConnectionError):
            refine_handler(lake, "g")(batch, 0)
    refine_handler(lake, "g")(batch, 0)
    assert contents(lake) == expected


def test_refresh_reads_a_batch_that_is_decoded_already(spark, batch, monkeypatch):
    refined = []
    monkeypatch.setattr(streaming_refine, "refine", lambda lake, rows, **_: refined.append(rows))
    refine_handler(new_lakehouse(spark, "decoded"), "g")(batch, 0)
    plan = refined[0]._jdf.queryExecution().toString()
    assert refined[0].count() == 3 and "unbase64" not in plan and "Aggregate" not in plan


def test_stored_refresh_looks_dates_up_for_rows_computed_once(spark, batch, monkeypatch):
    looked_up, original = [], Lakehouse.partitions_of

    def partitions_of(self, layer, table, rows, keys):
        looked_up.append(rows._jdf.queryExecution().toString())
        return original(self, layer, table, rows, keys)
    monkeypatch.setattr(Lakehouse, "partitions_of", partitions_of)
    report = {r.table_name: r for r in refresh.refresh_stored(new_lakehouse(spark, "looked-up"), batch).collect()}
    assert report["silver.interval_reading"].rows_added == 2
    assert len(looked_up) == 2 and not any("Window" in plan for plan in looked_up)


def moved(event, day, meter="MTR-1", **more):
    start = f"2026-03-0{day}T00:00:00+00:00"
    return reading(event_id=event, meter_id=meter, interval_start_utc=start, interval_end_utc=start.replace("00:00:", "00:15:", 1), **more)


def test_correction_to_another_date_survives_a_stop_before_gold(spark, monkeypatch):
    def messages(first_offset, *bodies):
        return spark.createDataFrame([("0", first_offset + k, None, b64(json.dumps(b).encode()), T0.astimezone(UTC))
                                      for k, b in enumerate(bodies)], MSG_SCHEMA)

    first = messages(0, moved("a", 5, device_id="DEV-9"), moved("b", 6))
    second = messages(10, moved("a", 4))  # another date and device
    lake, straight = new_lakehouse(spark, "moved"), new_lakehouse(spark, "straight")
    refine_handler(lake, "g")(first, 0)
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "finish_refresh", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refine_handler(lake, "g")(second, 1)
    refine_handler(lake, "g")(second, 1)
    refine_handler(straight, "g")(first.union(second), 0)
    got, want = contents(lake), contents(straight)
    assert got == want and len(got["silver", "device"]) == 1
    assert lake.count("silver", "pending_refresh") == 0


def test_merge_looks_events_up_instead_of_scanning_silver(spark, monkeypatch):
    lake = new_lakehouse(spark, "lookup")
    rows = Q.silver_readings(Q.check_bronze(bronze_rows(spark, [moved("a", 5), moved("b", 6)])))
    lake.upsert("silver", "interval_reading", rows, ["event_id"])
    read, table = [], Lakehouse.table
    monkeypatch.setattr(Lakehouse, "table", lambda self, *name: read.append(name) or table(self, *name))
    later = Q.silver_readings(Q.check_bronze(bronze_rows(spark, [moved("a", 4)], start_offset=9)))
    assert {d.day for d in lake.partitions_of("silver", "interval_reading", later, ["event_id"])} == {4, 5}
    assert read == [("silver", "event_location")]


def test_replayed_messages_are_not_late_again(spark):
    lake = new_lakehouse(spark, "replayed")
    rows = bronze_rows(spark, [moved("old", 1), moved("new", 6)])
    lake.insert_if_absent("bronze", "meter_reading", rows, refresh.BRONZE_KEYS)
    refresh.refine(lake, late_after_hours=48)
    assert lake.count("bronze", "meter_reading_quarantine") == 1
    assert refresh.replay(lake, [Q.LATE_ARRIVAL]) == 1 and refresh.replay(lake, [Q.LATE_ARRIVAL]) == 0
    refresh.refine(lake, late_after_hours=48)
    assert lake.count("bronze", "meter_reading_quarantine") == 0
    assert {r["event_id"] for r in lake.table("silver", "interval_reading").collect()} == {"old", "new"}


def test_scoring_needs_a_model(spark):
    with pytest.raises(ValueError, match="saved model"):
        forecasting.score_next_interval(spark, "nowhere", None)
