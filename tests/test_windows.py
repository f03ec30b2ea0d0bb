"""Windowed usage over batches with differing copies of one event."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kilowave import contract as C
from kilowave.plans.refresh import new_lakehouse
from kilowave.sources.tables import WINDOW_TABLES
from kilowave.streaming import windows as WN
from tests.helpers import UTC, b64, reading
from tests.test_log import MSG_SCHEMA

T0 = dt.datetime(2026, 3, 7, 0, 30, tzinfo=UTC)


def messages(spark, *copies):
    """Messages of (offset, minutes after T0, reading)."""
    return spark.createDataFrame([("0", offset, None, b64(json.dumps(body).encode()), T0 + dt.timedelta(minutes=m))
                                  for offset, m, body in copies], MSG_SCHEMA)


def at(hour, day=6, **more):
    start = dt.datetime(2026, 3, day, hour, tzinfo=UTC)
    return reading(interval_start_utc=start.isoformat(), interval_end_utc=(start + dt.timedelta(minutes=15)).isoformat(), **more)


def usage(lake):
    return {(r["window_start"].day, r["window_start"].hour, r["meter_id"]): (r["consumption_kwh"], r["reading_count"])
            for r in WN.window_usage(lake).collect()}


@pytest.fixture
def lake(spark):
    lake = new_lakehouse(spark, "windows")
    lake.create(WINDOW_TABLES)
    return lake


def test_earliest_copy_counts_within_and_across_batches(spark, lake):
    handle = WN.usage_handler(lake, C.LATE_AFTER_HOURS)
    handle(messages(spark, (5, 20, at(3, event_id="a", consumption_kwh=9.0)), (4, 10, at(3, event_id="a", consumption_kwh=2.0)),
                    (6, 20, at(3, event_id="b", consumption_kwh=1.0))), 0)
    assert usage(lake) == {(6, 3, "MTR-1"): (3.0, 2)}
    later = messages(spark, (9, 40, at(3, event_id="a", consumption_kwh=7.0)))
    handle(later, 1)
    assert usage(lake) == {(6, 3, "MTR-1"): (3.0, 2)}
    # The very first copy arrives last and belongs to another day.
    handle(messages(spark, (1, 0, at(0, day=7, event_id="a", consumption_kwh=4.0))), 2)
    assert usage(lake) == {(6, 3, "MTR-1"): (1.0, 1), (7, 0, "MTR-1"): (4.0, 1)}


def test_late_readings_go_to_quarantine(spark, lake):
    WN.usage_handler(lake, 20)(messages(spark, (1, 0, at(1, event_id="old")), (2, 0, at(23, event_id="new"))), 0)
    assert usage(lake) == {(6, 23, "MTR-1"): (0.5, 1)}
    assert [r["stream_offset"] for r in lake.table("bronze", "meter_reading_quarantine").collect()] == [1]


def test_batch_delivered_again_after_a_stop(spark, lake, monkeypatch):
    handle = WN.usage_handler(lake, C.LATE_AFTER_HOURS)
    handle(messages(spark, (5, 20, at(3, event_id="a"))), 0)
    earlier = messages(spark, (1, 0, at(0, day=7, event_id="a")))
    with monkeypatch.context() as patched:
        patched.setattr(type(lake), "overwrite_partitions", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            handle(earlier, 1)
    handle(earlier, 1)
    assert usage(lake) == {(7, 0, "MTR-1"): (0.5, 1)}


def test_batch_is_read_once(spark, lake):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    batch = messages(spark, (1, 0, at(1, event_id="old")), (2, 0, at(23, event_id="new")))
    WN.usage_handler(lake, 20)(batch.withColumn("msg_value", counted.asNondeterministic()("msg_value")), 0)
    assert usage(lake) == {(6, 23, "MTR-1"): (0.5, 1)}
    assert read.value == 2
