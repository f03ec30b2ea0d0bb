import datetime as dt
import uuid


from kilowave.functions import (align_interval, day_of_week, derive_current,
                                derive_device_events, exact_avg, exact_sum, stable_event_id,
                                tariff_band)
from tests.helpers import UTC


def test_tariff_band(spark):
    times = ["06:45", "07:00", "16:45", "17:00", "21:45", "22:00"]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(f"2026-03-06T{t}:00+00:00"),)
                                for t in times], "ts timestamp")
    got = [r[0] for r in df.select(tariff_band("ts")).collect()]
    assert got == ["OFF_PEAK", "SHOULDER", "SHOULDER", "PEAK", "PEAK", "OFF_PEAK"]


def test_align_completed_interval(spark):
    reads = [dt.datetime(2026, 3, 6, 0, 15, 2, tzinfo=UTC), dt.datetime(2026, 3, 6, 0, 14, 58, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in reads], "ts timestamp")
    got = [r[0] for r in df.select(align_interval("ts", completed=True)).collect()]
    assert got == [dt.datetime(2026, 3, 6, 0, 0), dt.datetime(2026, 3, 5, 23, 45)]


def test_day_of_week_sunday_is_one(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 23, 59, tzinfo=UTC),),
                                (dt.datetime(2026, 3, 7, 0, 0, tzinfo=UTC),)], "ts timestamp")
    assert [r[0] for r in df.select(day_of_week("ts")).collect()] == [1, 7]


def test_stable_event_id_matches_python_uuid5(spark):
    ns = "6f1c2d3e-4b5a-5c6d-8e7f-0a1b2c3d4e5f"
    start = dt.datetime(2026, 3, 7, 2, 30, tzinfo=UTC)
    df = spark.createDataFrame([("MTR-00000002", start), ("Zähler ", start), (None, start)],
                               "m string, ts timestamp")
    got = [r[0] for r in df.select(stable_event_id("m", "ts", ns)).collect()]
    want = [str(uuid.uuid5(uuid.UUID(ns), f"{m}|2026-03-07T02:30:00+00:00"))
            for m in ("MTR-00000002", "Zähler ")]
    assert got == want + [None]


def test_device_events_and_current(spark):
    df = spark.createDataFrame([(15, True, 2.0, 230.0, 0.95), (0, None, 1.0, 0.0, 0.9),
                                (None, False, None, 230.0, 1.0)],
                               "o int, t boolean, kw double, v double, pf double")
    out = df.select(derive_device_events("o", "t").alias("e"),
                    derive_current("kw", "v", "pf").alias("a")).collect()
    assert [r.e for r in out] == [["OUTAGE_RESTORED", "TAMPER_ALERT"], [], []]
    assert out[0].a == round(2000 / 230 / 0.95, 3) and out[1].a is None and out[2].a is None


def test_sums_and_means_count_every_value(spark):
    cases = {"a": [0.1, 0.2], "b": [1e30, 1.0], "c": [float("inf"), 1.0], "d": [float("nan"), 1.0], "e": [None, 3.0]}
    df = spark.createDataFrame([(k, v) for k, vs in cases.items() for v in vs], "k string, v double")
    got = {r["k"]: (r["s"], r["m"]) for r in df.groupBy("k").agg(
        exact_sum("v").alias("s"), exact_avg("v").alias("m")).collect()}
    assert got["a"] == (0.3, 0.15) and got["b"] == (1e30, 5e29) and got["e"] == (3.0, 3.0)
    assert got["c"] == (float("inf"), float("inf")) and got["d"][0] != got["d"][0]
