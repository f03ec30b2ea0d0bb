"""Customer reports and message traces on hand-built readings."""

import datetime as dt
import statistics

from kilowave.operators import customers as CU
from kilowave.operators import quality as Q
from kilowave.operators.meters import fill_missing_intervals
from kilowave.operators.quantiles import group_quantiles
from kilowave.operators.trace import trace_messages
from tests.helpers import UTC, bronze_rows, reading


def test_quantiles_equal_sorting(spark):
    groups = {"a": [5.0, 1.0, 3.0, 3.0], None: [2.0], "b": [float(k) for k in range(60)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {r["g"]: (r["p50"], r["p95"], r["m"]) for r in group_quantiles(rows, ["g"], "v", {"p50": 50, "p95": 95}, "m").collect()}
    assert got == {g: (sorted(v)[(len(v) + 1) // 2 - 1], sorted(v)[-(-95 * len(v) // 100) - 1], statistics.median(v))
                   for g, v in groups.items()}


def checked(spark):
    return Q.check_bronze(bronze_rows(spark, [
        reading(event_id="a", consumption_kwh=1.0, tariff_code="PEAK"), reading(event_id="a", consumption_kwh=2.0, tariff_code="PEAK"),
        reading(event_id="b", consumption_kwh=4.0), reading(event_id="c", service_point_id="SP-2", consumption_kwh=9.0),
        reading(event_id="d", service_point_id="SP-3", customer_segment=None, region_code=None), "{broken"]))


def test_freshness_counts_first_deliveries(spark):
    rows = {r["region_code"]: r for r in CU.data_freshness(checked(spark)).collect()}
    assert {k: r["readings"] for k, r in rows.items()} == {"RG-1": 3, None: 1}
    assert all(r["median_delay_s"] == r["p95_delay_s"] == r["max_delay_s"] == 60 for r in rows.values())


def test_benchmark_and_profiles(spark):
    silver = Q.silver_readings(checked(spark))
    rows = {r["service_point_id"]: r for r in CU.customer_benchmark(silver).collect()}
    first = rows["SP-1"]
    assert (first["total_kwh"], first["mean_load_kw"], first["peak_share"]) == (6.0, 12.0, 2 / 6)
    assert (first["segment_points"], first["segment_load_kw"], first["segment_peak_share"]) == (2, 24.0, 2 / 15)
    assert rows["SP-3"]["customer_segment"] is None and rows["SP-3"]["segment_points"] == 1
    profile = {r["customer_segment"]: r for r in CU.segment_load_profiles(silver).collect()}
    assert (profile["RESIDENTIAL"]["readings"], profile["RESIDENTIAL"]["median_load_kw"]) == (3, 16.0)
    assert all(r["day_share"] == 1 and r["hour"] == 0 for r in profile.values())


def test_every_message_is_traced(spark):
    at = dt.datetime(2026, 3, 6, 0, 15, tzinfo=UTC)
    forecasts = spark.createDataFrame([("v", "MTR-1", at, 0.7, at), ("w", "MTR-1", at, 0.1, at)],
                                      "model_version string, meter_id string, interval_start_utc timestamp, "
                                      "prediction_kwh double, scored_at timestamp")
    rows = {r["stream_offset"]: r for r in trace_messages(checked(spark), forecasts, "v").collect()}
    assert [rows[k]["outcome"] for k in range(6)] == ["SUPERSEDED", *["SILVER"] * 4, "QUARANTINED"]
    assert rows[0]["silver_offset"] == 1 and rows[5]["event_id"] is None and rows[5]["validation_reason"]
    assert rows[0]["interval_kwh"] == 2.0 and rows[2]["daily_kwh"] == 6.0 and rows[4]["forecast_kwh"] == 0.7


def test_missing_intervals_are_estimated(spark):
    """Compared with trying every filled slot."""
    day, filled = 96, {0: 1.0, 1: 2.0, 4: 3.0, 97: 5.0, 98: 6.0, 290: 7.0}
    start = dt.datetime(2026, 3, 6)
    rows = [("m", start + dt.timedelta(minutes=15 * s), kwh / 2) for s, kwh in filled.items() for _ in range(2)]
    got = fill_missing_intervals(spark.createDataFrame(rows, "meter_id string, interval_start_utc timestamp, consumption_kwh double"))
    found = {round((r["slot_start_utc"] - start).total_seconds() / 900): (r["consumption_kwh"], r["estimated"]) for r in got.collect()}
    for slot in range(291):
        same = [s for s in filled if (s - slot) % day == 0] or filled
        assert found.pop(slot) == (filled[min(same, key=lambda s: (abs(s - slot), s))], slot not in filled), slot
    assert not found
