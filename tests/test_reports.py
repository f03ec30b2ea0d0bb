import datetime as dt

import pytest

from kilowave.operators import features as FT
from kilowave.operators import meters as MT
from kilowave.operators import network as N
from kilowave.operators import quality as Q
from tests.helpers import bronze_rows, reading

DAY = dt.datetime(2026, 3, 6)


def at(minutes: int, **fields) -> dict:
    """A reading that starts so many minutes into the day."""
    start = DAY + dt.timedelta(minutes=minutes)
    end = start + dt.timedelta(minutes=15)
    return reading(**{"event_id": f"{fields.get('meter_id', 'MTR-1')}@{minutes:05d}",
                      "interval_start_utc": start.isoformat() + "Z",
                      "interval_end_utc": end.isoformat() + "Z"} | fields)


def silver_of(spark, bodies):
    return Q.silver_readings(Q.check_bronze(bronze_rows(spark, bodies)))


def test_gaps_are_listed_oldest_first(spark):
    silver = silver_of(spark, [at(0), at(15), at(15, event_id="again"), at(60), at(90), at(0, meter_id="M2")])
    one, two = sorted(MT.meter_gap_report(silver).collect(), key=lambda r: r.meter_id, reverse=True)
    assert (one.expected_intervals, one.present_intervals, one.missing_intervals) == (7, 4, 3)
    assert [tuple(g) for g in one.gaps] == [(DAY + dt.timedelta(minutes=30), 2), (DAY + dt.timedelta(minutes=75), 1)]
    assert (two.completeness, two.gaps, two.first_slot_utc) == (1.0, [], DAY)


def test_watchlist_compares_with_the_day_before(spark):
    day = 24 * 60
    silver = silver_of(spark, [
        at(0, consumption_kwh=0.7), at(day, consumption_kwh=2.1),  # exactly three times
        at(15, consumption_kwh=0.0), at(day + 15, consumption_kwh=0.1),
        at(30, consumption_kwh=3.0), at(day + 30, consumption_kwh=0.9, service_point_id=None),
        at(0, meter_id="quiet", tamper_flag=None, quality_code="ACTUAL"),
        at(0, meter_id="both", tamper_flag=True, quality_code="SUSPECT")])
    rows = {r.meter_id: r for r in MT.revenue_watchlist(silver).collect()}
    assert set(rows) == {"MTR-1", "both"}
    assert (rows["MTR-1"].unusual_readings, rows["MTR-1"].service_point_id) == (2, None)
    assert rows["MTR-1"].last_signal_utc == DAY + dt.timedelta(minutes=day + 30)
    assert (rows["both"].tamper_readings, rows["both"].suspect_readings, rows["both"].readings) == (1, 1, 1)


def test_peaks_add_meters_and_take_the_earliest_tie(spark):
    silver = silver_of(spark, [
        at(0, consumption_kwh=0.1), at(0, consumption_kwh=0.2, meter_id="M2", transformer_id=None),
        at(15, consumption_kwh=0.3), at(30, consumption_kwh=0.1)])
    rows = {r.asset_type: r for r in N.network_peaks(silver).collect()}
    feeder, transformer = rows["FEEDER"], rows["TRANSFORMER"]
    assert (feeder.peak_interval_utc, feeder.peak_load_kw, feeder.peak_meters) == (DAY, 1.2, 2)
    assert feeder.total_kwh == pytest.approx(0.7) and feeder.mean_load_kw == pytest.approx(2.8 / 3)
    assert transformer.peak_interval_utc == DAY + dt.timedelta(minutes=15)


def test_triage_counts_each_point_once(spark):
    silver = silver_of(spark, [
        at(0, service_point_id="old", outage_minutes=15),  # exactly 24 hours before the newest
        at(24 * 60, service_point_id="fine", meter_id="M2"),
        at(23 * 60 + 45, service_point_id="bad", meter_id="M3", outage_minutes=7, meter_status="FAULT"),
        at(24 * 60, service_point_id="fine-too", meter_id="M4", transformer_id=None, meter_status=None)])
    row, = N.outage_triage(silver).collect()
    assert tuple(row) == ("TRF-1", 3, 2, 1, 7, 1, 1)


def test_triage_computes_the_readings_once(spark):
    triage = N.outage_triage(silver_of(spark, [at(0, outage_minutes=5)]))
    assert triage.count() == 1 and "Window" not in triage._jdf.queryExecution().toString()


def test_capacity_forecast_looks_only_back(spark):
    silver = silver_of(spark, [at(0, consumption_kwh=1.0), at(0, consumption_kwh=2.0, meter_id="M2"),
                               at(30, consumption_kwh=9.0)])
    times = [DAY + dt.timedelta(minutes=m) for m in (0, 30)]
    forecasts = spark.createDataFrame(
        [("v", m, t, kwh, t) for t in times for m, kwh in (("MTR-1", 2.0), ("M2", 1.5), ("lost", 4.0))],
        "model_version string, meter_id string, interval_start_utc timestamp, prediction_kwh double, scored_at timestamp")
    rows = {(r.feeder_id, r.interval_start_utc): tuple(r)[3:] for r in
            N.feeder_capacity_forecast(forecasts, silver).collect()}
    assert rows == {("FDR-1", times[0]): (2, 3.5, None, False), ("FDR-1", times[1]): (2, 3.5, 3.0, True),
                    (None, times[0]): (1, 4.0, None, False), (None, times[1]): (1, 4.0, None, False)}


def test_time_lags_equal_row_lags_without_gaps(spark):
    bodies = [at(15 * i, consumption_kwh=float(i % 7)) for i in range(100)]
    usable = FT.usable_readings(silver_of(spark, bodies))
    rows = FT.training_features(usable)
    assert rows.count() == 3 and rows.exceptAll(FT.time_lag_features(usable)).isEmpty()
    gap = FT.time_lag_features(usable.where("event_id != 'MTR-1@00015'")).collect()
    assert len(gap) == 2  # the reading a day after the missing one has no lag


def test_value_that_is_not_text_is_null_in_text_fields(spark):
    row, = Q.parse_readings(bronze_rows(spark, [reading(
        meter_id=123, interval_start_utc=5, device_id=None, demand_kw=float("nan"))])).collect()
    assert (row.meter_id, row.interval_start_utc, row.device_id) == (None, None, None)
    assert row.event_id == "ev-1" and row.demand_kw != row.demand_kw
