import datetime as dt


from kilowave import contract as C
from kilowave.operators import dimensions as D
from kilowave.operators import features as FT
from kilowave.operators import kpis as K
from kilowave.operators import quality as Q
from kilowave.operators import rollups as R
from tests.helpers import bronze_rows, reading


def silver_of(spark, bodies):
    return Q.silver_readings(Q.check_bronze(bronze_rows(spark, bodies)))


def test_daily_outage_minutes_and_shoulder(spark):
    bodies = [reading(event_id="a", outage_minutes=5, tariff_code="PEAK", consumption_kwh=1.0),
              reading(event_id="b", interval_start_utc="2026-03-06T09:00:00+00:00",
                      interval_end_utc="2026-03-06T09:15:00+00:00", tariff_code="SHOULDER",
                      consumption_kwh=2.0)]
    daily = R.daily_usage(R.interval_usage(silver_of(spark, bodies))).collect()
    assert len(daily) == 1
    d = daily[0]
    assert (d.total_kwh, d.peak_kwh, d.off_peak_kwh, d.outage_minutes) == (3.0, 1.0, 0.0, 15)


def test_device_moves_meter_keeps_later(spark):
    bodies = [reading(event_id="a", meter_id="M1"),
              reading(event_id="b", meter_id="M2", interval_start_utc="2026-03-06T00:15:00+00:00",
                      interval_end_utc="2026-03-06T00:30:00+00:00")]
    rows = D.device_dimension(silver_of(spark, bodies)).collect()
    assert len(rows) == 1 and rows[0].meter_id == "M2" and rows[0].last_event_id == "b"
    assert rows[0].first_seen_at == dt.datetime(2026, 3, 6, 0, 0)


def test_device_events_null_empty_and_repeated(spark):
    bodies = [reading(event_id="a", device_events=None), reading(event_id="b", device_events=[]),
              reading(event_id="c", device_events=["TAMPER_ALERT", "TAMPER_ALERT", None])]
    rows = D.device_events(silver_of(spark, bodies)).collect()
    assert [(r.event_id, r.device_event_type) for r in rows] == [("c", "TAMPER_ALERT")]


def test_kpi_catalog_on_empty_input(spark):
    empty_bronze = bronze_rows(spark, []).limit(0)
    silver = Q.silver_readings(Q.check_bronze(empty_bronze))
    preds = spark.createDataFrame([], "model_version string, meter_id string, "
                                      "interval_start_utc timestamp, prediction_kwh double, "
                                      "scored_at timestamp")
    rows = K.layer_kpis(empty_bronze, silver, R.interval_usage(silver), preds).collect()
    assert len(rows) == 29
    values = {(r.layer, r.kpi): r.value for r in rows}
    assert values[("BRONZE", "Events received")] == "0"
    assert values[("SILVER", "Average kWh")] is None
    assert values[("SILVER", "Suspect readings")] is None
    assert values[("ML", "Model version")] is None


def test_kpi_text_formats(spark):
    bodies = [reading(event_id="a", consumption_kwh=1.005), reading(event_id="b", consumption_kwh=2.0)]
    silver = silver_of(spark, bodies)
    rows = K.layer_kpis(bronze_rows(spark, bodies), silver, R.interval_usage(silver),
                        spark.createDataFrame([("v10", "M", dt.datetime(2026, 3, 6), 12345678.9,
                                                dt.datetime(2026, 3, 6))],
                                              "model_version string, meter_id string, "
                                              "interval_start_utc timestamp, prediction_kwh double, "
                                              "scored_at timestamp"),
                        layer=None).collect()
    v = {(r.layer, r.kpi): r.value for r in rows}
    assert v[("SILVER", "Average kWh")] == "1.5025"
    assert v[("GOLD", "Latest interval energy kWh")] == "3.01"
    assert v[("ML", "Maximum forecast kWh")] == "12345678.9000"
    assert v[("ML", "First forecast interval")] == "2026-03-06 00:00:00.000000"


def test_latest_summary_empty(spark):
    empty = Q.silver_readings(Q.check_bronze(bronze_rows(spark, []).limit(0)))
    row = K.latest_summary(empty).collect()[0]
    assert row.interval_start_utc is None and row.readings == 0 and row.total_kwh is None


def _meter_series(n, meter="M1"):
    out = []
    base = dt.datetime(2026, 3, 1)
    for i in range(n):
        s = base + dt.timedelta(minutes=15 * i)
        e = s + dt.timedelta(minutes=15)
        out.append(reading(event_id=f"{meter}-{i:04d}", meter_id=meter,
                           interval_start_utc=s.isoformat() + "Z",
                           interval_end_utc=e.isoformat() + "Z", consumption_kwh=float(i)))
    return out


def test_training_needs_98_rows(spark):
    silver = silver_of(spark, _meter_series(97, "A") + _meter_series(98, "B"))
    feats = FT.training_features(FT.usable_readings(silver)).collect()
    assert [(r.meter_id, r.lag_96_kwh, r.target_next_kwh) for r in feats] == [("B", 0.0, 97.0)]
    assert feats[0].rolling_4_kwh == (92 + 93 + 94 + 95) / 4


def test_scoring_skips_incomplete_newest_row(spark):
    series_a = _meter_series(97, "A")
    series_b = _meter_series(97, "B")
    series_b[-1]["temperature_c"] = None
    scoring = FT.scoring_features(FT.usable_readings(silver_of(spark, series_a + series_b)))
    assert [r.meter_id for r in scoring.collect()] == ["A"]
    assert set(scoring.columns) >= set(C.READING_COLUMNS) & set(scoring.columns)
