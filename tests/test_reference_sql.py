"""Compare queries with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from kilowave.plans import alerts, dashboards, head_end, offsets
from tests.helpers import normalise

TABLES = ("meter_forecasts", "bus_events", "bus_subscriptions", "consumer_commits",
          "head_end_reads")

CASES = {
    "latest_offsets": (offsets.latest_offsets, offsets.LATEST_OFFSETS_SQL),
    "forecast_kpis": (dashboards.forecast_kpis, dashboards.FORECAST_KPIS_SQL),
    "top_forecasts": (dashboards.top_forecasts, dashboards.TOP_FORECASTS_SQL),
    "preview_forecasts": (dashboards.preview_forecasts, dashboards.PREVIEW_FORECASTS_SQL),
    "recent_predictions": (dashboards.recent_predictions, dashboards.RECENT_PREDICTIONS_SQL),
    "dashboard_predictions": (dashboards.dashboard_predictions,
                              dashboards.DASHBOARD_PREDICTIONS_SQL),
    "align_intervals": (head_end.align_intervals, head_end.ALIGN_INTERVALS_SQL),
    "tariff_band": (head_end.tariff_band, head_end.TARIFF_BAND_SQL),
    "derive_device_events": (head_end.derive_device_events, head_end.DERIVE_DEVICE_EVENTS_SQL),
    "route_topics": (alerts.route_topics, alerts.ROUTE_TOPICS_SQL),
    "delivery_counts": (alerts.delivery_counts, alerts.DELIVERY_COUNTS_SQL),
    "subscriber_delivery_totals": (alerts.subscriber_delivery_totals,
                                   alerts.SUBSCRIBER_DELIVERY_TOTALS_SQL),
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = os.path.join(data_root, folder)
    got = normalise(job(spark, path).collect(), digits=4)
    want = normalise(duck(path, sql), digits=4)
    assert got == want
