"""Small helpers for building Bronze rows and comparing results in tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

UTC = dt.timezone.utc


def reading(**overrides) -> dict:
    """A valid contract reading (made up for the tests), with overrides."""
    body = {
        "schema_version": "2.0", "event_id": "ev-1", "event_type": "INTERVAL_READING",
        "event_ts_utc": "2026-03-06T00:15:05+00:00", "meter_id": "MTR-1", "device_id": "DEV-1",
        "service_point_id": "SP-1", "service_point_type": "ELECTRIC",
        "interval_start_utc": "2026-03-06T00:00:00+00:00",
        "interval_end_utc": "2026-03-06T00:15:00+00:00", "interval_minutes": 15,
        "consumption_kwh": 0.5, "demand_kw": 2.0, "voltage_v": 230.0, "current_a": 9.1,
        "power_factor": 0.95, "frequency_hz": 50.0, "temperature_c": 10.0, "humidity_pct": 50.0,
        "quality_code": "ACTUAL", "tariff_code": "OFF_PEAK", "meter_status": "ACTIVE",
        "firmware_version": "1.0.0", "region_code": "RG-1", "feeder_id": "FDR-1",
        "transformer_id": "TRF-1", "customer_segment": "RESIDENTIAL", "outage_minutes": 0,
        "tamper_flag": False, "measurement_events": [], "device_events": [],
    }
    body.update(overrides)
    return {k: v for k, v in body.items() if v is not _DROP}


_DROP = object()
DROP = _DROP


def bronze_rows(spark, bodies, start_offset=0, partition="0",
                ingested_at=dt.datetime(2026, 3, 6, 0, 16, tzinfo=UTC)):
    """Bronze DataFrame from bodies (dicts are JSON-encoded, text is kept)."""
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, (str, type(None))) else json.dumps(body)
        raw = None if text is None else text.encode()
        rows.append((partition, start_offset + i, "MTR-1", text, raw, ingested_at, text))
    return spark.createDataFrame(
        rows, "stream_partition string, stream_offset bigint, stream_key string, "
              "raw_value string, raw_bytes binary, ingested_at timestamp, payload_json string")


def b64(data: bytes | None) -> str | None:
    return None if data is None else base64.b64encode(data).decode()


def as_naive_utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 6):
    """Rows as sortable tuples: UTC-naive instants, rounded floats, tuples for lists."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            v = as_naive_utc(v)
            if isinstance(v, float):
                v = round(v, digits)
            if isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
