"""The interval-reading contract, version 2.0: one object that every parser,
validator and writer derives its schema and checks from."""

from __future__ import annotations

from pyspark.sql import types as T

SCHEMA_VERSION = "2.0"
EVENT_TYPE = "INTERVAL_READING"
SERVICE_POINT_TYPE = "ELECTRIC"
INTERVAL_MINUTES = 15
INTERVAL_SECONDS = INTERVAL_MINUTES * 60
LATE_AFTER_HOURS = 48

# Allowed codes of the enumerated fields, as the contract spells them.
QUALITY_CODES = ("ACTUAL", "ESTIMATED", "SUBSTITUTED", "SUSPECT")
TARIFF_CODES = ("OFF_PEAK", "SHOULDER", "PEAK")
METER_STATUSES = ("ACTIVE", "INACTIVE", "FAULT")
CUSTOMER_SEGMENTS = ("RESIDENTIAL", "SMALL_BUSINESS", "INDUSTRIAL")

_S, _TS, _I, _D, _B = (T.StringType(), T.TimestampType(), T.IntegerType(),
                       T.DoubleType(), T.BooleanType())
_A = T.ArrayType(T.StringType())

# The 31 reading fields in contract order with their Spark types.
READING_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("schema_version", _S), ("event_id", _S), ("event_type", _S),
    ("event_ts_utc", _TS), ("meter_id", _S), ("device_id", _S),
    ("service_point_id", _S), ("service_point_type", _S),
    ("interval_start_utc", _TS), ("interval_end_utc", _TS),
    ("interval_minutes", _I), ("consumption_kwh", _D), ("demand_kw", _D),
    ("voltage_v", _D), ("current_a", _D), ("power_factor", _D),
    ("frequency_hz", _D), ("temperature_c", _D), ("humidity_pct", _D),
    ("quality_code", _S), ("tariff_code", _S), ("meter_status", _S),
    ("firmware_version", _S), ("region_code", _S), ("feeder_id", _S),
    ("transformer_id", _S), ("customer_segment", _S), ("outage_minutes", _I),
    ("tamper_flag", _B), ("measurement_events", _A), ("device_events", _A),
)
READING_COLUMNS = tuple(name for name, _ in READING_FIELDS)
READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_FIELDS])

# Fields the contract requires to be present and non-null.
CONTRACT_REQUIRED = (
    "schema_version", "event_id", "event_type", "event_ts_utc", "meter_id",
    "device_id", "service_point_id", "interval_start_utc", "interval_end_utc",
    "interval_minutes", "consumption_kwh", "demand_kw", "quality_code",
    "tariff_code", "meter_status", "region_code", "feeder_id", "transformer_id",
    "customer_segment",
)
# The subset the nine pipeline rules insist on (rule 3).
RULE_REQUIRED = ("event_id", "meter_id", "interval_start_utc", "consumption_kwh", "demand_kw")

CONTRACT_CONSTANTS = {
    "schema_version": SCHEMA_VERSION,
    "event_type": EVENT_TYPE,
    "service_point_type": SERVICE_POINT_TYPE,
}
CONTRACT_ENUMS = {
    "quality_code": QUALITY_CODES,
    "tariff_code": TARIFF_CODES,
    "meter_status": METER_STATUSES,
    "customer_segment": CUSTOMER_SEGMENTS,
}
# Inclusive numeric bounds (None is open).
CONTRACT_BOUNDS = {
    "consumption_kwh": (0.0, None),
    "demand_kw": (0.0, None),
    "current_a": (0.0, None),
    "outage_minutes": (0, None),
    "power_factor": (-1.0, 1.0),
    "humidity_pct": (0.0, 100.0),
}
# Rule 6 upper bound of a plausible 15-minute consumption.
MAX_INTERVAL_KWH = 1000.0

# Bronze, Silver lineage and derived columns, in table order.
BRONZE_COLUMNS = ("stream_partition", "stream_offset", "stream_key", "raw_value",
                  "raw_bytes", "ingested_at", "payload_json")
SILVER_LINEAGE = ("stream_partition", "stream_offset", "stream_key", "ingested_at")
SILVER_COLUMNS = READING_COLUMNS + SILVER_LINEAGE + ("reading_date", "is_actual")
