"""Column functions: pure Spark expressions usable in any select or filter."""

from kilowave.functions.enrich import clamp_forecast, derive_current, derive_device_events
from kilowave.functions.ids import stable_event_id
from kilowave.functions.numeric import decimal_text, exact_avg, exact_sum, round_half_up
from kilowave.functions.time import (
    align_interval,
    day_of_week,
    forecast_slot,
    is_weekend,
    iso_utc_text,
    tariff_band,
    utc_date,
    utc_hour,
)

__all__ = [
    "align_interval", "clamp_forecast", "day_of_week", "decimal_text",
    "derive_current", "derive_device_events", "exact_avg", "exact_sum",
    "forecast_slot",
    "is_weekend", "iso_utc_text", "round_half_up", "stable_event_id",
    "tariff_band", "utc_date", "utc_hour",
]
