"""Business rules that enrich raw meter reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowave.functions.numeric import round_half_up


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_device_events(outage_minutes, tamper_flag) -> Column:
    """``OUTAGE_RESTORED`` after an outage, then ``TAMPER_ALERT`` when flagged.

    NULL inputs count as no event; the result is empty, never NULL.
    """
    return F.array_compact(F.array(
        F.when(_col(outage_minutes) > 0, F.lit("OUTAGE_RESTORED")),
        F.when(_col(tamper_flag), F.lit("TAMPER_ALERT")),
    ))


def derive_current(kw, voltage_v, power_factor) -> Column:
    """Line current in amperes: kW x 1000 / volts / power factor, 3 decimals.

    NULL when any input is NULL or the voltage or power factor is 0.
    """
    kw, v, pf = _col(kw), _col(voltage_v), _col(power_factor)
    amps = F.when((v != 0) & (pf != 0), kw * 1000.0 / v / pf)
    return round_half_up(amps, 3)


def clamp_forecast(x) -> Column:
    """A forecast never below zero."""
    return F.greatest(_col(x), F.lit(0.0))
