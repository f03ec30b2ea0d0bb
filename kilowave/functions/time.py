"""UTC calendar and interval-grid expressions.

They work on epoch microseconds, so they give UTC results whatever the
session time zone is, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowave.contract import INTERVAL_SECONDS

_MICROS = 1_000_000
_DAY_SECONDS = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def align_interval(ts, seconds: int = INTERVAL_SECONDS, completed: bool = False) -> Column:
    """Floor an instant to the UTC interval grid.

    With ``completed`` the instant first steps back one interval, giving the
    interval that a reading stamped at its end closes.
    """
    micros = F.unix_micros(_col(ts))
    step = F.lit(seconds * _MICROS).cast("bigint")
    if completed:
        micros = micros - step
    floored = F.floor(micros / step).cast("bigint") * step
    return F.timestamp_micros(floored)


def forecast_slot(ts, seconds: int = INTERVAL_SECONDS) -> Column:
    """The interval after ``ts``: ``ts`` plus one interval."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _DAY_SECONDS).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    secs = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(secs, F.lit(_DAY_SECONDS)) / 3600).cast("int")


def day_of_week(ts) -> Column:
    """Day of week in UTC, 1 for Sunday to 7 for Saturday.

    1970-01-01 was a Thursday (day 5), hence the offset of 4.
    """
    days = F.floor(F.unix_seconds(_col(ts)) / _DAY_SECONDS)
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")


def is_weekend(ts) -> Column:
    """1 on Sunday or Saturday (UTC), else 0."""
    return F.when(day_of_week(ts).isin(1, 7), 1).otherwise(0).cast("int")


def tariff_band(ts) -> Column:
    """Time-of-use band of an interval start.

    UTC hours 17-21 are PEAK, 7-16 SHOULDER and the rest OFF_PEAK.
    """
    hour = utc_hour(ts)
    return (F.when(hour.between(17, 21), F.lit("PEAK"))
            .when(hour.between(7, 16), F.lit("SHOULDER"))
            .when(hour.isNotNull(), F.lit("OFF_PEAK")))


def iso_utc_text(ts, fraction: bool = False) -> Column:
    """ISO-8601 text of an instant with an explicit ``+00:00`` offset.

    The caller's session must use UTC (see ``session.use_utc``).
    """
    pattern = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" if fraction else "yyyy-MM-dd'T'HH:mm:ss"
    return F.concat(F.date_format(_col(ts), pattern), F.lit("+00:00"))
