"""Forecast features: usable readings, lags, rolling means and calendar.

Offsets count rows per meter after filtering, so a gap shifts the "one day ago"
lag; ``time_lag_features`` measures them in time instead.  Either way the window
is one shuffle on ``meter_id`` with every lag, lead and rolling mean evaluated
in the same sorted pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.contract import INTERVAL_SECONDS
from kilowave.functions.time import day_of_week, is_weekend, utc_hour

LAGS = (1, 4, 96)
ROLLING_ROWS = 4
FEATURE_COLUMNS = ("meter_id", "interval_start_utc", "reading_date", "target_next_kwh",
                   "lag_1_kwh", "lag_4_kwh", "lag_96_kwh", "rolling_4_kwh", "hour",
                   "day_of_week", "is_weekend", "temperature_c", "humidity_pct", "voltage_v",
                   "demand_kw", "tariff_code", "customer_segment")
SCORING_COLUMNS = tuple(c for c in FEATURE_COLUMNS if c not in ("reading_date", "target_next_kwh"))
# Model inputs in order; the two codes are indexed before assembly.
NUMERIC_INPUTS = ("lag_1_kwh", "lag_4_kwh", "lag_96_kwh", "rolling_4_kwh", "hour",
                  "day_of_week", "is_weekend", "temperature_c", "humidity_pct", "voltage_v",
                  "demand_kw")
CATEGORICAL_INPUTS = ("tariff_code", "customer_segment")
LABEL = "target_next_kwh"


def usable_readings(silver: DataFrame) -> DataFrame:
    """Readings fit for forecasting: actual quality from active meters."""
    return silver.where((F.col("quality_code") == "ACTUAL") & (F.col("meter_status") == "ACTIVE"))


def _meter_window():
    return Window.partitionBy("meter_id").orderBy("interval_start_utc", "event_id")


def with_history(usable: DataFrame, target: bool = True) -> DataFrame:
    """Add lags, the rolling mean, calendar columns and optionally the target."""
    w = _meter_window()
    kwh = F.col("consumption_kwh")
    cols = [F.lag(kwh, n).over(w).alias(f"lag_{n}_kwh") for n in LAGS]
    cols.append(F.avg(kwh).over(w.rowsBetween(-ROLLING_ROWS, -1)).alias("rolling_4_kwh"))
    if target:
        cols.append(F.lead(kwh, 1).over(w).alias("target_next_kwh"))
    return usable.select("*", *cols, *_calendar())


def _calendar() -> list[Column]:
    ts = F.col("interval_start_utc")
    return [utc_hour(ts).alias("hour"), day_of_week(ts).alias("day_of_week"),
            is_weekend(ts).alias("is_weekend")]


def _complete(cols) -> Column:
    """No NULL in any column and no NaN in any floating one."""
    cond = F.lit(True)
    for c, is_float in cols:
        cond = cond & F.col(c).isNotNull()
        if is_float:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def training_features(usable: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The 17-column training table; rows with any NULL or NaN are dropped.
    ``keep`` names further columns of the readings to carry along."""
    return _complete_features(with_history(usable).select(*FEATURE_COLUMNS, *keep))


def time_lag_features(usable: DataFrame) -> DataFrame:
    """The training table with lags, target and rolling mean by the clock.

    A reading that should lie 15 minutes, an hour or a day away and does not
    exist drops the row instead of shifting the lag.  Of several readings of one
    interval the greatest event id counts.
    """
    own = F.struct("consumption_kwh", "reading_date", "temperature_c", "humidity_pct", "voltage_v",
                   "demand_kw", "tariff_code", "customer_segment")
    single = (usable.groupBy("meter_id", "interval_start_utc").agg(F.max_by(own, "event_id").alias("r"))
              .select("meter_id", "interval_start_utc", "r.*"))
    clock = Window.partitionBy("meter_id").orderBy(F.unix_micros("interval_start_utc"))
    step = INTERVAL_SECONDS * 1_000_000

    def at(intervals: int) -> Column:
        return F.max("consumption_kwh").over(clock.rangeBetween(intervals * step, intervals * step))

    lags = [at(-n).alias(f"lag_{n}_kwh") for n in LAGS]
    rolling = F.avg("consumption_kwh").over(clock.rangeBetween(-ROLLING_ROWS * step, -1))
    return _complete_features(single.select("*", *lags, at(1).alias("target_next_kwh"),
                                            rolling.alias("rolling_4_kwh"), *_calendar())
                              .select(*FEATURE_COLUMNS))


def _complete_features(feats: DataFrame) -> DataFrame:
    floats = {"target_next_kwh", "lag_1_kwh", "lag_4_kwh", "lag_96_kwh", "rolling_4_kwh",
              "temperature_c", "humidity_pct", "voltage_v", "demand_kw"}
    return feats.where(_complete([(c, c in floats) for c in FEATURE_COLUMNS]))


def scoring_features(usable: DataFrame) -> DataFrame:
    """Each meter's newest usable row with a 96-row lag, if complete.

    A meter whose newest such row lacks a model input is skipped; stale
    meters are kept.
    """
    hist = with_history(usable, target=False).where(F.col("lag_96_kwh").isNotNull())
    newest = F.max_by(F.struct(*SCORING_COLUMNS[1:]), F.struct("interval_start_utc", "event_id"))
    per_meter = (hist.groupBy("meter_id").agg(newest.alias("r"))
                 .select("meter_id", *[F.col(f"r.{c}").alias(c) for c in SCORING_COLUMNS[1:]]))
    needed = [("temperature_c", True), ("humidity_pct", True), ("voltage_v", True),
              ("demand_kw", True), ("lag_1_kwh", True), ("lag_4_kwh", True),
              ("rolling_4_kwh", True)]
    return per_meter.where(_complete(needed))
