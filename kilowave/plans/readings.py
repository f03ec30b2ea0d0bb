"""Batch jobs from the raw message log to Silver and Gold.

Every function takes ``(spark, source_dir)``, reads the input tables stored
there and returns the lazily planned result; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave import contract as C
from kilowave.operators import customers as CU
from kilowave.operators import dimensions as D
from kilowave.operators import kpis as K
from kilowave.operators import meters as MT
from kilowave.operators import network as N
from kilowave.operators import quality as Q
from kilowave.operators import rollups as R
from kilowave.operators import trace as TR
from kilowave.operators.contract_check import validate_contract as _validate_contract
from kilowave.session import use_utc
from kilowave.sources import log as L
from kilowave.sources.files import read_table

TRAILING_AS_OF = dt.datetime(2026, 3, 9, 0, 0, tzinfo=dt.timezone.utc)


def messages(spark: SparkSession, source_dir: str, log: str = "meter_messages") -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, log)


def bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.land_bronze(messages(spark, source_dir))


def checked(spark: SparkSession, source_dir: str, late_after_hours: int | None = None) -> DataFrame:
    return Q.check_bronze(bronze(spark, source_dir), late_after_hours)


def silver(spark: SparkSession, source_dir: str, log: str = "meter_messages") -> DataFrame:
    return Q.silver_readings(Q.check_bronze(L.land_bronze(messages(spark, source_dir, log))))


def intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.interval_usage(silver(spark, source_dir))


# ---- registered jobs -------------------------------------------------------

def decode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered message decoded, copies included."""
    return L.decode_messages(messages(spark, source_dir))


def land_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows: one per log position."""
    return bronze(spark, source_dir)


def parse_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 31 reading fields of every Bronze row with its position."""
    return Q.parse_readings(bronze(spark, source_dir), keep=("stream_partition", "stream_offset"))


def validate_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All failing rule codes of every Bronze row."""
    return checked(spark, source_dir).select("stream_partition", "stream_offset",
                                             "validation_reason")


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows failing validation, with raw text and reasons."""
    return Q.quarantine_rows(checked(spark, source_dir))


def silver_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, deduplicated Silver readings."""
    return silver(spark, source_dir)


def superseded_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid deliveries that lost to a newer copy of the same event."""
    return Q.superseded_readings(checked(spark, source_dir))


def bronze_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per partition: Bronze = quarantined + superseded + Silver."""
    return Q.bronze_reconciliation(checked(spark, source_dir))


def decode_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON type of each Bronze body, raw text kept."""
    return Q.decode_payload(bronze(spark, source_dir))


def validate_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict contract violations of each Bronze body."""
    return _validate_contract(bronze(spark, source_dir))


def quarantine_late(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine with readings older than 48 hours at ingest as LATE_ARRIVAL."""
    return Q.quarantine_rows(checked(spark, source_dir, C.LATE_AFTER_HOURS))


def usable_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver readings of actual quality from active meters."""
    from kilowave.operators.features import usable_readings as usable
    return usable(silver(spark, source_dir))


def device_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.device_dimension(silver(spark, source_dir))


def service_point_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.service_point_dimension(silver(spark, source_dir))


def device_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.device_events(silver(spark, source_dir))


def latest_reading_per_meter(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.latest_reading_per_meter(silver(spark, source_dir))


def latest_interval_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.latest_interval(silver(spark, source_dir))


def trailing_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.trailing(silver(spark, source_dir), TRAILING_AS_OF)


def interval_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return intervals(spark, source_dir)


def daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.daily_usage(intervals(spark, source_dir))


def meter_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each meter's missing intervals, to watch data completeness."""
    return MT.meter_gap_report(silver(spark, source_dir))


def fill_missing_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each meter's load curve without holes."""
    return MT.fill_missing_intervals(silver(spark, source_dir))


def revenue_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meters whose readings may hide lost revenue."""
    return MT.revenue_watchlist(silver(spark, source_dir))


def network_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load peaks of feeders and transformers."""
    return N.network_peaks(silver(spark, source_dir))


def outage_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transformers with affected service points over the last day."""
    return N.outage_triage(silver(spark, source_dir))


def feeder_capacity_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast load per feeder, flagged where it exceeds every load before."""
    return N.feeder_capacity_forecast(read_table(spark, source_dir, "meter_forecasts"),
                                      silver(spark, source_dir))


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay of readings per day and region, against the 15-minute goal."""
    return CU.data_freshness(checked(spark, source_dir))


def customer_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service points beside their customer segment, to target energy advice."""
    return CU.customer_benchmark(silver(spark, source_dir))


def segment_load_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical days of customer segments, for tariff design."""
    return CU.segment_load_profiles(silver(spark, source_dir))


def trace_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit route from every message to its reading, totals and forecast."""
    return TR.trace_messages(checked(spark, source_dir), read_table(spark, source_dir, "meter_forecasts"), "gbt-v10")


def energy_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver(spark, source_dir)
    i = R.interval_usage(s)
    return R.energy_reconciliation(s, i, R.daily_usage(i))
