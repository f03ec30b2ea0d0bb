"""15-minute tumbling-window usage per meter as a stream.

The first delivered copy of each event counts, whatever arrives later.  A stream
delivers copies in any order, within a batch and across batches, so every batch
merges its earliest copies into a stored table that keeps the earliest of all.
Windows are then recomputed for the dates that the batch touches.  Late readings
are quarantined on arrival and no watermark drops rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from kilowave import contract as C
from kilowave.functions.time import align_interval, forecast_slot, utc_date
from kilowave.operators import quality as Q
from kilowave.plans.refresh import QUARANTINE_KEYS
from kilowave.sources import log as L
from kilowave.sources.tables import WINDOW_TABLES, Lakehouse
from kilowave.streaming.consume import consume

FIRST, WINDOWS = ("silver", "first_delivery"), ("gold", "window_usage")


def arrival_order() -> list[Column]:
    """Earliest delivery first: ingest time, offset, then partition number."""
    return [F.col("ingested_at"), F.col("stream_offset"), F.col("stream_partition").cast("bigint")]


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per event: its earliest delivery."""
    order = Window.partitionBy("event_id").orderBy(*arrival_order())
    return rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def on_time_or_late(checked: DataFrame) -> DataFrame:
    """What the windows and the quarantine take from valid readings, late ones with
    their raw text: few bytes to keep, so that a batch is parsed only once."""
    is_late = F.col("validation_reason") == Q.LATE_ARRIVAL
    return checked.where(is_late | (F.col("validation_reason") == "")).select(
        "event_id", "meter_id", "interval_start_utc", "consumption_kwh", "demand_kw", "ingested_at",
        "stream_partition", "stream_offset", "stream_key", F.when(is_late, F.col("raw_value")).alias("raw_value"),
        "validation_reason", utc_date(F.col("interval_start_utc")).alias("reading_date"))


def usage_per_window(firsts: DataFrame) -> DataFrame:
    """Energy, peak demand and readings per 15-minute window and meter."""
    start = align_interval("interval_start_utc")
    return (firsts.groupBy("reading_date", start.alias("window_start"), "meter_id")
            .agg(F.sum("consumption_kwh").alias("consumption_kwh"), F.max("demand_kw").alias("demand_kw"),
                 F.count(F.lit(1)).alias("reading_count"))
            .withColumn("window_end", forecast_slot("window_start")))


def usage_handler(lake: Lakehouse, lateness_hours: int):
    """foreachBatch handler: quarantine late rows, merge first copies, refresh the
    windows of the dates that may have changed.  A batch delivered again leaves
    the same rows: an event's earlier dates are looked up, not remembered."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        checked = on_time_or_late(Q.check_bronze(L.land_bronze(batch), lateness_hours)).checkpoint()
        late = checked.where(F.col("validation_reason") == Q.LATE_ARRIVAL)
        lake.insert_if_absent("bronze", "meter_reading_quarantine", Q.quarantine_rows(late), QUARANTINE_KEYS)

        valid = checked.where(F.col("validation_reason") == "")
        arrived = first_copies(valid.select(*lake.columns(*FIRST))).checkpoint()
        dates = lake.partitions_of(*FIRST, arrived, ["event_id"])
        if not dates:
            return
        stored = lake.table(*FIRST).where(F.col("reading_date").isin(dates))
        known = stored.join(arrived.select("event_id"), "event_id", "left_semi").select(*arrived.columns)
        lake.upsert(*FIRST, first_copies(known.unionByName(arrived)).checkpoint(), ["event_id"], dates)
        firsts = lake.table(*FIRST).where(F.col("reading_date").isin(dates))
        lake.overwrite_partitions(*WINDOWS, usage_per_window(firsts).checkpoint(), dates)
    return handle


def run_interval_usage(log: DataFrame, lake: Lakehouse, checkpoint: str, lateness_hours: int = C.LATE_AFTER_HOURS,
                       once: bool = True) -> StreamingQuery:
    """Keep windowed usage current as the log grows; a restart resumes after the
    last completed batch."""
    lake.create(WINDOW_TABLES)
    return consume(log, usage_handler(lake, lateness_hours), checkpoint, once)


def window_usage(lake: Lakehouse) -> DataFrame:
    """Current usage per window and meter."""
    return lake.table(*WINDOWS).select("window_start", "window_end", "meter_id", "consumption_kwh", "demand_kw",
                                       "reading_count")
