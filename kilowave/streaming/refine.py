"""Streaming refresh: each micro-batch of new Bronze rows updates every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kilowave.plans.refresh import BRONZE_KEYS, refine
from kilowave.sources import log as L
from kilowave.sources.tables import Lakehouse
from kilowave.streaming.consume import consume
from kilowave.streaming.ingest import commit


def refine_handler(lake: Lakehouse, group: str):
    """Land the batch, refresh quarantine, Silver, dimensions, device events
    and Gold for what it touched, then commit its offsets.

    The whole batch is refined, not only what is new to Bronze: a redelivered
    batch may have landed there just before a crash.  Its messages are decoded
    once, for Bronze and for the refresh.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = L.land_bronze(batch).checkpoint()
        lake.insert_if_absent("bronze", "meter_reading", rows, BRONZE_KEYS, near=L.same_range(batch))
        refine(lake, rows, full=False)
        commit(lake, batch, group)
    return handle


def refine_stream(log: DataFrame, lake: Lakehouse, checkpoint: str, group: str,
                  once: bool = True) -> StreamingQuery:
    """Keep every layer current as the log grows, batch by batch."""
    return consume(log, refine_handler(lake, group), checkpoint, once)
