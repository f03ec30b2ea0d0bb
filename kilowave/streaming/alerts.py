"""Alerts about outages and tampering, raised by the messages that report them.

Every valid message that reports a device event is stored once, so a batch
delivered again adds nothing.  An alert is the earliest of its messages: resent
readings repeat none, and messages may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kilowave.operators import quality as Q
from kilowave.operators.routing import route_topics
from kilowave.sources import log as L
from kilowave.sources.tables import ALERT_TABLES, Lakehouse
from kilowave.streaming.consume import consume

RAISED = ("silver", "raised_alert")
RAISED_KEYS = ("stream_partition", "stream_offset", "device_event_type")
#: Topics of the device events that have one of their own.
TOPICS = {"OUTAGE_RESTORED": "alert.outage.restored", "TAMPER_ALERT": "alert.tamper"}
OTHER_TOPIC = "alert.device"


def raised_alerts(messages: DataFrame) -> DataFrame:
    """One row per valid message and device event that it reports.

    Most messages report none, so their events are read before all other fields.
    A message that was delivered twice gives its rows twice: dropping copies among
    the few alerts shuffles no bodies.
    """
    bronze = L.to_bronze(L.decode_messages(messages))
    bodies = bronze.select("*", Q.raw_fields(F.col("raw_value"), ["device_events"]).alias("_raw"))
    events = Q.typed_field(F.col("_raw.device_events"), T.ArrayType(T.StringType()))
    reported = bodies.select(*bronze.columns,
                             F.explode(F.array_distinct(F.array_compact(events))).alias("device_event_type"))
    checked = Q.validate_readings(Q.parse_readings(reported, keep=reported.columns))
    return checked.where(F.col("validation_reason") == "")


def alert_handler(lake: Lakehouse):
    """foreachBatch handler: store the alerts that a batch of messages raises."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        raised = raised_alerts(batch).select(*lake.columns(*RAISED))
        lake.insert_if_absent(*RAISED, raised, RAISED_KEYS, near=L.same_range(batch))
    return handle


def run_device_alerts(log: DataFrame, lake: Lakehouse, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep alerts current as the log grows; a restart resumes after the last
    completed batch."""
    lake.create(ALERT_TABLES)
    return consume(log, alert_handler(lake), checkpoint, once)


def alert_deliveries(lake: Lakehouse, subscriptions: DataFrame) -> DataFrame:
    """One row per alert and subscription that was active when it was raised."""
    first = F.min_by(F.struct("meter_id", "interval_start_utc", "ingested_at"),
                     F.struct("ingested_at", "stream_offset", F.col("stream_partition").cast("bigint")))
    alerts = lake.table(*RAISED).groupBy("event_id", "device_event_type").agg(first.alias("first"))
    topic = F.lit(OTHER_TOPIC)
    for kind, own in TOPICS.items():
        topic = F.when(F.col("device_event_type") == kind, own).otherwise(topic)
    events = alerts.select(F.struct("event_id", "device_event_type", "first").alias("event_uid"),
                           topic.alias("topic"), F.col("first.ingested_at").alias("created_at"))
    return route_topics(events, subscriptions).select(
        "event_uid.event_id", "event_uid.device_event_type", "subscriber", "pattern", "topic",
        "event_uid.first.meter_id", "event_uid.first.interval_start_utc", F.col("created_at").alias("alerted_at"))
