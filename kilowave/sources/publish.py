"""Turning head-end reads into contract messages and publishing them.

Reads become contract-2.0 JSON readings, are keyed by meter, placed in log
partitions by key so one meter's messages stay ordered in one partition,
cut into publish batches whose size limits are checked, and written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowave import contract as C
from kilowave.functions.enrich import derive_current, derive_device_events
from kilowave.functions.ids import stable_event_id
from kilowave.functions.time import align_interval, forecast_slot, tariff_band
from kilowave.operators.ordering import with_positions

EVENT_NAMESPACE = "6f1c2d3e-4b5a-5c6d-8e7f-0a1b2c3d4e5f"
LOG_PARTITIONS = 16
BATCH_SIZE = 250
MAX_BYTES = 1_048_576
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false",
                      "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def aligned(reads: DataFrame) -> DataFrame:
    """Add the completed 15-minute interval each read closes."""
    start = align_interval(F.col("read_at"), completed=True)
    return reads.withColumns({"interval_start_utc": start,
                              "interval_end_utc": forecast_slot(start)})


def contract_readings(reads: DataFrame, namespace: str = EVENT_NAMESPACE) -> DataFrame:
    """Head-end reads as contract readings (the 31 fields, in order)."""
    r = aligned(reads)
    values: dict[str, Column] = {
        "schema_version": F.lit(C.SCHEMA_VERSION),
        "event_id": stable_event_id("meter_id", "interval_start_utc", namespace),
        "event_type": F.lit(C.EVENT_TYPE),
        "event_ts_utc": F.col("read_at"),
        "service_point_type": F.lit(C.SERVICE_POINT_TYPE),
        "interval_minutes": F.lit(C.INTERVAL_MINUTES),
        "consumption_kwh": F.col("kwh"),
        "demand_kw": F.col("kw"),
        "current_a": derive_current("kw", "voltage_v", "power_factor"),
        "tariff_code": tariff_band("interval_start_utc"),
        "device_events": derive_device_events("outage_minutes", "tamper_flag"),
    }
    cols = [values.get(name, F.col(name)).cast(dtype).alias(name)
            for name, dtype in C.READING_FIELDS]
    return r.select("read_id", "read_at", *cols)


def base64_text(b: Column) -> Column:
    """Base64 on one line (Spark's encoder wraps long output)."""
    return F.regexp_replace(F.base64(b), r"[\r\n]", "")


def encode_messages(reads: DataFrame, namespace: str = EVENT_NAMESPACE) -> DataFrame:
    """Keyed log messages: base64 meter id and base64 compact JSON reading.

    Also keeps the decoded sizes and the read time for partitioning.
    """
    readings = contract_readings(reads, namespace)
    body = F.encode(F.to_json(F.struct(*C.READING_COLUMNS), JSON_WRITE_OPTIONS), "UTF-8")
    key = F.encode(F.col("meter_id"), "UTF-8")
    return readings.select(
        "read_id", "read_at",
        F.when(key.isNotNull(), base64_text(key)).alias("msg_key"),
        base64_text(body).alias("msg_value"),
        F.coalesce(F.octet_length(key), F.lit(0)).alias("key_bytes"),
        F.octet_length(body).alias("value_bytes"),
    )


def partition_of(msg_key: Column, partitions: int = LOG_PARTITIONS) -> Column:
    """Log partition of a key: a hash of the key alone."""
    return F.pmod(F.xxhash64(msg_key), F.lit(partitions)).cast("int")


def assign_log_partitions(messages: DataFrame, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Place messages in log partitions with dense positions.

    The partition is a hash of the key alone; positions follow
    (read_at, read_id) within each partition and are computed without
    pulling a (possibly hot) partition into one task.
    """
    placed = messages.withColumn("log_partition", partition_of(F.col("msg_key"), partitions))
    return with_positions(placed, ["read_at", "read_id"], group="log_partition")


def check_publish_limits(placed: DataFrame, batch_size: int = BATCH_SIZE,
                         max_bytes: int = MAX_BYTES) -> DataFrame:
    """Publish batches of ``batch_size`` per partition with size checks.

    Sizes are decoded bytes of value plus key, before base64.
    """
    batch_no = F.floor(F.col("position") / batch_size).cast("bigint")
    return (placed.groupBy("log_partition", batch_no.alias("batch_no"))
            .agg(F.count(F.lit(1)).alias("message_count"),
                 F.sum(F.col("value_bytes") + F.col("key_bytes")).cast("bigint").alias("batch_bytes"),
                 F.count(F.when(F.col("value_bytes") > max_bytes, 1)).alias("oversized_messages"))
            .withColumn("batch_too_large", F.col("batch_bytes") > max_bytes))


def publishable(placed: DataFrame, limits: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Messages of batches that pass the limits (rejected batches dropped)."""
    bad = limits.where(F.col("batch_too_large") | (F.col("oversized_messages") > 0)) \
                .select("log_partition", "batch_no")
    keyed = placed.withColumn("batch_no", F.floor(F.col("position") / batch_size).cast("bigint"))
    return keyed.join(bad, ["log_partition", "batch_no"], "left_anti").drop("batch_no")


def next_offsets(messages: DataFrame, destination: str) -> DataFrame:
    """``log_partition, first_offset``: where a log's partitions go on.

    They are kept beside the log; one that nothing was published to starts at 0."""
    try:
        heads = messages.sparkSession.read.parquet(f"{destination}_heads")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return messages.select("log_partition", F.lit(0).cast("bigint").alias("first_offset")).distinct()
    known = heads.groupBy("log_partition").agg(F.max("next_offset").alias("first_offset"))
    return (messages.select("log_partition").distinct().join(known, "log_partition", "left")
            .select("log_partition", F.coalesce("first_offset", F.lit(0)).alias("first_offset")))


def write_log(messages: DataFrame, destination: str) -> DataFrame:
    """Append messages behind those that a log holds; returns them with their
    ``log_offset``.

    The log is stored as Parquet, one folder per partition.  Ranges of positions
    are written side by side, so a busy partition takes many tasks, and each file
    is in log order.  The new heads are stored first: a stop before the log is
    written leaves a gap in the offsets and never two messages at one.
    """
    first = next_offsets(messages, destination).checkpoint()
    placed = messages.join(first, "log_partition").withColumn("log_offset", F.col("first_offset") + F.col("position"))
    (placed.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("next_offset"))
     .write.mode("append").parquet(f"{destination}_heads"))
    (placed.select("log_partition", "log_offset", "msg_key", "msg_value", F.current_timestamp().alias("published_at"))
     .repartitionByRange("log_partition", "log_offset").sortWithinPartitions("log_partition", "log_offset")
     .write.mode("append").partitionBy("log_partition").parquet(destination))
    return placed.drop("first_offset")
