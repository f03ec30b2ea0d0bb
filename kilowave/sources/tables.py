"""The layer tables: creation, reset, and merge semantics on Parquet.

Tables are Spark catalog tables named ``<prefix>_<layer>.<table>``; each
layer is a database located under a root folder (normally inside the
cluster's shared checkpoint folder).  Without a transactional table format,
merges are expressed as DataFrame joins and only the affected partitions are
rewritten with dynamic partition overwrite:

* insert-if-absent: anti-join the source against the stored keys, append;
* upsert: rewrite the partitions holding the source rows or the rows they
  replace, and drop partitions that end up empty;
* replace: rewrite an unpartitioned table without the rows of given keys.

Merged rows are checkpointed before the rewrite, because a table cannot be
overwritten while the plan that reads it is still running.

An event's date can change, so an upsert into Silver must find where the event is
stored.  A lookup table from event to date, split by a hash of the event, answers
that; a merge reads the parts that its events fall into and the dates found there.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave import contract as C

_S, _L, _TS, _D, _B, _DT = ("string", "bigint", "timestamp", "double", "boolean", "date")
_READING_DDL = [(n, t.simpleString()) for n, t in C.READING_FIELDS]

# Layer tables: (layer, table) -> (columns with SQL types, partition column or None).
LAYER_TABLES: dict[tuple[str, str], tuple[list[tuple[str, str]], str | None]] = {
    ("bronze", "meter_reading"): ([
        ("stream_offset", _L), ("stream_key", _S), ("raw_value", _S), ("raw_bytes", "binary"),
        ("ingested_at", _TS), ("payload_json", _S), ("stream_partition", _S)],
        "stream_partition"),
    ("bronze", "meter_reading_quarantine"): ([
        ("stream_partition", _S), ("stream_offset", _L), ("stream_key", _S), ("raw_value", _S),
        ("validation_reason", _S), ("quarantined_at", _TS)], None),
    ("bronze", "stream_consumer_checkpoint"): ([
        ("consumer_group", _S), ("log_partition", _S), ("last_offset", _S),
        ("committed_at", _TS)], None),
    ("silver", "interval_reading"): (_READING_DDL + [
        ("stream_partition", _S), ("stream_offset", _L), ("stream_key", _S),
        ("ingested_at", _TS), ("is_actual", _B), ("reading_date", _DT)], "reading_date"),
    ("silver", "device"): ([
        ("device_id", _S), ("meter_id", _S), ("service_point_id", _S),
        ("service_point_type", _S), ("firmware_version", _S), ("meter_status", _S),
        ("first_seen_at", _TS), ("last_seen_at", _TS), ("last_event_id", _S),
        ("updated_at", _TS)], None),
    ("silver", "service_point"): ([
        ("service_point_id", _S), ("service_point_type", _S), ("latest_meter_id", _S),
        ("region_code", _S), ("feeder_id", _S), ("transformer_id", _S),
        ("customer_segment", _S), ("first_seen_at", _TS), ("last_seen_at", _TS),
        ("updated_at", _TS)], None),
    ("silver", "device_event"): ([
        ("event_id", _S), ("meter_id", _S), ("device_id", _S), ("service_point_id", _S),
        ("interval_start_utc", _TS), ("device_event_type", _S), ("ingested_at", _TS),
        ("reading_date", _DT)], "reading_date"),
    ("gold", "meter_interval_usage"): ([
        ("interval_start_utc", _TS), ("meter_id", _S), ("service_point_id", _S),
        ("region_code", _S), ("feeder_id", _S), ("transformer_id", _S),
        ("customer_segment", _S), ("tariff_code", _S), ("consumption_kwh", _D),
        ("demand_kw", _D), ("avg_voltage_v", _D), ("avg_power_factor", _D),
        ("reading_count", _L), ("actual_reading_count", _L), ("suspect_reading_count", _L),
        ("tamper_reading_count", _L), ("outage_reading_count", _L), ("refreshed_at", _TS),
        ("reading_date", _DT)], "reading_date"),
    ("gold", "service_point_daily_usage"): ([
        ("service_point_id", _S), ("region_code", _S), ("feeder_id", _S),
        ("transformer_id", _S), ("total_kwh", _D), ("peak_kwh", _D), ("off_peak_kwh", _D),
        ("max_demand_kw", _D), ("interval_count", _L), ("actual_interval_count", _L),
        ("tamper_interval_count", _L), ("outage_minutes", _L), ("refreshed_at", _TS),
        ("reading_date", _DT)], "reading_date"),
    ("ml", "meter_features"): ([
        ("meter_id", _S), ("interval_start_utc", _TS), ("target_next_kwh", _D),
        ("lag_1_kwh", _D), ("lag_4_kwh", _D), ("lag_96_kwh", _D), ("rolling_4_kwh", _D),
        ("hour", "int"), ("day_of_week", "int"), ("is_weekend", "int"),
        ("temperature_c", _D), ("humidity_pct", _D), ("voltage_v", _D), ("demand_kw", _D),
        ("tariff_code", _S), ("customer_segment", _S), ("reading_date", _DT)], "reading_date"),
    ("ml", "meter_predictions"): ([
        ("meter_id", _S), ("interval_start_utc", _TS), ("prediction_kwh", _D),
        ("scored_at", _TS), ("model_version", _S)], "model_version"),
}
LAYERS = ("bronze", "silver", "gold", "ml")

# Tables that the lakehouse keeps for its own work: where events are stored, what a
# refresh still has to recompute, and messages that replays have let into Silver.
WORK_TABLES: dict[tuple[str, str], tuple[list[tuple[str, str]], str | None]] = {
    ("silver", "event_location"): ([("event_id", _S), ("reading_date", _DT), ("part", "int")], "part"),
    ("silver", "pending_refresh"): ([("kind", _S), ("value", _S)], None),
    ("bronze", "replayed_message"): ([("stream_partition", _S), ("stream_offset", _L)], None),
}
# Tables of the windowed-usage stream, created when it first runs.
WINDOW_TABLES: dict[tuple[str, str], tuple[list[tuple[str, str]], str | None]] = {
    ("silver", "first_delivery"): ([
        ("event_id", _S), ("meter_id", _S), ("interval_start_utc", _TS), ("consumption_kwh", _D), ("demand_kw", _D),
        ("ingested_at", _TS), ("stream_offset", _L), ("stream_partition", _S), ("reading_date", _DT)], "reading_date"),
    ("silver", "first_delivery_location"): ([("event_id", _S), ("reading_date", _DT), ("part", "int")], "part"),
    ("gold", "window_usage"): ([
        ("window_start", _TS), ("window_end", _TS), ("meter_id", _S), ("consumption_kwh", _D), ("demand_kw", _D),
        ("reading_count", _L), ("reading_date", _DT)], "reading_date"),
}
# Alerts as messages raised them, created when the alert stream first runs.
ALERT_TABLES: dict[tuple[str, str], tuple[list[tuple[str, str]], str | None]] = {
    ("silver", "raised_alert"): ([
        ("event_id", _S), ("device_event_type", _S), ("meter_id", _S), ("interval_start_utc", _TS),
        ("ingested_at", _TS), ("stream_offset", _L), ("stream_partition", _S)], "stream_partition"),
}
# Log positions that Bronze holds, split by ranges of offsets; kept by the ingest stream.
POSITION_TABLES: dict[tuple[str, str], tuple[list[tuple[str, str]], str | None]] = {
    ("bronze", "landed_position"): ([("stream_partition", _S), ("stream_offset", _L), ("span", _L)], "span"),
}
TABLES = LAYER_TABLES | WORK_TABLES | WINDOW_TABLES | ALERT_TABLES | POSITION_TABLES
#: Partitioned tables with a lookup: their key, and the lookup table.
LOOKUPS = {("silver", "interval_reading"): ("event_id", ("silver", "event_location")),
           ("silver", "first_delivery"): ("event_id", ("silver", "first_delivery_location"))}


class Lakehouse:
    """The layer tables of one deployment, under ``prefix`` and ``root``.

    ``lookup_parts`` splits the lookup of stored events; it stays the same for the
    life of the tables.  Choose it so that one part is a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, prefix: str, root: str, lookup_parts: int = 16):
        self.spark = spark
        self.lookup_parts = lookup_parts
        self.prefix = prefix
        self.root = root.rstrip("/")

    # ---- naming and DDL ----------------------------------------------------
    def name(self, layer: str, table: str) -> str:
        return f"{self.prefix}_{layer}.{table}"

    def columns(self, layer: str, table: str) -> list[str]:
        return [c for c, _ in TABLES[(layer, table)][0]]

    def partition_column(self, layer: str, table: str) -> str | None:
        return TABLES[(layer, table)][1]

    def create(self, tables: Iterable[tuple[str, str]] = (*LAYER_TABLES, *WORK_TABLES)) -> None:
        """Create the layer databases and the tables if absent."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}_{layer} "
                           f"LOCATION '{self.root}/{layer}'")
        for layer, table in tables:
            cols, part = TABLES[(layer, table)]
            ddl = ", ".join(f"`{c}` {t}" for c, t in cols)
            partitioned = f" PARTITIONED BY ({part})" if part else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({ddl}) "
                           f"USING parquet{partitioned}")

    def replace_table(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``df``'s rows and schema (dashboard
        and KPI tables), creating its layer database if needed; returns the
        stored table."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}_{layer} "
                       f"LOCATION '{self.root}/{layer}'")
        name = self.name(layer, table)
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
        return self.spark.table(name)

    def reset(self) -> None:
        """Drop the tables (their data goes with them)."""
        for layer, table in TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")

    def table(self, layer: str, table: str) -> DataFrame:
        """Current rows of a table.

        The cached file listing is refreshed first: streaming batches write
        through their own session, whose writes do not invalidate this one.
        """
        name = self.name(layer, table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def count(self, layer: str, table: str) -> int:
        return self.table(layer, table).count()

    # ---- writes ------------------------------------------------------------
    def _aligned(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        cols, _ = TABLES[(layer, table)]
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])

    # ---- where keys are stored ---------------------------------------------
    def _part(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.lookup_parts)).cast("int").alias("part")

    def _known_locations(self, lookup: tuple[str, str], key: str, rows: DataFrame) -> DataFrame:
        """The parts of a lookup table that the keys of ``rows`` fall into."""
        parts = [r[0] for r in rows.select(self._part(key)).distinct().collect()]
        return self.table(*lookup).where(F.col("part").isin(parts))

    def _remember_locations(self, layer: str, table: str, rows: DataFrame) -> None:
        """Note where rows are about to be stored.  Older places stay noted: they
        cost a merge one more partition to read, never a missed row."""
        key, lookup = LOOKUPS[(layer, table)]
        columns = [key, self.partition_column(layer, table)]
        places = rows.select(*columns).distinct()
        new = places.join(self._known_locations(lookup, key, rows).select(*columns), columns, "left_anti")
        self.append(*lookup, new.withColumn("part", self._part(key)).repartition("part"))

    def partitions_of(self, layer: str, table: str, rows: DataFrame, keys: Sequence[str]) -> list:
        """Partition values of ``rows`` and of the stored rows with their keys."""
        part = self.partition_column(layer, table)
        if (layer, table) in LOOKUPS:
            key, lookup = LOOKUPS[(layer, table)]
            stored, keys = self._known_locations(lookup, key, rows), [key]
        else:
            stored = self.table(layer, table)
        replaced = stored.join(rows.select(*keys).where(_all_present(keys)), list(keys), "left_semi").select(part)
        return [r[0] for r in rows.select(part).union(replaced).distinct().collect()]

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        self._aligned(df, layer, table).write.insertInto(self.name(layer, table))

    def _insert_overwrite(self, layer: str, table: str, df: DataFrame, mode: str) -> None:
        """INSERT OVERWRITE in ``static`` (whole table) or ``dynamic`` (only
        the partitions present in ``df``) mode."""
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key, "static")
        self.spark.conf.set(key, mode)
        try:
            self._aligned(df, layer, table).write.insertInto(self.name(layer, table),
                                                             overwrite=True)
        finally:
            self.spark.conf.set(key, previous)

    def overwrite(self, layer: str, table: str, df: DataFrame) -> None:
        """Replace every row of the table (static overwrite)."""
        self._insert_overwrite(layer, table, df, "static")

    def overwrite_partitions(self, layer: str, table: str, df: DataFrame,
                             affected: Sequence | None = None) -> None:
        """Rewrite only the partitions present in ``df``.

        Partitions listed in ``affected`` that receive no row are dropped.
        """
        part = self.partition_column(layer, table)
        if part is None:
            self.overwrite(layer, table, df)
            return
        rows = self._aligned(df, layer, table)
        self._insert_overwrite(layer, table, rows, "dynamic")
        if affected:
            present = {r[0] for r in rows.select(part).distinct().collect()}
            for value in affected:
                if value not in present:
                    self.drop_partition(layer, table, value)

    def drop_partition(self, layer: str, table: str, value) -> None:
        part = self.partition_column(layer, table)
        literal = F.lit(value)
        sql_value = self.spark.range(1).select(literal.cast("string")).first()[0]
        kind = dict(TABLES[(layer, table)][0])[part]
        prefix = "DATE " if kind == _DT else ""
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} DROP IF EXISTS "
                       f"PARTITION ({part} = {prefix}'{sql_value}')")

    def insert_if_absent(self, layer: str, table: str, source: DataFrame,
                         keys: Iterable[str], near: Column | None = None) -> None:
        """Append source rows whose key is not stored yet; stored rows never
        change.  The source is deduplicated on the key first.  ``near`` is a
        condition that every stored row with a key of the source meets; it
        keeps the scan of stored keys small."""
        keys = list(keys)
        stored = self.table(layer, table)
        stored = (stored if near is None else stored.where(near)).select(*keys)
        self.append(layer, table, source.dropDuplicates(keys).join(stored, keys, "left_anti"))

    def replace(self, layer: str, table: str, rows: DataFrame, replaced: DataFrame) -> None:
        """Remove the rows whose key is in ``replaced`` and add ``rows``."""
        kept = self.table(layer, table).join(replaced, replaced.columns, "left_anti")
        self.overwrite(layer, table, self._aligned(kept, layer, table).unionByName(
            self._aligned(rows, layer, table)).checkpoint())

    def upsert(self, layer: str, table: str, source: DataFrame, keys: Iterable[str],
               affected: list | None = None) -> list:
        """Replace stored rows matching the source key whole; insert the rest.

        Never deletes a key.  For a partitioned table only the partitions of
        the source rows and of the rows they replace are rewritten; those left
        empty are dropped.  NULL keys never match.  Returns the affected
        partition values; a caller that knows them already passes them with a
        source that is cheap to read again.
        """
        keys = list(keys)
        part = self.partition_column(layer, table)
        src = source.checkpoint() if affected is None else source
        target = self.table(layer, table)
        key_rows = src.select(*keys).where(_all_present(keys))
        if part is None:
            kept = target.join(key_rows, keys, "left_anti")
            merged = self._aligned(kept, layer, table).unionByName(
                self._aligned(src, layer, table)).checkpoint()
            self.overwrite(layer, table, merged)
            return []
        if affected is None:
            affected = self.partitions_of(layer, table, src, keys)
        if not affected:
            return []
        if (layer, table) in LOOKUPS:
            self._remember_locations(layer, table, src)
        scope = target.where(F.col(part).isin(affected))
        if scope.isEmpty():  # nothing is read from what is written, so no copy is needed
            self.overwrite_partitions(layer, table, src, affected)
            return affected
        kept = scope.join(key_rows, keys, "left_anti")
        merged = self._aligned(kept, layer, table).unionByName(
            self._aligned(src, layer, table)).checkpoint()
        self.overwrite_partitions(layer, table, merged, affected)
        return affected


def _all_present(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
