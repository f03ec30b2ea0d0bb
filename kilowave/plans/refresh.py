"""Storage jobs: ingest the log into Bronze and refresh Silver and Gold.

A refresh works on a set of Bronze rows (all of Bronze for a scheduled full
run, or one micro-batch).  Silver is merged by ``event_id`` under the
newest-delivery rule across stored and new rows; dimensions are recomputed
from Silver for the keys the merge touched; Gold is recomputed for the dates
the merge touched, so an incremental run equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave import contract as C
from kilowave.operators import dimensions as D
from kilowave.operators import quality as Q
from kilowave.operators import rollups as R
from kilowave.session import run_root, use_utc
from kilowave.sources import log as L
from kilowave.sources.files import read_table
from kilowave.sources.tables import LAYER_TABLES, Lakehouse

QUARANTINE_KEYS = ("stream_partition", "stream_offset")
BRONZE_KEYS = ("stream_partition", "stream_offset")
INGEST_GROUP = "bronze-ingest-new"
LOG_PARTITIONS = tuple(str(p) for p in range(16))
MAX_PER_PARTITION = 100_000
CUT = dt.datetime(2026, 3, 8, 0, 0, tzinfo=dt.timezone.utc)


def new_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """A lakehouse with empty tables in a fresh folder of the checkpoint root."""
    use_utc(spark)
    root = run_root(spark, label)
    prefix = "kw_" + root.rsplit("-", 1)[-1]
    lake = Lakehouse(spark, prefix, root)
    lake.create()
    return lake


# ---- ingest ----------------------------------------------------------------

def ingest_once(lake: Lakehouse, messages: DataFrame, group: str,
                partitions: Iterable[str] | None = None,
                max_per_partition: int | None = None) -> int:
    """One ingest run: read after the committed offsets, land, then commit.

    Bronze is written before the commit rows are appended, so a crash in
    between only redelivers positions that insert-if-absent ignores.
    Returns the number of messages read.
    """
    commits = lake.table("bronze", "stream_consumer_checkpoint")
    batch = L.read_after_offsets(messages, commits, group, partitions, max_per_partition)
    batch = batch.checkpoint()
    n = batch.count()
    if n == 0:
        return 0
    lake.insert_if_absent("bronze", "meter_reading", L.to_bronze(batch), BRONZE_KEYS,
                          near=L.same_range(batch))
    lake.append("bronze", "stream_consumer_checkpoint", L.commit_rows(batch, group))
    return n


def ingest_until_drained(lake: Lakehouse, messages: DataFrame, group: str,
                         partitions: Iterable[str] | None = None,
                         max_per_partition: int | None = None) -> int:
    """Repeat ingest runs until one reads nothing; returns runs that read."""
    runs = 0
    while ingest_once(lake, messages, group, partitions, max_per_partition):
        runs += 1
    return runs


# ---- refine ----------------------------------------------------------------

#: What a merge changes, as (kind, new column, column of the replaced row).
TOUCHED = (("date", "reading_date", "_old_date"), ("device", "device_id", "_old_device"),
           ("service_point", "service_point_id", "_old_service_point"))


def note_pending(lake: Lakehouse, changed: DataFrame) -> None:
    """Write down the dates and keys that a merge is about to change.

    They stay until Gold is refreshed.  After a stop in between, Silver no longer
    tells which date or device a corrected reading belonged to before."""
    touched = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value"))
                        for kind, *columns in TOUCHED for c in columns])
    pending = changed.select(F.explode(touched).alias("t")).select("t.*").where("value IS NOT NULL").distinct()
    lake.append("silver", "pending_refresh", pending)


def pending(lake: Lakehouse, kind: str) -> DataFrame:
    return lake.table("silver", "pending_refresh").where(F.col("kind") == kind).select("value").distinct()


def merge_silver(lake: Lakehouse, candidates: DataFrame) -> DataFrame:
    """Merge Silver candidates: per event the newest delivery across stored
    and new rows wins.  Returns the candidates that Silver now holds
    (checkpointed) with the dates and keys of the rows they replaced.

    A candidate that is stored already, by a run that stopped halfway, counts
    as new: what depends on it may still be missing.  Only the dates that the
    candidates touch are read and rewritten.
    """
    arrived = candidates.select("event_id", "reading_date").checkpoint()
    dates = lake.partitions_of("silver", "interval_reading", arrived, ["event_id"])
    stored = lake.table("silver", "interval_reading").select(*C.SILVER_COLUMNS)
    touched = stored.where(F.col("reading_date").isin(dates))
    touched = touched.join(arrived, "event_id", "left_semi")
    both = touched.withColumn("_stored", F.lit(True)).unionByName(
        candidates.select(*C.SILVER_COLUMNS).withColumn("_stored", F.lit(False)))
    winners = Q.dedupe_events(both, first=[F.col("_stored")]).where(~F.col("_stored")).drop("_stored")
    old = touched.select("event_id", F.col("reading_date").alias("_old_date"),
                         F.col("device_id").alias("_old_device"),
                         F.col("service_point_id").alias("_old_service_point"))
    changed = winners.join(old, "event_id", "left").checkpoint()
    note_pending(lake, changed)
    lake.upsert("silver", "interval_reading", changed.drop(*[old for *_, old in TOUCHED]), ["event_id"], dates)
    return changed


def refresh_dimensions(lake: Lakehouse, full: bool) -> None:
    """Recompute device and service-point rows, all or those pending."""
    silver = lake.table("silver", "interval_reading")
    for table, key, build in (("device", "device_id", D.device_dimension),
                              ("service_point", "service_point_id", D.service_point_dimension)):
        if full:
            lake.overwrite("silver", table, build(silver))
            continue
        keys = pending(lake, table).withColumnRenamed("value", key)
        # A correction can take a device's only reading away, and its row too.
        lake.replace("silver", table, build(silver.join(keys, key, "left_semi")), keys)


def refresh_gold(lake: Lakehouse, dates: list | None) -> None:
    """Recompute interval and daily Gold, fully or for ``dates`` only."""
    silver = lake.table("silver", "interval_reading")
    if dates is None:
        lake.overwrite("gold", "meter_interval_usage", R.interval_usage(silver))
        lake.overwrite("gold", "service_point_daily_usage",
                       R.daily_usage(lake.table("gold", "meter_interval_usage")))
        return
    if not dates:
        return
    scoped = silver.where(F.col("reading_date").isin(dates))
    intervals = R.interval_usage(scoped).checkpoint()
    lake.overwrite_partitions("gold", "meter_interval_usage", intervals, dates)
    stored = lake.table("gold", "meter_interval_usage").where(F.col("reading_date").isin(dates))
    daily = R.daily_usage(stored).checkpoint()
    lake.overwrite_partitions("gold", "service_point_daily_usage", daily, dates)


def finish_refresh(lake: Lakehouse, changed: DataFrame, full: bool = False) -> list:
    """Bring device events, dimensions and Gold up to date with a merge, and with
    what an earlier run left pending.  Returns the dates."""
    lake.insert_if_absent("silver", "device_event", D.device_events(changed),
                          ["event_id", "device_event_type"])
    dates = [r[0] for r in pending(lake, "date").select(F.col("value").cast("date")).collect()]
    refresh_dimensions(lake, full)
    refresh_gold(lake, None if full else dates)
    lake.overwrite("silver", "pending_refresh", lake.spark.createDataFrame([], "kind string, value string"))
    return dates


def readmit_replayed(lake: Lakehouse, checked: DataFrame) -> DataFrame:
    """Clear the late reason of messages that a replay has let into Silver."""
    is_late = F.col("validation_reason") == Q.LATE_ARRIVAL
    replayed = lake.table("bronze", "replayed_message").distinct().withColumn("_replayed", F.lit(True))
    late = checked.where(is_late).join(replayed, list(QUARANTINE_KEYS), "left")
    reason = F.when(F.col("_replayed"), "").otherwise(F.col("validation_reason"))
    return checked.where(~is_late).unionByName(late.withColumn("validation_reason", reason).drop("_replayed"))


#: All that quarantine and Silver take from Bronze: one of its three copies of a body.
REFINED = ("stream_partition", "stream_offset", "stream_key", "raw_value", "ingested_at")


def checked_rows(bronze_rows: DataFrame, late_after_hours: int | None = None) -> DataFrame:
    """Checked Bronze rows that are small enough to keep: only rejected messages
    still have their raw text."""
    checked = Q.check_bronze(bronze_rows.select(*REFINED), late_after_hours)
    return checked.withColumn("raw_value", F.when(F.col("validation_reason") != "", F.col("raw_value")))


def refine(lake: Lakehouse, bronze_rows: DataFrame | None = None,
           late_after_hours: int | None = None, full: bool = True) -> list:
    """One refresh from Bronze rows into quarantine, Silver, dimensions,
    device events and Gold.  ``full`` rebuilds Gold and the dimensions from
    all of Silver; otherwise only touched keys and dates are recomputed.
    Returns the Silver dates the run touched."""
    bronze_rows = lake.table("bronze", "meter_reading") if bronze_rows is None else bronze_rows
    checked = checked_rows(bronze_rows, late_after_hours).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = checked if late_after_hours is None else readmit_replayed(lake, checked)
        lake.insert_if_absent("bronze", "meter_reading_quarantine", Q.quarantine_rows(rows), QUARANTINE_KEYS)
        changed = merge_silver(lake, Q.silver_readings(rows))
    finally:
        checked.unpersist()
    return finish_refresh(lake, changed, full)


#: Keys of the tables that a refresh rewrites in part.
REWRITTEN = {
    ("silver", "interval_reading"): ("event_id",),
    ("silver", "device"): ("device_id",),
    ("silver", "service_point"): ("service_point_id",),
    ("gold", "meter_interval_usage"): R.INTERVAL_KEYS,
    ("gold", "service_point_daily_usage"): R.DAILY_KEYS,
}
REFRESHED = (("bronze", "meter_reading"), ("bronze", "meter_reading_quarantine"),
             ("silver", "device_event"), *REWRITTEN)
RUN_TIME_COLUMNS = ("refreshed_at", "updated_at")


def compare_rows(before: DataFrame, after: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row: how many keys were added, changed and removed.

    NULL equals NULL and NaN equals NaN; run times and float differences within
    1e-9 of the value do not count.
    """
    keys = list(keys)
    match = reduce(and_, [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys])

    def same(name: str, kind: str) -> Column:
        old, new = F.col(f"b.{name}"), F.col(f"a.{name}")
        close = F.abs(old - new) <= 1e-9 * F.greatest(F.abs(old), F.abs(new)) if kind == "double" else F.lit(False)
        return old.eqNullSafe(new) | F.coalesce(close, F.lit(False))

    equal = reduce(and_, [same(c, kind) for c, kind in before.dtypes if c not in (*keys, *RUN_TIME_COLUMNS)])
    old, new = (df.withColumn("_here", F.lit(True)).alias(side) for df, side in ((before, "b"), (after, "a")))
    was, is_ = F.col("b._here").isNotNull(), F.col("a._here").isNotNull()
    return old.join(new, match, "full").agg(
        F.count_if(~was).alias("rows_added"), F.count_if(was & is_ & ~equal).alias("rows_changed"),
        F.count_if(~is_).alias("rows_removed"))


def refresh_stored(lake: Lakehouse, messages: DataFrame) -> DataFrame:
    """Add log messages to a lakehouse that holds data, and report per table
    what that changed.

    Bronze, quarantine and device events only gain rows, so their counts tell
    everything.  Of Silver and Gold, the dates that the messages touch are
    copied before the refresh and compared with the result.
    """
    rows = L.land_bronze(messages).checkpoint()
    arrived = Q.silver_readings(Q.check_bronze(rows)).select("event_id", "reading_date").checkpoint()
    dates = lake.partitions_of("silver", "interval_reading", arrived, ["event_id"])

    def scope(name: tuple[str, str]) -> DataFrame:
        table = lake.table(*name)
        return table.where(F.col("reading_date").isin(dates)) if lake.partition_column(*name) else table

    counts = {name: lake.count(*name) for name in REFRESHED}
    copies = {name: scope(name).checkpoint() for name in REWRITTEN}
    lake.insert_if_absent("bronze", "meter_reading", rows, BRONZE_KEYS, near=L.same_range(messages))
    refine(lake, rows, full=False)
    report = []
    for name in REFRESHED:
        after = lake.count(*name)
        added, changed, removed = after - counts[name], 0, 0
        if name in REWRITTEN:
            added, changed, removed = compare_rows(copies[name], scope(name), REWRITTEN[name]).first()
        report.append((".".join(name), counts[name], added, changed, removed, after))
    return lake.spark.createDataFrame(report, "table_name string, rows_before bigint, rows_added bigint, "
                                              "rows_changed bigint, rows_removed bigint, rows_after bigint")


def silver_table(lake: Lakehouse) -> DataFrame:
    return lake.table("silver", "interval_reading").select(*C.SILVER_COLUMNS)


# ---- registered jobs ---------------------------------------------------------

def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "meter_messages")


def create_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the eleven layer tables, fill them from the log, and list them with
    their layout and row counts."""
    lake = new_lakehouse(spark, "layers")
    lake.insert_if_absent("bronze", "meter_reading", L.land_bronze(_messages(spark, source_dir)), BRONZE_KEYS)
    refine(lake)
    rows = [(lake.name(layer, table), part, ", ".join(c for c, _ in cols), lake.count(layer, table))
            for (layer, table), (cols, part) in LAYER_TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, partitioned_by string, columns string, row_count bigint")


def ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the log into Bronze for a new consumer group; return Bronze."""
    lake = new_lakehouse(spark, "ingest")
    commits = read_table(spark, source_dir, "consumer_commits")
    lake.append("bronze", "stream_consumer_checkpoint", commits)
    ingest_until_drained(lake, _messages(spark, source_dir), INGEST_GROUP, LOG_PARTITIONS, MAX_PER_PARTITION)
    return lake.table("bronze", "meter_reading").select(*C.BRONZE_COLUMNS)


def refine_silver_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the whole log, run one scheduled refresh, return Silver."""
    lake = new_lakehouse(spark, "refine")
    lake.insert_if_absent("bronze", "meter_reading", L.land_bronze(_messages(spark, source_dir)),
                          BRONZE_KEYS)
    refine(lake)
    return silver_table(lake)


def reset_and_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop and recreate the tables, ingest from the oldest offset, refresh
    once, and report each table's row count."""
    lake = new_lakehouse(spark, "rebuild")
    lake.reset()
    lake.create()
    ingest_until_drained(lake, _messages(spark, source_dir), INGEST_GROUP)
    refine(lake)
    frames = [lake.table(layer, table).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(f"{layer}.{table}").alias("table_name"), "row_count")
              for layer, table in REFRESHED]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _split(spark: SparkSession, source_dir: str, cut: dt.datetime = CUT):
    msgs = _messages(spark, source_dir)
    return msgs.where(F.col("published_at") < F.lit(cut)), msgs.where(F.col("published_at") >= F.lit(cut))


def upsert_silver_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build Silver from messages before the cut, upsert the later batch."""
    lake = new_lakehouse(spark, "upsert")
    before, after = _split(spark, source_dir)
    target = Q.silver_readings(Q.check_bronze(L.land_bronze(before)))
    lake.upsert("silver", "interval_reading", target, ["event_id"])
    source = Q.silver_readings(Q.check_bronze(L.land_bronze(after)))
    lake.upsert("silver", "interval_reading", source, ["event_id"])
    return silver_table(lake)


def incremental_gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh before the cut, then refresh only the touched dates."""
    lake = new_lakehouse(spark, "gold")
    before, after = _split(spark, source_dir)
    lake.insert_if_absent("bronze", "meter_reading", L.land_bronze(before), BRONZE_KEYS)
    refine(lake)
    stored = lake.table("bronze", "meter_reading").select(*BRONZE_KEYS)
    landed = L.land_bronze(after)
    new = landed.select(*BRONZE_KEYS).join(stored, list(BRONZE_KEYS), "left_anti").checkpoint()
    batch = landed.join(new, list(BRONZE_KEYS), "left_semi")
    lake.insert_if_absent("bronze", "meter_reading", batch, BRONZE_KEYS)
    refine(lake, batch, full=False)
    cols = [c for c in ("reading_date", "service_point_id", "region_code", "feeder_id",
                        "transformer_id", "total_kwh", "peak_kwh", "off_peak_kwh",
                        "max_demand_kw", "interval_count", "actual_interval_count",
                        "tamper_interval_count", "outage_minutes", "refreshed_at")]
    return lake.table("gold", "service_point_daily_usage").select(*cols)


def replay_quarantine(spark: SparkSession, source_dir: str,
                      reasons: Iterable[str] = (Q.LATE_ARRIVAL,)) -> DataFrame:
    """Refresh with the late rule on, then replay the chosen quarantine
    reasons without it; returns Silver afterwards."""
    lake = new_lakehouse(spark, "replay")
    lake.insert_if_absent("bronze", "meter_reading", L.land_bronze(_messages(spark, source_dir)),
                          BRONZE_KEYS)
    refine(lake, late_after_hours=C.LATE_AFTER_HOURS)
    replay(lake, reasons)
    return silver_table(lake)


def replay(lake: Lakehouse, reasons: Iterable[str]) -> int:
    """Revalidate quarantined rows whose reason is exactly one of
    ``reasons`` with the nine rules only; merge those that pass into Silver
    and remove them from quarantine.  Later refreshes do not count them as late
    again.  Returns the number replayed."""
    reasons = list(reasons)
    quarantine = lake.table("bronze", "meter_reading_quarantine")
    chosen = quarantine.where(F.col("validation_reason").isin(reasons)).select(*QUARANTINE_KEYS)
    rows = lake.table("bronze", "meter_reading").join(chosen, list(QUARANTINE_KEYS), "left_semi")
    checked = checked_rows(rows).checkpoint()
    passing = checked.where(F.col("validation_reason") == "")
    n = passing.count()
    if n == 0:
        return 0
    replayed = passing.select(*QUARANTINE_KEYS)
    lake.append("bronze", "replayed_message", replayed)
    changed = merge_silver(lake, Q.silver_readings(passing))
    finish_refresh(lake, changed)
    remaining = quarantine.join(replayed, list(QUARANTINE_KEYS), "left_anti").checkpoint()
    lake.overwrite("bronze", "meter_reading_quarantine", remaining)
    return n
