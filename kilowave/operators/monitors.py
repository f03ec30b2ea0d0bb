"""Data monitors with alert flags: quarantine share and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowave.sources.log import distinct_positions, latest_offsets


def quarantine_rate(bronze: DataFrame, quarantined: DataFrame,
                    threshold: float = 0.02) -> DataFrame:
    """Share of Bronze messages quarantined, overall and per reason code.

    A row counts once per code it carries.  Both sides are reduced to
    counts before they meet, and the Bronze total is a scalar subquery.
    """
    total = bronze.agg(F.count(F.lit(1)).alias("n")).scalar()
    codes = F.array_distinct(F.split(F.col("validation_reason"), "; "))
    overall = quarantined.agg(F.count(F.lit(1)).alias("quarantined")) \
        .select(F.lit("ALL").alias("reason"), "quarantined")
    per_code = (quarantined.select(F.explode(codes).alias("reason"))
                .where(F.col("reason") != "")
                .groupBy("reason").agg(F.count(F.lit(1)).alias("quarantined")))
    rows = overall.unionByName(per_code)
    rate = F.try_divide(F.col("quarantined").cast("double"), F.col("bronze_rows").cast("double"))
    return (rows.select("reason", "quarantined", total.alias("bronze_rows"))
            .withColumn("rate", F.when(F.col("bronze_rows") > 0, rate))
            .withColumn("alert", F.coalesce(F.col("rate") > threshold, F.lit(False))))


def consumer_lag(messages: DataFrame, commits: DataFrame, threshold: int = 10_000) -> DataFrame:
    """Uncommitted distinct messages per consumer group and log partition.

    Pairs are every group seen in the commit log with every partition seen in
    the log.  Committed offsets cut each log partition into stretches, and the
    log is counted once per stretch, however many groups read it.  A group's lag
    is the sum of the stretches behind its offset.
    """
    offsets = latest_offsets(commits).select(
        "consumer_group", "log_partition", F.col("last_offset").alias("committed_offset"))
    cuts = offsets.groupBy("log_partition").agg(F.sort_array(F.collect_set("committed_offset")).alias("cuts"))
    no_cuts = F.array().cast("array<bigint>")
    passed = F.size(F.filter(F.coalesce("cuts", no_cuts), lambda cut: cut < F.col("log_offset")))
    stretches = (distinct_positions(messages.select("log_partition", "log_offset"))
                 .join(cuts, "log_partition", "left")
                 .groupBy("log_partition", passed.alias("passed")).agg(F.count(F.lit(1)).alias("messages"))
                 .groupBy("log_partition").agg(F.collect_list(F.struct("passed", "messages")).alias("stretches")))

    groups = commits.agg(F.sort_array(F.collect_set("consumer_group"))).scalar()
    pairs = (stretches.join(cuts, "log_partition", "left")
             .select("*", F.explode(groups).alias("consumer_group"))
             .join(offsets, ["consumer_group", "log_partition"], "left"))
    # A message behind the group's offset has passed its cut; without one all count.
    own = F.coalesce(F.array_position(F.coalesce("cuts", no_cuts), F.col("committed_offset")), F.lit(0))
    behind = F.filter("stretches", lambda s: s["passed"] >= own)
    return (pairs.select("consumer_group", "log_partition", "committed_offset", F.aggregate(
        behind, F.lit(0).cast("bigint"), lambda total, s: total + s["messages"]).alias("lag_messages"))
            .withColumn("alert", F.col("lag_messages") > threshold))
