"""Dense positions in a total order without funnelling data into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.session import checkpoint_root


def with_positions(df: DataFrame, order: Sequence[str], group: str | None = None,
                   name: str = "position") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` (within ``group`` when given).

    A plain ``row_number`` over one window would pull each group - or the
    whole table - into a single task.  Instead rows are range-sorted across
    all tasks, each task counts its rows per group, and a running sum over
    that small table of counts (tasks x groups) turns each task's local row
    numbers into global positions.  ``order`` must be a total order.

    The sorted rows are checkpointed once, because range boundaries are
    sampled per execution: both passes must see the same task layout.
    """
    checkpoint_root(df.sparkSession)
    keys = ([group] if group else []) + list(order)
    sorted_ = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    local = (sorted_.withColumn("_task", F.spark_partition_id())
             .withColumn("_row", F.monotonically_increasing_id())).checkpoint()
    grp = [group] if group else []
    segments = (local.groupBy("_task", *grp)
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")))
    w = Window.partitionBy(*grp).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (local.join(segments.select("_task", *grp, "_first", "_before"), ["_task", *grp])
            .withColumn(name, (F.col("_before") + F.col("_row") - F.col("_first")).cast("bigint"))
            .drop("_task", "_row", "_first", "_before"))
