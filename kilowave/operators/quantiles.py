"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowave.operators.ordering import with_positions


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int],
                    median: str | None = None) -> DataFrame:
    """Quantiles of the non-null ``value`` per group of ``keys``; NULL is a key of its own.

    ``percents`` names columns with the smallest value that at least so many percent
    of the group do not exceed.  ``median`` names one with the middle value, or the
    mean of the middle two.  Values are numbered across tasks, so that a group with
    most of the rows is never sorted in one of them.
    """
    rows = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_value"), F.to_json(F.struct(*keys)).alias("_group"))
    placed = with_positions(rows, ["_value"], group="_group", name="_at")
    counted = placed.join(placed.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")), "_group")
    at, n = F.col("_at"), F.col("_n")
    found = {name: F.max(F.when(at == F.floor((percent * n + 99) / 100) - 1, F.col("_value")))
             for name, percent in percents.items()}
    if median:
        found[median] = F.avg(F.when((at == F.floor((n - 1) / 2)) | (at == F.floor(n / 2)), F.col("_value")))
    return counted.groupBy("_group").agg(*[F.first(k).alias(k) for k in keys],
                                         *[c.alias(name) for name, c in found.items()]).drop("_group")


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which NULL equals NULL."""
    renamed = right.select(*[F.col(c).alias(f"_{c}" if c in keys else c) for c in right.columns])
    match = F.lit(True)
    for k in keys:
        match = match & left[k].eqNullSafe(renamed[f"_{k}"])
    return left.join(renamed, match).drop(*[f"_{k}" for k in keys])
