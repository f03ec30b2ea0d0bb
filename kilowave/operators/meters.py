"""Reports on single meters: missing intervals and signs of lost revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.contract import INTERVAL_SECONDS
from kilowave.operators.dimensions import newest_values

DAY_MICROS = 86_400_000_000
# Holds every plausible consumption, and three times it, without rounding.
KWH = "decimal(24,12)"


def meter_gap_report(silver: DataFrame) -> DataFrame:
    """Filled and missing 15-minute slots of each meter, with every gap.

    One shuffle on the meter serves the ordering and the aggregate.
    """
    slot, before = F.col("slot"), F.col("before")
    slots = (silver.select("meter_id", F.floor(F.unix_seconds("interval_start_utc") / INTERVAL_SECONDS)
                           .alias("slot"))
             .withColumn("before", F.lag("slot").over(Window.partitionBy("meter_id").orderBy("slot"))))

    def start(number):
        return F.timestamp_seconds(number * INTERVAL_SECONDS)

    gap = F.when(slot > before + 1, F.struct(start(before + 1).alias("gap_start_utc"),
                                             (slot - before - 1).alias("intervals")))
    expected, present = F.col("expected_intervals"), F.col("present_intervals")
    return (slots.groupBy("meter_id")
            .agg(start(F.min(slot)).alias("first_slot_utc"), start(F.max(slot)).alias("last_slot_utc"),
                 (F.max(slot) - F.min(slot) + 1).alias("expected_intervals"),
                 F.count_if(before.isNull() | (slot > before)).alias("present_intervals"),
                 F.array_sort(F.collect_list(gap)).alias("gaps"))
            .select("meter_id", "first_slot_utc", "last_slot_utc", expected, present,
                    (expected - present).alias("missing_intervals"),
                    (present / expected).alias("completeness"), "gaps"))


def fill_missing_intervals(silver: DataFrame) -> DataFrame:
    """Every 15-minute slot between a meter's first and last reading, the missing
    ones with an estimate.

    An estimate is copied from the nearest filled slot at the same time of day, or
    of any time if none is; of two equally near, from the earlier one.
    """
    slot = F.col("slot")
    filled = (silver.groupBy("meter_id", F.floor(F.unix_seconds("interval_start_utc") / INTERVAL_SECONDS).alias("slot"))
              .agg(F.sum("consumption_kwh").alias("kwh")))
    slots = (filled.groupBy("meter_id").agg(F.min(slot).alias("first"), F.max(slot).alias("last"))
             .select("meter_id", F.explode(F.sequence("first", "last")).alias("slot"))
             .join(filled, ["meter_id", "slot"], "left"))
    reading = F.when(F.col("kwh").isNotNull(), F.struct("slot", "kwh"))

    def nearest(*group):
        """The nearest filled slot of the group; both sides are running values."""
        before, after = (F.last(reading, ignorenulls=True).over(
            Window.partitionBy("meter_id", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
            for order in (slot, slot.desc()))
        earlier = after.isNull() | (slot - before["slot"] <= after["slot"] - slot)
        return F.when(earlier & before.isNotNull(), before["kwh"]).otherwise(after["kwh"])

    time_of_day = F.pmod(slot, F.lit(86_400 // INTERVAL_SECONDS))
    return slots.select("meter_id", F.timestamp_seconds(slot * INTERVAL_SECONDS).alias("slot_start_utc"),
                        F.coalesce("kwh", nearest(time_of_day), nearest()).alias("consumption_kwh"),
                        F.col("kwh").isNull().alias("estimated"))


def revenue_watchlist(silver: DataFrame, factor: int = 3) -> DataFrame:
    """Meters with tamper flags, suspect readings or unusual consumption.

    A reading is unusual when it is over ``factor`` times, or under one part in
    ``factor`` of, what the meter used exactly 24 hours earlier.
    """
    day_before = (Window.partitionBy("meter_id").orderBy(F.unix_micros("interval_start_utc"))
                  .rangeBetween(-DAY_MICROS, -DAY_MICROS))
    kwh, earlier = F.col("consumption_kwh").cast(KWH), F.col("earlier_kwh").cast(KWH)
    flagged = (silver.select("meter_id", "service_point_id", "event_id", "interval_start_utc",
                             "consumption_kwh", "tamper_flag", "quality_code",
                             F.max_by("consumption_kwh", "event_id").over(day_before).alias("earlier_kwh"))
               .withColumns({"tamper": F.col("tamper_flag"), "suspect": F.col("quality_code") == "SUSPECT",
                             "unusual": (kwh > earlier * factor) | (kwh * factor < earlier)}))
    signals = [F.coalesce(F.col(c), F.lit(False)) for c in ("tamper", "suspect", "unusual")]
    return (flagged.groupBy("meter_id")
            .agg(newest_values("service_point_id")["service_point_id"].alias("service_point_id"),
                 F.count(F.lit(1)).alias("readings"),
                 *[F.count_if(s).alias(f"{name}_readings")
                   for name, s in zip(("tamper", "suspect", "unusual"), signals)],
                 F.max(F.when(signals[0] | signals[1] | signals[2], F.col("interval_start_utc")))
                 .alias("last_signal_utc"))
            .where("last_signal_utc IS NOT NULL"))
