"""Alert-bus routing: topic events to subscribers by exact or prefix pattern.

A pattern ending in ``.*`` matches every topic starting with the pattern
minus the ``*`` (dot included); any other pattern matches one topic exactly.
Instead of a theta join, each topic is expanded into its match keys - itself
and every prefix ending in a dot - so routing is an equi-join that Spark can
hash-partition or broadcast as the sizes dictate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT, PREFIX = "exact", "prefix"


def subscription_keys(subscriptions: DataFrame) -> DataFrame:
    """One row per subscriber and pattern with its match kind, key and ``periods``.

    Repeated subscribe calls become periods of one row, so an event can never
    match the same subscription twice."""
    pattern = F.col("pattern")
    is_prefix = pattern.endswith(".*")
    key = F.when(is_prefix, F.expr("substring(pattern, 1, length(pattern) - 1)")).otherwise(pattern)
    return (subscriptions.groupBy("subscriber", "pattern")
            .agg(F.collect_set(F.struct("subscribed_at", "unsubscribed_at")).alias("periods"))
            .select("subscriber", "pattern", "periods",
                    F.when(is_prefix, F.lit(PREFIX)).otherwise(F.lit(EXACT)).alias("_kind"), key.alias("_key")))


def topic_keys(topic: Column) -> Column:
    """Match keys of a topic: (exact, topic) and (prefix, p) for every prefix
    ``p`` that ends in a dot."""
    dots = F.filter(F.sequence(F.lit(1), F.greatest(F.length(topic), F.lit(1))),
                    lambda i: F.substring(topic, i, 1) == F.lit("."))
    prefixes = F.transform(dots, lambda i: F.struct(F.lit(PREFIX).alias("_kind"),
                                                    F.substring(topic, 1, i).alias("_key")))
    exact = F.array(F.struct(F.lit(EXACT).alias("_kind"), topic.alias("_key")))
    return F.concat(exact, prefixes)


def _active(periods: Column, created: Column) -> Column:
    """Whether one of the periods holds ``created``; an end is exclusive."""
    return F.exists(periods, lambda p: (p["subscribed_at"] <= created)
                    & (p["unsubscribed_at"].isNull() | (p["unsubscribed_at"] > created)))


def _keyed(events: DataFrame) -> DataFrame:
    """Each event row once per match key of its topic."""
    return events.select("event_uid", "topic", "created_at", F.inline(topic_keys(F.col("topic"))))


def route_topics(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per event row and matching active subscription.

    Repeated subscribe rows of a (subscriber, pattern) count once; each copy
    of a repeated event row is delivered.  Only the join may move events, and not
    even that while the subscriptions are few.
    """
    return (_keyed(events).join(subscription_keys(subscriptions), ["_kind", "_key"])
            .where(_active(F.col("periods"), F.col("created_at")))
            .select("event_uid", "topic", "created_at", "subscriber", "pattern"))


def delivery_counts(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Recipients per event row, zero included.

    Subscriptions are first gathered by key, so the join adds no rows and the
    keys of an event are summed up before anything is shuffled.  Copies of an
    event are counted together and restored at the end.
    """
    listeners = (subscription_keys(subscriptions).groupBy("_kind", "_key")
                 .agg(F.collect_list("periods").alias("listeners")))
    active = F.size(F.filter(F.coalesce("listeners", F.array()), lambda p: _active(p, F.col("created_at"))))
    copies = F.count_if(F.col("_kind") == EXACT)  # every copy has one such key
    counted = (_keyed(events).join(listeners, ["_kind", "_key"], "left")
               .groupBy("event_uid", "topic", "created_at")
               .agg((F.sum(active) / copies).cast("bigint").alias("recipients"), copies.alias("_copies")))
    return counted.select("event_uid", "topic", "created_at", "recipients",
                          F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).drop("col")


def subscriber_delivery_totals(routed: DataFrame) -> DataFrame:
    """Deliveries per subscriber and UTC day."""
    from kilowave.functions.time import utc_date
    return (routed.groupBy("subscriber", utc_date(F.col("created_at")).alias("delivery_date"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("event_uid").alias("distinct_events"),
                 F.min("created_at").alias("first_delivery_at"),
                 F.max("created_at").alias("last_delivery_at")))
