"""Alert-bus routing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowave.operators import routing as RT
from kilowave.session import use_utc
from kilowave.sources.files import read_table


def _bus(spark: SparkSession, source_dir: str):
    use_utc(spark)
    return (read_table(spark, source_dir, "bus_events"),
            read_table(spark, source_dir, "bus_subscriptions"))


def route_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    return RT.route_topics(*_bus(spark, source_dir))


def delivery_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return RT.delivery_counts(*_bus(spark, source_dir))


def subscriber_delivery_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return RT.subscriber_delivery_totals(RT.route_topics(*_bus(spark, source_dir)))


# Reference SQL (DuckDB, input tables as views): matching written as a
# plain predicate join, the definition the equi-join expansion implements.
_ROUTED = """
  SELECT e.event_uid, e.topic, e.created_at, s.subscriber, s.pattern
  FROM {events} e
  JOIN (SELECT DISTINCT subscriber, pattern FROM bus_subscriptions) s
    ON CASE WHEN ends_with(s.pattern, '.*')
            THEN starts_with(e.topic, left(s.pattern, length(s.pattern) - 1))
            ELSE e.topic = s.pattern END
  WHERE EXISTS (SELECT 1 FROM bus_subscriptions a
                WHERE a.subscriber = s.subscriber AND a.pattern = s.pattern
                  AND a.subscribed_at <= e.created_at
                  AND (a.unsubscribed_at IS NULL OR a.unsubscribed_at > e.created_at))
"""

ROUTE_TOPICS_SQL = _ROUTED.format(events="bus_events")

DELIVERY_COUNTS_SQL = f"""
WITH r AS ({_ROUTED.format(events="(SELECT DISTINCT event_uid, topic, created_at FROM bus_events)")})
SELECT b.event_uid, b.topic, b.created_at, CAST(coalesce(c.n, 0) AS BIGINT) AS recipients
FROM bus_events b
LEFT JOIN (SELECT event_uid, count(*) AS n FROM r GROUP BY event_uid) c USING (event_uid)
"""

SUBSCRIBER_DELIVERY_TOTALS_SQL = f"""
WITH r AS ({ROUTE_TOPICS_SQL})
SELECT subscriber, CAST(created_at AS DATE) AS delivery_date, count(*) AS deliveries,
       count(DISTINCT event_uid) AS distinct_events, min(created_at) AS first_delivery_at,
       max(created_at) AS last_delivery_at
FROM r
GROUP BY subscriber, CAST(created_at AS DATE)
"""
