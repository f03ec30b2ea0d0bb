import datetime as dt

from kilowave.operators import routing as RT
from tests.helpers import UTC

EV = "event_uid string, topic string, created_at timestamp"
SUB = "subscriber string, pattern string, subscribed_at timestamp, unsubscribed_at timestamp"
T0 = dt.datetime(2026, 3, 5, tzinfo=UTC)
T1 = dt.datetime(2026, 3, 6, tzinfo=UTC)


def routed(spark, events, subs):
    out = RT.route_topics(spark.createDataFrame(events, EV), spark.createDataFrame(subs, SUB))
    return sorted((r.event_uid, r.subscriber, r.pattern) for r in out.collect())


def test_exact_topic(spark):
    assert routed(spark, [("e1", "user.created", T1)], [("s", "user.created", T0, None)]) == \
        [("e1", "s", "user.created")]


def test_wildcard_prefix_includes_dot(spark):
    events = [("a", "orders.created", T1), ("b", "users.created", T1), ("c", "orders", T1),
              ("d", "orders.a.b", T1), ("e", "ordersX.a", T1)]
    got = routed(spark, events, [("s", "orders.*", T0, None)])
    assert got == [("a", "s", "orders.*"), ("d", "s", "orders.*")]


def test_star_and_case_are_literal(spark):
    events = [("a", "*", T1), ("b", "alert.x", T1), ("c", "Alert.x", T1)]
    subs = [("all", "*", T0, None), ("case", "Alert.*", T0, None)]
    assert routed(spark, events, subs) == [("a", "all", "*"), ("c", "case", "Alert.*")]


def test_unsubscribed_and_repeated_subscriptions(spark):
    events = [("a", "ping", T1), ("b", "pong", T1), ("b", "pong", T1)]
    subs = [("s", "ping", T0, T0 + dt.timedelta(hours=1)),
            ("t", "pong", T0, None), ("t", "pong", T0 + dt.timedelta(hours=1), None)]
    assert routed(spark, events, subs) == [("b", "t", "pong"), ("b", "t", "pong")]
    counts = RT.delivery_counts(spark.createDataFrame(events, EV), spark.createDataFrame(subs, SUB))
    assert sorted((r.event_uid, r.recipients) for r in counts.collect()) == \
        [("a", 0), ("b", 1), ("b", 1)]


def test_two_patterns_two_rows(spark):
    events = [("a", "alert.outage", T1)]
    subs = [("s", "alert.*", T0, None), ("s", "alert.outage", T0, None)]
    assert len(routed(spark, events, subs)) == 2


def test_overlapping_subscriptions_need_no_deduplication(spark):
    events = [("a", "alert.outage.x", T1), ("a", "alert.outage.x", T1), ("b", "none", T1)]
    subs = [("s", "alert.*", T0, None), ("s", "alert.*", T0, T1 + dt.timedelta(days=1)), ("s", "alert.outage.*", T0, None)]
    assert routed(spark, events, subs) == [("a", "s", "alert.*")] * 2 + [("a", "s", "alert.outage.*")] * 2
    frames = spark.createDataFrame(events, EV), spark.createDataFrame(subs, SUB)
    assert sorted(r["recipients"] for r in RT.delivery_counts(*frames).collect()) == [0, 2, 2]
    plan = RT.route_topics(*frames)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1  # of the subscriptions
