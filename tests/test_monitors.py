"""Consumer lag, and publishing into a log that already holds messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kilowave.operators import monitors as M
from kilowave.session import run_root
from kilowave.sources import publish as PB
from tests.helpers import UTC

T0 = dt.datetime(2026, 3, 6, tzinfo=UTC)


def test_lag_equals_counting_per_group(spark):
    log = {"0": [3, 5, 5, 8, 9, 20], "1": [1, 2], "2": [7]}
    commits = [("a", "0", "5"), ("a", "0", "9"), ("b", "0", "4"), ("c", "0", "99"), ("b", "1", "2"), ("a", "7", "1")]
    messages = spark.createDataFrame([(p, o) for p, offsets in log.items() for o in offsets], "log_partition string, log_offset long")
    committed = spark.createDataFrame([(*c, T0 + dt.timedelta(minutes=k)) for k, c in enumerate(commits)],
                                      "consumer_group string, log_partition string, last_offset string, committed_at timestamp")
    latest = {(g, p): int(o) for g, p, o in commits}
    want = {}
    for group in "abc":
        for p, offsets in log.items():
            at = latest.get((group, p))
            lag = sum(at is None or o > at for o in set(offsets))
            want[group, p] = (at, lag, lag > 2)
    got = {(r["consumer_group"], r["log_partition"]): (r["committed_offset"], r["lag_messages"], r["alert"])
           for r in M.consumer_lag(messages, committed, threshold=2).collect()}
    assert got == want


@pytest.mark.parametrize("rounds", [3])
def test_log_goes_on_where_it_ended(spark, rounds):
    destination = f"{run_root(spark, 'log')}/messages"
    sent = []
    for k in range(rounds):
        rows = [(p, i, f"key-{k}", f"body-{k}-{i}") for p in (0, 1 + k) for i in range(5)]
        sent += [r[2:] for r in rows]
        PB.write_log(spark.createDataFrame(rows, "log_partition int, position long, msg_key string, msg_value string"), destination)
    log = spark.read.parquet(destination)
    assert sorted((r["msg_key"], r["msg_value"]) for r in log.collect()) == sorted(sent)
    ends = {r[0]: r[1:] for r in log.groupBy("log_partition").agg(
        F.min("log_offset"), F.max("log_offset"), F.count_distinct("log_offset")).collect()}
    assert ends == {0: (0, 14, 15), 1: (0, 4, 5), 2: (0, 4, 5), 3: (0, 4, 5)}
