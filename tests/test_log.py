import base64
import datetime as dt
import json

from kilowave.sources import log as L
from tests.helpers import UTC, b64

MSG_SCHEMA = ("log_partition string, log_offset bigint, msg_key string, msg_value string, "
              "published_at timestamp")
T0 = dt.datetime(2026, 3, 6, 0, 0, tzinfo=UTC)


def test_decode_round_trip_and_null_keys(spark):
    rows = [("0", 12, None, "eyJvcmRlciI6N30=", T0),
            ("0", 13, b64(b"order-7"), b64(json.dumps({"order": 7}).encode()), T0),
            ("0", 14, b64(b""), b64(b"\xff\xfe"), T0),
            ("0", 15, b64(b"\xff"), b64(b""), T0)]
    out = L.decode_messages(spark.createDataFrame(rows, MSG_SCHEMA)).orderBy("log_offset").collect()
    assert out[0].stream_key is None and json.loads(out[0].raw_value) == {"order": 7}
    assert out[1].stream_key == "order-7" and out[1].raw_value == '{"order": 7}'
    assert out[2].stream_key is None and out[2].raw_value is None
    assert bytes(out[2].raw_bytes) == b"\xff\xfe"
    assert out[3].stream_key is None and out[3].raw_value == "" and bytes(out[3].raw_bytes) == b""
    assert base64.b64encode(bytes(out[1].raw_bytes)).decode() == rows[1][3]


def test_land_bronze_one_row_per_position(spark):
    rows = [("1", 5, None, b64(b"{}"), T0), ("1", 5, None, b64(b"{}"), T0),
            ("2", 5, None, b64(b"{}"), T0)]
    bronze = L.land_bronze(spark.createDataFrame(rows, MSG_SCHEMA))
    assert bronze.count() == 2
    assert bronze.columns == ["stream_partition", "stream_offset", "stream_key", "raw_value",
                              "raw_bytes", "ingested_at", "payload_json"]


COMMIT_SCHEMA = "consumer_group string, log_partition string, last_offset string, committed_at timestamp"


def test_latest_offsets_rewind_and_ties(spark):
    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    rows = [("g", "0", "100", t1), ("g", "0", "90", t2), ("g", "0", "90", t2),
            ("g", "1", "9", t1), ("g", "1", "10", t1)]
    out = {r.log_partition: r.last_offset for r in
           L.latest_offsets(spark.createDataFrame(rows, COMMIT_SCHEMA)).collect()}
    assert out == {"0": 90, "1": 10}


def test_read_after_offsets_cap_and_partitions(spark):
    msgs = [(p, o, None, b64(b"{}"), T0) for p in ("0", "1", "2") for o in range(10)]
    msgs.append(("0", 7, None, b64(b"{}"), T0))
    commits = [("g", "0", "4", T0), ("other", "1", "8", T0)]
    out = L.read_after_offsets(spark.createDataFrame(msgs, MSG_SCHEMA),
                               spark.createDataFrame(commits, COMMIT_SCHEMA), "g", ["0", "1"], 3)
    got = sorted((r.log_partition, r.log_offset) for r in out.collect())
    assert got == [("0", 5), ("0", 6), ("0", 7), ("1", 0), ("1", 1), ("1", 2)]


def test_capped_read_ranks_offsets_without_bodies(spark):
    msgs = spark.createDataFrame([("0", o, None, b64(b"{}"), T0) for o in range(4)], MSG_SCHEMA)
    out = L.read_after_offsets(msgs, spark.createDataFrame([], COMMIT_SCHEMA), "g", max_per_partition=2)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert out.count() == 2 and plan.index("first(msg_value") < plan.index("Window")


def test_every_partition_is_read_by_default(spark):
    msgs = [(str(p), 0, None, b64(b"{}"), T0) for p in (0, 15, 16, 99)]
    out = L.read_after_offsets(spark.createDataFrame(msgs, MSG_SCHEMA),
                               spark.createDataFrame([("g", "0", "0", T0)], COMMIT_SCHEMA), "g")
    assert sorted(r.log_partition for r in out.collect()) == ["15", "16", "99"]


def test_commit_rows(spark):
    msgs = [("3", 1000, None, "", T0), ("3", 1002, None, "", T0), ("4", 7, None, "", T0)]
    out = {r.log_partition: r.last_offset for r in
           L.commit_rows(spark.createDataFrame(msgs, MSG_SCHEMA), "g").collect()}
    assert out == {"3": "1002", "4": "7"}
