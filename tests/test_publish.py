import base64
import json
import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kilowave.operators import quality as Q
from kilowave.sources import log as L
from kilowave.sources import publish as PB
from kilowave.sources.files import read_table


def test_encoded_reads_validate(spark, sf001):
    reads = read_table(spark, sf001, "head_end_reads")
    msgs = PB.encode_messages(reads)
    sample = msgs.limit(1).collect()[0]
    body = json.loads(base64.b64decode(sample.msg_value))
    assert body["schema_version"] == "2.0" and body["interval_minutes"] == 15
    assert "\n" not in sample.msg_value
    log = msgs.select(F.lit("0").alias("log_partition"), F.col("read_id").alias("log_offset"),
                      "msg_key", "msg_value", F.current_timestamp().alias("published_at"))
    checked = Q.check_bronze(L.land_bronze(log))
    good = reads.where(F.col("kwh").isNotNull() & F.col("kw").isNotNull()
                       & (F.col("kwh") >= 0) & (F.col("kwh") <= 1000) & (F.col("kw") >= 0)
                       & F.col("quality_code").isin("ACTUAL", "ESTIMATED", "SUBSTITUTED", "SUSPECT")
                       & (F.col("power_factor").isNull() | F.col("power_factor").between(-1, 1)))
    valid = checked.where("validation_reason = ''").select(F.col("stream_offset").alias("read_id"))
    assert good.select("read_id").exceptAll(valid).count() == 0


def test_positions_dense_and_ordered_per_key(spark, sf001):
    placed = PB.assign_log_partitions(PB.encode_messages(read_table(spark, sf001, "head_end_reads")))
    stats = placed.groupBy("log_partition").agg(F.count(F.lit(1)).alias("n"),
                                                F.min("position").alias("lo"),
                                                F.max("position").alias("hi"),
                                                F.count_distinct("position").alias("d")).collect()
    assert all(s.lo == 0 and s.hi == s.n - 1 and s.d == s.n for s in stats)
    assert placed.groupBy("msg_key").agg(F.count_distinct("log_partition").alias("p")) \
        .where("msg_key IS NOT NULL AND p > 1").count() == 0
    w = Window.partitionBy("msg_key").orderBy("read_at", "read_id")
    out_of_order = placed.withColumn("_prev", F.lag("position").over(w)) \
        .where(F.col("_prev") > F.col("position"))
    assert out_of_order.count() == 0


def test_publish_limits_batches_of_250(spark, sf001):
    placed = PB.assign_log_partitions(PB.encode_messages(read_table(spark, sf001, "head_end_reads")))
    limits = PB.check_publish_limits(placed).collect()
    assert all(r.message_count <= 250 for r in limits)
    assert sum(r.message_count for r in limits) == placed.count()
    assert os.path.isdir(sf001)
