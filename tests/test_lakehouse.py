import datetime as dt


from kilowave import contract as C
from kilowave.operators import quality as Q
from kilowave.plans.refresh import new_lakehouse
from tests.helpers import bronze_rows, reading


def silver_rows(spark, bodies, offset=0):
    return Q.silver_readings(Q.check_bronze(bronze_rows(spark, bodies, start_offset=offset)))


def test_upsert_moves_event_and_drops_empty_partition(spark):
    lake = new_lakehouse(spark, "test-upsert")
    first = silver_rows(spark, [reading(event_id="a"),
                                reading(event_id="b", interval_start_utc="2026-03-07T00:00:00Z",
                                        interval_end_utc="2026-03-07T00:15:00Z")])
    lake.upsert("silver", "interval_reading", first, ["event_id"])
    moved = silver_rows(spark, [reading(event_id="b", interval_start_utc="2026-03-06T00:15:00Z",
                                        interval_end_utc="2026-03-06T00:30:00Z")], offset=10)
    affected = lake.upsert("silver", "interval_reading", moved, ["event_id"])
    assert set(affected) == {dt.date(2026, 3, 6), dt.date(2026, 3, 7)}
    rows = lake.table("silver", "interval_reading").collect()
    assert sorted((r.event_id, r.reading_date) for r in rows) == [
        ("a", dt.date(2026, 3, 6)), ("b", dt.date(2026, 3, 6))]
    parts = [r[0] for r in spark.sql(
        f"SHOW PARTITIONS {lake.name('silver', 'interval_reading')}").collect()]
    assert parts == ["reading_date=2026-03-06"]


def test_insert_if_absent_is_idempotent(spark):
    lake = new_lakehouse(spark, "test-insert")
    q = Q.quarantine_rows(Q.check_bronze(bronze_rows(spark, ["{bad", "", "{bad"])))
    lake.insert_if_absent("bronze", "meter_reading_quarantine", q, ["stream_partition", "stream_offset"])
    stored = lake.table("bronze", "meter_reading_quarantine").collect()
    assert len(stored) == 3
    lake.insert_if_absent("bronze", "meter_reading_quarantine", q, ["stream_partition", "stream_offset"])
    again = lake.table("bronze", "meter_reading_quarantine").collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, again))


def test_upsert_twice_changes_nothing(spark):
    lake = new_lakehouse(spark, "test-twice")
    rows = silver_rows(spark, [reading(event_id="a"), reading(event_id="b")])
    lake.upsert("silver", "interval_reading", rows, ["event_id"])
    before = sorted(map(tuple, lake.table("silver", "interval_reading").select(*C.SILVER_COLUMNS)
                        .drop("measurement_events", "device_events").collect()))
    lake.upsert("silver", "interval_reading", rows, ["event_id"])
    after = sorted(map(tuple, lake.table("silver", "interval_reading").select(*C.SILVER_COLUMNS)
                       .drop("measurement_events", "device_events").collect()))
    assert before == after
