import pytest

from kilowave.plans import layers, readings, refresh
from kilowave.sources import log as L
from tests.helpers import bronze_rows, reading

RUN_TIMES = ("refreshed_at", "updated_at", "quarantined_at")


def same_rows(a, b):
    columns = [c for c in b.columns if c not in RUN_TIMES]
    a, b = a.select(*columns), b.select(*columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("job", ["land_bronze", "quarantine_rows", "silver_readings", "device_dimension",
                                 "device_events", "interval_usage"])
def test_second_run_leaves_the_same_rows(spark, sf001, job):
    lake = refresh.new_lakehouse(spark, "twice")
    getattr(layers, job)(spark, sf001, lake)
    assert same_rows(getattr(layers, job)(spark, sf001, lake), getattr(readings, job)(spark, sf001))


def test_refresh_of_a_filled_lakehouse(spark, sf001):
    lake = refresh.new_lakehouse(spark, "filled")
    archive, log = (readings.messages(spark, sf001, t) for t in ("archived_messages", "meter_messages"))
    lake.insert_if_absent("bronze", "meter_reading", L.land_bronze(archive), refresh.BRONZE_KEYS)
    refresh.refine(lake)
    for row in refresh.refresh_stored(lake, log).collect():
        assert row.rows_after == row.rows_before + row.rows_added - row.rows_removed
    again = refresh.refresh_stored(lake, log).collect()
    assert all(r.rows_added == r.rows_changed == r.rows_removed == 0 for r in again)

    full = refresh.new_lakehouse(spark, "full")
    full.insert_if_absent("bronze", "meter_reading", L.land_bronze(archive.union(log)), refresh.BRONZE_KEYS)
    refresh.refine(full)
    for name in [("bronze", "meter_reading"), ("bronze", "meter_reading_quarantine"), ("silver", "interval_reading")]:
        assert same_rows(lake.table(*name), full.table(*name))
    for name, keys in refresh.REWRITTEN.items():
        assert tuple(refresh.compare_rows(lake.table(*name), full.table(*name), keys).first()) == (0, 0, 0)


def test_a_refresh_keeps_raw_text_of_rejected_messages_only(spark):
    bodies = bronze_rows(spark, [reading(), reading(meter_id=None), "no json"])
    checked = refresh.checked_rows(bodies)
    assert not {"raw_bytes", "payload_json"} & set(checked.columns)
    assert [(r.validation_reason == "", r.raw_value is None) for r in checked.orderBy("stream_offset").collect()] == [
        (True, True), (False, False), (False, False)]
