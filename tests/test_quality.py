import datetime as dt
import json


from kilowave.operators import quality as Q
from kilowave.operators.contract_check import validate_contract
from tests.helpers import DROP, UTC, bronze_rows, reading


def reasons(spark, bodies):
    checked = Q.validate_readings(Q.parse_readings(bronze_rows(spark, bodies)))
    return [r.validation_reason for r in checked.orderBy("stream_offset").collect()]


def test_consumption_and_power_factor_bounds(spark):
    bodies = [reading(consumption_kwh=0), reading(consumption_kwh=1000),
              reading(consumption_kwh=1000.01), reading(power_factor=-1),
              reading(power_factor=1), reading(power_factor=None)]
    assert reasons(spark, bodies) == ["", "", "INVALID_CONSUMPTION_OR_DEMAND", "", "", ""]


def test_blank_and_malformed_bodies(spark):
    got = reasons(spark, ["", "   ", None, "{bad", '{"schema_version":"2.0"'])
    assert got[:3] == ["INVALID_JSON_OR_SCHEMA; MISSING_REQUIRED_FIELD"] * 3
    assert got[3] == "MISSING_REQUIRED_FIELD"
    assert got[4] == "MISSING_REQUIRED_FIELD"


def test_every_failing_code_in_rule_order(spark):
    body = reading(schema_version="1.0", quality_code="BOGUS")
    assert reasons(spark, [body]) == ["UNSUPPORTED_SCHEMA_VERSION; INVALID_QUALITY_CODE"]


def test_each_rule(spark):
    bodies = [reading(event_type="HEARTBEAT"), reading(interval_minutes=30),
              reading(demand_kw=-0.1), reading(interval_end_utc="2026-03-06T00:16:00+00:00"),
              reading(quality_code="actual"), reading(quality_code=" ACTUAL"),
              reading(meter_id=DROP), reading(consumption_kwh="0.5")]
    assert reasons(spark, bodies) == [
        "UNSUPPORTED_EVENT_TYPE", "INVALID_INTERVAL_MINUTES", "INVALID_CONSUMPTION_OR_DEMAND",
        "INVALID_INTERVAL_BOUNDARY", "INVALID_QUALITY_CODE", "INVALID_QUALITY_CODE",
        "MISSING_REQUIRED_FIELD", "MISSING_REQUIRED_FIELD"]


def test_null_conditions_do_not_fire_and_nan_demand_passes(spark):
    bodies = [reading(quality_code=DROP, schema_version=DROP, event_type=DROP),
              '{"event_id":"e","meter_id":"m","interval_start_utc":"2026-03-06T00:00:00Z",'
              '"consumption_kwh":1,"demand_kw":NaN}',
              '{"event_id":"e","meter_id":"m","interval_start_utc":"2026-03-06T00:00:00Z",'
              '"consumption_kwh":NaN,"demand_kw":1}']
    assert reasons(spark, bodies) == ["", "", "INVALID_CONSUMPTION_OR_DEMAND"]


def test_timestamp_forms_parse_to_utc(spark):
    bodies = [reading(interval_start_utc=t) for t in (
        "2026-03-06T00:00:00Z", "2026-03-06T00:00:00.000Z", "2026-03-06T01:00:00+01:00",
        "2026-03-06T00:00:00")]
    parsed = Q.parse_readings(bronze_rows(spark, bodies)).orderBy("stream_offset").collect()
    assert {r.interval_start_utc for r in parsed} == {dt.datetime(2026, 3, 6, 0, 0)}


def test_newest_delivery_wins_with_numeric_offset(spark):
    a = bronze_rows(spark, [reading(consumption_kwh=1.0)], start_offset=9)
    b = bronze_rows(spark, [reading(consumption_kwh=2.0)], start_offset=10)
    silver = Q.silver_readings(Q.check_bronze(a.unionByName(b))).collect()
    assert len(silver) == 1 and silver[0].stream_offset == 10 and silver[0].consumption_kwh == 2.0


def test_partition_number_breaks_offset_ties(spark):
    a = bronze_rows(spark, [reading(consumption_kwh=1.0)], start_offset=5, partition="9")
    b = bronze_rows(spark, [reading(consumption_kwh=2.0)], start_offset=5, partition="10")
    silver = Q.silver_readings(Q.check_bronze(a.unionByName(b))).collect()
    assert silver[0].stream_partition == "10"


def test_superseded_marks_corrections(spark):
    a = bronze_rows(spark, [reading(consumption_kwh=1.0), reading(event_id="ev-2")], start_offset=1)
    b = bronze_rows(spark, [reading(consumption_kwh=2.0), reading(event_id="ev-2")], start_offset=11)
    rows = {(r.event_id, r.stream_offset): r for r in
            Q.superseded_readings(Q.check_bronze(a.unionByName(b))).collect()}
    assert set(rows) == {("ev-1", 1), ("ev-2", 2)}
    assert rows[("ev-1", 1)].changed is True and rows[("ev-1", 1)].winner_offset == 11
    assert rows[("ev-2", 2)].changed is False


def test_late_arrival_boundary(spark):
    on_time = bronze_rows(spark, [reading(event_id="a")], start_offset=1,
                          ingested_at=dt.datetime(2026, 3, 8, 0, 0, tzinfo=UTC))
    late = bronze_rows(spark, [reading(event_id="b")], start_offset=2,
                       ingested_at=dt.datetime(2026, 3, 8, 0, 0, 1, tzinfo=UTC))
    checked = Q.check_bronze(on_time.unionByName(late), late_after_hours=48)
    got = {r.event_id: r.validation_reason for r in checked.collect()}
    assert got == {"a": "", "b": "LATE_ARRIVAL"}


def test_json_kind(spark):
    bodies = ['{"a":1}', " [1,2] ", '"x"', "12.5", "NaN", "true", "null", "{bad", "",
              '{"a":1} trailing', None]
    df = bronze_rows(spark, bodies)
    got = [r.json_type for r in Q.decode_payload(df).orderBy("stream_offset").collect()]
    assert got == ["object", "array", "string", "number", "number", "boolean", "null",
                   None, None, None, None]


def test_reconciliation_balances(spark):
    a = bronze_rows(spark, [reading(), reading(consumption_kwh=-1), "", reading()])
    out = Q.bronze_reconciliation(Q.check_bronze(a)).collect()[0]
    assert (out.bronze_rows, out.quarantined, out.superseded, out.silver_rows) == (4, 2, 1, 1)
    assert out.balanced


def test_quarantine_keeps_raw_text(spark):
    a = bronze_rows(spark, ["{bad"])
    q = Q.quarantine_rows(Q.check_bronze(a)).collect()[0]
    assert q.raw_value == "{bad" and q.validation_reason == "MISSING_REQUIRED_FIELD"
    assert q.quarantined_at is not None


def test_text_after_a_body_makes_it_invalid(spark):
    whole = json.dumps(reading())
    bodies = [whole, f" {whole}\n", whole + "}", whole + ' {"x":1}', whole + ', "x": 1', whole + ", {}", whole + " end"]
    rows = bronze_rows(spark, bodies)
    meters = [r.meter_id for r in Q.parse_readings(rows).orderBy("stream_offset").collect()]
    assert meters == ["MTR-1", "MTR-1", *[None] * 5]
    kinds = [r.json_type for r in Q.decode_payload(rows).orderBy("stream_offset").collect()]
    assert kinds == ["object", "object", *[None] * 5]
    checked = validate_contract(rows).orderBy("stream_offset").collect()
    assert [r.violations for r in checked] == [[], [], *[["$body"]] * 5]


def test_kinds_of_single_values(spark):
    bodies = ["12", '12, "b": 3', "[1,2]", "1,2", '"a"', "null", "true", "1]", "NaN"]
    got = [r.json_type for r in Q.decode_payload(bronze_rows(spark, bodies)).orderBy("stream_offset").collect()]
    assert got == ["number", None, "array", None, "string", "null", "boolean", None, "number"]
