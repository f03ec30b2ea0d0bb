"""Bodies that a lenient reader would accept, made up for the test."""

from kilowave.operators import quality as Q
from kilowave.operators.contract_check import validate_contract
from kilowave.operators.kpis import bronze_categories
from tests.helpers import bronze_rows, reading


def test_values_of_another_type_are_null(spark):
    body = ('{"event_id":"a","meter_id":5,"demand_kw":"NaN","consumption_kwh":NaN,"voltage_v":"230","tamper_flag":"true",'
            '"device_events":[1,2],"measurement_events":["x",null],"interval_minutes":"15","interval_end_utc":12}')
    row = Q.parse_readings(bronze_rows(spark, [body])).first()
    assert row["event_id"] == "a" and row["consumption_kwh"] != row["consumption_kwh"]
    assert row["measurement_events"] == ["x", None]
    assert all(row[c] is None for c in ("meter_id", "demand_kw", "voltage_v", "tamper_flag", "device_events",
                                        "interval_minutes", "interval_end_utc"))


def test_only_one_complete_object_is_read(spark):
    kinds = {
        '{"event_id":"a"}': "object", ' {"event_id" : "a"}\n': "object", '{"event_id":"b","event_id":"a"}': "object",
        '{"event_id":"a","x":{"y":1,"y":2}}': "object", '{"event_id":"a"} x': None, '{"event_id":"a"},{"event_id":"a"}': None,
        '{"event_id":"a"}],"after":true,"x":[{}': None, '{"event_id":"a"}]': None, '{"event_id":"a",}': None,
        "{'event_id':'a'}": None, '[{"event_id":"a"}]': "array", '"a"': "string", "null": "null", "true": "boolean",
        "-1.5": "number", "NaN": "number", "1 2": None, "": None, None: None,
    }
    rows = bronze_rows(spark, list(kinds))
    found = {r["stream_offset"]: r for r in Q.decode_payload(rows).collect()}
    parsed = {r["stream_offset"]: r["event_id"] for r in Q.parse_readings(rows).collect()}
    broken = {r["stream_offset"]: r["violations"] for r in validate_contract(rows).collect()}
    for k, (body, kind) in enumerate(kinds.items()):
        assert (found[k]["is_json"], found[k]["json_type"]) == (kind is not None, kind), body
        assert parsed[k] == ("a" if kind == "object" else None), body
        assert (broken[k] == ["$body"]) == (kind != "object"), body


def test_categories_follow_the_strict_parse(spark):
    rows = bronze_rows(spark, [reading(), reading(customer_segment=5), '{"service_point_type":"ELECTRIC"} x'])
    got = {(r["service_point_type"], r["customer_segment"]): r["events"] for r in bronze_categories(rows).collect()}
    assert got == {("ELECTRIC", "RESIDENTIAL"): 1, ("ELECTRIC", None): 1, (None, None): 1}


def test_bodies_are_parsed_once(spark):
    silver = Q.silver_readings(Q.check_bronze(bronze_rows(spark, [reading()])))
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 3  # one parse, and its guard
