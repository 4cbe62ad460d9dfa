"""Permissive reading of landed lines, checked case by case and against a plain-Python reader."""

import json

from pyspark.sql import functions as F

from brewlake.plans import diagnostics
from brewlake.schema import RAW_FIELDS, RAW_TEXT_FIELDS
from brewlake.sources.api import body_elements
from brewlake.sources.bronze import scan_bronze_json
from brewlake.sources.tables import read_table
from tests.rows import lines


def _scan(spark, payloads):
    return {r.line_no: r for r in scan_bronze_json(lines(spark, payloads)).collect()}


def test_json_cases(spark):
    # Lines made up for the test, including cut-off and invalid JSON on purpose.
    rows = _scan(spark, [
        '{"id": 1, "latitude": 35.2570, "extra": 1}',
        '{"id": "b", "is_closed": "yes"}',
        '{"id": null}',
        '{broken',
        '',
        '   ',
        'null',
        '[{"id": "x"}]',
        '{"id": "S\\u00e3o", "longitude": -1.50E2, "is_closed": true, "name": "x\\ty"}',
    ])
    assert set(rows) == {1, 2, 3, 4, 7, 8, 9}
    assert rows[1].id == "1" and rows[1].latitude == "35.2570"
    assert rows[2].id == "b" and rows[2].is_closed is None
    assert all(rows[3][f] is None for f in RAW_FIELDS)
    for n in (4, 7, 8):
        assert all(rows[n][f] is None for f in RAW_FIELDS)
    assert rows[9].id == "São" and rows[9].longitude == "-1.50E2" and rows[9].is_closed is True and rows[9].name == "x\ty"


def _python_reader(payload: str) -> dict | None:
    """Brute-force reference: Python's json, keeping number literals as written."""
    if not payload.strip():
        return None
    try:
        obj = json.loads(payload, parse_float=str, parse_int=str)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in RAW_FIELDS}
    out = {}
    for f in RAW_TEXT_FIELDS:
        v = obj.get(f)
        out[f] = v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    closed = obj.get("is_closed")
    out["is_closed"] = closed if isinstance(closed, bool) else None
    return out


def test_scan_matches_python_reader_on_whole_table(spark, data_dir):
    bronze = read_table(spark, f"{data_dir}/sf0.001", "bronze_lines")
    want = {}
    for r in bronze.collect():
        rec = _python_reader(r.payload)
        if rec is not None:
            want[(r.run_id, r.ingestion_date, r.file_name, r.line_no)] = rec
    got = {(r.run_id, r.ingestion_date, r.file_name, r.line_no): {f: r[f] for f in RAW_FIELDS} for r in scan_bronze_json(bronze).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:3]


def test_bad_line_reasons(spark):
    # Made-up lines, some deliberately not JSON objects.
    df = lines(spark, ['{"name": "x"}', '{"id": null}', '{"id": " \\t"}', '{"id": 7}', '{"id": "a"}', 'nope', '', '{"id": "\\u00a0"}'])
    got = {r.line_no: r.reason for r in diagnostics.bronze_bad_lines(df).collect()}
    assert got == {1: "id_absent", 2: "id_null", 3: "id_blank", 6: "not_object", 8: "id_blank"}


def test_type_mismatches_and_unknown_fields(spark):
    df = lines(spark, ['{"id": 5, "latitude": "1", "is_closed": "yes", "tags": [1]}', '{"id": "a", "is_closed": false, "tags": null}', 'oops'])
    mism = {(r.field, r.line_count) for r in diagnostics.bronze_type_mismatches(df).collect()}
    assert mism == {("id", 1), ("is_closed", 1)}
    unknown = {(r.field, r.line_count) for r in diagnostics.bronze_unknown_fields(df).collect()}
    assert unknown == {("tags", 2)}


def test_only_one_whole_json_object_is_a_record(spark):
    lines = ['{"id":"a"} xyz', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', "{'id':'a'}", '[{"id":"a"}]', ' {"id":"a"} ']
    df = spark.createDataFrame([("r", "d", "f", i, p) for i, p in enumerate(lines)],
                               "run_id string, ingestion_date string, file_name string, line_no int, payload string")
    assert [r.id for r in sorted(scan_bronze_json(df).collect(), key=lambda r: r.line_no)] == [None] * 5 + ["a"]


def test_a_nested_number_does_not_change_a_text(spark):
    payload = '{"nested": {"latitude": 35.2570}, "latitude": "35.257", "longitude": 80.10}'
    df = spark.createDataFrame([("r", "d", "f", 1, payload)],
                               "run_id string, ingestion_date string, file_name string, line_no int, payload string")
    row = scan_bronze_json(df).first()
    assert (row.latitude, row.longitude) == ("35.257", "80.10")


def test_response_bodies_are_whole_arrays_and_elements_keep_their_json_form(spark):
    bodies = ['[{"id":"1"}] x', "[]x", '{"a":1}', "[]", '["a",null,{"b":"c"}]']
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(body_elements(F.col("body")).alias("e"))
    assert [r.e for r in df.collect()] == [None, None, None, [], ['"a"', "null", '{"b":"c"}']]


def test_nothing_may_stand_behind_or_beside_the_object(spark):
    # Deliberately broken lines.
    broken = ['{"id":"a"}] junk', '{"id":"a"}} junk', '{"id":"a"},{"id":"b"}] x', '{"id":"a","latitude":NaN}', '{"id":"a","latitude":Infinity}', '{"id":"a"}]']
    rows = _scan(spark, broken)
    assert len(rows) == len(broken) and all(r[f] is None for r in rows.values() for f in RAW_FIELDS)
    bodies = spark.createDataFrame([("[]] x",), ('[{"id":"a"}]]',), ('[{"id":"a"}],[]',), ("[NaN]",)], "body string")
    assert [r.e for r in bodies.select(body_elements(F.col("body")).alias("e")).collect()] == [None] * 4


def test_numbers_are_kept_as_their_own_field_has_them(spark):
    # Made-up numbers and texts that look like them.
    rows = _scan(spark, [
        '{"x":{"latitude":1.5},"latitude":1.50}', '{"latitude":1.50,"x":{"latitude":1.5}}', '{"latitude":1e400,"longitude":-0,"phone":0.10}',
        '{"name":"say \\"latitude\\": 2.50, ok","latitude": 2.5 ,"city":"c:\\\\"}', '{"street":{"n":1.25},"latitude":7.00}',
        '{"postal_code":12345678901234567890123,"name":"' + "a: 1.0 " * 20000 + '"}',
    ])
    assert [rows[n].latitude for n in range(1, 6)] == ["1.50", "1.50", "1e400", "2.5", "7.00"]
    assert (rows[3].longitude, rows[3].phone) == ("-0", "0.10")
    assert (rows[4].name, rows[4].city) == ('say "latitude": 2.50, ok', "c:\\")
    assert rows[5].street == '{"n":1.25}' and rows[6].postal_code == "12345678901234567890123"
