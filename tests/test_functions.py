import hashlib
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from deedwatch.functions.strict_json import is_json_object, with_json_object
from deedwatch.functions.text import name_based_uuid
from deedwatch.functions.times import hour_start, shortest_iso_text
from deedwatch.operators.json_profile import profile_json
from tests.builders import LONG_AGO, NOW, collect_sorted_rows


def applied(spark, column_fn, cases, data_type="string"):
    df = spark.createDataFrame([(case,) for case in cases], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def parse_json_objects(spark, json_strings, schema):
    df = spark.createDataFrame([(text,) for text in json_strings], "value string")
    return dict(with_json_object(df, "object", F.col("value"), schema).collect())


# The malformed JSON in this file is synthetic test data.
VALID_JSON_OBJECTS = [
    "{}",
    ' {"a": 1}\r\n',
    '{"a": 1, "a": 2}',
    '{"a": 1e999}',
    '{"a": "\\u0000"}',
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{}}",
    "{'a': 1}",
    '{"a": 1,}',
]
INVALID_JSON_OBJECTS += [
    '""',
    "7",
    "true",
    '{"a": "\\x"}',
    '{"a": [1}}',
    '{"a": {"b" 1}}',
    '{"a": tru}',
    "{} // note",
]
INVALID_JSON_OBJECTS += [
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "line\nbreak"}',
    '{"a": [1, 2',
    '{"a": "cut',
]


def test_strict_json_accepts_only_a_single_well_formed_object(spark):
    validity = applied(spark, is_json_object, VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS)
    assert validity == dict.fromkeys(VALID_JSON_OBJECTS, True) | dict.fromkeys(
        INVALID_JSON_OBJECTS, False
    )
    assert {
        text: parsed is not None
        for text, parsed in parse_json_objects(spark, validity, "a bigint").items()
    } == validity


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '{"n": 1, "t": "a", "b": true}': (1, "a", True),
        '{"n": "1", "t": 12, "b": "true"}': (None, "12", None),
        '{"n": 1.0, "t": 1.0, "b": 1}': (None, None, None),
        '{"n": 9223372036854775808, "t": 9223372036854775808}': (
            None,
            "9223372036854775808",
            None,
        ),
        '{"n": [1], "t": {"a": 1}, "b": false, "other": 1}': (None, None, False),
        '{"n": 1, "n": 2, "t": "", "B": true}': (2, "", None),
    }
    assert parse_json_objects(spark, cases, "n bigint, t string, b boolean") == cases


def test_type_mismatch_preserves_array_positions(spark):
    text = '{"items": [7, {"n": 1}, null, "{\\"n\\": 2}", [], {"n": 3}]}'
    parsed = parse_json_objects(spark, [text], "items array<struct<n bigint>>")
    assert parsed[text]["items"] == [None, (1,), None, None, None, (3,)]


def test_profile_handles_deep_nesting_and_skips_invalid_objects(spark):
    nested_json = '{"d":' * 60 + "null" + "}" * 60
    rows = [
        ('{"a": 1, "a": [[true, true]], "x.y": ""}', NOW),
        ('{"a": []}', LONG_AGO),
        (nested_json, NOW),
    ]
    df = spark.createDataFrame(
        rows + [(text, NOW) for text in INVALID_JSON_OBJECTS],
        "text string, at timestamp_ntz",
    )
    profile_df, unprofiled_df = profile_json(df.coalesce(2), "text", "at")
    assert collect_sorted_rows(unprofiled_df, "text") == sorted(
        INVALID_JSON_OBJECTS[1:]
    )
    assert collect_sorted_rows(
        profile_df.filter("json_path NOT LIKE '$.d%' OR json_type = 'null'")
    ) == [
        ("$.a", "array", 2, 2, LONG_AGO),
        ("$.a[]", "array", 1, 1, NOW),
        ("$.a[][]", "boolean", 2, 1, NOW),
        ("$" + ".d" * 60, "null", 1, 1, NOW),
        ("$.x.y", "string", 1, 1, NOW),
    ]


def test_profile_materializes_far_fewer_rows_than_its_input(spark):
    rows = [
        (f'{{"n": {n}, "a": [{n}, 0, {"null" if n % 3 else "true"}]}}', NOW)
        for n in range(3000)
    ]
    profile_df, _ = profile_json(
        spark.createDataFrame(rows, "text string, at timestamp_ntz").coalesce(2),
        "text",
        "at",
    )
    assert collect_sorted_rows(profile_df) == [
        ("$.a", "array", 3000, 3000, NOW),
        ("$.a[]", "boolean", 1000, 1000, NOW),
        ("$.a[]", "null", 2000, 2000, NOW),
        ("$.a[]", "number", 6000, 3000, NOW),
        ("$.n", "number", 3000, 3000, NOW),
    ]
    assert spark.read.parquet(*profile_df.inputFiles()).count() < len(rows) / 10


def test_profile_counts_record_once_when_nested_and_dotted_paths_collide(spark):
    nested = '"a":' + '{"a":' * 5 + '[{"b": 1}, {"b": 1}, {"b": 2}]' + "}" * 5
    dotted = '"a.a.a.a.a.a[].b": 1'
    rows = [
        (f"{{{members}}}", NOW)
        for members in [nested, dotted, f"{nested}, {dotted}"] * 50
    ]
    df = spark.createDataFrame(
        [*rows, (f"{{{nested}}}", LONG_AGO)], "text string, at timestamp_ntz"
    )
    profile_df, _ = profile_json(df.coalesce(2), "text", "at")
    assert collect_sorted_rows(profile_df.filter("json_type = 'number'")) == [
        ("$.a.a.a.a.a.a[].b", "number", 403, 151, LONG_AGO)
    ]


def test_name_based_uuid_matches_uuid_v3(spark):
    names = [f"name-{number}" for number in range(40)]
    expected = {
        name: str(uuid.UUID(bytes=hashlib.md5(name.encode()).digest(), version=3))
        for name in names
    }
    assert applied(spark, name_based_uuid, names) == expected


def test_timestamp_functions_ignore_session_time_zone(spark, as_if_large):
    cases = {
        datetime(2026, 3, 8, 2, 0): "2026-03-08T02:00",
        datetime(2026, 3, 8, 2, 30, 7): "2026-03-08T02:30:07",
        datetime(2026, 3, 8, 2, 30, 0, 120_000): "2026-03-08T02:30:00.120",
        datetime(2026, 3, 8, 2, 30, 0, 100): "2026-03-08T02:30:00.000100",
    }
    assert applied(spark, shortest_iso_text, cases, "timestamp_ntz") == cases
    assert set(applied(spark, hour_start, cases, "timestamp_ntz").values()) == {
        datetime(2026, 3, 8, 2)
    }
