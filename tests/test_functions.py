import json
from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import table
from wardhouse.functions import json_objects, text, times

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=4,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["a", "A", "a.b", "é", "", '"', "]"]), JSON_VALUES
)


def evaluate_column_function(spark, data_type, values, function):
    return [
        row[0]
        for row in table(spark, f"v {data_type}", zip(values))
        .select(function(col("v")))
        .collect()
    ]


def test_strict_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-1-05",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05T00",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate_column_function(
        spark, "string", ["2024-02-29", *invalid_dates], times.strict_date
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_seconds_between_counts_millisecond_boundaries_crossed(spark):
    start = times.timestamp_literal(datetime(1969, 12, 31, 0, 0, 0, 900))
    ends = [
        datetime(1969, 12, 31, 0, 0, 0, 1100),
        datetime(1969, 12, 30, 23, 59, 58, 500_000),
        None,
    ]
    seconds = evaluate_column_function(
        spark, "timestamp_ntz", ends, lambda end: times.seconds_between(start, end)
    )
    assert seconds == [0.001, -1.5, None]


def test_time_functions_ignore_daylight_saving_in_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    midnight = times.timestamp_literal(
        datetime(2025, 3, 9, 1, tzinfo=timezone(timedelta(hours=1)))
    )
    assert evaluate_column_function(
        spark, "timestamp_ntz", [dst_gap_time], times.hour_start
    ) == [datetime(2025, 3, 9, 2)]
    assert evaluate_column_function(
        spark,
        "timestamp_ntz",
        [dst_gap_time],
        lambda t: times.hours_between(midnight, t),
    ) == [2.5]


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    assert evaluate_column_function(
        spark, "string", ["\t\u00a0a b\n\u3000"], text.strip
    ) == ["a b"]


def test_quoting_escapes_special_characters(spark):
    name = "it's `a`.\\b"
    row = (
        spark.range(1)
        .selectExpr(f"{text.sql_string(name)} AS {text.quoted(name)}")
        .first()
    )
    assert row.asDict() == {name: name}


def test_object_members_preserves_value_types_and_duplicate_keys(spark):
    document = r'{"a": "1", "a": 1, "\u0062": null, "c": [true], "d": {"x": "y"}, "e": false, "f": "null"}'
    [members] = evaluate_column_function(
        spark, "string", [document], json_objects.object_members
    )
    assert [tuple(member) for member in members] == [
        ("a", "string", "1", '"1"'),
        ("a", "number", None, "1"),
        ("b", "null", None, "null"),
        ("c", "array", None, "[true]"),
        ("d", "object", None, '{"x":"y"}'),
        ("e", "boolean", None, "false"),
        ("f", "string", "null", '"null"'),
    ]


def test_object_members_is_empty_for_malformed_or_non_object_json(spark):
    # Synthetic test inputs, deliberately invalid as JSON objects.
    texts = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}, {"b": 2}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    texts += ['{"a": 1}] junk', '{"a": 1}]', "{1: 2}", '{"a": 01}']
    assert evaluate_column_function(
        spark, "string", texts, json_objects.object_members
    ) == [[]] * len(texts)


def test_merge_json_objects_preserves_numeric_precision(spark):
    numbers = "12345678901234567.89,1e400,-0.10,123456789012345678901234567890123456789012345.5E-400"
    old = f'{{"a":12345678901234567.89,"b":1e400,"c":{{":1":[{numbers},"1:",":"]}},"d":"7:"}}'
    merged = evaluate_column_function(
        spark,
        "string",
        [old],
        lambda stored: json_objects.merge_json_objects(stored, lit('{"e": 1.0}')),
    )
    assert merged == [old[:-1] + ',"e":1.0}']


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(JSON_OBJECTS, JSON_OBJECTS), min_size=8, max_size=8))
def test_merge_json_objects_matches_dict_update(spark, pairs):
    df = table(
        spark, "old string, new string", [map(json.dumps, pair) for pair in pairs]
    )
    merged = df.select(
        json_objects.merge_json_objects(col("old"), col("new"))
    ).collect()
    assert [json.loads(row[0]) for row in merged] == [
        {**old, **new} for old, new in pairs
    ]
