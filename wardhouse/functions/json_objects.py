"""Parse and merge JSON objects whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    equal_null,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    map_entries,
    named_struct,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Spark's parser rounds numbers, and "1" and 1 are indistinguishable when read as strings. Both are
# therefore parsed as tagged strings: a leading colon marks a string and a trailing colon marks a number.
TAG_LITERALS_REGEX = f'"({STRING_BODY_PATTERN})"|({NUMBER})', '"$2:$1"'
UNTAG_LITERALS_REGEX = f'("):({STRING_BODY_PATTERN}")|"({NUMBER}):"', "$1$2$3"


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse `text` with `schema`, returning null unless the entire string is a single JSON object.

    `from_json` stops at the end of the first value. Wrapping the text in an array turns any
    trailing content into a parse error, provided the text doesn't close that array itself.
    """
    unclosed_array = concat(lit("["), text)
    values = from_json(
        concat(unclosed_array, lit("]")), f"array<{schema}>", STRICT_JSON_OPTIONS
    )
    single_value = _evaluate_once(
        values, lambda parsed: when(size(parsed) == 1, get(parsed, 0))
    )
    return when(isnull(json_array_length(unclosed_array)), single_value)


def to_json_object(**members: Column | str) -> Column:
    """Serialize the given columns as a JSON object, including null values."""
    pairs = [part for name, value in members.items() for part in (lit(name), value)]
    return to_json(named_struct(*pairs), JSON_WRITE_OPTIONS)


def object_members(text: Column) -> Column:
    """Return the top-level members of a JSON object in document order, including duplicate keys.

    Each member is a struct of `key`, `value_kind`, `string_value` and `value_json`. Input that is null
    or not a JSON object yields an empty array. Numbers are preserved exactly at any nesting depth.
    """
    marked = from_json(regexp_replace(text, *TAG_LITERALS_REGEX), "map<string,string>")
    is_object = isnotnull(parse_json_object(text, "map<string,string>"))
    return when(is_object, transform(map_entries(marked), _decode_member)).otherwise(
        array()
    )


def merge_json_objects(*json_columns: Column) -> Column:
    """Shallow-merge JSON objects into a JSON string with sorted keys.

    Later values override earlier ones, even if they are JSON null. Nested values are replaced, not merged.
    """
    members = flatten(transform(array(*json_columns), object_members))
    sorted_members = sort_array(transform(members, _to_sortable_member))
    deduplicated = _evaluate_once(sorted_members, _deduplicate_by_key)
    serialized = transform(
        deduplicated, lambda m: concat_ws(":", _to_json_string(m["key"]), m["json"])
    )
    return concat(lit("{"), array_join(serialized, ","), lit("}"))


def _decode_member(marked: Column) -> Column:
    value = marked["value"]
    first_char = substring(value, 1, 1)
    kind = (
        when(isnull(value), "null")
        .when(first_char == ":", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    string_value = when(first_char == ":", substr(value, lit(2)))
    value_json = (
        when(first_char == ":", _to_json_string(string_value))
        .when(first_char.isin("{", "["), regexp_replace(value, *UNTAG_LITERALS_REGEX))
        .otherwise(coalesce(rtrim(value, lit(":")), lit("null")))
    )
    return struct(
        substr(marked["key"], lit(2)).alias("key"),
        kind.alias("value_kind"),
        string_value.alias("string_value"),
        value_json.alias("value_json"),
    )


def _to_sortable_member(member: Column, position: Column) -> Column:
    return struct(
        member["key"].alias("key"),
        (-position).alias("age"),
        member["value_json"].alias("json"),
    )


def _deduplicate_by_key(members: Column) -> Column:
    return F.filter(
        members, lambda m, i: ~equal_null(m["key"], get(members, i - 1)["key"])
    )


def _to_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however many times `func` references it."""
    return get(transform(array(value), func), 0)
