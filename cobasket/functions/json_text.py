"""Strict JSON Lines parsing, where each line must be exactly one JSON object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    octet_length,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_line"

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'

# Captures everything since the last match, skipping over string literals, then a valid number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
# Prefix for numbers that are parsed as strings. Assumed never to occur in real data.
_NUMBER_TAG = "numeral-7c1f0b9e4d2a4e6f8b35a90d61c7e248:"

# Maps a value's first character to its JSON type, once strings are tagged. All others are numbers.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def _parse_strict_object(line: Column, object_type: DataType) -> Column:
    """Parse the line as ``object_type``, returning null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    wrapped in an array and followed by a sentinel, which is reached only if the line is valid.
    """
    sentinel = octet_length(line).cast("string")
    wrapped = concat(
        lit("["), line, lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, lit('"}]')
    )

    def unwrap_if_valid(values: Column) -> Column:
        reached_end = get(values, 1)[_SENTINEL_FIELD].cast("string") == sentinel
        return when((size(values) == 2) & reached_end, get(values, 0))

    # ``transform`` ensures the line is parsed once, however often the result is referenced.
    parsed = from_json(wrapped, ArrayType(object_type), _STRICT_JSON_OPTIONS)
    return transform(array(parsed), unwrap_if_valid)[0]


def parse_object_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Extract top-level fields as a struct of strings, or null if the line is not a JSON object.

    Strings are unescaped, other values become their JSON text, and missing fields are null. Numbers
    are quoted before parsing to preserve their format, as Spark would turn ``1.50`` into ``1.5``.
    """

    def restore_numbers(record: Column) -> Column:
        number_pattern = f'"?{_NUMBER_TAG}([^"]*)"?'
        values = [
            regexp_replace(record[name], number_pattern, "$1").alias(name)
            for name in field_names
        ]
        return when(record.isNotNull(), struct(*values))

    fields = [
        StructField(name, StringType()) for name in [*field_names, _SENTINEL_FIELD]
    ]
    quoted = regexp_replace(line, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"')
    return transform(
        array(_parse_strict_object(quoted, StructType(fields))), restore_numbers
    )[0]


def infer_field_types(line: Column) -> Column:
    """Return distinct top-level ``(field, kind)`` pairs, or null if the line is not a JSON object.

    ``"1"`` and ``1`` are indistinguishable when parsed as strings, so every string literal,
    including keys, is first tagged with a leading ``s``.
    """
    type_lookup = map_from_arrays(lit([*_JSON_TYPES]), lit([*_JSON_TYPES.values()]))

    def infer_entry_type(entry: Column) -> Column:
        first_char = substring(coalesce(entry["value"], lit("null")), 1, 1)
        json_type = coalesce(type_lookup[first_char], lit("number"))
        return struct(
            substr(entry["key"], lit(2)).alias("field"), json_type.alias("kind")
        )

    tagged = regexp_replace(line, _STRING_LITERAL, '"s$1"')
    values = _parse_strict_object(tagged, MapType(StringType(), StringType()))
    return array_distinct(transform(map_entries(values), infer_entry_type))
