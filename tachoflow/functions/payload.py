"""Strict parsing of JSON message bodies. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    substr,
    substring,
    timestamp_seconds,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from tachoflow.functions.iso_time import parse_iso_time
from tachoflow.functions.time import DAY, to_micros
from tachoflow.schemas import MEASURES, READING_SCHEMA, column_types, make_schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The format nearly all trackers send: an ISO-8601 timestamp with seconds and a UTC offset.
FULL_ISO_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
INTEGER_PATTERN = r"\A-?\d+\z"
# The maximum distance of a timestamp from the epoch, in seconds, rounded down to whole days.
MAX_EPOCH_SECONDS = (2**63 - 1) // to_micros(DAY) * 86_400
JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
JSON_WHITESPACE_PATTERN = r"\A[ \t\r\n]*\z"

VALID_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
VALID_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=[\s,}])"
# Resumes at the previous match and consumes whole strings, so a colon inside a string is never read as a separator.
VALUE_PREFIX_PATTERN = rf'\G(?:[^"]*+{JSON_STRING_PATTERN}){{1,8}}?\s*+:\s*+'
NEXT_SCALAR_PATTERN = rf'(?<lead>{VALUE_PREFIX_PATTERN})(?:(?<quote>"){VALID_STRING_CONTENT_PATTERN}"|{VALID_NUMBER_PATTERN})'

# Spark re-serializes numbers when it reads a JSON value as a string. This matches values that may have been altered.
REWRITTEN_VALUE_PATTERN = r'\A(?:-?\d+\.\d|0\z|[\[{"])'
NEXT_NUMBER_PATTERN = (
    rf'\G(?<lead>(?:[^"\d-]++|{JSON_STRING_PATTERN})*+)(?<number>[-+.\deE]++)'
)
# A Unicode noncharacter, reserved for internal use.
NUMBER_MARKER = "\ufdd0"

SENTINEL_FIELD = "frame_mark"

# Fields restricted to specific JSON types. The two ID fields accept any type and keep its JSON text.
TYPED_FIELDS = ["event_time", *MEASURES]

# Read event_time as a string first: Spark's own conversion would interpret `10:20` as a time on the current date.
RAW_READING_SCHEMA = make_schema(
    **{**column_types(READING_SCHEMA), "event_time": StringType()}
)
STRING_MAP_TYPE = MapType(StringType(), StringType())


def decode_body(body_col: str = "body") -> Column:
    """Decode a binary column as a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(body_col).cast("string"))


def parse_wrapped_json(text: Column, schema: DataType) -> Column:
    """Parse JSON text into a struct or map inside a wrapper array, which `unwrap_json_object` removes.

    `from_json` alone returns a struct of nulls for both `{}` and malformed input, and ignores trailing content.
    Wrapping the text in an array with a sentinel makes truncated bodies and trailing content detectable.
    The sentinel is a hash of the text itself, so a body cannot forge it and close the array early.
    """
    element_type = (
        make_schema(**column_types(schema), **{SENTINEL_FIELD: StringType()})
        if isinstance(schema, StructType)
        else schema
    )
    wrapped = concat(
        lit("["),
        text,
        lit(f',{{"{SENTINEL_FIELD}":"'),
        _sentinel_value(text),
        lit('"}]'),
    )
    return from_json(wrapped, ArrayType(element_type), STRICT_JSON_OPTIONS)


def unwrap_json_object(wrapped: Column, text: Column) -> Column:
    """Extract the parsed object from its wrapper array; null unless `text` was exactly one complete JSON object."""
    return when(
        (size(wrapped) == 2)
        & (get(wrapped, 1)[SENTINEL_FIELD] == _sentinel_value(text)),
        wrapped[0],
    )


def _sentinel_value(text: Column) -> Column:
    return F.hex(xxhash64(text))


def parse_event_time(value: Column, text: Column) -> Column:
    """Parse `event_time` from an ISO-8601 string (UTC if it has no offset) or integer epoch seconds.

    Args:
        value: the field value as a string.
        text: the full body. It is reparsed only if the value is all digits, to distinguish a number from a string.
    """
    numeric_value = from_json(
        text, make_schema(event_time=LongType()), STRICT_JSON_OPTIONS
    )["event_time"]
    is_valid_epoch = value.rlike(INTEGER_PATTERN) & value.try_cast("long").between(
        -MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS
    )
    return (
        when(value.rlike(FULL_ISO_TIME_PATTERN), value.try_cast("timestamp_ltz"))
        .when(
            is_valid_epoch & (numeric_value == value.try_cast("long")),
            timestamp_seconds(value.try_cast("long")),
        )
        .when(value.isNotNull(), parse_iso_time(value))
    )


def extract_raw_id(field_name: str, value: Column, text: Column) -> Column:
    """Extract an ID field as sent, preserving literals like `1.50` and `1e3` that parsing turns into 1.5 and 1000.0.

    The body is reparsed only if the value may have been altered, with its numbers quoted and wrapped in markers.
    """
    quoted_json = regexp_replace(
        text,
        NEXT_NUMBER_PATTERN,
        f'${{lead}}"{NUMBER_MARKER}${{number}}{NUMBER_MARKER}"',
    )
    marked_value = from_json(
        quoted_json, make_schema(**{field_name: StringType()}), STRICT_JSON_OPTIONS
    )[field_name]
    raw_value = regexp_replace(
        marked_value, f'"?{NUMBER_MARKER}([-+.\\deE]+){NUMBER_MARKER}"?', "$1"
    )
    return when(value.rlike(REWRITTEN_VALUE_PATTERN), raw_value).otherwise(value)


def typed_fields_as_text(text: Column) -> Column:
    """Parse a body's typed fields into a struct of strings, where a field is null only if no value was sent."""
    return from_json(
        text,
        make_schema(**dict.fromkeys(TYPED_FIELDS, StringType())),
        STRICT_JSON_OPTIONS,
    )


def mask_json_values(text: Column) -> Column:
    """Replace numeric and string field values in JSON text with `0` and `"0"`, on a best-effort basis.

    Keys, value types and syntax errors are preserved, so bodies with the same structure produce the same text.
    """
    return regexp_replace(text, NEXT_SCALAR_PATTERN, "${lead}${quote}0${quote}")


def prefix_json_strings(text: Column) -> Column:
    """Prefix every string in the JSON text with `s`, including keys.

    Parsing into `STRING_MAP_TYPE` drops the quotes that distinguish `"48"` from `48`, but preserves the prefix.
    """
    return regexp_replace(text, JSON_STRING_PATTERN, '"s$1"')


def strip_string_prefix(prefixed_value: Column) -> Column:
    """Remove the prefix added by `prefix_json_strings`."""
    return substr(prefixed_value, lit(2))


def value_kind(prefixed_value: Column) -> Column:
    """Return the JSON type of a value parsed from the output of `prefix_json_strings`."""
    first_char = substring(prefixed_value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def deduplicate_map_entries(map_col: Column) -> Column:
    """Return the entries of a parsed JSON map, keeping only the last value for each duplicate key."""
    keys = map_keys(map_col)
    entries = map_entries(map_col)

    def is_last(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        F.filter(entries, is_last)
    )
