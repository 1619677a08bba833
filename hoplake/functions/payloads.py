"""Strict parsing of JSON payloads.

`from_json` ignores anything after the first value, which would silently drop the second of two
concatenated pages. Each payload is therefore parsed inside an envelope, between two sentinel keys
derived from its hash. A payload cannot feasibly contain its own hash, so the sentinels are the only
parsed keys only if the payload is complete JSON with no unmatched closing brackets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from hoplake.functions.logic import ColumnOrName, as_column, let
from hoplake.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_WHITESPACE = " \t\r\n\f\v"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# `from_json` preserves the formatting of integers, so most pages need no quoting.
_REFORMATTED_NUMBER_PATTERN = r":\s*+(?:-?\d++[.eE]|-0)"
# Match from the end of the previous match to the next numeric field, skipping string literals.
_NEXT_NUMBER_FIELD_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+[-\d]))*+:\s*+)({_NUMBER_PATTERN})'
)


def _parse_single_value(text: Column, value_type: DataType) -> Column:
    """Parse `text` into a one-element array, or return null if it is not exactly one JSON value."""

    def parse_envelope(sentinels: Column) -> Column:
        def validate_envelope(parsed: Column) -> Column:
            is_valid = parsed["rejected"].isNull() & (
                F.map_keys(parsed["envelope"]) == sentinels
            )
            values = F.get(F.map_values(parsed["envelope"]), 0)
            return F.when(is_valid & (F.array_size(values) == 1), values)

        parts = [
            '{"envelope":{"',
            sentinels[0],
            '":[',
            text,
            '],"',
            sentinels[1],
            '":[]}}',
        ]
        schema = build_schema(
            envelope=MapType(STRING, ArrayType(value_type)), rejected=STRING
        )
        return let(
            F.from_json(F.concat(*map(F.lit, parts)), schema, _STRICT_JSON_OPTIONS),
            validate_envelope,
        )

    sentinels = let(
        F.md5(text), lambda digest: F.array(digest, F.concat(digest, F.lit(".")))
    )
    return let(sentinels, parse_envelope)


def first_non_whitespace_char(payload: ColumnOrName) -> Column:
    """Return the first non-whitespace character, or an empty string for a blank payload."""
    return F.substring(F.ltrim(payload, F.lit(_WHITESPACE)), 1, 1)


def is_json(payload: ColumnOrName) -> Column:
    """Check whether the payload is exactly one valid JSON value of any type."""
    return _parse_single_value(as_column(payload), STRING).isNotNull()


def parse_json_objects(payload: ColumnOrName, element_type: DataType) -> Column:
    """Parse a page into an array of `element_type`, which must be a struct or map type.

    Accepts an array of objects, a single object or a blank payload. Anything else returns null.
    """
    payload = as_column(payload)
    is_object = first_non_whitespace_char(payload) == "{"
    array_text = (
        F.when(is_object, F.concat(F.lit("["), payload, F.lit("]")))
        .when(first_non_whitespace_char(payload) == "", "[]")
        .otherwise(payload)
    )

    def validate_objects(objects: Column) -> Column:
        is_valid = ~F.exists(objects, F.isnull) & (
            ~is_object | (F.array_size(objects) == 1)
        )
        return F.when(is_valid, objects)

    return let(
        F.get(_parse_single_value(array_text, ArrayType(element_type)), 0),
        validate_objects,
    )


def quote_numbers(payload: ColumnOrName) -> Column:
    """Quote numeric field values so that `from_json` does not reformat 1.50 as 1.5."""
    payload = as_column(payload)
    quoted = F.regexp_replace(payload, _NEXT_NUMBER_FIELD_PATTERN, '$1"$2"')
    return F.when(payload.rlike(_REFORMATTED_NUMBER_PATTERN), quoted).otherwise(payload)


def to_single_line(payload: ColumnOrName) -> Column:
    """Replace line breaks with tabs, which are valid in exactly the same places in JSON."""
    tab = F.lit("\t")
    return F.replace(F.replace(as_column(payload), F.lit("\n"), tab), F.lit("\r"), tab)
