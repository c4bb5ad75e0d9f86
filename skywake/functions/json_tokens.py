"""Strict JSON parsing that preserves the type of each value.

``from_json`` alone is too permissive for validation: it ignores trailing content, keeps an earlier
value of a duplicate key if the last has the wrong type, and cannot distinguish ``"5"`` from ``5``
in a string field. To work around this, a marker is inserted after the opening quote of every string
in the payload, including keys. Each value is then parsed as a *token*: its JSON text, or the
marker-prefixed content for a string. An unmarked sentinel (``seal``), which no payload can contain,
is appended; it is the second array element only if the payload was exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)

from skywake.functions.binding import let

TOKEN_MARKER = "~"
TOKEN_MAP_TYPE = "map<string, string>"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    "maxNumLen": str(2**31 - 1),
}

# Tokens for non-finite doubles: quoted NaN, Infinity and -Infinity, and numbers that overflow.
_NON_FINITE_TOKENS = (
    f"{TOKEN_MARKER}NaN",
    f"{TOKEN_MARKER}Infinity",
    f"{TOKEN_MARKER}-Infinity",
    '"Infinity"',
    '"-Infinity"',
)


def build_token_schema(field_names: Iterable[str]) -> str:
    """Build a DDL schema that reads the given fields as tokens and ignores all other fields."""
    return (
        "struct<seal: string, "
        + ", ".join(f"`{TOKEN_MARKER}{name}`: string" for name in field_names)
        + ">"
    )


def parse_object(payload: Column, token_schema: str) -> Column:
    """Parse top-level tokens by marked key. Returns null unless the payload is one JSON object."""
    marked_json = regexp_replace(payload, _STRING_PATTERN, f'"{TOKEN_MARKER}$1')
    wrapped_json = concat(lit('{"values":['), marked_json, lit(',{"seal":""}]}'))
    parsed = from_json(
        wrapped_json,
        f"values array<{token_schema}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_payload(envelope: Column) -> Column:
        values = envelope["values"]
        is_valid = envelope["unreadable"].isNull() & get(values, 1)["seal"].isNotNull()
        return when(is_valid, get(values, 0))

    return let(parsed, unwrap_payload)


def parse_objects(token: Column, field_names: Iterable[str]) -> Column:
    """Parse each array element into tokens. Returns null unless the token is an array of objects."""
    objects = from_json(
        token, f"array<{build_token_schema(field_names)}>", _STRICT_JSON_OPTIONS
    )
    return when(token.startswith("["), objects)


def as_integer(token: Column) -> Column:
    """Cast a 64-bit integer token (no fraction or exponent) to bigint; other tokens yield null."""
    return token.try_cast("bigint")


def as_double(token: Column) -> Column:
    """Cast a number or quoted NaN, Infinity or -Infinity to double; other tokens yield null."""
    text = when(
        token.isin(*_NON_FINITE_TOKENS), btrim(token, lit(f'{TOKEN_MARKER}"'))
    ).otherwise(token)
    return text.try_cast("double")


def infer_token_type(token: Column) -> Column:
    """Return a token's JSON type, classifying numbers as ``integer`` or ``decimal``."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(TOKEN_MARKER), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )
