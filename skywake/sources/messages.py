"""The JSON messages of the three topics: their declared fields, decoding and encoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    forall,
    from_json,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from skywake.functions import json_tokens
from skywake.functions.binding import compute_once, let
from skywake.functions.geometry import is_finite

INTEGER = "bigint"
NUMBER = "double"
NEIGHBOURS = "array<struct<distance: double, plane_id: bigint>>"
_WIRE_NEIGHBOURS = "array<struct<_1: double, _2: bigint>>"

# Spellings that are certain to be valid: the digit counts rule out overflow.
_CANONICAL_INTEGER_PATTERN = r"-?+(?:0|[1-9]\d{0,17}+)"
_CANONICAL_NUMBER_PATTERN = (
    _CANONICAL_INTEGER_PATTERN + r"(?:\.\d{1,30}+)?+(?:[eE][-+]?+\d\d?+)?+"
)
_CANONICAL_PAIR_PATTERN = rf'\{{"_1": ?+{_CANONICAL_NUMBER_PATTERN}, ?+"_2": ?+{_CANONICAL_INTEGER_PATTERN}\}}'
_CANONICAL_PATTERNS = {
    INTEGER: _CANONICAL_INTEGER_PATTERN,
    NUMBER: _CANONICAL_NUMBER_PATTERN,
    NEIGHBOURS: rf"\[(?:{_CANONICAL_PAIR_PATTERN}(?:, ?+{_CANONICAL_PAIR_PATTERN})*+)?+\]",
}


class InvalidMessageError(ValueError):
    """Raised by strict jobs for the first message that does not fit its topic."""


@dataclass(frozen=True)
class Field:
    """One field of a message: its JSON name, its column and its type."""

    name: str
    column: str
    type: str

    @property
    def wire_type(self) -> str:
        """The type as messages carry it, where a neighbour is an object of ``_1`` and ``_2``."""
        return _WIRE_NEIGHBOURS if self.type == NEIGHBOURS else self.type


@dataclass(frozen=True)
class MessageFormat:
    """The fields of a topic's messages, in written order; a neighbour list comes last."""

    fields: tuple[Field, ...]

    def plus(self, *fields: Field) -> MessageFormat:
        """The format of the next topic, which carries these fields as well."""
        return MessageFormat(self.fields + fields)

    @property
    def columns(self) -> list[str]:
        """Names of the decoded columns."""
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        """The decoded columns in DDL."""
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)

    @property
    def plain_pattern(self) -> str:
        """Matches the valid payloads that hold just these fields, in order, on one line."""
        members = (
            f'"{field.name}": ?+{_CANONICAL_PATTERNS[field.type]}'
            for field in self.fields
        )
        return r"\A\{" + ", ?+".join(members) + r"\}\z"


# The wire names of the three topics' fields, in message order.
POSITION_FORMAT = MessageFormat(
    (
        Field("planeId", "plane_id", INTEGER),
        Field("x", "x", NUMBER),
        Field("y", "y", NUMBER),
        Field("z", "z", NUMBER),
        Field("timestamp", "event_ms", INTEGER),
        Field("velocity", "velocity", NUMBER),
    )
)
VELOCITY_FORMAT = POSITION_FORMAT.plus(
    Field("avgVelocity", "avg_velocity", NUMBER),
    Field("maxVelocity", "max_velocity", NUMBER),
    Field("minVelocity", "min_velocity", NUMBER),
)
NEIGHBOUR_FORMAT = VELOCITY_FORMAT.plus(
    Field("nearestPlanes", "nearest_planes", NEIGHBOURS)
)

TOPIC_FORMATS = {
    "position_messages": POSITION_FORMAT,
    "velocity_messages": VELOCITY_FORMAT,
    "neighbour_messages": NEIGHBOUR_FORMAT,
}


def encode(message_format: MessageFormat) -> Column:
    """A row as a one-line JSON ``payload``. Nulls are left out; NaN and infinities are quoted."""
    values = [
        col(f.column).cast(f.wire_type).alias(f.name) for f in message_format.fields
    ]
    return to_json(struct(*values), {"ignoreNullFields": "true"}).alias("payload")


def decode(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add each payload's fields and a verdict on it. No payload makes this fail.

    A field that cannot be read is null, and the others survive. ``reason`` is null for a valid
    message, else ``empty``, ``malformed``, ``missing_field`` or ``bad_value``; for the last two,
    ``bad_fields`` lists the fields at fault.

    Nearly all payloads are spelled as the producers write them. A pattern proves that, and their
    values are then cut out at the commas. Only the rest are parsed and examined token by token.
    """
    payload = col("payload")
    examined = col("_examined")
    fields = message_format.fields
    unusual = ~payload.rlike(message_format.plain_pattern).eqNullSafe(True)
    values = [
        when(examined.isNull(), _parse_canonical_field(col("_parts"), index, field))
        .otherwise(examined[field.column])
        .alias(field.column)
        for index, field in enumerate(fields)
    ]
    return (
        messages.withColumn(
            "_examined", when(unusual, _parse_and_validate_payload(fields))
        )
        .withColumn("_examined", compute_once(examined))
        .withColumn("_parts", when(examined.isNull(), split(payload, ",")))
        .select(*messages.columns, *values, "_examined.reason", "_examined.bad_fields")
    )


def decode_trusted(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add the fields of payloads that :func:`encode` wrote, which need no validation."""
    declared = ", ".join(
        f"`{field.name}` {field.wire_type}" for field in message_format.fields
    )
    fields = from_json("payload", declared).cast(f"struct<{message_format.schema}>")
    return messages.select("*", inline(array(fields)))


def accepted(decoded: DataFrame) -> DataFrame:
    """The valid messages as typed rows."""
    return decoded.filter(col("reason").isNull()).drop(
        "payload", "reason", "bad_fields"
    )


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Keep the payload only of invalid messages, which are set aside with it."""
    return decoded.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def filter_invalid(decoded: DataFrame) -> DataFrame:
    """The invalid messages."""
    return decoded.filter(col("reason").isNotNull())


def require_valid(decoded: DataFrame) -> None:
    """Raise :class:`InvalidMessageError` for the first invalid message by partition and offset."""
    verdicts = filter_invalid(decoded).select(
        "topic_partition", "topic_offset", "reason", "bad_fields"
    )
    culprit = verdicts.orderBy("topic_partition", "topic_offset").first()
    if culprit:
        raise InvalidMessageError(
            f"invalid message at partition {culprit.topic_partition}, "
            f"offset {culprit.topic_offset}: {' '.join([culprit.reason, *culprit.bad_fields])}"
        )


def distinct_neighbours() -> Column:
    """A decoded ``nearest_planes`` as a set: distinct pairs by distance and plane, never null."""
    pairs = sort_array(array_distinct("nearest_planes"))
    return coalesce(pairs, array().cast(NEIGHBOURS))


def _extract_canonical_number(parts: Column, index: Column | int) -> Column:
    """The text of a number in a plainly spelled payload that has been split at its commas."""
    return substring_index(substring_index(get(parts, index), ":", -1), "}", 1)


def _parse_canonical_field(parts: Column, index: int, field: Field) -> Column:
    if field.type != NEIGHBOURS:
        return _extract_canonical_number(parts, index).cast(field.type)

    def pair(first: Column) -> Column:
        distance = (
            _extract_canonical_number(parts, first).cast(NUMBER).alias("distance")
        )
        return struct(
            distance,
            _extract_canonical_number(parts, first + 1).cast(INTEGER).alias("plane_id"),
        )

    last = size(parts) - 1
    pairs = transform(sequence(lit(index), last, lit(2)), pair)
    return when(last > index, pairs).otherwise(array())


@cache
def _parse_and_validate_payload(fields: tuple[Field, ...]) -> Column:
    """The fields and the verdict, from tokens. The expression is large, so it is built once."""
    payload = col("payload")

    def decoded(tokens: Column) -> Column:
        def with_verdict(values: Column) -> Column:
            verdict = _validate_payload(payload, tokens, values, fields)
            return struct(*(values[field.column] for field in fields), *verdict)

        return let(
            struct(*(_parse_field_value(tokens, f).alias(f.column) for f in fields)),
            with_verdict,
        )

    token_type = json_tokens.build_token_schema(field.name for field in fields)
    return let(json_tokens.parse_object(payload, token_type), decoded)


def _get_token(tokens: Column, name: str) -> Column:
    return tokens[json_tokens.TOKEN_MARKER + name]


def _parse_field_value(tokens: Column, field: Field) -> Column:
    token = _get_token(tokens, field.name)
    if field.type == INTEGER:
        return json_tokens.as_integer(token)
    if field.type == NUMBER:
        return json_tokens.as_double(token)
    return transform(
        json_tokens.parse_objects(token, ["_1", "_2"]),
        lambda pair: struct(
            json_tokens.as_double(_get_token(pair, "_1")).alias("distance"),
            json_tokens.as_integer(_get_token(pair, "_2")).alias("plane_id"),
        ),
    )


def _is_valid_field(tokens: Column, values: Column, field: Field) -> Column:
    value = values[field.column]
    if field.type == INTEGER:
        return value.isNotNull()
    if field.type == NUMBER:
        return is_finite(value)
    complete = forall(
        value, lambda p: is_finite(p["distance"]) & p["plane_id"].isNotNull()
    )
    return _get_token(tokens, field.name).isNull() | complete


def _validate_payload(
    payload: Column, tokens: Column, values: Column, fields: tuple[Field, ...]
) -> tuple[Column, Column]:
    by_name = sorted(fields, key=lambda field: field.name)
    faults = (
        when(_is_valid_field(tokens, values, f), None).otherwise(f.name)
        for f in by_name
    )
    unfit = array_compact(array(*faults))
    required = [field.name for field in fields if field.type != NEIGHBOURS]
    absent = array(*(_get_token(tokens, name).isNull() for name in required))
    reason = (
        when(payload.isNull() | payload.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(tokens.isNull(), "malformed")
        .when(array_contains(absent, True), "missing_field")
        .when(size(unfit) > 0, "bad_value")
    )
    bad_fields = when(tokens.isNull(), array()).when(size(unfit) > 0, unfit)
    return reason.alias("reason"), bad_fields.alias("bad_fields")
