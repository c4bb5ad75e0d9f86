"""Test that decoding matches Python's JSON parser and that encoding is lossless.

All payloads are synthetic, and many are deliberately corrupted.
"""

from __future__ import annotations

import json
import math
import random
import struct
from collections import Counter

import pytest

from skywake.plans import payloads
from skywake.sources import messages
from skywake.sources.messages import (
    INTEGER,
    NEIGHBOURS,
    POSITION_FORMAT,
    NEIGHBOUR_FORMAT,
)
from tests import made_up
from tests.comparison import assert_same_rows
from tests.made_up import (
    MIDNIGHT_MS,
    to_dataframe,
    make_message_rows,
    make_neighbour_payload,
    payload,
)

SPECIAL_DOUBLES = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}
JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}
RAW_FIELD_VALUES = [
    *'null true "5" "NaN" "-Infinity" "nan" NaN Infinity [1] {} {"x":1}'.split(),
    *"5. .5 +5 05 0x10 1d 5 -0 5.0 5E0 1e-3 1E+2 1e308 1e999 -1e999 1e-999".split(),
    "0.1234567890123456789012345678901234",
    *(str(n) for n in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 10**30)),
]
RAW_NEIGHBOUR_LISTS = [
    *'[] null [null] [3] "[]" {"_1":1,"_2":2} [{"_1":1}] [{"_1":"1","_2":2}] [[]]'.split(),
    *'[{"_1":1,"_2":2.0}] [{"_2":2,"_1":1,"_3":[]}] [{"_1":1e999,"_2":2}]'.split(),
    '[{"_1": 0.5, "_2": -7}, {"_1": 2e-3, "_2": 8}]',
]


def make_edge_case_payloads() -> list[str | None]:
    valid_json = make_neighbour_payload(7, 9, 1.5, -2.5, [(0.25, 3)])
    cases = [
        None,
        "",
        " \t\r\n",
        "\f",
        "null",
        '"text"',
        "{}",
        "[]",
        valid_json,
        f"[{valid_json}]",
    ]
    cases += [
        valid_json + suffix
        for suffix in ("\n", " x", ",", valid_json, "," + valid_json, "]}", "/**/")
    ]
    cases += [json.dumps(json.loads(valid_json), indent=indent) for indent in (None, 1)]
    cases += [
        valid_json.replace('"', "'"),
        valid_json.replace("planeId", "plane\\u0049d"),
    ]
    for member in (
        '"x":"a"',
        '"x":4',
        '"x":null',
        '"X":1',
        '"":0',
        '"seal":"\\"}"',
        '"é":{"x":9}',
    ):
        cases += [f"{{{member},{valid_json[1:]}", f"{valid_json[:-1]},{member}}}"]
    cases.append(f'{valid_json[:-1]},"remark":"{"ü" * 70_000}"}}')
    for value in RAW_FIELD_VALUES:
        cases += [
            valid_json.replace(":7,", f":{value},"),
            valid_json.replace(":1.5,", f":{value},"),
        ]
    cases += [
        valid_json[: valid_json.index("[")] + neighbours + "}"
        for neighbours in RAW_NEIGHBOUR_LISTS
    ]
    rng = random.Random(5)
    for _ in range(1500):
        text = rng.choice([valid_json, payload(7, 9)])
        index = rng.randrange(len(text))
        replacement = rng.choice(["", *'{}[]",:.-e01 \\'])
        cases.append(text[:index] + replacement + text[index + rng.randrange(3) :])
    return cases


def parsed(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def integer(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def double(value) -> float | None:
    if isinstance(value, str):
        return SPECIAL_DOUBLES.get(value)
    return float(value) if type(value) in (int, float) else None


def matches_field_type(value, field_type: str) -> bool:
    if field_type == NEIGHBOURS:
        pairs = value if isinstance(value, list) else [None]
        return value is None or all(
            isinstance(p, dict)
            and matches_field_type(p.get("_1"), "double")
            and matches_field_type(p.get("_2"), INTEGER)
            for p in pairs
        )
    number = integer(value) if field_type == INTEGER else double(value)
    return number is not None and math.isfinite(number)


def expected_decoding(text: str | None, fields) -> tuple:
    scalar_fields = [field for field in fields if field.type != NEIGHBOURS]
    document = parsed(text)
    if document is None:
        return (
            *[None] * len(scalar_fields),
            "malformed" if (text or "").strip(" \t\r\n") else "empty",
            [],
        )
    values = [
        (integer if f.type == INTEGER else double)(document.get(f.name))
        for f in scalar_fields
    ]
    bad_fields = sorted(
        f.name for f in fields if not matches_field_type(document.get(f.name), f.type)
    )
    has_missing_field = any(document.get(field.name) is None for field in scalar_fields)
    reason = (
        "missing_field" if has_missing_field else "bad_value" if bad_fields else None
    )
    return *values, reason, bad_fields or None


@pytest.fixture(scope="module")
def unusual_topic(spark):
    return to_dataframe(
        spark, "neighbour_messages", make_message_rows(make_edge_case_payloads())
    )


@pytest.mark.parametrize(
    "message_format", [POSITION_FORMAT, NEIGHBOUR_FORMAT], ids=["short", "long"]
)
def test_decoded_fields_and_validation_errors_match_python(
    unusual_topic, message_format
):
    scalar_columns = [
        column for column in message_format.columns if column != "nearest_planes"
    ]
    decoded_df = messages.decode(unusual_topic, message_format)
    assert_same_rows(
        decoded_df.select("payload", *scalar_columns, "reason", "bad_fields"),
        [
            (text, *expected_decoding(text, message_format.fields))
            for text in make_edge_case_payloads()
        ],
    )


def test_distinct_neighbours_match_python(unusual_topic):
    valid_df = messages.decode(unusual_topic, NEIGHBOUR_FORMAT).filter("reason IS NULL")
    rows = valid_df.select("payload", messages.distinct_neighbours()).collect()
    assert len(rows) > 100
    for text, pairs in rows:
        neighbours = parsed(text).get("nearestPlanes") or []
        assert pairs == sorted({(pair["_1"], pair["_2"]) for pair in neighbours}), text


def test_field_profile_matches_python(unusual_topic):
    documents = filter(None, map(parsed, make_edge_case_payloads()))
    type_counts = Counter(
        (k, JSON_TYPE_NAMES[type(v)])
        for document in documents
        for k, v in document.items()
    )
    profile_df = payloads.profile_fields(unusual_topic, NEIGHBOUR_FORMAT)
    expected = [(*name_and_type, count) for name_and_type, count in type_counts.items()]
    assert_same_rows(profile_df.select("field_name", "kind", "messages"), expected)


def test_encoding_round_trip_is_exact(spark, tmp_path):
    rng = random.Random(1)
    doubles = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        2e23,
    ]
    doubles += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    integers = [None, 0, -1, 2**63 - 1, -(2**63), MIDNIGHT_MS]
    reports = [
        (*rng.choices(integers, k=2), x, *rng.choices(doubles, k=3)) for x in doubles
    ]
    rows = made_up.make_archive_rows([*reports, (None,) * 6])
    tables_dir = made_up.write_tables(tmp_path, plane_positions=rows)

    result = (
        payloads.encode_position_messages(spark, tables_dir)
        .orderBy("position_id")
        .collect()
    )
    assert len(result) == len(rows)
    for (_, text, field_count, *values), (
        _,
        plane_id,
        event_ms,
        x,
        y,
        z,
        velocity,
        _,
    ) in zip(result, rows):
        source_fields = dict(
            planeId=plane_id, x=x, y=y, z=z, timestamp=event_ms, velocity=velocity
        )
        assert repr(values) == repr(list(source_fields.values()))
        payload_fields = {
            name: SPECIAL_DOUBLES.get(v, v) for name, v in parsed(text).items()
        }
        assert repr(payload_fields) == repr(
            {name: v for name, v in source_fields.items() if v is not None}
        )
        assert field_count == len(payload_fields)


def test_quarantine_counts_reconcile(spark, tmp_path):
    topic_df = to_dataframe(
        spark, "position_messages", make_message_rows([payload(1, 2), "oops", None])
    )
    topics = {"position_messages": topic_df, "velocity_messages": topic_df}
    quarantine_df, counts = payloads.quarantine_invalid_messages(
        topics, str(tmp_path / "quarantine")
    )
    assert counts == {
        "position_messages": payloads.TopicCounts(read=3, accepted=1, quarantined=2),
        "velocity_messages": payloads.TopicCounts(read=3, accepted=0, quarantined=3),
    }
    assert quarantine_df.count() == 5


def test_invalid_message_fails_its_entire_batch(spark, tmp_path):
    rows = make_message_rows([make_neighbour_payload(1, 1)])
    rows += make_message_rows(
        [make_neighbour_payload(2, 2), "{}", "oops"], 10, MIDNIGHT_MS + 5000
    )
    topic_df = to_dataframe(spark, "neighbour_messages", rows)
    payloads.decode_valid_batches(topic_df, str(tmp_path / "events"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "events")).select("plane_id"), [(1,)]
    )

    with pytest.raises(
        messages.InvalidMessageError, match="partition 0, offset 11: missing_field"
    ):
        payloads.decode_valid_batches(
            topic_df, str(tmp_path / "none"), stop_at_invalid=True
        )
    assert not (tmp_path / "none").exists()
