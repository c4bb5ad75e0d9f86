"""Test PII detection against a brute-force search. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from skywake.llm import queries
from skywake.llm.corpus import read_corpus_table
from skywake.llm.pii import detect_pii, redact_pii
from tests.llm import made_up


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 16 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


def is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) < 4 and int(octet or 0) <= 255 for octet in octets)


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text: str | None) -> tuple:
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in PII_RULES.items()
    ]
    return (
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def assert_equals_brute_force(spark, corpus_dir):
    count_columns = [f"n_{kind}" for kind in PII_RULES]
    actual = made_up.index_by_doc_id(
        queries.personal_data_spans(spark, corpus_dir), *count_columns, "base_sha256"
    )
    assert actual == {
        doc_id: brute_force(text)
        for doc_id, text in made_up.read_sample_texts(corpus_dir).items()
    }
    assert all(any(row[i] for row in actual.values()) for i in range(len(PII_RULES)))


def detect_pii_spans(spark, texts) -> list[list[tuple]]:
    spans_by_doc = made_up.index_by_doc_id(
        detect_pii(made_up.documents(spark, texts)), "spans"
    )
    return [
        [
            (span.kind, text[span.start : span.end], span.score)
            for span in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_sample_data_matches_brute_force(spark, sample_tables):
    assert_equals_brute_force(spark, sample_tables)


def test_random_fragments_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        *"a@b.c x_y @ . - _ + ( ) 😀 é 0 7 255 256 1.2.3.4".split(),
        *("0" * 20 + "1", "9" * 11),
        *(" ", "\n", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [*made_up.EDGE_CASE_TEXTS, "a@b.c_d@e.f", "é 10.0.0.1, a@b.co; " * 700]
    assert_equals_brute_force(
        spark, made_up.write_corpus(tmp_path, documents=enumerate(texts))
    )


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "a" * 10**6,
        "1" * 10**6,
        "1 " * 300_000,
        "+1" + "-" * 10**6,
        "x@y" + ".z" * 300_000,
    ]
    texts = [f"{run} ; me@example.org" for run in runs] + ["é me@example.org " * 30_000]
    assert [len(spans) for spans in detect_pii_spans(spark, texts)] == [
        1,
        1,
        1,
        1,
        2,
        30_000,
    ]


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
        ],
        "IBAN DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE88370400440532013000.": [],
        "Amex 378282246310005": [("short_card", "378282246310005", 0.75)],
        "Amex 378282246310006": [],
        "just 378282246310005": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.75)],
        "SSN: 666-45-6789": [],
        "(555) 010-9999 is my phone": [("national_phone", "(555) 010-9999", 0.7)],
        "call about order 555-010-9999": [],
        "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
        "server 1.2.3.4": [("ip", "1.2.3.4", 0.95)],
    }
    assert detect_pii_spans(spark, list(cases)) == list(cases.values())


def test_iban_span_excludes_trailing_uppercase_text_and_digits(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "DE89370400440532013000",
        "ES91 2100 0418 4502 0005 1332",
    ]
    ibans += ["NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in ("", " BIC ABCDEFGH", " 2500 EUR", " A")
    ]
    unknown_country_iban = (
        f"ZZ{98 - 1234567890123456353500 % 97:02} 1234 5678 9012 3456"
    )
    cases.append((unknown_country_iban, " is of no listed country"))
    spans_by_doc = detect_pii_spans(spark, [iban + suffix for iban, suffix in cases])
    assert [
        [span for kind, span, _ in spans if kind == "iban"] for spans in spans_by_doc
    ] == [[iban] for iban, _ in cases]


def test_redaction_merges_overlapping_spans(spark):
    texts = ["😀 a@10.0.0.1 or 10.0.0.2!", "a@b.co", "nothing", "", None]
    redacted = made_up.index_by_doc_id(
        redact_pii(made_up.documents(spark, texts)), "text"
    )
    assert redacted == dict(
        enumerate(["😀 [EMAIL] or [IP]!", "[EMAIL]", "nothing", "", None])
    )


def test_redaction_plan_has_no_shuffle_or_python_udf(spark, sample_tables):
    plan = made_up.get_executed_plan(
        redact_pii(read_corpus_table(spark, sample_tables, "documents"))
    )
    assert not any(node in plan for node in ("Exchange", "Python"))


def test_preserves_all_rows_and_overwrites_existing_output_columns(spark):
    docs = made_up.make_edge_case_documents(spark, "me@example.org").selectExpr(
        "*", "7 AS spans"
    )
    rows = detect_pii(docs).collect()
    assert sorted(len(row.spans) for row in rows) == [0, 0, 0, 1, 1, 1]
    assert made_up.preserves_conflicting_columns(rows)
    assert redact_pii(docs.limit(0)).count() == 0
