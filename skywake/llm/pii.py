"""Detect and redact PII using regex matching, validation and context-word scoring."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from skywake.functions.binding import let
from skywake.llm.corpus import with_struct_fields
from skywake.llm.expressions import running_totals, text_or_empty, total

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CUE_BONUS, DOUBT_PENALTY = 0.35, 0.3
# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "ean",
    "tracking",
    "timestamp",
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    """Return a validator that checks the number of digits in a match."""
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def make_luhn_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    """Return a validator that checks the digit count and Luhn checksum of a match."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    def validate(match: Column) -> Column:
        checksum = total(
            transform(split(reverse(_extract_digits(match)), ""), weight_digit)
        )
        return when(
            make_digit_count_validator(min_digits, max_digits)(match),
            checksum % 10 == 0,
        ).otherwise(False)

    return validate


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN's mod-97 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return (F.length(rotated) >= 15) & (
        total(split(rotated, ""), update_remainder) == 1
    )


def has_octets(match: Column) -> Column:
    """Check that every octet of a dotted-decimal address is at most 255."""
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_issuable_ssn(match: Column) -> Column:
    """Reject US Social Security numbers whose area, group or serial number is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class PiiDetector:
    """A detector for one type of PII.

    Attributes:
        kind: The PII type used to label detected spans.
        pattern: A Java regular expression whose leftmost, non-overlapping matches are candidates.
            It must not match the empty string.
        confirm: Validates a match. Invalid matches are dropped, not shortened.
        prior: The base score of a valid match with no context words nearby.
        cues: Context words that raise the score.
        certain: Whether valid matches are reported regardless of their score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    prior: float
    cues: Sequence[str]
    certain: bool = False

    def spans(self, text: Column, threshold: float) -> Column:
        """Return the spans of this PII type in ``text``, ordered by position.

        Spark does not expose match positions, so offsets are computed from the cumulative lengths
        of the matches and the gaps between them. The gaps also provide the context for scoring.
        """

        def build_spans(matches: Column, gaps: Column) -> Column:
            def build_span(end: Column, i: Column) -> Column:
                start = end - F.length(matches[i])
                candidate = struct(
                    lit(self.kind), start, end, self._score(gaps[i], gaps[i + 1])
                )
                return when(self.confirm(matches[i]), candidate)

            offset_deltas = transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
            spans = transform(running_totals(offset_deltas), build_span).cast(
                SPANS_SCHEMA
            )
            return F.filter(
                spans, lambda span: span["score"] >= (0 if self.certain else threshold)
            )

        def build_spans_or_empty(matches: Column) -> Column:
            detected_spans = let(
                split(text, self.pattern), lambda gaps: build_spans(matches, gaps)
            )
            return when(size(matches) > 0, detected_spans).otherwise(
                array().cast(SPANS_SCHEMA)
            )

        return let(regexp_extract_all(text, lit(self.pattern), 0), build_spans_or_empty)

    def _score(self, before: Column, after: Column) -> Column:
        context_parts = right(before, lit(CONTEXT_BEFORE)), left(
            after, lit(CONTEXT_AFTER)
        )
        context = concat_ws(" ", *context_parts)

        def contains_any(words: Sequence[str]) -> Column:
            alternation = "|".join(map(re.escape, words))
            return (
                context.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")
                if words
                else lit(0)
            )

        score = (
            self.prior
            + CUE_BONUS * contains_any(self.cues)
            - DOUBT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
        )
        return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 6)


# Country codes by IBAN length, as registered under ISO 13616.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Known countries use exact lengths to exclude a trailing "BIC"."""
    country_patterns = (
        rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = (
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    )
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<!\w)(?:{'|'.join(country_patterns)}|{fallback_pattern})(?!\w)"


# The possessive quantifiers and lookbehinds do not change the matches. They keep matching linear
# and avoid stack overflows on long runs of letters, digits or dots.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9]){12,}+"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_IBAN_PATTERN = _build_iban_pattern()
_SSN_PATTERN = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
_NATIONAL_PHONE_PATTERN = (
    r"(?=[(0-9])(?<![\w+])(?<![0-9][\x20.-])"
    r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])"
)
_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

BASE_DETECTORS = (
    PiiDetector(
        "email",
        _EMAIL_PATTERN,
        isnotnull,
        0.9,
        ("email", "mail", "contact"),
        certain=True,
    ),
    PiiDetector(
        "ip",
        _IP_PATTERN,
        has_octets,
        0.6,
        ("ip", "host", "server", "login"),
        certain=True,
    ),
    PiiDetector(
        "card",
        _CARD_PATTERN,
        make_luhn_validator(16, 19),
        0.8,
        _CARD_CONTEXT_WORDS,
        certain=True,
    ),
    PiiDetector(
        "phone",
        _PHONE_PATTERN,
        make_digit_count_validator(8, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
        certain=True,
    ),
)
DETECTORS = (
    *BASE_DETECTORS,
    PiiDetector(
        "iban",
        _IBAN_PATTERN,
        passes_mod_97,
        0.85,
        ("iban", "account", "konto", "compte", "cuenta"),
    ),
    PiiDetector(
        "short_card",
        _CARD_PATTERN,
        make_luhn_validator(13, 15),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    PiiDetector("ssn", _SSN_PATTERN, is_issuable_ssn, 0.4, ("ssn", "social security")),
    PiiDetector(
        "national_phone",
        _NATIONAL_PHONE_PATTERN,
        make_digit_count_validator(10, 10),
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end, score), ordered by detector and then by start.

    Offsets are zero-based code point indices with exclusive ends. Spans of different kinds may
    overlap. Rows are processed independently without a shuffle, so duplicate rows and rows with a
    null id are preserved. Null or empty text has no spans.
    """
    spans = concat(
        *(detector.spans(text_or_empty(), threshold) for detector in detectors)
    )
    return with_struct_fields(docs, struct(spans.alias("spans")))


def redact_pii(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    threshold: float = 0.5,
) -> DataFrame:
    """Run :func:`detect_pii` and replace each span in ``text`` with a placeholder such as [EMAIL].

    Overlapping spans are merged and use the first span's placeholder. Null text stays null, and
    the offsets in ``spans`` still refer to the original text.
    """

    def replace_spans(chars: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def redact_through_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        trailing_text = slice_text(element_at(max_ends, -1), size(chars))
        return concat(
            array_join(transform(spans, redact_through_span), ""), trailing_text
        )

    def redact_text(spans: Column) -> Column:
        running_max_ends = running_totals(spans["end"], greatest)
        return let(
            split("text", ""),
            lambda chars: let(
                running_max_ends, lambda max_ends: replace_spans(chars, spans, max_ends)
            ),
        )

    sorted_spans = array_sort("spans", lambda a, b: a["start"] - b["start"])
    redacted_text = when(size("spans") > 0, let(sorted_spans, redact_text)).otherwise(
        col("text")
    )
    return detect_pii(docs, detectors, threshold).withColumn("text", redacted_text)
