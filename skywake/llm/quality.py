"""Text quality filters: configurable threshold rules, evaluated in a single projection."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from skywake.functions.binding import let
from skywake.llm.corpus import with_struct_fields
from skywake.llm.expressions import (
    WORD_PATTERN,
    count_where,
    text_or_empty,
    total,
    window_starts,
    extract_words,
)

REPEAT_NGRAM_SIZE = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_stutters",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for with as was on be by at this are from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    de la que el en y los del se las por un para con no una su al es lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule that requires ``least <= count / per <= most``.

    Attributes:
        name: The name reported when a text fails the rule.
        count: The numerator, one of :data:`COUNT_COLUMNS`.
        per: The denominator, also a count column. If omitted, the bounds apply to the raw count.
        least: Optional inclusive lower bound.
        most: Optional inclusive upper bound.
        from_words: Minimum word count. Shorter texts pass, because their ratios are unreliable.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per or self.count} - set(COUNT_COLUMNS):
            raise ValueError(
                f"rule {self.name} names unknown counts: {sorted(unknown)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a struct of counts fails the rule. A zero denominator always passes."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        out_of_bounds = (value < lit(self.least)) | (value > lit(self.most))
        return (counts["n_words"] >= self.from_words) & coalesce(
            out_of_bounds, lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=2, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.04, from_words=50),
    QualityRule("stutter", "n_stutters", "n_words", most=0.35),
    QualityRule("capitals", "n_capitals", "word_chars", most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :data:`COUNT_COLUMNS`, the ``failed_rules`` names and ``kept`` (no rule failed).

    Rows are evaluated independently with no shuffle, so duplicate rows and rows with a null id are
    preserved. A null text is treated as empty: all its counts are 0. Languages that ``stop_words``
    does not cover need their own list, or a rule set without the stop word rule.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_checks = [when(rule.is_broken(counts), rule.name) for rule in rules]
        failed_rules = array_compact(array(*rule_checks).cast("array<string>"))
        return struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return with_struct_fields(
        docs, let(_compute_quality_counts(text_or_empty(), stop_words), evaluate_rules)
    )


def _compute_quality_counts(text: Column, stop_words: Collection[str]) -> Column:
    """Return a struct of all counts, splitting the text into words and lines only once each."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_stop_words": count_where(words, lambda word: word.isin(stop_word_forms)),
            "n_stutters": count_where(words, lambda word, i: word == get(words, i - 1)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": count_where(
                lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": count_where(lines, _ends_in_ellipsis),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    A cheap hash check rules out most texts. For the rest, the n-grams themselves are sorted so
    that duplicates are adjacent.
    """
    starts = window_starts(words, REPEAT_NGRAM_SIZE)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_NGRAM_SIZE)

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, i + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        width = lit(REPEAT_NGRAM_SIZE)
        return total(
            transform(
                positions, lambda pos, i: F.least(get(positions, i + 1) - pos, width)
            )
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    repeat_starts = let(
        sort_array(transform(starts, to_ngram_struct)), find_repeat_starts
    )
    all_distinct = size(array_distinct(hashes)) == size(starts)
    return when(all_distinct, 0).otherwise(let(repeat_starts, count_covered_words))
