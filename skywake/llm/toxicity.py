"""Toxicity scoring with a weighted lexicon, matched in one Aho-Corasick pass over normalised text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from skywake.llm.corpus import with_struct_fields
from skywake.llm.folding import folded_words

TOXICITY_THRESHOLD = 0.5
# Match density is measured per this many words. The same number is added to the text length as
# smoothing, so that a single match does not dominate the score of a very short text.
LENGTH_UNIT = 100
STEM_WILDCARD = "*"
_RESULT_SCHEMA = "score double, n_matches bigint, terms array<string>"
_ARROW_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "n_matches": pa.int64(), "terms": pa.list_(pa.string())}
)

# Common English abusive terms by weight: obscenities and threats, insults, and derogatory words
# that also have benign uses. A trailing asterisk matches any suffix.
_ABUSE_TERMS_BY_WEIGHT = {
    2.0: "asshole*, bastard*, bitch*, fuck*, go to hell, kill yourself, piece of shit",
    1.0: "cretin*, dumbass*, idiot*, imbecile*, loser, losers, moron*, scum, scumbag*, stupid",
    0.6: "clown, clowns, disgusting, dumb, garbage, jerk, pathetic, shut up, trash, worthless",
}
# Benign phrases that would otherwise be false positives.
_ALLOWLISTED_PHRASES = (
    "circus clown, clown fish, dumb luck, dumb terminal, garbage collect*, garbage truck*, "
    "idiot proof, jerk chicken, knee jerk, pathetic fallacy, pond scum, soap scum, "
    "take out the trash, trash bag*, trash bin*, trash can, trash cans"
)


def folded_term(term: str) -> str:
    """Normalise a word, phrase or stem to the form used for matching and reporting."""
    return " ".join(folded_words(term)) + STEM_WILDCARD * term.endswith(STEM_WILDCARD)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and allowlisted phrases within which matches are ignored.

    A term is one or more whole words; a trailing asterisk makes the last word a prefix match.
    Terms are normalised the same way as texts, so spelling variants need not be listed.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")
        if not all(map(folded_words, [*self.weights, *self.exceptions])):
            raise ValueError("terms and exceptions must have a word")

    def folded_weights(self) -> dict[str, float]:
        """Return the weights keyed by normalised term, keeping the maximum on collisions."""
        sorted_by_weight = sorted(self.weights.items(), key=lambda entry: entry[1])
        return {folded_term(term): weight for term, weight in sorted_by_weight}


ENGLISH_ABUSE_LEXICON = Lexicon(
    {
        term: weight
        for weight, terms in _ABUSE_TERMS_BY_WEIGHT.items()
        for term in terms.split(", ")
    },
    _ALLOWLISTED_PHRASES.split(", "),
)


class TermMatcher:
    """Matches normalised terms and allowlisted phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str], allowlist: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        entries = {term: term for term in terms} | dict.fromkeys(
            map(folded_term, allowlist)
        )
        for entry, term in entries.items():
            pattern = (
                f" {entry[:-1]}" if entry.endswith(STEM_WILDCARD) else f" {entry} "
            )
            self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def count(self, words: Sequence[str]) -> Counter[str]:
        """Count each term in normalised words, ignoring matches starting in an allowlisted phrase."""
        term_matches, allowlisted_positions = [], set()
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        for end, (length, term) in matches:
            start = end - length + 1
            if term is None:
                allowlisted_positions.update(range(start, end))
            else:
                term_matches.append((start, term))
        return Counter(
            term for start, term in term_matches if start not in allowlisted_positions
        )


def density(n_matches: int, n_words: int) -> float:
    """Normalise a match count by the smoothed text length."""
    return n_matches * LENGTH_UNIT / (n_words + LENGTH_UNIT)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of a text's ``score``, ``n_matches`` and matched normalised ``terms``.

    The score is ``1 - exp(-d)``, where d is the weighted :func:`density` of the matches.
    """
    weights = lexicon.folded_weights()
    allowlist = lexicon.exceptions

    @arrow_udf(_RESULT_SCHEMA)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(weights, allowlist)

        def score_text(value: pa.Scalar) -> tuple[float, int, list[str]]:
            words = folded_words(value.as_py() or "")
            counts = matcher.count(words)
            weighted_density = sum(
                weights[term] * density(n, len(words)) for term, n in counts.items()
            )
            return 1 - math.exp(-weighted_density), counts.total(), sorted(counts)

        for texts in batches:
            yield pa.array(list(map(score_text, texts)), _ARROW_RESULT_TYPE)

    return score(text)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE_LEXICON
) -> DataFrame:
    """Add the fields of :func:`toxicity` as columns. ``score`` ranges from 0 to 1.

    Rows are scored independently without a shuffle, so duplicates and rows without an id are
    preserved. A null or empty text scores 0.
    """
    return with_struct_fields(docs, toxicity(col("text"), lexicon))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_ABUSE_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below the threshold, unchanged."""
    return docs.filter(toxicity(col("text"), lexicon)["score"] < threshold)
