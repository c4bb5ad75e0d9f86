"""Normalises the homoglyph and leetspeak obfuscation used to evade word blocklists."""

from __future__ import annotations

import re
import unicodedata

# Cyrillic, Greek and phonetic letters, each aligned with the Latin letter it or its capital resembles.
_HOMOGLYPHS = "авекмнорстухѕіјԁһαβεικνορτυχıɑɡ"
_LATIN_EQUIVALENTS = "abekmhopctyxsijdhabeikvoptuxiag"
# The soft hyphen and zero-width spaces and joiners.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# I, l and 1 are used interchangeably, so all three map to the same letter.
_HOMOGLYPH_TABLE = str.maketrans(
    _HOMOGLYPHS + "l", _LATIN_EQUIVALENTS + "i", _INVISIBLE_CHARS
)
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def folded_words(text: str) -> list[str]:
    """Split text into normalised words, so that "idiot", "1d!0t" and "ＩＤＩＯＴ" compare equal.

    Digits and symbols are decoded only when adjacent to a letter, so numbers are unchanged and "!"
    can still end a sentence. Accents are preserved because they distinguish real words.
    """
    normalised = unicodedata.normalize("NFKC", text).lower().translate(_HOMOGLYPH_TABLE)
    return _WORD_PATTERN.findall(_LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalised))


def _decode_leetspeak(run: re.Match[str]) -> str:
    text = run.string
    start = run.start()
    end = run.end()
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if not (follows_letter or precedes_letter):
        return run[0]
    trimmed = run[0] if follows_letter else run[0].lstrip("@!")
    return (trimmed if precedes_letter else trimmed.rstrip("@!")).translate(
        _LEETSPEAK_TABLE
    )
