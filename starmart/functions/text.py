"""Free-text cleaning and normalization to the mart's ASCII join keys."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase letters that are transliterated to ASCII in keys. Any other non-ASCII letter is removed.
ACCENTED_LETTERS = {
    "a": "àáâäãå",
    "c": "ç",
    "e": "èéêë",
    "g": "ğ",
    "i": "ìíîïı",
    "l": "ł",
    "n": "ñ",
    "o": "òóôöõø",
    "s": "ş",
    "u": "ùúûü",
    "y": "ýÿ",
}
LIGATURES = {"æ": "ae", "œ": "oe", "ß": "ss"}

# Characters allowed in keys. Enumerated because Java matches a character list several times faster than ranges.
_KEY_CHARACTERS = string.ascii_lowercase + string.digits + r":_\-"


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only) and convert empty strings to null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def first_tag(tags: Column | str) -> Column:
    """Return the text before the first comma, even if it is empty."""
    return F.substring_index(tags, ",", 1)


def ascii_key(text: Column | str) -> Column:
    """Lowercase, fold accents and keep letters, digits, ``:_-`` and single spaces: 'Œuf & Co' -> 'oeuf co'."""
    lowercased = F.lower(text)
    is_normalized = _contains_only(
        lowercased, _KEY_CHARACTERS + " "
    ) & ~lowercased.contains("  ")
    normalized = F.regexp_replace(
        _fold_to_ascii(lowercased, _KEY_CHARACTERS + string.whitespace), r"\s+", " "
    )
    return F.trim(F.when(is_normalized, lowercased).otherwise(normalized))


def tag_key(text: Column | str) -> Column:
    """The ASCII key without spaces: 'en:Soft cheese' -> 'en:softcheese'."""
    lowercased = F.lower(text)
    return F.when(_contains_only(lowercased, _KEY_CHARACTERS), lowercased).otherwise(
        _fold_to_ascii(lowercased, _KEY_CHARACTERS)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )


def _contains_only(text: Column, allowed_chars: str) -> Column:
    return text.rlike(rf"^[{allowed_chars}]*\z")


def _fold_to_ascii(lowercased: Column, allowed_chars: str) -> Column:
    """Transliterate accented letters and ligatures, then remove any character not in ``allowed_chars``."""
    accented_chars = "".join(ACCENTED_LETTERS.values())
    ascii_chars = "".join(
        letter * len(variants) for letter, variants in ACCENTED_LETTERS.items()
    )
    folded = F.translate(lowercased, accented_chars, ascii_chars)
    for ligature, replacement in LIGATURES.items():
        folded = F.replace(folded, F.lit(ligature), F.lit(replacement))
    return F.regexp_replace(folded, f"[^{allowed_chars}]", "")
