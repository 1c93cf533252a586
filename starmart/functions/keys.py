"""Natural key expressions for the dimensions. Invalid keys evaluate to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ascii_key, tag_key

# Key column widths, and the pattern for a country code such as 'en:north-vale'.
BRAND_WIDTH = 255
CATEGORY_WIDTH = 255
COUNTRY_WIDTH = 64
COUNTRY_PATTERN = "^[a-z]{2}:[a-z0-9-]+$"


def brand_name(brands: Column | str) -> Column:
    """Return the brand's display name. The whole string is treated as one brand and is not split on commas."""
    return F.substring(brands, 1, BRAND_WIDTH)


def brand_key(brands: Column | str) -> Column:
    """Return the brand's ASCII key truncated to the column width, or null if shorter than two characters."""
    return _extract_match(ascii_key(brands), f"^.{{2,{BRAND_WIDTH}}}")


def category_code(tag: Column | str) -> Column:
    """Return a category tag's key truncated to the column width, or null if shorter than four characters."""
    return _extract_match(tag_key(tag), f"^.{{4,{CATEGORY_WIDTH}}}")


def country_code(tag: Column | str) -> Column:
    """Return a country tag's key truncated to the column width, or null unless it has the form 'language:name'."""
    return _extract_match(F.substring(tag_key(tag), 1, COUNTRY_WIDTH), COUNTRY_PATTERN)


def _extract_match(key: Column, pattern: str) -> Column:
    # A single regex match validates and extracts the key; a conditional would normalize the text twice.
    return F.regexp_substr(key, F.lit(pattern))
