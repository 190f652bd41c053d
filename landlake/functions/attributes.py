"""Price, area and district of a listing text as column expressions.

Each takes the first, leftmost match in the lower-cased text and gives null
when nothing matches.  Digits and white space are Unicode-aware, as in the
listing texts: full-width digits count with their values and a no-break space
separates like a space.  The patterns are parameters, so a caller can supply
stricter ones (``triệu``, ``m²``, named districts) without touching the code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landlake.functions.text import fold_digits

# Unicode white space, including the information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"

# Default patterns: a number before "tỷ" (billion), digits before "m2", and
# "quận" (district) followed by its number.  Group 1 holds the number.
PRICE_PATTERN = r"(?U)(\d+(?:\.\d+)?)" + _WS + r"*tỷ"
AREA_PATTERN = r"(?U)(\d+)" + _WS + r"*m2"
LOCATION_PATTERN = r"(?U)quận" + _WS + r"*\d+"

BILLION = 1e9


def _first_group(lowered: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(lowered, pattern, group), F.lit(""))


def price_from_lower(lowered: Column, pattern: str = PRICE_PATTERN) -> Column:
    number = fold_digits(_first_group(lowered, pattern, 1)).try_cast("double")
    return F.bround(number * F.lit(BILLION), 0)


def area_from_lower(lowered: Column, pattern: str = AREA_PATTERN) -> Column:
    return fold_digits(_first_group(lowered, pattern, 1)).try_cast("bigint")


def location_from_lower(lowered: Column, pattern: str = LOCATION_PATTERN) -> Column:
    return _first_group(lowered, pattern, 0)


def extract_price(text: Column, pattern: str = PRICE_PATTERN) -> Column:
    """Price in VND: the first number before "tỷ", times 10^9, whole VND."""
    return price_from_lower(F.lower(text), pattern)


def extract_area(text: Column, pattern: str = AREA_PATTERN) -> Column:
    """Area in m²: the digits just before the first "m2"; null past 64 bits."""
    return area_from_lower(F.lower(text), pattern)


def extract_location(text: Column, pattern: str = LOCATION_PATTERN) -> Column:
    """District: the first "quận <number>", lower-cased, spacing kept."""
    return location_from_lower(F.lower(text), pattern)
