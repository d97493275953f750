"""String expressions used when typing and cleaning catalogue records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating words of the shop's star-rating classes and the numbers they stand for.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

# Class token that marks a star-rating element; it is not a rating word.
STAR_RATING_CLASS = "star-rating"

# White space as Python's str.strip() sees it: ASCII white space, Unicode
# separators (e.g. U+00A0), the information separators U+001C..U+001F and U+0085.
_WHITESPACE = r"[\s\p{Z}\u001C-\u001F\u0085]"
_EDGE_WHITESPACE = rf"^{_WHITESPACE}+|{_WHITESPACE}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: str | Column) -> Column:
    """Price text to double: keep digits and dots, then read the rest.

    Currency marks, signs and thousands commas vanish, so ``'£1,234.50'`` is
    1234.5 and ``'-5'`` is 5.0.  Empty text, a lone dot or several dots give
    null rather than an error.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(digits.rlike(r"^[0-9]*\.?[0-9]*$") & digits.rlike(r"[0-9]"), digits).try_cast("double")


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 at both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def normalize_code(c: str | Column) -> Column:
    """Trim spaces, then upper-case (full Unicode case mapping)."""
    return F.upper(F.trim(_col(c)))


def first_character(c: str | Column) -> Column:
    """First code point as written, with no trimming or case change."""
    return F.substring(_col(c), 1, 1)


def strip_whitespace(c: str | Column) -> Column:
    """Remove every leading and trailing Unicode white-space character."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def rating_from_class(c: str | Column) -> Column:
    """Rating word from a class attribute: its second white-space separated
    token with ``star-rating`` removed and surrounding white space stripped.
    Fewer than two tokens gives null."""
    tokens = F.split(strip_whitespace(c), rf"{_WHITESPACE}+")
    second = F.try_element_at(tokens, F.lit(2))
    return strip_whitespace(F.replace(second, F.lit(STAR_RATING_CLASS), F.lit("")))


def rating_number(c: str | Column) -> Column:
    """Map the words One..Five to 1..5, case-sensitively; anything else is null."""
    mapping = F.create_map(*[x for w, n in RATING_WORDS.items() for x in (F.lit(w), F.lit(n))])
    return F.try_element_at(mapping, _col(c)).cast("int")
