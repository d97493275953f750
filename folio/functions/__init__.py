"""Column expressions.  Each builder takes and returns a ``Column`` and runs
inside whole-stage code generation; none of them calls back into Python."""

from folio.functions.numeric import bounded_year, decade_of
from folio.functions.temporal import (
    capture_date,
    capture_text,
    parse_iso_instant,
    run_timestamp,
)
from folio.functions.text import (
    first_character,
    normalize_code,
    parse_price,
    rating_from_class,
    rating_number,
    strip_whitespace,
    trim_spaces,
)

__all__ = [
    "bounded_year",
    "capture_date",
    "capture_text",
    "decade_of",
    "first_character",
    "normalize_code",
    "parse_iso_instant",
    "parse_price",
    "rating_from_class",
    "rating_number",
    "run_timestamp",
    "strip_whitespace",
    "trim_spaces",
]
