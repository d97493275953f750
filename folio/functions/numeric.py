"""Numeric expressions for the CSV catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plausible publication years start here.
MIN_YEAR = 1000

# Optional spaces, optional sign, digits, optionally a dot and digits, optional spaces.
YEAR_TEXT = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"


def bounded_year(c: str | Column, max_year: int, min_year: int = MIN_YEAR) -> Column:
    """Year text to int, null outside ``[min_year, max_year]``.

    The integer part of plain decimal text is read (``'1999.0'`` is 1999);
    anything else, such as ``'1.5e3'`` or ``'19 85'``, is null.  The row is
    never dropped.
    """
    col = F.col(c) if isinstance(c, str) else c
    whole = F.regexp_extract(col, YEAR_TEXT, 1)
    year = F.when(col.rlike(YEAR_TEXT), whole).try_cast("int")
    return F.when(year.between(min_year, max_year), year)


def decade_of(c: str | Column) -> Column:
    """Decade by truncation: 1999 is 1990.  Null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return (col - F.pmod(col, F.lit(10))).cast("int")
