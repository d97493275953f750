"""Column expressions on document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"


def column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """The words of a text in order; an empty array for null, empty or blank text."""
    trimmed = F.btrim(F.coalesce(column(text), F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE_CLASS}]+"))


def word_count(text: Column | str) -> Column:
    """Number of words as a long, 0 for null text.

    Every word is shortened to one character and the characters are counted,
    which is cheaper than building an array of words.
    """
    trimmed = F.btrim(F.coalesce(column(text), F.lit("")), F.lit(SPACES))
    return F.length(F.regexp_replace(trimmed, f"[^{SPACE_CLASS}]+[{SPACE_CLASS}]*", "w")).cast("long")


def byte_count(text: Column | str) -> Column:
    """UTF-8 bytes of the text as a long, 0 for null text."""
    return F.coalesce(F.octet_length(column(text)), F.lit(0)).cast("long")


def columns_except(df: DataFrame, *names: str, of: str | None = None) -> list[Column]:
    """The columns of ``df`` but for ``names``, which the caller adds anew; ``of`` is an alias or struct that holds them."""
    added = {n.lower() for n in names}
    return [F.col(f"{of}.`{c}`" if of else f"`{c}`") for c in df.columns if c.lower() not in added]
