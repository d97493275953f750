"""Pairs of texts that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened_hashes(text: Column) -> Column:
    """Hashes of ``text`` as it stands and of every text made by removing one of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def intact_parts(text: Column, length: Column) -> Column:
    """Three hashes of what ``text`` holds around a third of its characters, its partner having ``length`` characters.

    The thirds overlap by one character, so one of them holds the whole typing
    error, a swap too, and around it both texts are equal.
    """

    def around(third: Column) -> Column:
        start = F.floor(length * third / 3).cast("int")
        end = F.least(length, F.floor(length * (third + 1) / 3).cast("int") + 1)
        return F.xxhash64(length, third, F.left(text, start), F.right(text, length - end))

    return F.transform(F.sequence(F.lit(0), F.lit(2)), around)


def one_typo_apart(a: Column, b: Column) -> Column:
    """True when one character is inserted, removed or replaced, or two different neighbours are swapped."""
    distance = F.levenshtein(a, b, 2)
    places = F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1)))
    swapped = F.exists(
        places,
        lambda i: F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.char_length(a))
        )
        == b,
    )
    return (distance == 1) | ((distance == 2) & (F.char_length(a) == F.char_length(b)) & swapped)


def typo_pairs(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Distinct pairs of a text in ``left`` and one in ``right`` that are exactly one typing error apart.

    Each frame has one text column; nulls match nothing.  Two such texts are
    equal after at most one character is removed from each, so an equi-join on
    hashes of the shortened texts finds every pair and brings few others
    together; those are compared exactly.  A text of n characters gives n + 1
    rows of two numbers, the text's own short hash standing for it; only texts
    that met another are looked up again.

    Texts of ``right`` that share no two thirds with any text of ``left`` are
    left out first, at three rows each, so let ``right`` be the larger frame.
    """

    def distinct(texts: DataFrame, name: str) -> DataFrame:
        return texts.toDF(name).where(F.col(name).isNotNull()).distinct()

    def keyed(texts: DataFrame, name: str, number: str) -> DataFrame:
        return texts.select(F.hash(name).alias(number), F.explode(shortened_hashes(F.col(name))).alias("__key"))

    left, right = distinct(left, left_name), distinct(right, right_name).withColumn("__right", F.hash(right_name))
    size = F.char_length(left_name)
    partners = F.flatten(F.transform(F.array(size - 1, size, size + 1), lambda n: intact_parts(F.col(left_name), n)))
    parts = right.select("__right", F.explode(intact_parts(F.col(right_name), F.char_length(right_name))).alias("__part"))
    alike = parts.join(left.select(F.explode(partners).alias("__part")), "__part", "left_semi").select("__right").distinct()
    near = right.join(alike, "__right", "left_semi").select(right_name)
    met = keyed(left, left_name, "__left").join(keyed(near, right_name, "__right"), "__key").select("__left", "__right").distinct()
    texts = met.join(left.withColumn("__left", F.hash(left_name)), "__left").join(right, "__right")
    return texts.where(one_typo_apart(F.col(left_name), F.col(right_name))).select(left_name, right_name)
