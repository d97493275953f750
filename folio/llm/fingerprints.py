"""Fingerprints of documents from the terms that tell them apart.

Terms that occur in very few or very many documents say little about what a
text is; those within a band of document frequency form the lexicon.  A
fingerprint hashes the sorted distinct lexicon terms of a text once for each of
several random subsets of the lexicon, so that texts which share most terms
agree in some subsets.  Texts that have many near copies hold hardly any lexicon
terms, so every fingerprint also hashes a few subsets of all terms.  Only
built-in column functions are used.

Terms are hashed to 2**20 codes.  The lexicon is therefore one bit per code,
128 KB at any number of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.storage import stored
from folio.llm.text import column, words

CODE_BITS = 20
#: Share of all documents in which a lexicon term occurs.
BAND = (0.001, 0.05)
#: Families of subsets: (subsets, one subset holds one in so many terms, code bits that the choice skips).
#: Dense subsets tell short texts apart, sparse ones find what long texts share.
FAMILIES = ((8, 8, 0), (32, 64, 3), (16, 1024, 9))
#: The same for the subsets of all terms.  The dense ones hold every term between them, so no text with terms has only empty subsets.
PLAIN_FAMILIES = ((2, 2, 3), (32, 256, 6))
#: Bytes of text that one task puts in order.
RANGE = 16 << 20
#: Hash of no terms at all.
NOTHING = "0000002A"


def term_codes(text: Column | str) -> Column:
    """Distinct codes of a text's words, in lower case."""
    mask = (1 << CODE_BITS) - 1
    codes = F.transform(words(F.lower(column(text))), lambda word: F.xxhash64(word).bitwiseAND(mask).cast("int"))
    return F.array_distinct(codes)


def lexicon(coded: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """One row with ``bits``, an array of 64-bit masks: the codes whose share of distinct texts is within ``band``.

    ``coded`` has the distinct term ``codes`` and the ``whole_text`` of every
    document.  Copies count once, so that a text's terms stay in the lexicon
    however often it is repeated.
    """
    terms = coded.dropDuplicates(["whole_text"]).select(F.explode("codes").alias("code"))
    total = coded.agg(F.count_distinct("whole_text")).first()[0]
    low, high = (share * total for share in band)
    masks = (
        terms.groupBy("code")
        .agg(F.count("*").alias("n"))
        .where((F.col("n") > low) & (F.col("n") <= high))
        .groupBy(F.shiftright("code", 6).alias("id"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("code").bitwiseAND(63))).alias("mask"))
    )
    slots = coded.sparkSession.range(1 << (CODE_BITS - 6))
    filled = slots.join(masks, "id", "left").select("id", F.coalesce("mask", F.lit(0)).alias("mask"))
    ordered = F.array_sort(F.collect_list(F.struct("id", "mask")))
    return stored(filled.agg(F.transform(ordered, lambda x: x["mask"]).alias("bits")))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` or a lambda in it refers to it."""
    return F.transform(F.array(value), use)[0]


def family_hashes(known: Column, subsets: int, rate: int, skipped: int) -> Column:
    """One hash for each subset of a family; subset k holds the terms whose code leaves k modulo ``rate``."""

    def place(code: Column) -> Column:
        return F.shiftright(code, skipped).bitwiseAND(rate - 1)

    def hashed(drawn: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(subsets - 1))
        return F.transform(numbers, lambda k: F.xxhash64(F.filter(drawn, lambda code: place(code) == k)))

    return bound(F.filter(known, lambda code: place(code) < subsets), hashed)


def subset_hashes(codes: Column, bits: Column, whole_text: Column) -> Column:
    """Eight hexadecimal digits for each subset of a text's lexicon terms, then for each subset of all its terms.

    ``codes`` are sorted.
    A text without terms has hashes of ``whole_text``, a number that stands
    for all of it.
    """

    def is_known(code: Column) -> Column:
        mask = F.element_at(bits, F.shiftright(code, 6) + 1)
        return F.call_function("shiftright", mask, code.bitwiseAND(63)).bitwiseAND(1) == 1

    def hashed(terms: Column) -> Column:
        plain = F.concat(*(family_hashes(terms, *family) for family in PLAIN_FAMILIES))
        told = bound(F.filter(terms, is_known), lambda known: F.concat(*(family_hashes(known, *family) for family in FAMILIES)))
        subsets = sum(f[0] for f in FAMILIES + PLAIN_FAMILIES)
        whole = F.transform(F.sequence(F.lit(1), F.lit(subsets)), lambda k: F.xxhash64(k, whole_text))
        return F.when(F.size(terms) > 0, F.concat(told, plain)).otherwise(whole)

    hashes = bound(codes, hashed)
    return F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0"))


def lexicon_of(docs: DataFrame, text: str, band: tuple[float, float] = BAND) -> DataFrame:
    """The ``lexicon`` of a column of texts."""
    return lexicon(docs.select(term_codes(text).alias("codes"), F.xxhash64(text).alias("whole_text")), band)


def fingerprinted(docs: DataFrame, text: str, lexicon_row: DataFrame, name: str) -> DataFrame:
    """``docs`` with the subset hashes of a text column in ``name``; null and empty texts have the same."""
    whole = F.coalesce(text, F.lit(""))
    # The lexicon is added last, so that it stays one value for all rows and is not copied into each.
    held = docs.withColumn("__codes", F.sort_array(term_codes(whole))).withColumn("__bits", lexicon_row.scalar())
    hashes = subset_hashes(F.col("__codes"), F.col("__bits"), F.xxhash64(whole))
    return held.withColumn(name, hashes).drop("__bits", "__codes")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal hashes among the subsets of which either text has terms."""
    pairs = F.filter(F.arrays_zip(column(a).alias("a"), column(b).alias("b")), lambda p: (p["a"] != NOTHING) | (p["b"] != NOTHING))
    return F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / F.size(pairs)


def with_next(docs: DataFrame, key: str, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``: the given ``columns`` of the row that follows by ``key``; the last is followed by the first.

    Keys are cut into ranges of equal width, about one for every 16 MB of
    text, and each range is put in order by itself.  The first rows of a range
    are also sent to the filled range before it, so rows travel once.  Rows
    that share a key follow each other in the order of their texts.  Rows
    without a key come first.
    """
    order = F.coalesce(key, F.lit(-(1 << 63)))
    low, high, size = docs.agg(F.min(order), F.max(order), F.sum(F.octet_length(text))).first()
    if low is None:
        return docs.withColumn("next", F.struct(*columns))
    width = (high - low) // max(1, -(-(size or 0) // RANGE)) + 1
    part = F.floor((order.cast("decimal(38,0)") - F.lit(low).cast("decimal(38,0)")) / F.lit(width).cast("decimal(38,0)")).cast("long")
    # One row per range, which is one for every 16 MB of text at most.
    firsts = docs.groupBy(part.alias("part")).agg(F.min(order).alias("first"))
    before = F.lag("part").over(Window.orderBy("part"))
    firsts = firsts.select("first", F.coalesce(before, F.max("part").over(Window.partitionBy())).alias("sent_to"), before.isNull().alias("wraps"))
    places = F.array_compact(
        F.array(
            F.struct(part.alias("part"), F.lit(False).alias("wraps"), F.lit(False).alias("guest")),
            F.when(F.col("sent_to").isNotNull(), F.struct(F.col("sent_to").alias("part"), "wraps", F.lit(True).alias("guest"))),
        )
    )
    sent = docs.join(F.broadcast(stored(firsts)), order == F.col("first"), "left").withColumn("place", F.explode(places))
    following = Window.partitionBy("place.part").orderBy("place.wraps", order, text)
    held = sent.withColumn("next", F.lead(F.struct(*columns)).over(following))
    return held.where(~F.col("place.guest")).select(*docs.columns, "next")


def half_replaced(text: Column | str, following: Column | str) -> Column:
    """The text with its second half replaced by as many characters from the start of the ``following`` text, or all of it."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.left(text, F.length(text) - half), F.left(following, half))
