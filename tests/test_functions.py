"""Column functions on small hand-built rows, including nulls and odd text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.functions import (
    bounded_year,
    capture_date,
    capture_text,
    decade_of,
    first_character,
    normalize_code,
    parse_iso_instant,
    parse_price,
    rating_from_class,
    rating_number,
    strip_whitespace,
    trim_spaces,
)
from folio.functions.temporal import iso_text


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_price(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    values = ["£51.77", "Â£51.77", "£1,234.50", "-5", "12,50 €", "n/a", "", ".", "1.2.3", None, "£0.00", " 7 "]
    got = one_column(spark, values, parse_price)
    assert got == [51.77, 51.77, 1234.5, 5.0, 1250.0, None, None, None, None, None, 0.0, 7.0]
    spark.conf.unset("spark.sql.ansi.enabled")


def test_trim_and_codes(spark):
    values = ["  Ann  ", "\tBo ", "   ", None, "x "]
    assert one_column(spark, values, trim_spaces) == ["Ann", "\tBo", "", None, "x "]
    assert one_column(spark, [" fr ", "", None, "De"], normalize_code) == ["FR", "", None, "DE"]
    twice = one_column(spark, values, lambda c: trim_spaces(trim_spaces(c)))
    assert twice == one_column(spark, values, trim_spaces)


def test_first_character(spark):
    assert one_column(spark, [" Jo", "Émile", "", None, "😀x"], first_character) == [" ", "É", "", None, "😀"]


def test_strip_whitespace(spark):
    values = ["  In stock\n", "\t x y\r\n", "   ", None, "a"]
    assert one_column(spark, values, strip_whitespace) == ["In stock", "x y", "", None, "a"]
    expected = [None if v is None else v.strip() for v in values]
    assert one_column(spark, values, strip_whitespace) == expected


def test_rating_from_class(spark):
    values = ["star-rating Three", "star-rating", "badge", "  star-rating   Two  ", None, "a b c", "x star-ratingFive"]
    assert one_column(spark, values, rating_from_class) == ["Three", None, None, "Two", None, "b", "Five"]


def test_rating_number(spark):
    values = ["One", "Two", "Three", "Four", "Five", "one", " One", "Zero", "", None]
    assert one_column(spark, values, rating_number) == [1, 2, 3, 4, 5, None, None, None, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bounded_year(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    values = ["0", "999", "1000", "2026", "2027", "2050", "unknown", "1999.0", "", " 1987", "-1970", "+1990",
              "1.5e3", "19 85", None, "99999999999"]
    got = one_column(spark, values, lambda c: bounded_year(c, 2026))
    assert got == [None, None, 1000, 2026, None, None, None, 1999, None, 1987, None, 1990, None, None, None, None]
    spark.conf.unset("spark.sql.ansi.enabled")


def test_decade(spark):
    assert one_column(spark, [1999, 2020, 1000, None], decade_of, "int") == [1990, 2020, 1000, None]


def test_parse_iso_instant_reads_every_accepted_shape(spark):
    parts = [(sep, sec, part, zone) for sep in "T " for sec in ("", ":14") for part in ("", ".5", ".12345", ".123456") for zone in ("", "Z", "+02:00", "-11:30")]
    texts = [f"2025-06-01{sep}06:23{sec}{part}{zone}" for sep, sec, part, zone in parts]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_micros(parse_iso_instant("t"))).collect()
    hours = {"": 0, "Z": 0, "+02:00": 2, "-11:30": -11.5}
    start = dt.datetime(2025, 6, 1, 6, 23, tzinfo=dt.timezone.utc).timestamp()
    expected = [round((start + (14 if sec else 0) - hours[zone] * 3600) * 10**6) + round(float(f"0{part or '.0'}") * 10**6) for _, sec, part, zone in parts]
    assert [tuple(r) for r in got] == list(zip(texts, expected))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_iso_instant_is_utc_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    values = [
        "2025-06-01T06:23:14",
        "2025-06-01T06:23:14.123456",
        "2025-06-01T06:23:14Z",
        "2025-06-01 06:23",
        "2025-06-01",
        "2025-06-01T08:23:14+02:00",
        "2025-06-01T06:23:14.1234567",
        "01/06/2025 07:21",
        "unknown",
        "",
        None,
        "2025-02-30T00:00:00",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.unix_micros(parse_iso_instant("v"))).collect()]
    spark.conf.set("spark.sql.session.timeZone", "UTC")

    def micros(*args):
        t = dt.datetime(*args, tzinfo=dt.timezone.utc)
        return int(t.timestamp()) * 1_000_000 + t.microsecond

    assert got == [
        micros(2025, 6, 1, 6, 23, 14),
        micros(2025, 6, 1, 6, 23, 14, 123456),
        micros(2025, 6, 1, 6, 23, 14),
        micros(2025, 6, 1, 6, 23),
        micros(2025, 6, 1),
        micros(2025, 6, 1, 6, 23, 14),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_capture_stamps(spark):
    with_fraction = dt.datetime(2025, 6, 1, 23, 59, 1, 120000, tzinfo=dt.timezone.utc)
    whole = dt.datetime(2025, 6, 1, 7, 0, 0, tzinfo=dt.timezone.utc)
    assert iso_text(with_fraction) == "2025-06-01T23:59:01.120000"
    assert iso_text(whole) == "2025-06-01T07:00:00"
    row = spark.range(1).select(capture_text(with_fraction), capture_date(with_fraction)).first()
    assert row[0] == "2025-06-01T23:59:01.120000"
    assert row[1] == dt.date(2025, 6, 1)
    # An instant given in another zone is stamped with its UTC day.
    east = dt.datetime(2025, 6, 2, 1, 0, tzinfo=dt.timezone(dt.timedelta(hours=3)))
    assert spark.range(1).select(capture_date(east)).first()[0] == dt.date(2025, 6, 1)
