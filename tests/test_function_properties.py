"""Column functions against plain-Python statements of the same rules, on
generated text (one DataFrame per test, so Spark runs once)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from folio.functions import bounded_year, parse_price, rating_from_class, strip_whitespace

ALPHABET = st.sampled_from(list("0123456789.,-+ £€Âa\t\n e"))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def price_rule(text):
    if text is None:
        return None
    digits = re.sub(r"[^0-9.]", "", text)
    if not re.fullmatch(r"[0-9]*\.?[0-9]*", digits) or not re.search(r"[0-9]", digits):
        return None
    return float(digits)


def year_rule(text, max_year=2026):
    if text is None:
        return None
    m = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]+)? *", text)
    if not m:
        return None
    year = int(m.group(1))
    if year > 2**31 - 1 or year < -(2**31):
        return None
    return year if 1000 <= year <= max_year else None


def rating_rule(text):
    if text is None:
        return None
    tokens = text.split()
    return tokens[1].replace("star-rating", "").strip() if len(tokens) >= 2 else None


def run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


@SETTINGS
@given(TEXTS)
def test_parse_price_rule(spark, values):
    assert run(spark, values, parse_price) == [price_rule(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r" ?[+-]?[0-9]{1,5}(\.[0-9]{0,2})? ?", fullmatch=True), st.text(ALPHABET, max_size=6)), min_size=1, max_size=60))
def test_bounded_year_rule(spark, values):
    assert run(spark, values, lambda c: bounded_year(c, 2026)) == [year_rule(v) for v in values]


@SETTINGS
@given(TEXTS)
def test_strip_whitespace_rule(spark, values):
    assert run(spark, values, strip_whitespace) == [None if v is None else v.strip() for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["star-rating", "One", "two", "x", "star-ratingFour", ""]),
                                              max_size=4).map(" ".join)), min_size=1, max_size=40))
def test_rating_from_class_rule(spark, values):
    assert run(spark, values, rating_from_class) == [rating_rule(v) for v in values]


ISO_TEXT = st.one_of(
    st.from_regex(
        r"20[0-9]{2}-[01][0-9]-[0-3][0-9]([T ][0-2][0-9]:[0-5][0-9](:[0-5][0-9])?(\.[0-9]{1,7})?(Z|[+-][01][0-9]:[0-5][0-9])?)?",
        fullmatch=True,
    ),
    st.text(st.sampled_from(list("0123456789-:TZ+. /")), max_size=22),
    st.none(),
)


def instant_rule(text):
    """Microseconds since the epoch (UTC) of accepted ISO text, else None."""
    import datetime as dt

    if text is None:
        return None
    m = re.fullmatch(
        r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(\.[0-9]{1,6})?"
        r"(Z|[+-][0-9]{2}:[0-9]{2})?)?",
        text,
    )
    if not m:
        return None
    date, hm, sec, frac, zone = m.groups()
    try:
        t = dt.datetime.fromisoformat(f"{date}T{hm or '00:00'}{sec or ':00'}{(frac or '').ljust(7, '0') if frac else ''}")
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            hours, minutes = int(zone[1:3]), int(zone[4:6])
            if hours > 18 or minutes > 59:
                return None
            t -= sign * dt.timedelta(hours=hours, minutes=minutes)
    except ValueError:
        return None
    t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


@SETTINGS
@given(st.lists(ISO_TEXT, min_size=1, max_size=60))
def test_parse_iso_instant_rule(spark, values):
    from pyspark.sql import functions as F

    from folio.functions import parse_iso_instant

    got = run(spark, values, lambda c: F.unix_micros(parse_iso_instant(c)))
    assert got == [instant_rule(v) for v in values]


ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "B", ""])),
        st.one_of(st.none(), st.integers(-2, 2)),
    ),
    min_size=1,
    max_size=40,
)


def first_rule(rows):
    """Per key: greatest day (nulls last), then smallest text, then smallest
    number (nulls first)."""

    def sort_key(r):
        day_key = (1, 0) if r[1] is None else (0, -r[1])
        return (day_key, (r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or 0))

    best = {}
    for r in rows:
        if r[0] not in best or sort_key(r) < sort_key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=repr)


@SETTINGS
@given(ROWS, st.integers(1, 5))
def test_first_per_key_rule(spark, rows, parts):
    from folio.operators.shaping import first_per_key

    df = spark.createDataFrame(rows, "k int, d int, s string, n int").repartition(parts)
    got = sorted(map(tuple, first_per_key(df, ["k"], [("d", True)]).collect()), key=repr)
    assert got == first_rule(rows)


HISTORIES = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 4), st.one_of(st.none(), st.sampled_from(["x", "y"]))),
    min_size=1,
    max_size=30,
    unique_by=lambda r: (r[0], r[1]),
)


def change_rule(rows):
    import datetime as dt

    days = sorted({r[1] for r in rows})
    by_day = {d: {r[0]: r[2] for r in rows if r[1] == d} for d in days}
    out = []
    for prev, cur in zip(days, days[1:]):
        p, c = by_day[prev], by_day[cur]
        day = dt.date(2025, 1, 1) + dt.timedelta(days=cur)
        out += [(day, k, "insert", ()) for k in c.keys() - p.keys()]
        out += [(day, k, "delete", ()) for k in p.keys() - c.keys()]
        out += [(day, k, "update", ("v",)) for k in c.keys() & p.keys() if c[k] != p[k]]
    return sorted(out, key=repr)


@SETTINGS
@given(HISTORIES)
def test_change_log_rule(spark, rows):
    from pyspark.sql import functions as F

    from folio.operators.history import change_log

    df = spark.createDataFrame(rows, "id int, d int, v string").select(
        "id", "v", F.date_add(F.lit("2025-01-01").cast("date"), F.col("d")).alias("ingest_date")
    )
    got = sorted(((r[0], r[1], r[2], tuple(r[3])) for r in change_log(df, "id").collect()), key=repr)
    assert got == change_rule(rows)


def periods_rule(rows):
    import datetime as dt

    days = sorted({r[1] for r in rows})
    index = {d: i for i, d in enumerate(days)}
    out = []
    for key in {r[0] for r in rows}:
        seen = sorted((index[r[1]], r[2]) for r in rows if r[0] == key)
        start = None
        for j, (i, v) in enumerate(seen):
            if start is None or not (seen[j - 1][0] == i - 1 and seen[j - 1][1] == v):
                start = i
            last = j == len(seen) - 1 or not (seen[j + 1][0] == i + 1 and seen[j + 1][1] == v)
            if last:
                to = days[i + 1] if i + 1 < len(days) else None
                out.append((key, days[start], to, v))
    base = dt.date(2025, 1, 1)
    return sorted(((k, base + dt.timedelta(days=f), None if t is None else base + dt.timedelta(days=t), v)
                   for k, f, t, v in out), key=repr)


@SETTINGS
@given(HISTORIES)
def test_value_periods_rule(spark, rows):
    from pyspark.sql import functions as F

    from folio.operators.history import value_periods

    df = spark.createDataFrame(rows, "id int, d int, v string").select(
        "id", "v", F.date_add(F.lit("2025-01-01").cast("date"), F.col("d")).alias("ingest_date")
    )
    got = sorted(map(tuple, value_periods(df, "id", "v").collect()), key=repr)
    assert got == periods_rule(rows)
