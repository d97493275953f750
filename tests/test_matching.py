"""Jobs that match sources by title or author, judge prices and summarise crawl days."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, rows_of
from folio.operators.linking import linked_groups
from folio.operators.quality import valid_rows
from folio.operators.typos import typo_pairs
from folio.plans import matching, prices
from folio.plans.day_summaries import span_figures, store_day_summaries
from folio.plans.web import type_web_records, web_rules
from folio.sources.tables import read_table

JOBS = [
    (matching.missing_author_suggestions, matching.MISSING_AUTHOR_SUGGESTIONS_SQL),
    (prices.shop_price_vs_own, prices.SHOP_PRICE_VS_OWN_SQL),
    (prices.web_price_outliers, prices.WEB_PRICE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_same_rows_as_the_statement(spark, job, sql, scale):
    assert_same_rows(job(spark, data_root(scale)), data_root(scale), sql)


def one_typo(a: str, b: str) -> bool:
    """Plain check of one inserted, removed, replaced or swapped character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    swap = len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]]
    return len(wrong) == 1 or swap


def test_typo_pairs_are_those_of_comparing_all(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé😀", k=rng.randrange(7))) for _ in range(400)]
    left, right = texts[:200] + [None], texts[200:] + [None, "a" * 3000]
    found = typo_pairs(spark.createDataFrame([(t,) for t in left], "t string"), spark.createDataFrame([(t,) for t in right], "t string"), "l", "r")
    expected = {(a, b) for a, b in itertools.product(left, right) if a is not None and b is not None and one_typo(a, b)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_typos_are_found_at_every_place_of_longer_texts(spark):
    rng = random.Random(7)
    right = ["".join(rng.choices("abé😀", k=n)) for n in range(6, 15)] * 2
    left = {t[:i] + new + t[i + gone :] for t in right for i in range(len(t) + 1) for new, gone in (("", 1), ("b", 0), ("b", 1), (t[i : i + 2][::-1], 2))}
    left |= {t[::-1] for t in right}
    found = typo_pairs(spark.createDataFrame([(t,) for t in left], "t string"), spark.createDataFrame([(t,) for t in right], "t string"), "l", "r")
    expected = {(a, b) for a, b in itertools.product(left, right) if one_typo(a, b)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def plain_groups(links) -> dict:
    """Smallest reachable key per key, by merging sets."""
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {key: min(members) for key, members in group.items()}


def test_linked_groups_follow_long_chains_and_wide_stars(spark):
    names = [f"{i:03}" for i in range(300)]
    random.Random(1).shuffle(names)
    links = list(zip(names[:120], names[1:121])) + [(names[150], n) for n in names[151:250]] + [(names[260], names[261])] * 2
    found = linked_groups(spark.createDataFrame([*links, ("x", "x"), (None, "y")], "a string, b string"))
    assert {r.key: r.group for r in found.collect()} == plain_groups(links)
    assert found.count() == len(plain_groups(links))
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_catalog_works_are_chains_of_shared_entries(spark, medium):
    entries = [(r.isbn, (r.book_title or "").strip().lower(), (r.book_author or "").strip().lower()) for r in read_table(spark, medium, "catalog_rows").collect() if r.isbn]
    shared = defaultdict(list)
    for isbn, title, author in entries:
        shared[(title, author) if title and author else isbn].append(isbn)
    group = plain_groups([(numbers[0], n) for numbers in shared.values() for n in numbers])
    sizes = defaultdict(int)
    for isbn in {e[0] for e in entries}:
        sizes[group[isbn]] += 1
    works = matching.catalog_works(spark, medium)
    assert works.columns == ["isbn", "work_isbn", "isbn_count"]
    assert rows_of(works) == sorted(((isbn, group[isbn], sizes[group[isbn]]) for isbn in {e[0] for e in entries}), key=repr)
    assert max(sizes.values()) > 1


def test_span_figures_come_from_stored_summaries(spark, medium, scratch):
    records = read_table(spark, medium, "web_records")
    days = sorted(r[0] for r in records.select("ingest_date").distinct().collect())
    store_day_summaries(records, scratch)
    store_day_summaries(records.where(F.col("ingest_date") == F.lit(days[1])), scratch)  # a rerun of one day
    totals = {r.ingest_date: r["count"] for r in records.groupBy("ingest_date").count().collect()}
    valid = defaultdict(list)
    for r in valid_rows(type_web_records(records, ["ingest_date"]), web_rules()).collect():
        valid[r.ingest_date].append((r.product_page_url, r.price))
    figures = span_figures(spark, scratch).collect()
    assert len(figures) == len(days) * (len(days) + 1) // 2
    for r in figures:
        inside = [d for d in days if r.first_day <= d <= r.last_day]
        seen = [v for d in inside for v in valid[d]]
        assert (r.records, r.valid_records) == (sum(totals[d] for d in inside), len(seen))
        products = len({url for url, _ in seen if url is not None})
        assert abs(r.products_approx - products) <= 0.05 * products
        costs = [price for _, price in seen]
        lower, upper = sum(p < r.median_price_approx for p in costs) + 1, sum(p <= r.median_price_approx for p in costs)
        assert lower - len(seen) / 2 <= 0.02 * len(seen) + 1 and len(seen) / 2 - upper <= 0.02 * len(seen) + 1


def test_a_day_without_valid_records_has_no_median(spark, scratch):
    day = dt.date(2025, 6, 1)
    fields = "title string, price string, availability string, rating string, product_page_url string, scraped_at string, ingest_date date"
    store_day_summaries(spark.createDataFrame([(None, "x", None, None, None, None, day)], fields), scratch)
    assert rows_of(span_figures(spark, scratch)) == [(day, day, 1, 0, 0, None)]
