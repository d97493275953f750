"""URL rules, resampling and periodic runs against plain Python on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from folio.llm import jobs, periodic_runs, quality, resampling, url_rules

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("example.org", "/en/1", "allow"),
    ("com", None, "allow"),
    ("shop.com", "", "block"),
    ("", "/x", "block"),
]
URLS = [
    None,
    "",
    "no scheme",
    "://",
    "http://org",
    "http://org/",
    "https://A.B.Example.ORG/es/x?y=://z",
    "https://example.org/en/12#part",
    "https://example.org/EN/12",
    "https://notexample.org/es/",
    "http://shop.com",
    "http://my.shop.com?q=/x",
    "http://myshop.com/",
    "http://user@shop.com:80/",
    "http://x..org/",
    "ftp://é.org/ü",
    "http://net/x",
]


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def expected_verdict(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = lower_ascii(host)
    fits = [(len(h) + len(p or ""), lower_ascii(h) + (p or ""), v) for h, p, v in RULES if h and (f".{host}".endswith(f".{lower_ascii(h)}")) and path.startswith(p or "")]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_the_longest_rule_decides(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    # The page columns rule, digest and found clash with names that the operator uses.
    pages = spark.createDataFrame([(i, u, "old", "x", 1) for i, u in enumerate(URLS + URLS[5:8])], "page_id int, url string, rule string, digest string, found int")
    judged = url_rules.judge(pages, rules)
    assert judged.columns == ["page_id", "url", "digest", "found", "host", "path", "rule", "verdict"]
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judged.collect()) == [
        (i, *expected_verdict(u)) for i, u in enumerate(URLS + URLS[5:8])
    ]
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge(pages, rules.limit(0), otherwise="block").collect()} == {"block"}


def test_rules_of_the_page_job(spark, scratch):
    pages = spark.createDataFrame(list(enumerate(["https://a.example.org/en/1x", "http://de.com/de/", None])), "page_id long, url string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    rows = {r.page_id: (r.rule, r.verdict) for r in jobs.judged_pages(spark, scratch).collect()}
    assert rows == {0: ("example.org/en/1", "block"), 1: ("com/de/", "block"), 2: (None, "allow")}


LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected_draw(docs: list[tuple], target: list[str | None], percent: int, longest: int) -> list[tuple]:
    def buckets(text: str | None) -> list[int]:
        words = LETTERS.findall(lower_ascii(text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(run.encode()) % 10_000 for run in runs]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([text for _, text in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for key, text in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in buckets(text))
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = [r for r, (_, text) in zip(rows, docs, strict=True) if len(LETTERS.findall(lower_ascii(text or ""))) >= 20]
    fit.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = fit[: len(fit) * percent // 100]
    ranks = {id(r): i + 1 for i, r in enumerate(drawn)}
    return sorted(((*r, ranks.get(id(r))) for r in rows), key=repr)


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (55, 3), (100, 1), (0, 1)])
def test_draw_follows_likeness(spark, percent, longest):
    draw = random.Random(percent)
    words = ["Apple", "pear", "naïve", "42", "x" * 70, "日本", "fig!", "it's", "a\x00b"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([0, 5, 19, 20, 40, 90])))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " -- "), (None, "pear " * 30)]
    target = ["pear 42 fig", None, "日本 it's " * 9]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, weight int").repartition(5)
    drawn = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest)
    assert sorted((tuple(r) for r in drawn.collect()), key=repr) == expected_draw(docs, target, percent, longest)


def test_draw_from_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(7, "pear " * 20)] * 40, "doc_id long, text string")
    drawn = resampling.resample(table, table.limit(0), percent=10).collect()
    assert len(drawn) == 40 and sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3, 4]
    assert resampling.resample(table.limit(0), table).count() == 0


def test_every_cut_off_is_found(spark):
    draw = random.Random(5)
    keys = [(draw.randint(-3, 3), draw.randint(0, 20)) for _ in range(60)]
    table = spark.createDataFrame(keys, "a long, b long").repartition(4).cache()
    for wanted in (1, 2, 30, 59, 60):
        assert resampling.nth_key(table, wanted) == sorted(keys)[wanted - 1]


def expected_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(24, 3 * period):
                runs.setdefault((i, length), period)  # the smallest period comes first
            i = max(j, i + 1)
    return sorted(((i, length, period) for (i, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts() -> list[str | None]:
    draw = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "a", "a " * 23, "a " * 24, "a\n" * 5000, "a b " * 12 + "a", "a b c a b c"]
    for _ in range(150):
        words: list[str] = []
        for _ in range(draw.randint(1, 5)):
            words += draw.choices("abc", k=draw.randint(0, 9))
            words += draw.choices("ab", k=draw.randint(1, 14)) * draw.randint(1, 9)
        texts.append("  ".join(words))
    return texts


def test_periodic_runs_equal_comparing_all_words(spark):
    texts = repetitive_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = sorted(periodic_runs.collapse_runs(docs).collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        words = (text or "").split()
        runs = expected_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.n_words == len(words)
    assert sum(len(r.runs) for r in rows) > 100
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_run_figures_name_the_run_with_most_rounds(spark):
    text = "a b " * 12 + "x " * 24 + "stop " + "y " * 24
    row = jobs.run_figures(spark.createDataFrame([(1, text), (2, "no run")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 24, 24, 1, 24_000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,24,2\n24,24,1\n49,24,1\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b x stop y").hexdigest()
    assert row[1][1:6] == (0, None, None, None, None)
    assert row[1].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_texts_longer_than_a_piece(spark):
    long = "word " * 1_000_000
    docs = spark.createDataFrame([(1, "short text"), (2, long), (3, "last")], "doc_id long, text string").coalesce(1)
    assert [r.text for r in periodic_runs.collapse_runs(docs).orderBy("doc_id").collect()] == ["short text", "word", "last"]
    x = np.random.default_rng(0).random((400, quality.text_statistics(docs.limit(0).toArrow().column("text").combine_chunks()).shape[1]))
    model = quality.boosting.fit(x, (x[:, 3] > 0.5).astype(float))
    together = [r.s for r in docs.select(quality.quality_score(model, "text").alias("s")).collect()]
    alone = [docs.where(f"doc_id = {i}").select(quality.quality_score(model, "text").alias("s")).first().s for i in (1, 2, 3)]
    assert together == alone
