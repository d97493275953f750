"""Table operators on small hand-built tables, checked against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from folio.operators.history import change_log, latest_state, value_periods
from folio.operators.lookup import completeness, left_lookup, orphan_keys, spread_keys
from folio.operators.quality import invalid_rows, quality_counts, rule_failures, valid_rows
from folio.operators.shaping import cast_columns, first_per_key, rename_if_absent, select_exact
from folio.operators.sketches import group_distinct_estimates, group_quantiles

D1, D2, D3 = dt.date(2025, 6, 1), dt.date(2025, 6, 2), dt.date(2025, 6, 3)


def test_cast_columns_nulls_out_of_range(spark):
    df = spark.createDataFrame([(1, 2.5), (3_000_000_000, None), (None, 1.0)], "k bigint, p double")
    out = cast_columns(df, {"k": "int"})
    assert out.columns == ["k", "p"]
    assert [r.k for r in out.collect()] == [1, None, None]


def test_rename_if_absent_is_case_sensitive(spark):
    a = spark.createDataFrame([("x",)], "Title string")
    assert rename_if_absent(a, "Title", "title").columns == ["title"]
    b = spark.createDataFrame([("x", "X")], "title string, Title string")
    renamed = rename_if_absent(b, "Title", "title")
    assert renamed.columns == ["title", "Title"]
    assert select_exact(renamed, ["title"]).first()[0] == "x"
    assert select_exact(renamed, ["Title"]).first()[0] == "X"
    c = spark.createDataFrame([("x",)], "name string")
    assert rename_if_absent(c, "Title", "title").columns == ["name"]


def test_first_per_key_ties_and_partitioning(spark):
    rows = [
        (1, D1, "b", 5), (1, D2, "c", None), (1, D2, "a", 2), (1, D2, None, 9),
        (2, D1, "z", 1), (None, D3, "n", 1), (None, D1, "m", 1),
    ]
    df = spark.createDataFrame(rows, "k int, d date, s string, n int")
    expected = {(1, D2, None, 9), (2, D1, "z", 1), (None, D3, "n", 1)}
    for parts in (1, 3, 7):
        out = first_per_key(df.repartition(parts), ["k"], [("d", True)])
        assert out.columns == ["k", "d", "s", "n"]
        assert set(map(tuple, out.collect())) == expected


def test_first_per_key_skewed_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(1 if rnd.random() < 0.4 else rnd.randint(2, 40), D1 + dt.timedelta(days=rnd.randint(0, 5)),
             rnd.choice(["a", "b", None]), rnd.randint(0, 3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k int, d date, s string, n int")
    out = {r.k: tuple(r) for r in first_per_key(df, ["k"], [("d", True)]).collect()}

    def sort_key(r):
        return (-r[1].toordinal(), (r[2] is not None, r[2] or ""), r[3])

    for k, group in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        assert out[k] == min(group, key=sort_key)


def _web_rows(spark):
    rows = [
        ("a", 1.0, 3), ("a", 1.0, 3), ("b", None, 3), ("b", None, 3), (None, 2.0, 1),
        ("c", 0.0, 2), ("d", 5.0, 6), ("d", 5.0, None), ("e", -1.0, 4), ("", 3.0, 5),
    ]
    return spark.createDataFrame(rows, "title string, price double, rating int")


def _rules():
    return {
        "title_present": F.col("title").isNotNull(),
        "price_positive": F.col("price") > 0,
        "rating_in_range": F.col("rating").between(1, 5),
    }


def test_quality_split_matches_subtract(spark):
    df = _web_rows(spark)
    valid = valid_rows(df, _rules())
    invalid = invalid_rows(df, _rules())
    assert sorted(map(tuple, valid.collect())) == [("", 3.0, 5), ("a", 1.0, 3), ("a", 1.0, 3)]
    assert sorted(map(tuple, invalid.collect()), key=repr) == sorted(
        map(tuple, df.subtract(valid).collect()), key=repr
    )
    counts = quality_counts(df, _rules()).first()
    assert (counts.raw_rows, counts.valid_rows, counts.invalid_rows, counts.has_invalid) == (10, 3, 6, True)


def test_rule_failures_lists_every_rule(spark):
    df = _web_rows(spark).withColumn("day", F.lit(D1))
    out = {(r.rule): (r.failed_rows, r.total_rows) for r in rule_failures(df, _rules(), ["day"]).collect()}
    assert out == {"title_present": (1, 10), "price_positive": (4, 10), "rating_in_range": (2, 10)}


def test_left_lookup_keeps_every_fact_row(spark):
    facts = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 10)], "id int, k int")
    dim = spark.createDataFrame([(10, "ten", "x")], "k int, name string, other string")
    out = left_lookup(facts, dim, "k", {"name": "dim_name"}).withColumn("q", completeness(["dim_name"]))
    got = sorted((r.id, r.dim_name, r.q) for r in out.collect())
    assert got == [(1, "ten", "COMPLETE"), (2, None, "INCOMPLETE"), (3, None, "INCOMPLETE"), (4, "ten", "COMPLETE")]
    orphans = orphan_keys(facts, "id", [("dim", "k", dim, "k")])
    assert [tuple(r) for r in orphans.collect()] == [(3, "dim", 99)]


def _history(spark):
    rows = [
        (1, "a", 1.0, D1), (1, "a", 1.0, D2), (1, "a", 2.0, D3),
        (2, "b", None, D1), (2, "b", None, D2),
        (3, "c", 3.0, D1), (3, "c", 3.0, D3),
        (4, "d", 4.0, D2), (4, "D", 4.0, D3),
    ]
    return spark.createDataFrame(rows, "id int, t string, price double, ingest_date date"), rows


def test_latest_state(spark):
    df, _ = _history(spark)
    got = {r.id: (r.t, r.last_seen_date, r.is_deleted) for r in latest_state(df, "id").collect()}
    assert got == {1: ("a", D3, False), 2: ("b", D2, True), 3: ("c", D3, False), 4: ("D", D3, False)}


def test_change_log_matches_brute_force(spark):
    df, rows = _history(spark)
    got = {(r.ingest_date, r.id): (r.change, list(r.changed_columns)) for r in change_log(df, "id").collect()}
    by_day = {d: {r[0]: r for r in rows if r[3] == d} for d in (D1, D2, D3)}
    expected = {}
    for prev, cur in ((D1, D2), (D2, D3)):
        p, c = by_day[prev], by_day[cur]
        for k in c.keys() - p.keys():
            expected[(cur, k)] = ("insert", [])
        for k in p.keys() - c.keys():
            expected[(cur, k)] = ("delete", [])
        for k in c.keys() & p.keys():
            diff = [name for name, i in (("t", 1), ("price", 2)) if c[k][i] != p[k][i]]
            if diff:
                expected[(cur, k)] = ("update", diff)
    assert got == expected


def test_value_periods(spark):
    df, _ = _history(spark)
    got = sorted(tuple(r) for r in value_periods(df, "id", "price").collect())
    assert got == [
        (1, D1, D3, 1.0), (1, D3, None, 2.0),
        (2, D1, D3, None),
        (3, D1, D2, 3.0), (3, D3, None, 3.0),
        (4, D2, None, 4.0),
    ]


def test_quantiles_and_distinct_estimates(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(1, 1000))) for g in ("a", "b", None) for _ in range(500)] + [("solo", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r for r in group_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert out["solo"].p50 == 7.0 and out["solo"].rows == 1
    for g in ("a", "b", None):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            got = out[g][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - (q * n).__ceil__()) for r in ranks) <= 0.01 * n
    est = {r.g: r.distinct for r in group_distinct_estimates(df, ["g"], {"distinct": "v"}).collect()}
    for g in ("a", "b"):
        exact = len({v for k, v in rows if k == g})
        assert abs(est[g] - exact) <= 0.05 * exact


def test_salted_lookup_equals_plain_lookup(spark):
    rnd = random.Random(11)
    facts = spark.createDataFrame(
        [(i, 1 if rnd.random() < 0.4 else rnd.choice([2, 3, None, 99])) for i in range(3000)], "id int, k int"
    )
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "k int, name string")
    salted = left_lookup(facts, dim, "k", {"name": "dim_name"})
    names = {1: "one", 2: "two", 3: "three"}
    assert salted.columns == ["id", "k", "dim_name"]
    assert sorted(map(tuple, salted.collect())) == sorted((r.id, r.k, names.get(r.k)) for r in facts.collect())


def test_hot_key_is_spread_when_the_dimension_is_large(spark):
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    facts = spark.range(4000).selectExpr("id", "if(id % 10 < 4, 1, id) AS k")
    dim = spark.range(4000).selectExpr("id AS k", "string(id) AS name")
    try:
        for k, v in zip(before, ("-1", "false"), strict=True):
            spark.conf.set(k, v)
        joined = left_lookup(facts, dim, "k", {"name": "dim_name"}).withColumn("task", F.spark_partition_id())
        hot = joined.filter("k = 1").groupBy("task").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(r["count"] for r in hot) == 1600 and len(hot) > 3


def test_only_frequent_keys_are_copied(spark):
    facts = spark.range(20_000).selectExpr("int(id) AS id", "if(id % 10 < 3, 7, if(id % 10 = 3, null, int(id))) AS k")
    dim = spark.range(5000).selectExpr("id AS k", "string(id) AS name")
    rows, copied = spread_keys(facts, dim, "k", facts, 16)
    assert copied.count() == 5000 + 15
    assert copied.where("k = 7").select("__salt").distinct().count() == 16
    assert rows.where("k = 7 OR k IS NULL").select("k", "__salt").distinct().count() == 32
    # The fact's int keys meet the dimension's bigint keys, and hot orphans are all reported.
    named = left_lookup(facts, dim, "k", {"name": "name"})
    assert named.count() == 20_000 and named.where("k < 5000 AND NOT name <=> string(k)").count() == 0
    orphans = orphan_keys(facts, "id", [("d", "k", dim.where("k <> 7"), "k")])
    assert orphans.count() == facts.where("k = 7 OR k >= 5000").count()
    assert left_lookup(facts.limit(0), dim, "k", {"name": "name"}).count() == 0


def test_first_per_key_orders_wall_clock_times_in_any_zone(spark):
    # Two wall-clock times inside a daylight-saving fall-back hour.
    rows = [(1, dt.datetime(2025, 11, 2, 1, 10), "early"), (1, dt.datetime(2025, 11, 2, 1, 50), "late")]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, v string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert first_per_key(df, ["k"], [("t", True)]).first().v == "late"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_history_with_heavy_copies(spark):
    df, _ = _history(spark)
    copies = df.unionByName(df).unionByName(df.filter(F.col("id") == 1))
    for collapse in (False, True):
        assert sorted(map(tuple, change_log(copies, "id", collapse_copies=collapse).collect())) == sorted(
            map(tuple, change_log(df, "id").collect())
        )
        assert sorted(map(tuple, value_periods(copies, "id", "price", collapse_copies=collapse).collect()), key=repr) == sorted(
            map(tuple, value_periods(df, "id", "price").collect()), key=repr
        )
