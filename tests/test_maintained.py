"""Tables kept from run to run: versions, enriched books, the current catalogue and repaired types."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from folio.plans import maintained
from folio.sinks.publish import Destination, publish, publish_overwrite
from folio.sinks.repair import repair_types
from folio.sinks.snapshots import write_parquet_snapshot
from folio.sinks.versions import begin_version, commit_version, outdated, read_version, versions
from folio.sources.tables import read_table

D1, D2, D3 = dt.date(2025, 6, 1), dt.date(2025, 6, 2), dt.date(2025, 6, 3)


def test_a_publish_that_fails_midway_leaves_the_old_version(spark, scratch):
    target = Destination(f"{scratch}/t", "versioned")
    assert read_version(spark, target.path) is None
    publish(spark.range(100), target)
    reader = read_version(spark, target.path)
    failing = spark.range(0, 1000, 1, 4).withColumn("id", F.when(F.col("id") == 990, F.raise_error("stop").cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        publish(failing, target)
    assert read_version(spark, target.path).count() == 100
    publish(spark.range(7), target)
    assert (reader.count(), read_version(spark, target.path).count()) == (100, 7)
    assert len(outdated(spark, target.path, keep=1)) == 2


def test_two_runs_cannot_publish_the_same_version(spark, scratch):
    first, second = begin_version(spark, scratch, "a"), begin_version(spark, scratch, "b")
    for version in (first, second):
        publish_overwrite(spark.range(1), version.folder)
    commit_version(spark, second)
    with pytest.raises(RuntimeError):
        commit_version(spark, first)
    assert [v.label for v in versions(spark, scratch)] == ["b"]


def test_only_changed_books_get_a_new_stamp(spark, small, scratch):
    tables = {name: read_table(spark, small, f"{name[:-1] if name != 'categories' else 'category'}_snaps") for name in ("authors", "categories", "books")}
    days = sorted({r.ingest_date for rows in tables.values() for r in rows.select("ingest_date").distinct().collect()})
    expected: dict = {}
    for day in days:
        fresh = {r.book_id: r for r in maintained.enriched_as_of(tables, day).collect()}
        expected = {k: expected[k] if k in expected and expected[k][:-1] == r[:-1] else r for k, r in fresh.items()}
        assert maintained.apply_snapshot_day(spark, *tables.values(), scratch, day)
        assert sorted(map(tuple, maintained.maintained_books(spark, scratch).collect())) == sorted(map(tuple, expected.values()))
    assert len({r.transform_timestamp for r in expected.values()}) == len(days)
    assert not maintained.apply_snapshot_day(spark, *tables.values(), scratch, days[0])
    assert maintained.apply_new_snapshots(spark, *tables.values(), scratch) == []
    assert len(versions(spark, scratch)) == len(days)


def test_landings_replace_the_book_numbers_they_list(spark, small, scratch):
    rows = read_table(spark, small, "catalog_rows")
    days = sorted(r.ingest_date for r in rows.select("ingest_date").distinct().collect())
    for day in [*days, days[-1], days[0]]:  # a repeated and a late landing change nothing
        maintained.apply_catalog_landing(spark, rows.filter(F.col("ingest_date") == F.lit(day)), scratch)
    assert_same_rows(maintained.current_catalog(spark, scratch), small, maintained.CURRENT_CATALOG_SQL)


def test_a_corrected_landing_of_the_same_day_replaces_the_first(spark):
    def landing(day, *entries):
        return spark.createDataFrame([(i, t, day) for i, t in entries], "isbn string, title string, ingest_date date")

    held = maintained.merged_catalog(None, landing(D1, ("1", "a"), ("1", "b"), ("2", "c"), (None, "d")))
    held = maintained.merged_catalog(held, landing(D1, ("1", "e"), ("1", "e")))
    held = maintained.merged_catalog(held, landing(D2, ("2", None)))
    assert rows_of(held) == [("1", "e", D1), ("2", None, D2)]


def drifted(spark, path, days):
    for day, (kind, rating) in days.items():
        rows = spark.createDataFrame([(1, 9.99, rating), (2, None, None), (3, 0.1 + 0.2, 5.0 if kind == "double" else 5)], f"id long, price double, rating {kind}")
        write_parquet_snapshot(rows, path, day)


def test_drifted_types_are_repaired(spark, scratch):
    declared = spark.createDataFrame([], "id long, price decimal(6,2), rating int").schema
    drifted(spark, f"{scratch}/in", {D1: ("double", 4.0), D2: ("long", 4), D3: ("double", None)})
    fixed = repair_types(spark, f"{scratch}/in", f"{scratch}/out", declared)
    assert dict(fixed.dtypes) == {"id": "bigint", "price": "decimal(6,2)", "rating": "int", "ingest_date": "date"}
    assert rows_of(fixed) == sorted(
        [row for day, r in ((D1, 4), (D2, 4), (D3, None)) for row in ((1, Decimal("9.99"), r, day), (2, None, None, day), (3, Decimal("0.30"), 5, day))],
        key=repr,
    )
    with pytest.raises(FileExistsError):
        repair_types(spark, f"{scratch}/in", f"{scratch}/out", declared)


@pytest.mark.parametrize(("kind", "rating"), [("double", 3.5), ("long", 1 << 40), ("double", float("nan")), ("string", "five")])
def test_values_that_do_not_fit_end_the_job(spark, scratch, kind, rating):
    declared = spark.createDataFrame([], "id long, price decimal(6,2), rating int").schema
    write_parquet_snapshot(spark.createDataFrame([(1, 1.0, rating)], f"id long, price double, rating {kind}"), f"{scratch}/in", D1)
    with pytest.raises(Exception, match="rating does not fit int"):
        repair_types(spark, f"{scratch}/in", f"{scratch}/out", declared)


def test_days_with_other_columns_are_refused(spark, scratch):
    write_parquet_snapshot(spark.range(1), f"{scratch}/in", D1)
    with pytest.raises(ValueError, match="has columns"):
        repair_types(spark, f"{scratch}/in", f"{scratch}/out", spark.createDataFrame([], "id long, price int").schema)
