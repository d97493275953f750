"""Sinks and file sources on local folders, read back with Spark."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from folio.sinks.promote import PromotionError, promote_dataset, promote_sources
from folio.sinks.publish import Destination, publish_mirrored, publish_once, publish_overwrite
from folio.sinks.snapshots import write_csv_snapshot, write_json_snapshot, write_parquet_snapshot
from folio.sources.exports import read_export_csv
from folio.sources.files import file_manifest, scan_bronze_csv, scan_json_arrays

D1, D2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)

# Odd text values made up for the round trips: separators, quotes, line
# breaks, padding, non-ASCII, empty and null.
ODD_TEXT = ["a;b", ' x "q" ', "", None, "line1\nline2", " lead", "trail ", "ü€😀", "\t", "NA"]


def _texts(spark):
    rows = [(i, v, ODD_TEXT[(i + 3) % len(ODD_TEXT)]) for i, v in enumerate(ODD_TEXT)]
    return spark.createDataFrame(rows, "id int, a string, b string")


def test_csv_snapshot_round_trip_and_rerun(spark, scratch):
    df = _texts(spark).select(F.col("id").cast("string").alias("id"), "a", "b")
    target = os.path.join(scratch, "csv")
    write_csv_snapshot(df, target, D1)
    write_csv_snapshot(df.limit(2), target, D2)
    write_csv_snapshot(df, target, D2)
    back = scan_bronze_csv(spark, target)
    assert back.columns == ["id", "a", "b", "ingest_date"]
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    expected = sorted([(*r, d) for r in map(tuple, df.collect()) for d in (D1, D2)], key=repr)
    assert got == expected


def test_json_snapshot_round_trip(spark, scratch):
    df = _texts(spark)
    target = os.path.join(scratch, "json")
    write_json_snapshot(df, target, D1)
    files = [f for f in os.listdir(os.path.join(target, "ingest_date=2025-06-01")) if f.endswith(".json")]
    text = "".join(open(os.path.join(target, "ingest_date=2025-06-01", f), encoding="utf-8").read() for f in files)
    assert "ü€😀" in text and '"a":null' in text.replace(" ", "")
    back = spark.read.schema("id int, a string, b string, ingest_date date").json(target)
    assert sorted(map(tuple, back.drop("ingest_date").collect())) == sorted(map(tuple, df.collect()))


def test_parquet_snapshot_keeps_types_and_reruns(spark, scratch):
    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1, 1, 2, 3, 456789))], "id bigint, created_at timestamp_ntz"
    ).withColumn("price", F.lit("12.34").cast("decimal(6,2)"))
    target = os.path.join(scratch, "books")
    write_parquet_snapshot(df, target, D1)
    write_parquet_snapshot(df, target, D1)
    back = spark.read.parquet(target)
    assert back.count() == 1
    assert dict(back.dtypes) == {"id": "bigint", "created_at": "timestamp_ntz", "price": "decimal(6,2)",
                                 "ingest_date": "date"}


def test_write_once_policies(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(9,)], "x int")
    absent, empty, filled = (os.path.join(scratch, n) for n in ("absent", "empty", "filled"))
    os.makedirs(empty)
    publish_overwrite(second, filled)
    assert [publish_once(first, p) for p in (absent, empty, filled)] == [True, True, False]
    assert [publish_once(second, p) for p in (absent, empty, filled)] == [False, False, False]
    assert sorted(r.x for r in spark.read.parquet(empty).collect()) == [1, 2]
    assert [r.x for r in spark.read.parquet(filled).collect()] == [9]


def test_mirrored_and_compacted(spark, scratch):
    df = spark.range(100).repartition(5)
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    publish_overwrite(spark.range(3), a)
    written = publish_mirrored(df, [Destination(a, "once"), Destination(b, "overwrite", files=1)])
    assert written == [False, True]
    assert spark.read.parquet(a).count() == 3
    assert len([f for f in os.listdir(b) if f.endswith(".parquet")]) == 1
    assert spark.read.parquet(b).count() == 100


def test_partitioned_overwrite(spark, scratch):
    target = os.path.join(scratch, "p")
    publish_overwrite(spark.createDataFrame([(1, D1)], "x int, d date"), target, partition_by=["d"])
    publish_overwrite(spark.createDataFrame([(2, D2), (3, None)], "x int, d date"), target, partition_by=["d"])
    assert sorted((r.x, r.d) for r in spark.read.parquet(target).collect()) == [(2, D2), (3, None)]


def test_manifest_and_promotion(spark, scratch):
    src = os.path.join(scratch, "staged")
    spark.range(50).withColumn("d", F.lit(D1)).union(spark.range(7).withColumn("d", F.lit(D2))).write.partitionBy(
        "d"
    ).parquet(src)
    open(os.path.join(src, "notes.txt"), "w").write("stray")
    manifest = file_manifest(spark, src, "*.parquet")
    keys = [r.key for r in manifest.collect()]
    assert keys and all(k.startswith("d=") and k.endswith(".parquet") for k in keys)
    assert file_manifest(spark, os.path.join(scratch, "missing"), "*.parquet").count() == 0
    report = promote_dataset(spark, src, os.path.join(scratch, "lake", "books")).first()
    assert report.files_total == report.files_copied == len(keys)
    assert report.rows_source == report.rows_target == 57
    back = spark.read.parquet(os.path.join(scratch, "lake", "books"))
    assert sorted(back.groupBy("d").count().collect()) == sorted([(D1, 50), (D2, 7)])
    by_rows = promote_dataset(spark, src, os.path.join(scratch, "lake", "rows"), method="rows").first()
    assert by_rows.files_total == len(keys) and by_rows.files_copied >= 1
    assert by_rows.rows_source == by_rows.rows_target == 57
    back_rows = spark.read.parquet(os.path.join(scratch, "lake", "rows"))
    assert sorted(back_rows.groupBy("d").count().collect()) == sorted([(D1, 50), (D2, 7)])
    with pytest.raises(PromotionError):
        promote_dataset(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "lake", "x"))
    totals = promote_sources(
        spark, {"books": src, "gone": os.path.join(scratch, "nope")}, os.path.join(scratch, "lake2")
    )
    rows = {r.source: (r.files_total, r.files_copied, r.rows_copied) for r in totals.collect()}
    assert rows["gone"] == (0, 0, 0)
    assert rows["books"][2] == 57 and rows[None] == rows["books"]


def test_export_csv_lenient_read(spark, scratch):
    # Export text made up for the test: quoted commas, doubled quotes, a
    # quoted line break, a short row, over-wide rows (one with an empty
    # surplus field), Latin-1 accents and CRLF line ends.
    text = (
        'ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher\r\n'
        '1,"Hello, world",Ann,1999,P\r\n'
        '2,"Say ""hi""",Bé,2000,Q\r\n'
        '3,"Two\nlines",Cé,2001,R\r\n'
        '4,Short,Dan\r\n'
        '5,Wide,Eve,2002,S,extra\r\n'
        '6,Wide empty,Flo,2003,T,\r\n'
        '7,,Gus,,U\r\n'
    )
    folder = os.path.join(scratch, "exports", "nested")
    os.makedirs(folder)
    with open(os.path.join(folder, "export.csv"), "wb") as f:
        f.write(text.encode("latin-1"))
    rows = sorted(tuple(r) for r in read_export_csv(spark, os.path.join(scratch, "exports")).collect())
    assert rows == [
        ("1", "Hello, world", "Ann", "1999", "P"),
        ("2", 'Say "hi"', "Bé", "2000", "Q"),
        ("3", "Two\nlines", "Cé", "2001", "R"),
        ("4", "Short", "Dan", None, None),
        ("7", None, "Gus", None, "U"),
    ]
    with pytest.raises(Exception):
        read_export_csv(spark, os.path.join(scratch, "absent")).count()


def test_json_array_scan(spark, scratch):
    folder = os.path.join(scratch, "arrays")
    os.makedirs(folder)
    records = [{"title": "Café", "price": None}, {"title": "B", "price": "£1"}]
    for i in range(2):
        with open(os.path.join(folder, f"books_{i}.json"), "w", encoding="utf-8") as f:
            json.dump(records, f, ensure_ascii=False, indent=2)
    df = scan_json_arrays(spark, os.path.join(folder, "*.json"))
    assert df.columns == ["price", "title"]
    assert sorted(map(tuple, df.collect()), key=repr) == sorted([(None, "Café"), ("£1", "B")] * 2, key=repr)


def test_mirrored_publishing_computes_once(spark, scratch):
    from pyspark.sql.functions import udf

    evaluated = spark.sparkContext.accumulator(0)

    @udf("long")
    def counted(x):
        evaluated.add(1)
        return x

    df = spark.range(100).select(counted("id").alias("id"))
    dests = [Destination(os.path.join(scratch, n), "overwrite") for n in ("a", "b", "c")]
    assert publish_mirrored(df, dests) == [True, True, True]
    assert evaluated.value == 100
    assert all(spark.read.parquet(d.path).count() == 100 for d in dests)


def test_bronze_csv_days_are_read_under_their_own_headers(spark, scratch):
    write_csv_snapshot(spark.createDataFrame([("1", "2")], "a string, b string"), scratch, "2025-06-01")
    write_csv_snapshot(spark.createDataFrame([("4", "3"), (None, "5")], "b string, a string"), scratch, "2025-06-02")
    write_csv_snapshot(spark.createDataFrame([("6", "7")], "a string, c string"), scratch, "2025-06-03")
    back = scan_bronze_csv(spark, scratch)
    assert back.columns == ["a", "b", "c", "ingest_date"]
    assert [r[:3] for r in rows_of(back)] == sorted([("1", "2", None), ("3", "4", None), ("5", None, None), ("6", None, "7")], key=repr)
