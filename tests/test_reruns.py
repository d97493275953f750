"""Reruns, replaced data and rows at the edge of a rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.functions.numeric import bounded_year
from folio.functions.temporal import parse_iso_instant
from folio.operators.quality import grouped_rows
from folio.plans.flows import lenient_web_flow
from folio.sinks.promote import promote_dataset
from folio.sinks.publish import publish_overwrite
from folio.sinks.snapshots import write_csv_snapshot, write_json_snapshot, write_parquet_snapshot
from folio.sources.exports import read_export_csv
from folio.sources.files import file_manifest

DAY, OTHER = dt.date(2025, 6, 1), dt.date(2025, 6, 2)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_text_with_a_trailing_line_break_is_no_year_and_no_time(spark, end):
    df = spark.createDataFrame([("1999" + end, "2025-06-01T07:21:00" + end)], "y string, t string")
    assert tuple(df.select(bounded_year("y", 2026), parse_iso_instant("t")).first()) == (None, None)


@pytest.mark.parametrize(
    ("write", "fmt"), [(write_csv_snapshot, "csv"), (write_json_snapshot, "json"), (write_parquet_snapshot, "parquet")]
)
def test_rerun_without_rows_empties_only_its_day(spark, scratch, write, fmt):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    write(rows, scratch + "/t", DAY)
    write(rows, scratch + "/t", OTHER)
    write(rows.limit(0), scratch + "/t", DAY)
    back = spark.read.schema("id long, v string, ingest_date date").options(header="true", sep=";").format(fmt)
    assert {r.ingest_date for r in back.load(scratch + "/t").collect()} == {OTHER}


def test_promoting_again_after_restaging_gives_exactly_the_new_rows(spark, scratch):
    source, target = scratch + "/staged", scratch + "/lake"
    for n in (5, 3):
        spark.range(n).withColumn("day", F.col("id") % 2).repartition(2).write.mode("overwrite").partitionBy("day").parquet(source)
        report = promote_dataset(spark, source, target).first()
        assert (report.rows_source, report.rows_target) == (n, n)
        assert sorted(r.id for r in spark.read.parquet(target).collect()) == list(range(n))


def test_passing_rows_collapse_before_they_are_counted(spark):
    df = spark.range(1000).withColumn("v", F.lit(1))
    groups = grouped_rows(df, {"positive": F.col("v") > 0}).collect()
    assert [(g.id, g["__n"], g["__ok"]) for g in groups] == [(None, 1000, True)]


def test_rows_wider_than_the_header_are_skipped(spark, scratch):
    spark.createDataFrame(
        [('a,b,c\n1,2,3\n4,5\n7,8,9,,x\n7,8,9,\n7,8,9,,\n"p,q",r,"s ""t"", u"\n',)], "content string"
    ).coalesce(1).write.option("lineSep", "\n").text(scratch + "/export")
    rows = sorted(map(tuple, read_export_csv(spark, scratch + "/export").collect()))
    assert rows == [("1", "2", "3"), ("4", "5", None), ("p,q", "r", 's "t", u')]


def test_lenient_flow_without_survivors(spark, scratch):
    record = '[{"title": null, "price": "1", "availability": "x", "rating": "One", "product_page_url": "u", "scraped_at": "2025-06-01"}]'
    spark.createDataFrame([(record,)], "v string").write.text(scratch + "/in")
    clean, raw, kept = lenient_web_flow(spark, scratch + "/in", scratch + "/out")
    assert (clean.count(), raw, kept) == (0, 1, 0)


def test_partitioned_output_has_few_files_per_folder(spark, scratch):
    rows = spark.range(400, numPartitions=8).withColumn("day", F.col("id") % 2)
    publish_overwrite(rows, scratch + "/t", partition_by=["day"])
    assert file_manifest(spark, scratch + "/t", "*.parquet").count() <= 4
    assert spark.read.parquet(scratch + "/t").count() == 400
