"""Physical plans: work stays in the JVM, filters reach the scan, hot keys
are combined before shuffles and day filters prune partitions."""

from __future__ import annotations

import datetime as dt
import os
import re

from conftest import data_root
from pyspark.sql import functions as F

from folio.functions import parse_iso_instant
from folio.operators.history import restrict_days
from folio.operators.typos import typo_pairs
from folio.plans import catalog, relational, snapshots, web
from folio.sinks import publish
from folio.sinks.snapshots import write_partitions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_jobs_run_without_python(spark):
    root = data_root("sf0.001")
    for job in (
        relational.enriched_books,
        web.valid_web_records,
        web.invalid_web_records,
        catalog.cleaned_catalog,
        snapshots.book_change_log,
        snapshots.book_price_history,
    ):
        plan = physical(job(spark, root))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_book_filters_reach_the_scan(spark):
    plan = physical(relational.cleaned_books(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(rating), GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)]" in plan


def test_newest_per_key_limits_before_the_shuffle(spark):
    plan = physical(snapshots.newest_book_versions(spark, data_root("sf0.001")))
    exchange = plan.index("Exchange hashpartitioning(book_id")
    # The plan prints top-down: a group limit sits below (after) the exchange too.
    assert "WindowGroupLimit" in plan[exchange:]


def test_projection_prunes_columns(spark):
    plan = physical(snapshots.name_trimming(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<author_id:bigint,name:string,ingest_date:date>" in plan


def test_day_range_prunes_partitions(spark, scratch):
    bronze = os.path.join(scratch, "authors")
    write_partitions(spark.read.parquet(os.path.join(data_root("sf0.001"), "author_snaps.parquet")), bronze,
                     "parquet", ["ingest_date"])
    history = restrict_days(spark.read.parquet(bronze), dt.date(2025, 6, 2), dt.date(2025, 6, 2))
    plan = physical(history)
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
    assert {r.ingest_date for r in history.select("ingest_date").distinct().collect()} == {dt.date(2025, 6, 2)}


def test_capture_times_are_matched_once(spark):
    texts = spark.range(1).select(F.col("id").cast("string").alias("t"))
    plan = texts.select(parse_iso_instant("t").alias("at"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("(?i)rlike|regexp", plan)) == 1


def test_typo_candidates_are_numbers_before_texts_are_looked_up(spark):
    texts = spark.createDataFrame([("winter",), ("wintr",)], "t string")
    plan = typo_pairs(texts, texts, "a", "b")._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[__left#\d+, __right#\d+\]", plan)


def test_texts_unlike_all_others_are_left_out_before_they_are_shortened(spark):
    texts = spark.createDataFrame([("winter",), ("wintr",)], "t string")
    plan = typo_pairs(texts, texts, "a", "b")._jdf.queryExecution().optimizedPlan().toString()
    shortened = plan[plan.rindex("[__key#") :]
    assert re.search(r"Join LeftSemi, \(__right#\d+ = __right#\d+\)", shortened)
    assert re.search(r"Join LeftSemi, \(__part#\d+L? = __part#\d+L?\)", shortened)


def test_a_single_file_is_written_without_shuffling_its_rows(spark, scratch, monkeypatch):
    plans, write = [], publish._write
    monkeypatch.setattr(publish, "_write", lambda df, *where: (plans.append(physical(df)), write(df, *where)))
    rows = spark.range(1000, numPartitions=4).withColumn("half", F.col("id") % 2)
    publish.publish_overwrite(rows, f"{scratch}/lake/one", files=1)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert len([f for f in os.listdir(f"{scratch}/lake/one") if f.endswith(".parquet")]) == 1
    assert os.listdir(f"{scratch}/lake") == ["one"]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/lake/one").collect())) == [(i, i % 2) for i in range(1000)]
    publish.publish_overwrite(rows.limit(0), f"{scratch}/lake/one", files=1)
    assert spark.read.parquet(f"{scratch}/lake/one").count() == 0
