"""Web flow: typing and quality checking of records scraped from the shop.

Bronze web records are six text fields per product card plus the day of the
bronze file (``ingest_date``).  Typing parses the price, maps the rating word
and reads the capture time; it never drops a row.  Five named rules then
split valid from invalid records; invalid records are reported as distinct
rows and never fail a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions import parse_iso_instant, parse_price, rating_number, strip_whitespace
from folio.operators.quality import (
    invalid_rows,
    quality_by_group,
    quality_counts,
    rule_failures,
    valid_rows,
)
from folio.operators.history import snapshot_calendar
from folio.operators.shaping import first_per_key, rename_if_absent, when_present
from folio.operators.sketches import group_distinct_estimates
from folio.sources.tables import read_table

# Typed web record columns, ordered by name as in the JSON bronze layout.
TYPED_COLUMNS = ["availability", "price", "product_page_url", "rating", "scraped_at", "title"]

RAW_COLUMNS = ["title", "price", "availability", "rating", "product_page_url", "scraped_at"]


def web_rules() -> dict[str, Column]:
    """The five quality rules of a typed web record, by name."""
    return {
        "title_present": F.col("title").isNotNull(),
        "price_present": F.col("price").isNotNull(),
        "price_positive": F.col("price") > 0,
        "rating_in_range": F.col("rating").between(1, 5),
        "scraped_at_present": F.col("scraped_at").isNotNull(),
    }


def type_web_records(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse price, rating and capture time; other fields pass unchanged.

    Columns come out ordered by name, followed by ``keep`` columns.
    """
    typed = {
        "availability": F.col("availability"),
        "price": parse_price("price"),
        "product_page_url": F.col("product_page_url"),
        "rating": rating_number("rating"),
        "scraped_at": parse_iso_instant("scraped_at"),
        "title": F.col("title"),
    }
    return raw.select(*[typed[c].alias(c) for c in TYPED_COLUMNS], *(keep or []))


def clean_web_lenient(raw: DataFrame) -> DataFrame:
    """Lenient cleaning: a title, a positive price and, when the column
    exists, availability are required; rating and capture time stay text.

    A column ``Title`` is renamed ``title`` when no ``title`` exists.
    """
    df = rename_if_absent(raw, "Title", "title")
    df = df.withColumn("price", parse_price("price"))
    df = df.filter(F.col("title").isNotNull()).filter(F.coalesce(F.col("price") > 0, F.lit(False)))
    return when_present(df, "availability", lambda d: d.filter(F.col("availability").isNotNull()))


def clean_optional_fields(raw: DataFrame) -> DataFrame:
    """Parse ``price`` and require ``availability``, each only when the input
    has that column."""
    df = when_present(raw, "price", lambda d: d.withColumn("price", parse_price("price")))
    return when_present(df, "availability", lambda d: d.filter(F.col("availability").isNotNull()))


def _web(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_records")


def typed_web_records(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze web record typed; no row dropped, ingest_date dropped."""
    return type_web_records(_web(spark, root))


def valid_web_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed web records passing all five quality rules, repeats kept."""
    return valid_rows(typed_web_records(spark, root), web_rules())


def invalid_web_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed web records failing at least one quality rule."""
    return invalid_rows(typed_web_records(spark, root), web_rules())


def web_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw, valid and distinct invalid record counts, and whether any is invalid."""
    return quality_counts(typed_web_records(spark, root), web_rules())


def web_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Raw, valid and distinct invalid record counts per bronze day."""
    typed = type_web_records(_web(spark, root), keep=["ingest_date"])
    return quality_by_group(typed, web_rules(), ["ingest_date"])


def web_rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze day and rule: failing rows and rows of the day."""
    typed = type_web_records(_web(spark, root), keep=["ingest_date"])
    return rule_failures(typed, web_rules(), ["ingest_date"])


def web_latest_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid observation of each product over all crawl days.

    Newest means greatest capture time, then greatest bronze day; remaining
    ties go to the smallest price, title, availability and rating.
    """
    typed = type_web_records(_web(spark, root), keep=["ingest_date"])
    valid = valid_rows(typed, web_rules()).filter(F.col("product_page_url").isNotNull())
    best = first_per_key(
        valid,
        ["product_page_url"],
        [
            ("scraped_at", True),
            ("ingest_date", True),
            ("price", False),
            ("title", False),
            ("availability", False),
            ("rating", False),
        ],
    )
    return best.select("product_page_url", "title", "price", "availability", "rating", "scraped_at", "ingest_date")


def web_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products whose price changed from one crawl day to the next.

    A product's price on a crawl day is that of its newest valid observation
    that day (greatest capture time, then smallest price).  One row per
    product and day whose price differs from the product's price on the
    previous crawl day of the table, with both prices; a product missing on
    the previous day gives no row.  One shuffle by product; a window holds a
    product's days, one row per crawl day.
    """
    typed = type_web_records(_web(spark, root), keep=["ingest_date"])
    valid = valid_rows(typed, web_rules()).filter(F.col("product_page_url").isNotNull())
    daily = first_per_key(
        valid.select("product_page_url", "ingest_date", "scraped_at", "price"),
        ["product_page_url", "ingest_date"],
        [("scraped_at", True), ("price", False)],
    )
    calendar = F.broadcast(snapshot_calendar(typed.select("ingest_date")))
    indexed = daily.join(calendar.select(F.col("day").alias("ingest_date"), "day_index"), on="ingest_date")
    w = Window.partitionBy("product_page_url").orderBy("day_index")
    paired = indexed.repartition("product_page_url").select(
        "product_page_url",
        "ingest_date",
        F.lag("price").over(w).alias("previous_price"),
        "price",
        (F.lag("day_index").over(w) == F.col("day_index") - 1).alias("__adjacent"),
    )
    changed = F.coalesce(F.col("__adjacent"), F.lit(False)) & ~F.col("previous_price").eqNullSafe(F.col("price"))
    return paired.filter(changed).drop("__adjacent")


def web_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows and an estimate of distinct products per crawl day."""
    typed = type_web_records(_web(spark, root), keep=["ingest_date"])
    valid = valid_rows(typed, web_rules())
    return group_distinct_estimates(
        valid, ["ingest_date"], {"products_approx": "product_page_url"}, count_name="valid_rows"
    )


def web_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw records occurring more than once (all seven columns compared,
    nulls equal), with their number of occurrences."""
    raw = _web(spark, root)
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") > 1).withColumn("occurrences", F.col("occurrences").cast("bigint"))


def lenient_web_records(spark: SparkSession, root: str) -> DataFrame:
    """Bronze web records cleaned leniently, columns ordered by name."""
    return clean_web_lenient(_web(spark, root).drop("ingest_date")).select(*TYPED_COLUMNS)


def required_web_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw web records that have both a title and an availability."""
    return _web(spark, root).dropna(subset=["title", "availability"])


def price_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Each record's price text and the number read from it."""
    return _web(spark, root).select(F.col("price").alias("price_text"), parse_price("price").alias("price"))


def availability_stripping(spark: SparkSession, root: str) -> DataFrame:
    """Each record's availability and the same text with edge white space removed."""
    return _web(spark, root).select("availability", strip_whitespace("availability").alias("availability_stripped"))


def rating_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each record's rating word and its number (null unless One..Five)."""
    return _web(spark, root).select(F.col("rating").alias("rating_word"), rating_number("rating").alias("rating"))


def capture_time_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Each record's capture-time text and the instant read from it."""
    return _web(spark, root).select(
        F.col("scraped_at").alias("scraped_text"), parse_iso_instant("scraped_at").alias("scraped_at")
    )


# DuckDB statements over the bronze table ``web_records`` stating what the
# queries above return.

PRICE_SQL = """CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]*\\.?[0-9]*')
  AND regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]')
  THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END"""

RATING_SQL = """CAST(CASE rating WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4
  WHEN 'Five' THEN 5 END AS INTEGER)"""

_ISO = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    "(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def _iso_group(i: int) -> str:
    return f"regexp_extract(scraped_at, '{_ISO}', {i})"


SCRAPED_AT_SQL = f"""CASE WHEN regexp_matches(scraped_at, '{_ISO}') THEN
  TRY_CAST(concat({_iso_group(1)}, 'T', coalesce(nullif({_iso_group(2)}, ''), '00:00'),
    coalesce(nullif({_iso_group(3)}, ''), ':00'), {_iso_group(4)},
    coalesce(nullif({_iso_group(5)}, ''), 'Z')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""

TYPED_WEB_SQL = f"""
SELECT availability, {PRICE_SQL} AS price, product_page_url, {RATING_SQL} AS rating,
       {SCRAPED_AT_SQL} AS scraped_at, title
FROM web_records
"""

TYPED_WEB_BY_DAY_SQL = TYPED_WEB_SQL.replace("title\nFROM", "title, ingest_date\nFROM")

VALID_WEB_RULE_SQL = (
    "coalesce(title IS NOT NULL AND price IS NOT NULL AND price > 0 AND rating BETWEEN 1 AND 5"
    " AND scraped_at IS NOT NULL, false)"
)

VALID_WEB_SQL = f"SELECT * FROM ({TYPED_WEB_SQL}) WHERE {VALID_WEB_RULE_SQL}"

INVALID_WEB_SQL = f"SELECT DISTINCT * FROM ({TYPED_WEB_SQL}) WHERE NOT {VALID_WEB_RULE_SQL}"

WEB_QUALITY_COUNTS_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM web_records) AS raw_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({VALID_WEB_SQL})) AS valid_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({INVALID_WEB_SQL})) AS invalid_rows,
       (SELECT count(*) > 0 FROM ({INVALID_WEB_SQL})) AS has_invalid
"""

WEB_QUALITY_BY_DAY_SQL = f"""
WITH t AS ({TYPED_WEB_BY_DAY_SQL})
SELECT d.ingest_date, d.raw_rows, d.valid_rows, coalesce(i.invalid_rows, 0) AS invalid_rows
FROM (SELECT ingest_date, CAST(count(*) AS BIGINT) AS raw_rows,
             CAST(count(*) FILTER (WHERE {VALID_WEB_RULE_SQL}) AS BIGINT) AS valid_rows
      FROM t GROUP BY ingest_date) d
LEFT JOIN (SELECT ingest_date, CAST(count(*) AS BIGINT) AS invalid_rows
           FROM (SELECT DISTINCT * FROM t WHERE NOT {VALID_WEB_RULE_SQL}) GROUP BY ingest_date) i
  ON d.ingest_date = i.ingest_date
"""

WEB_REJECTION_REASONS_SQL = f"""
WITH t AS ({TYPED_WEB_BY_DAY_SQL}),
r AS (SELECT * FROM (VALUES ('title_present'), ('price_present'), ('price_positive'), ('rating_in_range'),
                            ('scraped_at_present')) v(rule))
SELECT t.ingest_date, r.rule,
  CAST(count(*) FILTER (WHERE CASE r.rule
      WHEN 'title_present' THEN title IS NULL
      WHEN 'price_present' THEN price IS NULL
      WHEN 'price_positive' THEN NOT coalesce(price > 0, false)
      WHEN 'rating_in_range' THEN NOT coalesce(rating BETWEEN 1 AND 5, false)
      ELSE scraped_at IS NULL END) AS BIGINT) AS failed_rows,
  CAST(count(*) AS BIGINT) AS total_rows
FROM t, r GROUP BY t.ingest_date, r.rule
"""

WEB_PRICE_CHANGES_SQL = f"""
WITH days AS (SELECT day, row_number() OVER (ORDER BY day) AS idx
              FROM (SELECT DISTINCT ingest_date AS day FROM web_records)),
daily AS (
  SELECT product_page_url, ingest_date, price FROM (
    SELECT product_page_url, ingest_date, price,
           row_number() OVER (PARTITION BY product_page_url, ingest_date
                              ORDER BY scraped_at DESC, price ASC NULLS FIRST) AS rn
    FROM ({TYPED_WEB_BY_DAY_SQL}) WHERE {VALID_WEB_RULE_SQL} AND product_page_url IS NOT NULL)
  WHERE rn = 1),
paired AS (
  SELECT d.product_page_url, d.ingest_date, days.idx, d.price,
         lag(d.price) OVER w AS previous_price, lag(days.idx) OVER w AS previous_idx
  FROM daily d JOIN days ON d.ingest_date = days.day
  WINDOW w AS (PARTITION BY d.product_page_url ORDER BY days.idx))
SELECT product_page_url, ingest_date, previous_price, price FROM paired
WHERE previous_idx = idx - 1 AND previous_price IS DISTINCT FROM price
"""

WEB_LATEST_PER_PRODUCT_SQL = f"""
SELECT product_page_url, title, price, availability, rating, scraped_at, ingest_date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_page_url
      ORDER BY scraped_at DESC, ingest_date DESC, price ASC NULLS FIRST, title ASC NULLS FIRST,
               availability ASC NULLS FIRST, rating ASC NULLS FIRST) AS rn
  FROM ({TYPED_WEB_BY_DAY_SQL}) WHERE {VALID_WEB_RULE_SQL} AND product_page_url IS NOT NULL)
WHERE rn = 1
"""

WEB_DUPLICATE_RECORDS_SQL = """
SELECT title, price, availability, rating, product_page_url, scraped_at, ingest_date,
       CAST(count(*) AS BIGINT) AS occurrences
FROM web_records GROUP BY ALL HAVING count(*) > 1
"""

LENIENT_WEB_SQL = f"""
SELECT availability, {PRICE_SQL} AS price, product_page_url, rating, scraped_at, title
FROM web_records
WHERE title IS NOT NULL AND coalesce({PRICE_SQL} > 0, false) AND availability IS NOT NULL
"""

REQUIRED_WEB_FIELDS_SQL = "SELECT * FROM web_records WHERE title IS NOT NULL AND availability IS NOT NULL"

PRICE_PARSING_SQL = f"SELECT price AS price_text, {PRICE_SQL} AS price FROM web_records"

# Leading or trailing white space as Python's str.strip() sees it.
_WS = "[\\s\\x{0b}\\p{Z}\\x{1c}-\\x{1f}\\x{85}]"

AVAILABILITY_STRIPPING_SQL = (
    f"SELECT availability, regexp_replace(availability, '^{_WS}+|{_WS}+$', '', 'g') AS availability_stripped"
    " FROM web_records"
)

RATING_MAPPING_SQL = f"SELECT rating AS rating_word, {RATING_SQL} AS rating FROM web_records"

LENIENT_WEB_FLOW_SQL = f"""
SELECT *, CAST(scraped_at_ts AS DATE) AS scraped_date FROM (
  SELECT availability, {PRICE_SQL} AS price, product_page_url, rating, scraped_at, title,
         {SCRAPED_AT_SQL} AS scraped_at_ts
  FROM web_records
  WHERE title IS NOT NULL AND coalesce({PRICE_SQL} > 0, false) AND availability IS NOT NULL)
""".replace("SELECT *, CAST", "SELECT availability, price, product_page_url, rating, scraped_at, title, CAST")

RENAMED_TITLE_SQL = """
SELECT 'A' AS variant, title, product_page_url, ingest_date FROM web_records
UNION ALL SELECT 'B', title, product_page_url, ingest_date FROM web_records
"""

OPTIONAL_FIELDS_SQL = f"""
SELECT 'full' AS variant, title, {PRICE_SQL} AS price, availability, product_page_url, ingest_date
FROM web_records WHERE availability IS NOT NULL
UNION ALL
SELECT 'slim', title, {PRICE_SQL}, CAST(NULL AS VARCHAR), product_page_url, ingest_date FROM web_records
"""

CAPTURE_TIME_PARSING_SQL = f"SELECT scraped_at AS scraped_text, {SCRAPED_AT_SQL} AS scraped_at FROM web_records"
