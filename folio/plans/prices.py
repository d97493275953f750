"""Jobs that judge shop prices: against own prices, and against the product's usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators.lookup import left_lookup
from folio.operators.quality import valid_rows
from folio.plans.matching import stripped_sql, match_key
from folio.plans.web import TYPED_WEB_BY_DAY_SQL, VALID_WEB_RULE_SQL, VALID_WEB_SQL, type_web_records, valid_web_records, web_rules
from folio.sources.tables import read_table

# A price is an outlier when it is more than this many times, or less than this part of, the usual price.
OUTLIER_FACTOR = 10


def days_in_force(snapshots: DataFrame) -> DataFrame:
    """``day`` and ``own_date``, the newest snapshot day up to it, from the first snapshot day to the last.

    The window runs over one row per snapshot day.
    """
    days = snapshots.select(F.col("ingest_date").alias("own_date")).distinct()
    following = F.lead("own_date").over(Window.orderBy("own_date"))
    until = F.coalesce(F.date_sub(following, 1), "own_date")
    return days.select("own_date", until.alias("until")).select(F.explode(F.sequence("own_date", "until")).alias("day"), "own_date")


def shop_price_vs_own(spark: SparkSession, root: str) -> DataFrame:
    """Every valid shop record with the own books of its title on the day of capture.

    ``own_date`` is the newest book snapshot up to the UTC day of capture;
    ``own_books`` counts its positively priced books with the same title and
    ``own_price_min`` is their lowest price.
    """
    books = read_table(spark, root, "book_snaps")
    newest = books.select(F.max("ingest_date")).scalar()
    captured = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86400).cast("int"))
    shop = valid_web_records(spark, root).select("product_page_url", "title", "scraped_at", "price", F.least(captured, newest).alias("day"))
    dated = shop.join(F.broadcast(days_in_force(books)), "day", "left").withColumn("__own", F.struct("own_date", match_key("title").alias("title")))
    own = books.where("price > 0").select(F.struct(F.col("ingest_date").alias("own_date"), match_key("title").alias("title")).alias("__own"), F.col("price").cast("double"))
    own = own.where("__own.title IS NOT NULL").groupBy("__own").agg(F.count("*").alias("books"), F.min("price").alias("lowest"))
    return left_lookup(dated, own, "__own", {"books": "own_books", "lowest": "own_price_min"}).select(
        "product_page_url", "title", "scraped_at", "price", "own_date", F.coalesce("own_books", F.lit(0)).cast("bigint").alias("own_books"), "own_price_min"
    )


def web_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Valid shop records priced over ten times, or under a tenth of, the product's median price.

    The median counts equal prices before the shuffle.  Only products whose
    lowest or highest price is an outlier are looked up again.
    """
    raw = read_table(spark, root, "web_records").withColumn("price_text", F.col("price"))
    valid = valid_rows(type_web_records(raw, keep=["price_text", "ingest_date"]), web_rules()).where("product_page_url IS NOT NULL")
    products = valid.groupBy("product_page_url").agg(F.median("price").alias("usual"), F.min("price").alias("low"), F.max("price").alias("high"))
    suspect = products.where((F.col("high") > F.col("usual") * OUTLIER_FACTOR) | (F.col("low") * OUTLIER_FACTOR < F.col("usual")))
    priced = left_lookup(valid, suspect, "product_page_url", {"usual": "usual_price"})
    far = (F.col("price") > F.col("usual_price") * OUTLIER_FACTOR) | (F.col("price") * OUTLIER_FACTOR < F.col("usual_price"))
    return priced.where(far).select("ingest_date", "product_page_url", "title", "scraped_at", "price_text", "price", "usual_price")


# DuckDB statements stating what the jobs above return.
SHOP_PRICE_VS_OWN_SQL = f"""
WITH shop AS (
  SELECT *, (SELECT max(ingest_date) FROM book_snaps WHERE ingest_date <= CAST(scraped_at AS DATE)) AS own_date
  FROM ({VALID_WEB_SQL})),
own AS (
  SELECT ingest_date, lower({stripped_sql("title")}) AS key, count(*) AS books, CAST(min(price) AS DOUBLE) AS lowest
  FROM book_snaps WHERE price > 0 AND {stripped_sql("title")} <> '' GROUP BY 1, 2)
SELECT product_page_url, title, scraped_at, price, own_date, coalesce(books, 0) AS own_books, lowest AS own_price_min
FROM shop LEFT JOIN own ON own.ingest_date = own_date AND own.key = lower({stripped_sql("title")})
"""

WEB_PRICE_OUTLIERS_SQL = f"""
WITH valid AS (
  SELECT * FROM ({TYPED_WEB_BY_DAY_SQL.replace("SELECT availability", "SELECT price AS price_text, availability")})
  WHERE {VALID_WEB_RULE_SQL} AND product_page_url IS NOT NULL)
SELECT ingest_date, product_page_url, title, scraped_at, price_text, price, usual_price
FROM valid JOIN (SELECT product_page_url, median(price) AS usual_price FROM valid GROUP BY ALL) USING (product_page_url)
WHERE price > 10 * usual_price OR 10 * price < usual_price
"""
