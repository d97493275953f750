"""Verdicts on web addresses from a list of rules, in built-in column functions only.

A rule names a host and the start of a path, and covers the host's subdomains.
Every address is expanded into the host endings and path beginnings that a rule
could name.  Their short hash prefixes are joined with those of the rules, full
digests confirm what matches, and the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.storage import stored
from folio.llm.text import column

#: Hexadecimal digits of a digest that the join compares.
PREFIX = 8
#: Verdict on addresses that no rule covers.
ALLOW = "allow"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both are empty without ``://``."""
    text = F.coalesce(column(url), F.lit(""))
    return lower_ascii(F.regexp_extract(text, "://([^/?#]*)", 1)), F.regexp_extract(text, "://[^/?#]*([^?#]*)", 1)


def labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def rule_lookup(rules: DataFrame) -> DataFrame:
    """The rules by hash ``prefix``: ``entries`` with ``digest``, ``length``, ``rule`` and ``verdict``."""
    named = rules.where("host <> ''").select(
        F.concat(lower_ascii(F.col("host")), F.coalesce("path", F.lit(""))).alias("rule"), "verdict"
    )
    # Of two verdicts on the same rule, "block" is the greater text.
    once = named.groupBy("rule").agg(F.max("verdict").alias("verdict")).withColumn("digest", F.sha2("rule", 256))
    entry = F.struct("digest", F.length("rule").alias("length"), "rule", "verdict")
    return once.groupBy(F.left("digest", F.lit(PREFIX)).alias("prefix")).agg(F.collect_list(entry).alias("entries"))


def expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Every ``url`` with the ``digest`` of each host ending and path beginning that some rule could name.

    Only the shapes in use are built: pairs of how many labels a rule's host
    and how many characters its path has.
    """
    shape = F.struct(labels(F.col("host")).alias("labels"), F.coalesce(F.length("path"), F.lit(0)).alias("length"))
    shapes = rules.where("host <> ''").agg(F.collect_set(shape).alias("shapes")).scalar()
    host, path = host_and_path("url")
    shaped = urls.select("url", host.alias("host"), path.alias("path"), shapes.alias("shapes")).withColumn("shape", F.explode("shapes"))
    ending = F.call_function("substring_index", "host", F.lit("."), -F.col("shape.labels"))
    fitting = shaped.where((labels(F.col("host")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.length")))
    return fitting.select("url", F.sha2(F.concat(ending, F.left("path", F.col("shape.length"))), 256).alias("digest"))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every row's address.

    ``rules`` has ``host``, ``path`` (null: any path) and ``verdict``,
    ``allow`` or ``block``.  The longest rule that fits wins; if the list holds
    the same rule with both verdicts, it blocks.  Rules without a host are
    ignored.  Addresses that no rule fits, null ones included, have a null
    ``rule`` and the verdict ``otherwise``.  All rows stay, repeated ones too.
    Columns of ``pages`` with one of the four names are replaced.
    """
    addresses = pages.select(F.col(f"`{url}`").alias("url")).where("url is not null").distinct()
    found = (
        expressions(addresses, rules)
        .withColumn("prefix", F.left("digest", F.lit(PREFIX)))
        .join(rule_lookup(rules), "prefix")
        .select("url", F.explode(F.filter("entries", lambda entry: entry["digest"] == F.col("digest"))).alias("entry"))
        .groupBy("url")
        .agg(F.max(F.struct("entry.length", "entry.rule", "entry.verdict")).alias("best"))
    )
    # Stored, so that Spark knows the size and can split an address that very many rows share.
    joined = pages.alias("page").join(stored(found).alias("found"), F.col(f"page.`{url}`") == F.col("found.url"), "left")
    host, path = host_and_path(f"page.`{url}`")
    added = {
        "host": host,
        "path": path,
        "rule": F.col("found.best.rule"),
        "verdict": F.coalesce("found.best.verdict", F.lit(otherwise)),
    }
    own = [F.col(f"page.`{c}`") for c in pages.columns if c not in added]
    return joined.select(*own, *(value.alias(name) for name, value in added.items()))
