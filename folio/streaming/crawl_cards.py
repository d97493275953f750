"""Product cards from listing pages arriving in any order.

Pages are parsed as they arrive (stateless).  Per crawl, a small state keeps
the pages seen so far (by page id, so a refetched page keeps both rows) with
their complete cards.  Once every page up to the
crawl's cut-off has arrived (or every listing page, when no loaded page is
empty), the crawl's cards are emitted once and the state shrinks to an
"emitted" marker, so later pages of that crawl are ignored.  A crawl has at
most ``MAX_PAGES`` pages, which bounds the state per key.

A listing that ends without an empty page stays pending, since another page
could still arrive.  A stream started with ``close_after`` closes such a crawl
by itself once no page has arrived for that long, and forgets it later.
``finish_crawls`` does the same for streams that stop after each run, and
corrects crawls whose pages were fetched again after they were emitted;
``read_cards`` reads both.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from folio.sinks.storage import exists
from folio.sources import pages as page_source
from folio.sources.pages import CARD_FIELDS, MAX_PAGES, listing_cards, parse_pages

OUTPUT_SCHEMA = "crawl_id long, page_no int, " + ", ".join(f"{f} string" for f in CARD_FIELDS)
STATE_SCHEMA = "emitted boolean, pages string"


def _ready_pages(pages: dict[str, dict], closing: bool = False) -> set[int] | None:
    """Page numbers whose cards are final, or None while the cut-off is not
    yet known.  ``pages`` maps page ids to ``{page_no, loaded, cards}``.  When
    ``closing``, no page is waited for."""
    arrived = {v["page_no"] for v in pages.values()}
    empty = [v["page_no"] for v in pages.values() if v["loaded"] and not v["cards"]]
    limit = min(empty) if empty else MAX_PAGES + 1
    if not closing and any(p not in arrived for p in range(1, limit)):
        return None
    return set(range(1, limit))


def _advance(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, close_ms: int = 0, forget_ms: int = 0
) -> Iterator[pd.DataFrame]:
    """Takes in a crawl's new pages, or its timeout: a pending crawl closes, an emitted one is forgotten."""
    crawl_id = key[0]
    emitted, pages = False, {}
    if state.exists:
        emitted, raw = state.get
        pages = json.loads(raw or "{}")
    if state.hasTimedOut and emitted:
        state.remove()
        return
    for batch in batches:
        if emitted:
            continue
        rows = zip(batch["page_id"], batch["page_no"], batch["loaded"], batch["cards_json"])
        for page_id, page_no, loaded, cards in rows:
            pages[str(page_id)] = {
                "page_no": int(page_no),
                "loaded": bool(loaded),
                "cards": json.loads(cards) if cards else [],
            }
    if emitted:
        if forget_ms:
            state.setTimeoutDuration(forget_ms)
        return
    ready = _ready_pages(pages, closing=state.hasTimedOut)
    if ready is None:
        state.update((False, json.dumps(pages)))
        if close_ms:
            state.setTimeoutDuration(close_ms)
        return
    out = [
        {"crawl_id": crawl_id, "page_no": v["page_no"], **{f: card.get(f) for f in CARD_FIELDS}}
        for v in pages.values()
        if v["loaded"] and v["page_no"] in ready
        for card in v["cards"]
    ]
    state.update((True, ""))
    if forget_ms:
        state.setTimeoutDuration(forget_ms)
    if out:
        yield pd.DataFrame(out, columns=["crawl_id", "page_no", *CARD_FIELDS])


# Ship this module and the page parser with the tasks so executors need no
# installed copy.
cloudpickle.register_pickle_by_value(page_source)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def start_card_stream(
    pages: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    close_after: dt.timedelta | None = None,
    forget_after: dt.timedelta = dt.timedelta(days=7),
) -> StreamingQuery:
    """Emit each crawl's cut-off cards to Parquet ``output`` once known.

    With ``close_after``, a crawl for which no page has arrived for that long
    is emitted as it stands, by the batch cut-off rule over its pages so far.
    Its state is released ``forget_after`` its last page; pages of the crawl
    that arrive within that time are ignored, later ones start it anew.  This
    needs a stream that keeps running (``available_now=False``), and a
    checkpoint folder that was begun the same way.
    """
    if close_after and available_now:
        raise ValueError("crawls close by themselves only in a stream that keeps running")
    waits = [int(t / dt.timedelta(milliseconds=1)) for t in (close_after, forget_after)] if close_after else [0, 0]

    def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return _advance(key, batches, state, *waits)

    parsed = parse_pages(pages.filter(F.col("page_no") <= MAX_PAGES), ["crawl_id", "page_id", "page_no"])
    complete = F.filter("cards", lambda c: c["complete"])
    facts = parsed.select(
        "crawl_id",
        "page_id",
        "page_no",
        "loaded",
        F.to_json(F.transform(complete, lambda c: F.struct(*[c[f].alias(f) for f in CARD_FIELDS]))).alias(
            "cards_json"
        ),
    )
    cards = facts.groupBy("crawl_id").applyInPandasWithState(
        advance,
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout if close_after else GroupStateTimeout.NoTimeout,
    )
    writer = cards.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def read_cards(spark: SparkSession, output: str) -> DataFrame:
    """Cards of all emitted crawls; for crawls that ``finish_crawls`` closed, its newest version."""
    streamed = spark.read.schema(OUTPUT_SCHEMA).parquet(output)
    if not exists(spark, _closed_folder(output)):
        return streamed
    closed = spark.read.parquet(_closed_folder(output)).groupBy("crawl_id").agg(F.max_by("cards", "closed_at").alias("cards"))
    cards = closed.select("crawl_id", F.explode("cards").alias("card")).select("crawl_id", "card.*")
    return streamed.join(closed, "crawl_id", "left_anti").unionByName(cards)


def finish_crawls(pages: DataFrame, output: str) -> None:
    """Close all crawls of ``pages``, the pages that arrived so far, under the batch cut-off rule.

    Only crawls whose cards differ from those emitted are written, so running
    it again adds nothing.  Run it while the stream is stopped.

    The stream has parsed the pages already.  A crawl is parsed again only if
    its page numbers, or the first page after its last emitted one, show that
    its cards may differ.  What decides this is one row per crawl; it is
    persisted, so that Spark knows its true size when it joins it to the pages.
    """
    emitted = read_cards(pages.sparkSession, output)
    progress = _emitted_up_to(pages, emitted).persist()
    progress.count()
    following = progress.where("in_order").select("crawl_id", F.col("next_page").alias("page_no"))
    grown = listing_cards(pages.join(following, ["crawl_id", "page_no"], "left_semi"))
    doubtful = progress.where("NOT in_order").select("crawl_id").union(grown.select("crawl_id")).distinct().persist()
    if doubtful.count():
        _close_crawls(*(rows.join(doubtful, "crawl_id", "left_semi") for rows in (pages, emitted)), output)
    doubtful.unpersist()
    progress.unpersist()


def _emitted_up_to(pages: DataFrame, emitted: DataFrame) -> DataFrame:
    """Per crawl of ``pages``: ``in_order`` and ``next_page``, the first loaded page without emitted cards.

    A crawl is in order when each page with emitted cards was loaded once and
    all of them come before ``next_page``.  If that page is missing or has no
    complete card, the emitted cards are those of the batch cut-off rule.
    """
    loads = F.count(F.when(F.col("page_no") <= MAX_PAGES, F.col("html"))).alias("loads")
    arrived = pages.groupBy("crawl_id", "page_no").agg(loads)
    with_cards = emitted.select("crawl_id", "page_no").distinct().withColumn("emitted", F.lit(True))
    numbers = arrived.join(with_cards, ["crawl_id", "page_no"], "full").fillna({"loads": 0, "emitted": False})
    crawls = numbers.groupBy("crawl_id").agg(
        F.bool_and(~F.col("emitted") | (F.col("loads") == 1)).alias("once"),
        F.max(F.when(F.col("emitted"), F.col("page_no"))).alias("last_page"),
        F.min(F.when(~F.col("emitted") & (F.col("loads") > 0), F.col("page_no"))).alias("next_page"),
    )
    before = F.col("last_page") < F.coalesce("next_page", F.lit(MAX_PAGES + 1))
    in_order = F.col("once") & F.coalesce(before, F.lit(False))
    return crawls.select("crawl_id", "next_page", in_order.alias("in_order"))


def _close_crawls(pages: DataFrame, emitted: DataFrame, output: str) -> None:
    """Write the cards of those crawls of ``pages`` whose cards differ from the ``emitted`` ones."""
    cards = listing_cards(pages)

    def summary(rows: DataFrame, name: str) -> DataFrame:
        """Equal for equal cards in any order."""
        total = F.sum(F.xxhash64("page_no", *CARD_FIELDS).cast("decimal(38,0)"))
        return rows.groupBy("crawl_id").agg(F.struct(F.count("*"), total).alias(name))

    both = summary(cards, "wanted").join(summary(emitted, "emitted"), "crawl_id", "full")
    arrived = pages.select("crawl_id").distinct()
    changed = both.filter(~F.col("wanted").eqNullSafe(F.col("emitted"))).join(arrived, "crawl_id", "left_semi")
    # A crawl has at most MAX_PAGES pages of cards, so they fit one row.
    whole = cards.groupBy("crawl_id").agg(F.collect_list(F.struct("page_no", *CARD_FIELDS)).alias("cards"))
    closed = changed.select("crawl_id").join(whole, "crawl_id", "left").withColumn("closed_at", F.lit(time.time_ns()))
    closed.write.mode("append").parquet(_closed_folder(output))


def _closed_folder(output: str) -> str:
    return f"{output.rstrip('/')}-closed"
