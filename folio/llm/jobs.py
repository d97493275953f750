"""Jobs over the ``documents`` and ``embeddings`` tables of a folder.

Each job is a function of a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (
    boosting,
    fingerprints,
    line_dedup,
    mixing,
    packing,
    passages,
    periodic_runs,
    quality,
    resampling,
    set_join,
    sharding,
    url_rules,
    vector_dedup,
)
from folio.llm.storage import stored
from folio.llm.text import byte_count, word_count

#: Mixing weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes.

    The mix is as large as all documents together, and no source is repeated
    more than three times.
    """
    sized = stored(
        documents(spark, folder).select(
            "doc_id", "source", word_count("text").alias("size"), mixing.draw("doc_id").alias("draw")
        )
    )
    plan = mixing.plan_mix(sized, mixing.cycled_weights(sized, SOURCE_WEIGHTS))
    taken = F.col("size") * F.col("copies")
    return mixing.with_copies(sized, plan, F.col("draw")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies"
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard; shards hold nearly the same number of bytes.

    Documents that are alike in length, line structure and script share a
    shard.  Copies of a text stay together unless no shard has room for them.
    """
    size = byte_count("text") + 1
    rows = stored(
        documents(spark, folder).select(
            "doc_id",
            size.alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
            F.log2(size).alias("length"),
            F.try_divide(F.octet_length("text"), F.length("text")).alias("script"),
            F.log2(F.length(F.regexp_replace("text", r"[^\n]+", "")) + 1).alias("lines"),
        )
    )
    tie = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - sharding.TIE_BITS)
    placed = sharding.shard_groups(rows, "text_hash", ["length", "script", "lines"], tie, shards)
    blocks = max(32, rows.count() // 1_000_000)
    return sharding.with_slots(stored(placed), "doc_id", blocks, "text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of three lines that occur earlier."""
    return line_dedup.dedup_lines(documents(spark, folder).select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8,192 words."""
    return packing.pack_documents(documents(spark, folder))


#: Documents that score below this are of poor quality.
GOOD_QUALITY = 0.3


def held_out() -> Column:
    """A fifth of all documents, by checksum of the key, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> boosting.Trees:
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return quality.train(documents(spark, folder), labels)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    scored = documents(spark, folder).select(
        "doc_id", held_out().alias("held_out"), quality.quality_score(quality_model(spark, folder), "text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings whose cosine is at least 0.95."""
    return vector_dedup.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier passage, and a checksum of the rest."""
    cleaned = passages.dedup_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and near-duplicate component of every document."""
    return set_join.near_duplicates(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of a half-replaced version, and how alike they are.

    Null texts count as empty.
    """
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = fingerprints.lexicon_of(docs, "text")
    own = fingerprints.fingerprinted(docs, "text", terms, "hashes")
    followed = fingerprints.with_next(own, "doc_id", "text", ["text", "hashes"])
    edited = followed.withColumn("edited", fingerprints.half_replaced("text", "next.text"))
    hashed = fingerprints.fingerprinted(edited, "edited", terms, "edited_hashes")
    return hashed.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("hashes", "").alias("fingerprint"),
        F.array_join("edited_hashes", "").alias("edited_fingerprint"),
        fingerprints.likeness("hashes", "edited_hashes").alias("near_edited"),
        fingerprints.likeness("hashes", "next.hashes").alias("near_next"),
    )


#: Which addresses a crawl may keep: hosts with the start of a path.
PAGE_RULES = """
    values ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
    as rules(host, path, verdict)
"""


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_rules.judge(pages, spark.sql(PAGE_RULES)).drop("url")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts; the tenth that is drawn has a rank."""
    return resampling.resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def run_figures(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one with most rounds, and checksums of all runs and of the collapsed text.

    Of several runs with equally many rounds the first counts, then the one with the shorter period.
    """
    rounds = F.array_sort(
        "runs",
        lambda x, y: F.signum(y["length"] * x["period"] - x["length"] * y["period"]).cast("int"),  # keeps the order of equals
    )
    most = F.get(rounds, F.lit(0))
    line = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(line, F.lit("\n"))).otherwise("")
    return periodic_runs.collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(most[c].alias(c) for c in ("start", "length", "period")),
        F.floor(F.lit(1000) * most["length"] / most["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
