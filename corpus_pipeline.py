"""From a table of documents to training sequences, in five stages.

Each stage is a function of a session, the documents that the stage before it
kept, and the folder of tables; ``run`` writes every stage's result and reads it
again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import jobs, line_dedup, mixing, packing, quality, set_join
from folio.llm.storage import stored
from folio.llm.text import word_count


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that the quality model, learned from the folder's labels, rejects."""
    score = quality.quality_score(jobs.quality_model(spark, sf_dir), "text")
    return docs.where(score >= jobs.GOOD_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes runs of lines out that occur earlier; a document of which nothing is left goes."""
    cleaned = line_dedup.dedup_lines(docs)
    kept = cleaned.where("n_removed = 0 or n_removed < n_lines")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every near-duplicate group."""
    groups = set_join.near_duplicates(docs)
    others = stored(groups.where("component_id <> doc_id").select("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's share of the words; documents of sources in demand appear up to three times."""
    drawn = mixing.draw("doc_id")
    sized = stored(docs.select("source", word_count("text").alias("size"), drawn.alias("draw")))
    plan = mixing.plan_mix(sized, mixing.cycled_weights(sized, jobs.SOURCE_WEIGHTS))
    taken = mixing.with_copies(docs, plan, drawn).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mix into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences from the folder's ``documents``."""
    docs = jobs.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
