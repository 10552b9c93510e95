"""Turn raw documents into a sharded training mix, stage by stage.

Every stage is written as Parquet and read back before the next one starts, so
a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.mixing import take_mix
from tidemark.llm.neardup import mark_likely, near_duplicates
from tidemark.llm.queries import TOXIC
from tidemark.llm.sharding import shard_by_metadata
from tidemark.llm.toxicity import score_toxicity, train_toxicity
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

SHARDS = 24
MIN_ITEM_CHARS = 40  # shorter benchmark items are phrases that any document may hold


def _matching(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The documents that are (or aren't) in ``found``, by id and text.

    Only those that a map of ``found`` hits are shuffled and looked up; the others stay where they are.
    """
    found = cut_lineage(found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct(), "found")
    key = lambda doc_id, text_hash: F.xxhash64(F.col(doc_id).cast("long"), text_hash)
    marked = mark_likely(docs, key("doc_id", F.xxhash64("text")), found.select(key("found_id", F.col("found_hash"))))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_hash"))
    looked_up = marked.filter("likely").join(found, same, how).select(*docs.columns)
    return looked_up if how == "left_semi" else looked_up.unionByName(marked.filter("not likely").select(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic."""
    classifier = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, classifier).filter(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; of rows that repeat it exactly, one stays too."""
    found = cut_lineage(near_duplicates(docs).select("doc_id", "text_hash", "kept"), "near-duplicates")
    # Only dropped rows and ids that occur twice need to be looked up, which leaves most documents where they are.
    repeated = found.filter("kept").groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).filter("n > 1")
    once = _matching(docs, found.filter("not kept").unionByName(repeated.select("doc_id", "text_hash", F.lit(True).alias("kept"))),
                     "left_anti")
    return once.unionByName(_matching(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item of at least ``MIN_ITEM_CHARS`` characters."""
    items = read_table(spark, sf_dir, "benchmark").filter(F.length(F.trim("text")) >= MIN_ITEM_CHARS)
    return _matching(docs, find_leaks(docs, items), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the source mix; those that it repeats occur twice."""
    return take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_by_metadata(docs, shards=SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("source_mix", mix_to_weights),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the shard of each document in the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
