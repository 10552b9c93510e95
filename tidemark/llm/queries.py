"""The operators applied to whole tables of a folder, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm import (collocations, credentials, decontamination, licenses, mixing, neardup, quality, repeats, scoring, sharding,
                          toxicity, warc, whitening)
from tidemark.sources.tables import read_table

TOXIC = 0.5


def _fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from a checksum of its id as text; rows without an id are in none."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of which, and the one of each group to keep."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    records = warc.read_archives(warc.archive_pages(read_table(spark, folder, "pages")))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    classifier = toxicity.train_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    return toxicity.score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).drop("source")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six of seven folds."""
    held_out = F.coalesce(_fold("doc_id", 7) == 2, F.lit(False))
    return (scoring.score_texts(read_table(spark, folder, "documents"), ~held_out)
            .withColumn("held_out", ~F.col("train")).drop("train"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards of near-equal bytes."""
    return (sharding.shard_by_metadata(read_table(spark, folder, "documents"), shards=24)
            .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, from fixed phrases and from notice templates."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    base = F.col("phrases.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"), _joined(base).alias("base_labels"),
        _joined(F.concat(base, F.col("blocks.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))


def exposed_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, and how many of them look live."""
    found = credentials.scan_secrets(read_table(spark, folder, "documents"))
    base = [kind for kind, *_ in credentials.BASE_PATTERNS]
    place = lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(F.array_join(F.transform(F.filter("spans", lambda s: s.kind.isin(base)), place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold a copy of which benchmark item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether all rules pass."""
    found = quality.apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text"))
    q = F.col("quality")
    failed = (q.n_words < 20) | (100 * q.n_repeat_words > 30 * q.n_words)
    return found.select("doc_id", q.n_words.alias("n_words"), q.word_chars.alias("word_chars"), q.n_symbols.alias("n_symbols"),
                        q.n_dup_lines.alias("n_dup_lines"), q.n_repeat_words.alias("n_repeat_words"),
                        failed.alias("base_failed"), (~failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 32 main directions, scaled to unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes that stand in an earlier one."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"))
