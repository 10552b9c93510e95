"""Mix sources to target weights with hash thresholds, without sorting documents.

Every document has a fixed place on a hash line.  Words are summed by source
and hash bucket, the bucket in which a source's budget runs out is found, and
only that bucket is split further.  A document is taken when its hash lies
below its source's threshold, so a larger budget always keeps the documents of
a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.words import SPACES
from tidemark.session import cut_lineage

LEVEL_BITS = 12
LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source, from rows (source, source_size).

    Sources in code point order, null last, get the weights in turn.  Together
    they share ``share`` of all words.  No target exceeds ``max_repeats`` times
    its source's size; what is cut there goes to the others by weight.
    The table has one row per source, so ordering it takes one small task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                      ((place - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(max_repeats))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    # The level at which all sources still open share what the full ones leave.
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levelled = ranked.withColumn("place", F.row_number().over(by_ratio)).withColumn("level", level)
    first_open = F.min(F.when(F.col("level") < F.col("ratio"), F.struct("place", "level"))).over(everything)
    return (levelled.withColumn("open", first_open)
            .withColumn("target", F.coalesce(F.least("cap", F.col("open.level") * F.col("weight")), F.col("cap")))
            .select("source", "source_size", "target"))


def _source_key(source: Column) -> Column:
    """A join key that is never null and keeps null apart from every name."""
    return F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source))


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash prefix below which documents add up to its budget (column ``rest``)."""
    bounds = budgets.select("key", F.lit(0).cast("long").alias("prefix"), "rest")
    for level in range(1, LEVELS + 1):
        digit = F.shiftright("place", LEVEL_BITS * (LEVELS - level))
        inside = rows.join(bounds, "key").filter(F.shiftright(digit, LEVEL_BITS) == F.col("prefix"))
        sums = inside.groupBy("key", digit.alias("digit")).agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
        upto = F.sum("size").over(Window.partitionBy("key").orderBy("digit"))
        crossing = (sums.withColumn("upto", upto).filter(F.col("upto") > F.col("rest")).groupBy("key")
                    .agg(F.min(F.struct("digit", "upto", "size", "rest")).alias("at")))
        left = F.col("at.rest") - F.col("at.upto") + F.col("at.size")
        if level == LEVELS:
            # Documents with one and the same prefix are taken together if that comes nearer.
            take = (left * 2 > F.col("at.size")).cast("long")
            return crossing.select("key", (F.col("at.digit") + take).alias("threshold"))
        bounds = cut_lineage(crossing.select("key", F.col("at.digit").alias("prefix"), left.alias("rest")), "mix-bounds")


def _place(text: str, doc_id: str) -> Column:
    """A document's place on the hash line; repeated rows share one."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text)), 64 - LEVEL_BITS * LEVELS)


def _plan_mix(docs: DataFrame, text: str, doc_id: str, source: str, weights: tuple[float, ...], share: float,
              max_repeats: float) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and per source how often and up to which place its documents are taken."""
    rows = cut_lineage(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), _source_key(F.col(source)).alias("key"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(SPACES.replace("[", "[^"))), F.lit(0)).cast("long").alias("size"),
        _place(text, doc_id).alias("place")), "mix-sizes")
    targets = cut_lineage(source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
        .withColumn("key", _source_key(F.col("source"))).drop("source")
        .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size")), "mix-targets")
    chosen = targets.join(_thresholds(rows, targets), "key", "left").withColumn("threshold", F.coalesce("threshold", F.lit(0)))
    return rows, cut_lineage(chosen, "mix-thresholds")


def _copies(place: Column) -> Column:
    return F.col("rounds") + (place < F.col("threshold")).cast("long")


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words the mix takes of it.

    The size of a text is its number of words (null: 0).  ``taken`` is a whole
    multiple of the size: every document of a source as often as the target
    allows in full, and those below the hash threshold once more.  Repeated
    rows share one hash and are taken alike.  Reruns give the same mix.
    """
    rows, chosen = _plan_mix(docs, text, doc_id, source, weights, share, max_repeats)
    return (rows.join(chosen, "key")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * _copies(F.col("place"))).cast("long").alias("taken")))


def take_mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    _, chosen = _plan_mix(docs, text, doc_id, source, weights, share, max_repeats)
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    placed = docs.select(row, _source_key(F.col(source)).alias("key"), _place(text, doc_id).alias("place"))
    return (placed.join(chosen, "key").withColumn("copies", _copies(F.col("place")).cast("int")).filter("copies > 0")
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))
