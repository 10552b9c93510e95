"""Benchmark decontamination by shared word runs, complete and on built-in functions only.

An item and a passage are compared by their runs of five words.  A passage that
reaches the threshold can lack only a small share of the item's runs, so it
must hold one of any few that together weigh more than that share.  Those few,
the ones that the fewest items use, are looked up in all documents by an
equi-join of hashes.  Around each hit, every passage is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.words import words_of
from tidemark.session import cut_lineage

SHINGLE = 5  # words; an item with fewer is one run as a whole
MAX_BROADCAST_ROWS = 1_000_000

SEPARATORS = r"[^\p{L}\p{N}]+"


def passage_words(text: Column) -> Column:
    """Lower-case words of letters and digits, so that punctuation doesn't hide a copy."""
    return words_of(F.lower(text), SEPARATORS)


def _runs(words: Column, width: Column, of) -> Column:
    """``of`` every run of ``width`` words, in order; fewer words have none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.when(F.size(words) >= width, F.transform(starts, lambda i: of(F.slice(words, i, width))))


def _shingles(words: Column, width: Column) -> Column:
    return F.coalesce(_runs(words, width, lambda run: F.array_join(run, " ")), F.array().cast("array<string>"))


def _weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))


def item_texts(items: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Id, words, their hash and the width of runs of every item that has words; equal rows count once."""
    return (items.select(F.col(item_id).alias("item_id"), passage_words(F.col(text)).alias("item_words")).distinct()
            .filter(F.size("item_words") > 0)
            .withColumns({"words_hash": F.xxhash64("item_words"), "width": F.least(F.size("item_words"), F.lit(SHINGLE))}))


def index_items(texts: DataFrame, threshold: float) -> DataFrame:
    """Hashes of the runs of which every passage similar enough to an item holds at least one.

    Runs are taken by the number of items that use them, fewest first, until
    they weigh more than a similar passage can lack.
    """
    runs = (texts.select("words_hash", "width", "item_words").dropDuplicates(["words_hash"])
            .select("words_hash", "width", (F.size("item_words") - F.col("width") + 1).alias("n_runs"),
                    F.explode(F.array_distinct(_runs(F.col("item_words"), F.col("width"), lambda run: F.struct(
                        F.xxhash64(run).alias("key"), F.length(F.array_join(run, " ")).alias("weight"))))).alias("run"))
            .select("words_hash", "width", "n_runs", "run.*"))
    users = runs.groupBy("key").agg(F.count("*").alias("users"))
    item = Window.partitionBy("words_hash")
    ranked = item.orderBy("users", F.desc("weight"), "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighed = runs.join(users, "key").withColumns({
        "before": F.sum("weight").over(ranked) - F.col("weight"), "total": F.sum("weight").over(item)})
    return weighed.filter(F.col("before") <= (1 - threshold + 1e-9) * F.col("total")).select("key", "words_hash", "width", "n_runs")


def document_runs(docs: DataFrame, widths: list[int], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per run of words: the document, the run's first word and its hash.

    The outer explodes keep the optimiser from testing the arrays for emptiness
    in an early filter, which would compute them twice.
    """
    split = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), passage_words(F.col(text)).alias("words"))
    by_width = F.array(*[_runs(F.col("words"), F.lit(w), F.xxhash64) for w in widths])
    return (split.select("id", "hash", F.explode_outer(by_width).alias("runs"))
            .select("id", "hash", F.posexplode_outer("runs").alias("at", "key")))


def _best_place(runs: Column, item: Column, first: Column, n_runs: Column, base: Column) -> Column:
    """The highest similarity of the item to a passage of its length, with the place (negative, so that early ones win).

    ``runs`` are those of the document from word ``base`` on.  Passages start at
    ``first`` and later; one that starts before the document is cut to what is there.
    """
    window = lambda s: F.slice(runs, F.greatest(s, F.lit(0)) - base + 1, n_runs + F.least(s, F.lit(0)))
    return F.array_max(F.transform(F.sequence(first, first + 2 * n_runs - 2), lambda s: F.struct(
        (_weight(F.array_intersect(item, window(s))) / _weight(F.array_union(item, window(s)))).alias("similarity"),
        (-F.greatest(s, F.lit(0))).alias("place"))))


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_text: str = "text",
               item_id: str = "item_id", threshold: float = 0.75) -> DataFrame:
    """Every document that holds a copy of a benchmark item.

    Returns (doc_id, text_hash, item_id, first_word, similarity); ``text_hash``
    is Spark's ``xxhash64`` of the text and tells apart documents that share an
    id.  Similarity is the weighted Jaccard measure of the five-word shingles
    of the item and of a passage with as many words; a shingle weighs as many
    characters as it has.  An item of fewer than five words is one shingle, so
    only exact copies of it count.  An item that a document repeats is listed
    once, at its best place.  Null and empty texts hold no copies.

    The item index is broadcast.  That of a large benchmark is split into parts
    of proven size, and the documents are searched once per part.
    """
    whole = cut_lineage(item_texts(items, item_text, item_id), "items")
    index = cut_lineage(index_items(whole, threshold), "item-index")
    widths = sorted(r["width"] for r in index.select("width").distinct().collect()) or [SHINGLE]
    parts = max(1, -(-index.count() // MAX_BROADCAST_ROWS))
    runs = document_runs(docs, widths, text, doc_id)
    found = None
    for part in range(parts):
        some = index if parts == 1 else index.filter(F.pmod("key", F.lit(parts)) == part)
        # Hits are told apart only by stretches as long as the item, so that a text full of them stays linear.
        hits = runs.join(F.broadcast(some), "key").select(
            "id", "hash", "words_hash", "width", "n_runs", F.floor(F.col("at") / F.col("n_runs")).cast("int").alias("stretch"))
        found = hits if found is None else found.unionByName(hits)
    places = cut_lineage(found.distinct(), "leak-candidates")
    # Words are split once per document with candidates; each place then takes its own slice.
    listed = places.groupBy("id", "hash").agg(F.collect_list(F.struct("words_hash", "width", "n_runs", "stretch")).alias("places"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("body"))
    split = (texts.join(listed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
             .select("doc_id", "text_hash", passage_words(F.col("body")).alias("words"), "places"))
    # A passage that holds a hit starts less than the item's length before it.
    first = lambda p: (p.stretch - 1) * p.n_runs + 1
    base = lambda p: F.greatest(first(p), F.lit(0))
    placed = split.select("doc_id", "text_hash", F.explode(F.transform("places", lambda p: F.struct(
        p.words_hash.alias("words_hash"), p.n_runs.alias("n_runs"), first(p).alias("first"), base(p).alias("base"),
        F.slice("words", base(p) + 1, first(p) - base(p) + 3 * p.n_runs + p.width - 3).alias("near")))).alias("p")
    ).select("doc_id", "text_hash", "p.*")
    sets = placed.join(whole, "words_hash").select(
        "doc_id", "text_hash", "item_id", "first", "n_runs", "base",
        F.array_distinct(_shingles(F.col("item_words"), F.col("width"))).alias("item"), _shingles(F.col("near"), F.col("width")).alias("runs"))
    likely = sets.filter(_weight(F.array_intersect("item", "runs")) >= (threshold - 1e-9) * _weight(F.col("item")))
    best = likely.withColumn("best", _best_place(*[F.col(c) for c in ("runs", "item", "first", "n_runs", "base")]))
    return (best.groupBy("doc_id", "text_hash", "item_id").agg(F.max("best").alias("best"))
            .filter(F.col("best.similarity") >= threshold)
            .select("doc_id", "text_hash", "item_id", (-F.col("best.place")).alias("first_word"), "best.similarity"))
