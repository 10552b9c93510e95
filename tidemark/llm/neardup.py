"""Near-duplicate documents: MinHash bands, verified links and connected components.

Documents with one and the same set of word shingles form a class, and all
further work is on classes.  A class gets the minima of many universal hashes;
classes that agree in a band of minima may be similar.  Each candidate pair is
checked on its signatures and then on the full sets.

A band that thousands of classes share would give millions of pairs.  So pairs
with one class at the centre of each band come first.  Classes that still share a band with
another component afterwards meet on their rarest shingles: two similar sets
always share one of those, while a passage that many documents hold joins none.
No link between components is lost that way, and few pairs are ever made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.words import mix, shingle_hashes, word_hashes
from tidemark.session import cut_lineage, drop_written

SHINGLE = 5
BANDS = 32
ROWS = 4  # minima in a band: classes with similarity 0.75 share none of the 32 bands once in 190,000 times
ESTIMATE_MARGIN = 0.22  # over five standard deviations of the share of equal minima
SIGNATURE_STEP = 1 << 14  # shingles hashed at a time

_RANDOM = np.random.default_rng(20_240_601)
_FACTORS = _RANDOM.integers(1, 1 << 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 62, BANDS * ROWS, dtype=np.uint64)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash ``(a * x + b) >> 32`` over a set of shingles."""
    best = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), SIGNATURE_STEP):
        part = shingles[at : at + SIGNATURE_STEP]
        for k in range(BANDS * ROWS):
            best[k] = min(best[k], (part * _FACTORS[k] + _OFFSETS[k]).min())
    return (best >> np.uint64(32)).astype(np.uint32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per signature and band; equal minima in the same band give equal keys."""
    minima = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(minima), 1))
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, k])
    return key.view(np.int64)


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    spread = mix(shingles + np.uint64(len(shingles)))
    return int(mix(np.array([spread.sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(mix(~spread))], np.uint64)).view(np.int64)[0])


def _shingle_documents(docs: DataFrame, text: str, doc_id: str, width: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], {None: None}  # equal sets are signed once
            for value in batch.column(2).to_pylist():
                found = shingle_hashes(word_hashes(value), width)
                sizes.append(len(found))
                keys.append(_set_key(found) if len(found) else None)
                if keys[-1] not in signatures:
                    signatures[keys[-1]] = minhash(found).tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                                              pa.array([signatures[k] for k in keys], pa.binary())],
                                             ["doc_id", "text_hash", "n_shingles", "class", "signature"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
            .mapInArrow(scan, "doc_id bigint, text_hash bigint, n_shingles bigint, class bigint, signature binary"))


def mark_likely(rows: DataFrame, key: Column, hashes: DataFrame) -> DataFrame:
    """Add ``likely``: true where the 64-bit hash ``key`` is in the one column of ``hashes``, and for few other rows.

    All tasks get a map of 16 million bits, one for the first 24 bits of a hash.
    So wide rows that a join would drop, or leave as they are, aren't shuffled for it, however many hashes there are.
    """
    word, bit = lambda h: F.shiftrightunsigned(h, 46), lambda h: F.shiftrightunsigned(h, 40).bitwiseAND(F.lit(63)).cast("int")
    wanted = F.col(hashes.columns[0])
    bits = (hashes.groupBy(word(wanted).alias("map_word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(wanted))).alias("map_bits")))
    return (rows.join(F.broadcast(bits), word(key) == F.col("map_word"), "left")
            .select(*rows.columns, F.coalesce(F.getbit("map_bits", bit(key)) == 1, F.lit(False)).alias("likely")))


def _likely_among(rows: DataFrame, key: Column, hashes: DataFrame) -> DataFrame:
    """The rows whose 64-bit hash ``key`` is in the one column of ``hashes``, and few others."""
    return mark_likely(rows, key, hashes).filter("likely").select(*rows.columns)


def _texts_of(docs: DataFrame, rows: DataFrame, classes: DataFrame, text: str, doc_id: str) -> DataFrame:
    """(class, text) with one text for each class in ``classes``."""
    # Plain columns instead of a null-safe comparison: rows that occur twice are then found where the join put them.
    place = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("no_id"), F.col("text_hash")]
    one = (rows.groupBy("class").agg(F.min(F.struct("doc_id", "text_hash")).alias("m")).join(classes, "class", "left_semi")
           .select("class", "m.*").select("class", *place))
    one = cut_lineage(one, "class-places")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    key = F.xxhash64("id", "no_id", "text_hash")
    return (_likely_among(texts.select(*place, "text"), key, one.select(key)).join(one, ["id", "no_id", "text_hash"])
            .dropDuplicates(["id", "no_id", "text_hash", "class"]).select("class", "text"))


def _shared_bands(signed: DataFrame) -> DataFrame:
    """(band, class, n) of the bands that ``n`` > 1 classes share."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(keys.ravel())],
                                                 ["class", "band"])

    bands = signed.select("class", "signature").mapInArrow(spread, "class bigint, band bigint")
    return bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band")


def _similar(pairs: DataFrame, signed: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold; signatures sort out most others first.

    Texts travel instead of their sets, which take twice the room.
    """
    least = int((threshold - ESTIMATE_MARGIN) * BANDS * ROWS)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for k in (2, 3))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(1) >= least))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(64)(lambda text: shingle_hashes(word_hashes(text), width))  # many pairs share a text
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = shingles(x), shingles(y)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared >= threshold * (len(x) + len(y) - shared) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def attach(rows: DataFrame, table: DataFrame, value: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(table.select(F.col("class").alias(side), F.col(value).alias(f"{value}_{side}")), side)
        return rows.select("a", "b", f"{value}_a", f"{value}_b")

    likely = cut_lineage(attach(pairs, signed, "signature").mapInArrow(estimate, "a bigint, b bigint"), "likely-pairs")
    texts = _likely_among(texts, F.col("class"), likely.select("a").union(likely.select("b")))
    return cut_lineage(attach(likely, texts, "text").mapInArrow(compare, "a bigint, b bigint"), "found-links", replaces=likely)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named after its smallest node.

    Alternates large-star and small-star steps until nothing changes: each step
    hangs the neighbours of a node onto its smallest neighbour.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        # ``a`` is the centre; edges always point from the larger to the smaller node.
        around = edges.unionByName(turned) if large else edges
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = around.join(least, "a")
        if large:
            return hung.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return (hung.select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct())

    edges = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = state(edges)
    while True:
        edges = cut_lineage(star(star(edges, True), False), "links", replaces=edges)
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _apart(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Only the pairs that lie in different components."""
    for side in ("a", "b"):
        pairs = pairs.join(parts.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
    return pairs.filter(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b")


def _rare_pairs(placed: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Pairs (a, b) of classes in different components that may reach the threshold, from (class, component).

    Shingles are ordered by the number of classes that hold them.  Of two sets
    that reach the threshold, each holds a common shingle among the first of its
    own, as many as it could lack and one more (prefix filter).
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = shingle_hashes(word_hashes(batch.column(2)[k].as_py()), width).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), batch.column(j)[k].as_py())) for j in (0, 1)]
                                                 + [pa.array(found), pa.array(np.full(len(found), len(found)))],
                                                 ["class", "component", "shingle", "size"])

    held = cut_lineage(placed.join(_likely_among(texts, F.col("class"), placed.select("class")), "class").select("class", "component", "text")
                       .mapInArrow(spread, "class bigint, component bigint, shingle bigint, size bigint"), "open-shingles")
    holders = (held.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("component") < F.max("component")).alias("apart"))
               .filter("n > 1"))
    common = held.join(holders, "shingle")
    # Shingles of one class alone come first and join nothing, so they only take up places.
    order = Window.partitionBy("class").orderBy("n", "shingle")
    size, least = F.col("size"), threshold / (1 + threshold)
    rare = (common.withColumns({"place": F.row_number().over(order), "shared": F.count("*").over(Window.partitionBy("class"))})
            .withColumn("place", F.col("place") + size - F.col("shared"))
            .filter((F.col("place") <= size - F.ceil(size * threshold - 1e-9) + 1) & F.col("apart"))
            .select("shingle", "class", "component", "size", "place"))
    rare = cut_lineage(rare, "rare-shingles", replaces=held)
    # The smaller set of a pair has to share more of its own, so fewer of its shingles need a look.
    smaller = rare.filter(F.col("place") <= size - F.ceil(2 * least * size - 1e-9) + 1)
    larger = rare.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("class", "component", "size", "place")])
    near = ((F.col("component") != F.col("component_b")) & (size <= F.col("size_b")) & (size >= threshold * F.col("size_b") - 1e-9)
            # From their first common shingle on, both sets must have enough left.
            & (1 + F.least(size - F.col("place"), F.col("size_b") - F.col("place_b")) >= least * (size + F.col("size_b")) - 1e-9))
    return (smaller.join(larger, "shingle").filter(near)
            .select(F.least("class", "class_b").alias("a"), F.greatest("class", "class_b").alias("b")).distinct())


def _link_classes(members: DataFrame, signed: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Components of the classes under all links that share a band, from the (band, class, n) of shared bands."""
    # The text that others were copied from shares more bands with them than they share with each other.
    weight = members.groupBy("class").agg(F.sum("n").alias("weight"))
    centre = members.join(weight, "class").groupBy("band").agg(F.max(F.struct("weight", "class")).alias("m")).select("band", F.col("m.class").alias("a"))
    stars = cut_lineage(members.join(centre, "band").filter("class <> a").groupBy(F.col("class").alias("b"), "a")
                        .agg(F.count("*").alias("shared")), "stars")
    # The centre that shares the most bands is the likeliest link, and one link per class joins most groups.
    best = stars.groupBy("b").agg(F.max(F.struct("shared", "a")).alias("m")).select(F.col("m.a").alias("a"), "b")
    links = _similar(best, signed, texts, threshold, width)
    parts = connected_components(links)
    links = links.unionByName(_similar(_apart(stars.select("a", "b"), parts), signed, texts, threshold, width))
    drop_written(stars)
    parts = connected_components(links)
    placed = members.join(parts, F.col("class") == F.col("node"), "left").select(
        "band", "class", F.coalesce("component", "class").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y").select("band")
    open_ = cut_lineage(placed.join(mixed, "band", "left_semi").select("class", "component").distinct(), "open-classes", replaces=members)
    return connected_components(links.unionByName(_similar(_rare_pairs(open_, texts, threshold, width), signed, texts, threshold, width)))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", threshold: float = 0.75,
                    width: int = SHINGLE) -> DataFrame:
    """One row per input row: (doc_id, text_hash, n_shingles, component_id, kept).

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``threshold``; words are compared in lower
    case (A-Z).  A text with fewer words is one shingle.  ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks its row.  Texts
    without words, null ones included, link with nothing and are kept.  Rows
    without an id take part in links; a component of such rows alone has no
    id, and they are kept.  ``text_hash`` is Spark's ``xxhash64`` of the text.
    """
    scanned = cut_lineage(_shingle_documents(docs, text, doc_id, width), "shingled")
    signed = cut_lineage(scanned.filter("class is not null").groupBy("class").agg(F.first("signature").alias("signature")), "signatures")
    rows = cut_lineage(scanned.drop("signature"), "document-classes", replaces=scanned)

    # Signatures and texts are needed only where a class shares a band with another.
    members = cut_lineage(_shared_bands(signed), "bands")
    partnered = cut_lineage(members.select("class").distinct(), "partnered")
    signed = cut_lineage(_likely_among(signed, F.col("class"), partnered), "partnered-signatures", replaces=signed)
    texts = cut_lineage(_texts_of(docs, rows, partnered, text, doc_id), "class-texts")
    parts = _link_classes(members, signed, texts, threshold, width)
    placed = (rows.join(parts, F.col("class") == F.col("node"), "left")
              .withColumn("part", F.coalesce("component", "class")).select("doc_id", "text_hash", "n_shingles", "part"))
    placed = cut_lineage(placed, "placed")
    least = placed.filter("part is not null").groupBy("part").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (placed.join(least, "part", "left").withColumn("component_id", component)
            .select("doc_id", "text_hash", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
