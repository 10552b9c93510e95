"""Shards of near-equal bytes from a k-d tree over document metadata.

A node is split at the weighted median of its widest dimension, found from
sums by value range that are refined only around the cut.  The finished tree
is one expression, so assigning documents needs no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.session import cut_lineage

DIGIT_BITS = 10
VALUE_BITS = 20  # of a dimension's scaled value, in front of the tie-breakers
TIE_BITS = 20  # of the text's hash, and again of the row's
KEY_BITS = VALUE_BITS + 2 * TIE_BITS
HEAVY_SHARE = 0.25  # of a shard; equal texts that weigh less are never split
ROWS_PER_NUMBERING_TASK = 100_000


class Split(NamedTuple):
    """Rows whose key in ``dimension`` is below ``cut`` go left, the others right."""

    dimension: str
    cut: int
    left: Split | int
    right: Split | int


def _assign(tree: Split | int) -> Column:
    if isinstance(tree, int):
        return F.lit(tree)
    return F.when(F.col(tree.dimension) < tree.cut, _assign(tree.left)).otherwise(_assign(tree.right))


def _cuts(placed: DataFrame, wanted: dict[int, float], tolerance: float, heavy: float) -> dict[int, int]:
    """For each node, the value at which the bytes in front come nearest to the wanted sum.

    ``placed`` has ``node``, ``value`` and ``size``.  Each pass sums bytes by
    node and value digit and keeps, per node, only the digit in which the
    wanted sum is reached.  It stops when that digit's rows weigh less than the
    tolerance, or when it is one group of equal texts of at most ``heavy``
    bytes.  Only one number per node reaches the driver.
    """
    cuts = {node: 1 << KEY_BITS for node in wanted}  # where fewer bytes than wanted exist, all rows go left
    going_on = {node: (0, bytes_) for node, bytes_ in wanted.items()}
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        if not going_on:
            break
        lookup = lambda i: F.element_at(F.create_map(*[
            F.lit(x) for node, at in going_on.items() for x in (node, at[i])]), F.col("node"))
        sums = (placed.filter(F.col("node").isin(list(going_on)))
                .filter(F.shiftright("value", shift + DIGIT_BITS) == lookup(0))
                .groupBy("node", F.shiftright("value", shift).alias("digit")).agg(F.sum("size").alias("size")))
        reached = (sums.withColumn("upto", F.sum("size").over(Window.partitionBy("node").orderBy("digit")))
                   .filter(F.col("upto") >= lookup(1))
                   .groupBy("node").agg(F.min(F.struct("digit", "upto", "size")).alias("at")).collect())
        found, before, going_on = {r["node"]: r["at"] for r in reached}, going_on, {}
        for node, at in found.items():
            left = before[node][1] - (at["upto"] - at["size"])
            if at["size"] <= (heavy if shift == TIE_BITS else tolerance) or shift == 0:
                cuts[node] = (at["digit"] + (2 * left > at["size"])) << shift
            else:
                going_on[node] = (at["digit"], left)
    return cuts


def build_tree(rows: DataFrame, dimensions: list[str], leaves: int, total: int, tolerance: float = 0.002) -> Split | int:
    """Split until every leaf holds its share of the bytes; leaves are numbered from left to right.

    ``rows`` has ``size`` and one key column per dimension.  All nodes of a
    level are split in the same passes.
    """
    level: dict[int, tuple[int, float]] = {0: (leaves, float(total))}  # first leaf: leaves, bytes
    splits: dict[tuple[int, int], tuple[str, int, int]] = {}

    def tree(first: int, count: int) -> Split | int:
        if (first, count) not in splits:
            return first
        dim, cut, left = splits[first, count]
        return Split(dim, cut, tree(first, left), tree(first + left, count - left))

    while open_nodes := {n: x for n, x in level.items() if x[0] > 1}:
        placed = rows.withColumn("node", _assign(tree(0, leaves))).filter(F.col("node").isin(list(open_nodes)))
        scaled = {d: F.shiftright(d, KEY_BITS - VALUE_BITS) for d in dimensions}
        ranges = placed.groupBy("node").agg(*[(F.max(v) - F.min(v)).alias(d) for d, v in scaled.items()]).collect()
        widest = {r["node"]: max(dimensions, key=lambda d: (r[d], -dimensions.index(d))) for r in ranges}
        value = F.coalesce(*[F.when(F.col("node").isin([n for n, w in widest.items() if w == d]), F.col(d)) for d in dimensions])
        cuts = _cuts(cut_lineage(placed.select("node", "size", value.alias("value")), "shard-level"),
                     {n: b * (c // 2) / c for n, (c, b) in open_nodes.items()}, tolerance * total / leaves, HEAVY_SHARE * total / leaves)
        level = {}
        for node, (count, bytes_) in open_nodes.items():
            left = count // 2
            splits[node, count] = (widest.get(node, dimensions[0]), cuts[node], left)
            level[node] = (left, bytes_ * left / count)
            level[node + left] = (count - left, bytes_ * (count - left) / count)
    return tree(0, leaves)


def shard_by_metadata(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", dimensions: dict[str, Column] | None = None,
                      shards: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """One row per document with its shard and its slot in that shard (from 0, without gaps).

    The size of a document is its UTF-8 length plus 8.  Without ``shards``,
    there are as many as ``target_bytes`` asks for.  Dimensions are numeric
    columns; by default the language and the length of the text.  Ties are
    broken by a hash of the text, so equal texts with equal dimensions stay
    together unless a group of them weighs over ``HEAVY_SHARE`` of a shard.  Null dimensions count as the least
    value, null texts as empty.  An empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    dims = dimensions or {"language": F.crc32(F.coalesce(F.col("lang"), F.lit("")).cast("binary")) % 997,
                          "length": F.log2(F.octet_length(body) + 1.0)}
    rows = cut_lineage(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("text_hash"),
        F.xxhash64(F.col(doc_id)).alias("row_hash"),
        *[c.cast("double").alias(f"dim_{i}") for i, c in enumerate(dims.values())]), "shard-rows")
    names = [f"dim_{i}" for i in range(len(dims))]
    spans = rows.agg(F.count("*").alias("n"), F.sum("size").alias("total"), *[F.min(n).alias(f"{n}_min") for n in names],
                     *[F.max(n).alias(f"{n}_max") for n in names]).first()
    total = spans["total"] or 0
    leaves = shards or max(1, -(-total // target_bytes))

    def key(name: str) -> Column:
        low, high = spans[f"{name}_min"] or 0.0, spans[f"{name}_max"] or 0.0
        scaled = F.coalesce((F.col(name) - low) / ((high - low) or 1.0), F.lit(0.0)) * ((1 << VALUE_BITS) - 1)
        tie = lambda c: F.shiftrightunsigned(c, 64 - TIE_BITS)
        return F.shiftleft(scaled.cast("long"), 2 * TIE_BITS) + F.shiftleft(tie("text_hash"), TIE_BITS) + tie("row_hash")

    keyed = rows.select("doc_id", "size", "text_crc32", "row_hash", *[key(n).alias(n) for n in names])
    placed = keyed.withColumn("shard", _assign(build_tree(keyed, names, leaves, total)))
    return number_rows(placed, max(1, spans["n"] // (leaves * ROWS_PER_NUMBERING_TASK))).select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def number_rows(placed: DataFrame, parts: int) -> DataFrame:
    """Number the rows of each shard from 0, in ``parts`` pieces that are counted first and numbered apart."""
    pieces = placed.withColumn("piece", F.pmod("row_hash", F.lit(parts)))
    starts = (pieces.groupBy("shard", "piece").agg(F.count("*").alias("n"))
              .withColumn("start", F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")).drop("n"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size"))
    return (pieces.withColumn("within", within).join(starts, ["shard", "piece"])
            .withColumn("slot", (F.col("start") + F.col("within") - 1).cast("long")))
