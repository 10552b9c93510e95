"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The texts are dealt into a few shards, which are scanned in turn, over and over.
Words are counted from the start.  A longer phrase is counted from the scan after
both phrases one word shorter, without its first and without its last word, have
reached the threshold, until every shard has been scanned once with it.  So
lengths overlap, and phrases that hold a rare word are never shuffled.

A scan knows the frequent phrases as a bit map of bounded size.  A wrong bit
only lets a phrase in that can't reach the threshold; no phrase is missed and
none is counted twice in a shard.  Counts are kept by hash, in ranges; only
phrases that reach the threshold are looked up in the texts again.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.packing import pack, pack_sorted, pack_text, unpack, unpack_sorted, unpack_text
from tidemark.llm.words import hash_spans, lower_bytes, mix
from tidemark.session import allow_group_limit, cut_lineage, shared_dir

SHARDS = 3
BLOCK_BYTES = 6 << 20
RANGE_WORDS = 4_000_000  # words of text for each hash range
LEAST_BITS, MOST_BITS = 16, 28  # log2 of the size of a bit map: at most 32 MB for each length
NO_LANGUAGE = "und"

_GAP = np.zeros(256, bool)
_GAP[[9, 32]] = True
_BREAK = np.zeros(256, bool)
_BREAK[[*range(10, 14), *b".,;:!?"]] = True
_WORDS = np.uint64(7)  # the last bits of a phrase's key hold its number of words


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """(language, bytes) of several texts at a time, a line feed after each; long texts are cut where a piece ends."""
    held: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    end = np.array([10], np.uint8)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = lower_bytes(text.as_py())
            while len(data):
                cut = len(data)
                if cut > BLOCK_BYTES:
                    ends = np.flatnonzero(_BREAK[data[:BLOCK_BYTES]])
                    # A piece longer than a block stays whole.
                    cut = int(ends[-1]) + 1 if len(ends) else int(np.argmax(_BREAK[data])) + 1 if _BREAK[data].any() else cut
                held.setdefault(lang, []).extend((data[:cut], end))
                sizes[lang] = sizes.get(lang, 0) + cut + 1
                data = data[cut:]
                if sum(sizes.values()) >= BLOCK_BYTES:
                    largest = max(sizes, key=sizes.get)
                    del sizes[largest]
                    yield largest, np.concatenate(held.pop(largest))
    for lang, parts in held.items():
        yield lang, np.concatenate(parts)


def _word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.concatenate([[True], _GAP[data] | _BREAK[data], [True]])
    turn = np.flatnonzero(edge[1:] != edge[:-1])
    return turn[::2], turn[1::2]


class _Phrases:
    """All phrases of a block, by number of words: their keys and whether their words belong to one piece."""

    def __init__(self, row: dict, longest: int) -> None:
        self.data = unpack_text(row["texts"], row["bytes"])
        self.start, self.end = _word_spans(self.data)
        word = hash_spans(self.data, self.start, self.end)
        piece = np.cumsum(_BREAK[self.data], dtype=np.int32)[self.start]
        lang = np.frombuffer(row["lang"].encode(), np.uint8)
        # Mixed once more, so that the word "de" in "en" differs from the word "en" in "de".
        full = mix(word + mix(hash_spans(lang, np.array([0]), np.array([len(lang)]))))
        self.keys, self.whole = [], []
        for words in range(1, longest + 1):
            last = max(0, len(word) - words + 1)
            if words > 1:
                full = mix(full[:last] * np.uint64(0x9E3779B97F4A7C15) + word[words - 1 :])
            self.keys.append(full & ~_WORDS | np.uint64(words))
            self.whole.append(piece[:last] == piece[words - 1 :])


class _Frequent:
    """The phrases that have reached the threshold after a scan: how many, and a bit map of their keys for each length."""

    def __init__(self, bits: int, longest: int) -> None:
        self.bits, self.sizes = bits, [0] * (longest - 1)
        self.maps = [np.zeros(1 << (bits - 3), np.uint8) for _ in self.sizes]

    def has(self, words: int, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.bits)
        return self.maps[words - 1][slot >> np.uint64(3)] & (np.uint8(128) >> (slot & np.uint64(7)).astype(np.uint8)) > 0

    def both_parts(self, phrases: _Phrases, words: int) -> np.ndarray:
        """Whether each phrase of so many words is frequent both without its first and without its last word."""
        shorter = self.has(words - 1, phrases.keys[words - 2])
        return shorter[:-1] & shorter[1:]


_COUNTS = "range int, size bigint, keys binary, counts binary, holders binary, sizes array<bigint>, maps array<binary>"
_COUNTS_SCHEMA = pa.schema([("range", pa.int32()), ("size", pa.int64()), ("keys", pa.binary()),
                            ("counts", pa.binary()), ("holders", pa.binary()), ("sizes", pa.list_(pa.int64())),
                            ("maps", pa.list_(pa.binary()))])


def _count_block(row: dict, before: _Frequent | None, now: _Frequent | None, longest: int, ranges: int) -> Iterator[dict]:
    """Counts of the phrases that are active now and weren't at the last scan of this shard, by range of keys."""
    phrases = _Phrases(row, longest)
    found = [] if before else [phrases.keys[0]]
    for words in range(2, longest + 1):
        if now and len(phrases.keys[words - 1]):
            wanted = phrases.whole[words - 1] & now.both_parts(phrases, words)
            if before:
                wanted &= ~before.both_parts(phrases, words)
            found.append(phrases.keys[words - 1][wanted])
    if not found:
        return
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    cuts = np.searchsorted(keys >> np.uint64(64 - ranges), np.arange((1 << ranges) + 1, dtype=np.uint64))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield {"range": k, "size": b - a, "keys": pack_sorted(keys[a:b]), "counts": pack(counts[a:b]),
                   "holders": pack(np.full(b - a, row["block"], np.int64))}


def _add_counts(table: pa.Table, done: int, threshold: int, longest: int, ranges: int, bits: int) -> pa.Table:
    """One range's counts so far; phrases of up to ``done`` words are complete, so rare ones go."""
    rows = table.select(["range", "size", "keys", "counts", "holders"]).to_pylist()
    keys = np.concatenate([unpack_sorted(r["keys"], r["size"]) for r in rows])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys = keys[first]
    counts = np.add.reduceat(np.concatenate([unpack(r["counts"], r["size"], np.int64) for r in rows])[order], first)
    holders = np.concatenate([unpack(r["holders"], r["size"], np.int64) for r in rows])[order[first]]
    words = (keys & _WORDS).astype(np.int64)
    sizes, maps = [], []
    for k in range(1, longest):
        frequent = keys[(words == k) & (counts >= threshold)]
        bit = np.zeros(1 << (bits - ranges), bool)
        bit[(frequent << np.uint64(ranges)) >> np.uint64(64 - bits + ranges)] = True
        sizes.append(len(frequent))
        maps.append(pack(np.packbits(bit)))
    kept = (words > done) | (counts >= threshold)
    return pa.Table.from_pylist([{
        "range": rows[0]["range"], "size": int(kept.sum()), "keys": pack_sorted(keys[kept]), "counts": pack(counts[kept]),
        "holders": pack(holders[kept]), "sizes": sizes, "maps": maps}], _COUNTS_SCHEMA)


def _write_texts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Blocks of lower-case texts of one language, dealt into shards."""
    schema = "block bigint, lang string, n bigint, bytes bigint, texts binary, shard int"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for k, (language, data) in enumerate(_blocks(batches)):
            yield pa.RecordBatch.from_pylist([{
                "block": (part << 32) + k, "lang": language, "n": len(_word_spans(data)[0]), "bytes": len(data),
                "texts": pack_text(data), "shard": (part + k) % SHARDS}], pa.schema([
                    ("block", pa.int64()), ("lang", pa.string()), ("n", pa.int64()), ("bytes", pa.int64()), ("texts", pa.binary()),
                    ("shard", pa.int32())]))

    path = shared_dir(docs.sparkSession, "phrase-texts")
    (docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)), F.coalesce(F.col(text), F.lit("")))
     .mapInArrow(gather, schema).write.partitionBy("shard").parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def count_phrases(texts: DataFrame, longest: int, threshold: int) -> DataFrame:
    """(lang, words, phrase, n) of every phrase of up to ``longest`` words with ``threshold`` places or more.

    Phrases are told apart by 61 bits of a hash.
    """
    spark = texts.sparkSession
    total = texts.agg(F.sum("n")).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, total.bit_length() - 2))
    ranges = min(bits - 3, max(1, (total // RANGE_WORDS).bit_length()))
    totals = spark.createDataFrame([], _COUNTS)
    scans = deque([None], SHARDS + 1)  # what the last scans knew
    for scan in count(0):
        before = (scans[0] or _Frequent(bits, longest)) if scan >= SHARDS else None
        known = spark.sparkContext.broadcast((before, scans[-1]))
        done = (scan + 1) // SHARDS

        def scan_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    parts = list(_count_block(batch.slice(k, 1).to_pylist()[0], *known.value, longest, ranges))
                    yield pa.RecordBatch.from_pylist(parts, _COUNTS_SCHEMA)

        def add(table: pa.Table) -> pa.Table:
            return _add_counts(table, done, threshold, longest, ranges, bits)

        counted = texts.filter(F.col("shard") == scan % SHARDS).drop("shard").mapInArrow(scan_shard, _COUNTS)
        totals = cut_lineage(totals.unionByName(counted).groupBy("range").applyInArrow(add, _COUNTS), "phrase-counts", replaces=totals)
        known.destroy()
        after = _Frequent(bits, longest)
        slice_ = 1 << (bits - ranges - 3)
        for row in totals.select("range", "sizes", "maps").toLocalIterator():
            for k, packed in enumerate(row["maps"]):
                after.sizes[k] += row["sizes"][k]
                after.maps[k][row["range"] * slice_ : (row["range"] + 1) * slice_] = unpack(packed, slice_, np.uint8)
        scans.append(after)
        # Frequent phrases only ever increase, so equal numbers mean the same ones.
        if all(s and s.sizes == after.sizes for s in scans) and len(scans) > SHARDS:
            return _spell(texts, totals, threshold, longest)


def _spell(texts: DataFrame, totals: DataFrame, threshold: int, longest: int) -> DataFrame:
    """The frequent phrases as text, each from one block that holds it."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts, holders = (unpack_sorted(row["keys"], row["size"]), *(unpack(row[c], row["size"], np.int64)
                                                                                  for c in ("counts", "holders")))
                at = np.flatnonzero(counts >= threshold)
                at = at[np.argsort(holders[at], kind="stable")]
                for part in np.split(at, np.flatnonzero(np.diff(holders[at])) + 1) if len(at) else ():
                    yield pa.RecordBatch.from_pylist([{"block": int(holders[part[0]]), "keys": keys[part].tobytes(),
                                                       "counts": counts[part].tobytes()}])

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        phrases = _Phrases(row, longest)
        keys = np.frombuffer(b"".join(right.column("keys").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(right.column("counts").to_pylist()), np.int64)
        out = {"words": [], "phrase": [], "n": []}
        for words in range(1, longest + 1):
            asked = keys & _WORDS == words
            at = np.flatnonzero(phrases.whole[words - 1])
            found, first = np.unique(phrases.keys[words - 1][at], return_index=True)
            at = at[first[np.searchsorted(found, keys[asked])]]
            out["n"] += counts[asked].tolist()
            out["words"] += [words] * len(at)
            out["phrase"] += [b" ".join(phrases.data[phrases.start[i] : phrases.end[i]].tobytes() for i in range(a, a + words)).decode()
                              for a in at.tolist()]
        return pa.table({"lang": [row["lang"]] * len(out["n"]), "words": pa.array(out["words"], pa.int32()),
                         "phrase": pa.array(out["phrase"], pa.string()), "n": pa.array(out["n"], pa.int64())})

    asked = totals.select("size", "keys", "counts", "holders").mapInArrow(ask, "block bigint, keys binary, counts binary")
    held = texts.drop("shard").join(asked.select("block").distinct(), "block", "left_semi")
    return cut_lineage(held.groupBy("block").cogroup(asked.groupBy("block"))
                       .applyInArrow(find, "lang string, words int, phrase string, n bigint"), "frequent-phrases")


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, threshold: int = 10,
                      within: int = 50, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
    a phrase is up to ``longest`` words of one piece, joined by spaces.  ``a`` is
    the number of places where it stands, ``threshold`` at least.  Of its cuts in
    two parts, which occur ``l`` and ``r`` times, the one with the lowest score
    ``floor(1000000 * a * a / (l * r))`` counts (ties: the earliest).  ``n`` is
    the number of words in the language.  A phrase is left out if a longer one
    around it occurs at least ``within`` percent as often.  Null languages count
    as ``und``, null texts as empty; an empty table gives no rows.
    """
    texts = _write_texts(docs, text, lang)
    frequent = count_phrases(texts, longest, threshold)
    phrases = frequent.filter("words > 1").withColumnRenamed("n", "a")
    part = lambda side, count: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
              .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
              .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumns({"aa": wide("a") * wide("a"), "lr": wide("l") * wide("r")})
              .withColumn("score", F.expr("(aa * 1000000) div lr"))
              .groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), "
                   "s -> array_join(slice(split(phrase, ' '), s, m), ' '))))")
    around = (phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    sizes = texts.groupBy("lang").agg(F.sum("n").alias("n"))
    allow_group_limit(docs.sparkSession, top)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = (scored.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < within * F.col("a"), F.lit(True)))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"),
                                           F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
