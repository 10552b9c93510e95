"""Language-model scores by deleted interpolation of word and word-pair estimates.

The probability of a word after another mixes the pair's relative frequency,
the word's own and a uniform share.  The mixture depends on how often the
first word was seen, and its weights are learned by expectation-maximisation
on counts from which each training word has been held out in turn.

Counts live in hash ranges.  A block of documents sends each distinct word and
word pair once, however often it uses them, and gets the corpus count back, so
frequent words never meet in one task and no task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.words import mix, word_hashes
from tidemark.session import cut_lineage

BLOCK_WORDS = 1_000_000
RANGE_WORDS = 1_000_000  # corpus words for each hash range
END = mix(np.array([0x5EED], np.uint64))[0]  # the token behind the last word, which also stands before the first
BINS = 8  # per doubling of a probability, when counts are summed for learning the mixture


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, dtype: type, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype)


_BLOCK = ("block bigint, doc_ids array<bigint>, train array<boolean>, sizes array<bigint>, n_words bigint, "
          "vocabulary binary, codes binary")


def _write_blocks(docs: DataFrame, text: str, doc_id: str, train: Column) -> DataFrame:
    """Documents in blocks, their words as numbers into the block's vocabulary."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, marks, texts, held, made = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            codes, vocabulary = pd.factorize(np.concatenate(texts))
            row = {"block": (TaskContext.get().partitionId() << 32) + made, "doc_ids": list(ids), "train": list(marks),
                   "sizes": [len(t) for t in texts], "n_words": len(codes), "vocabulary": vocabulary.tobytes(),
                   "codes": _pack(codes.astype(np.uint32))}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
                ("sizes", pa.list_(pa.int64())), ("n_words", pa.int64()), ("vocabulary", pa.binary()), ("codes", pa.binary())]))

        for batch in batches:
            for i, mark, value in zip(*(batch.column(k).to_pylist() for k in range(3))):
                ids.append(i)
                marks.append(mark)
                texts.append(np.append(word_hashes(value), END))
                held += len(texts[-1])
                if held >= BLOCK_WORDS:
                    yield block()
                    ids, marks, texts, held, made = [], [], [], 0, made + 1
        if texts:
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.col(text).alias("text"))
    return cut_lineage(rows.mapInArrow(scan, _BLOCK), "word-blocks")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time: a row holds millions of words."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


class _Block:
    """A block's words, and its distinct words and word pairs as sorted keys."""

    def __init__(self, row: dict) -> None:
        self.sizes, self.doc_ids = np.asarray(row["sizes"]), row["doc_ids"]
        self.train = np.repeat(np.asarray(row["train"], bool), self.sizes)
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        codes = _unpack(row["codes"], np.uint32, row["n_words"]).astype(np.uint64)
        # Every document ends with the end token, so the word before a document's first is one too.
        before = np.roll(codes, 1)
        pair_of, pairs = pd.factorize(before * np.uint64(len(vocabulary)) + codes)
        first, second = np.divmod(pairs, np.uint64(len(vocabulary)))
        pair_keys = mix(mix(vocabulary[first]) + vocabulary[second])
        del pairs, first, second
        keys = np.concatenate([vocabulary & ~np.uint64(1), pair_keys | np.uint64(1)])  # the last bit tells pairs from words
        order = np.argsort(keys)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.keys = keys[order]
        self.word, self.context = place[codes.astype(np.int64)], place[before.astype(np.int64)]
        self.pair = place[len(vocabulary) + pair_of]

    def counts(self) -> np.ndarray:
        n = len(self.keys)
        return (np.bincount(self.word[self.train], minlength=n) + np.bincount(self.pair[self.train], minlength=n)).astype(np.int64)


def _count_ranges(blocks: DataFrame, ranges: int) -> DataFrame:
    """Corpus counts of every block's keys: (block, range, totals), and each range's number of known words."""
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    schema = pa.schema([("range", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            cuts = [0, *np.searchsorted(block.keys, edges).tolist(), len(block.keys)]
            counts = block.counts()
            parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _, _ in parts], pa.int32()), pa.array([row["block"]] * len(parts), pa.int64()),
                pa.array([block.keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
                pa.array([_pack(counts[a:b]) for _, a, b in parts], pa.binary())], schema=schema)

    def add(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        counts = [_unpack(c, np.int64, len(k)) for c, k in zip(table.column("counts").to_pylist(), keys)]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, np.concatenate(counts))
        known = int(((total > 0) & (distinct & np.uint64(1) == 0)).sum())
        ends = np.cumsum([len(k) for k in keys])
        return pa.table({"block": table.column("block"), "range": table.column("range"),
                         "totals": pa.array([_pack(total[at[e - len(k) : e]]) for k, e in zip(keys, ends)], pa.binary()),
                         "n": pa.array([len(k) for k in keys], pa.int64()),
                         "known": pa.array([known] + [0] * (len(keys) - 1), pa.int64())})

    sent = blocks.mapInArrow(send, "range int, block bigint, keys binary, counts binary")
    return cut_lineage(sent.groupBy("range").applyInArrow(
        add, "block bigint, range int, totals binary, n bigint, known bigint"), "word-counts")


_COUNTED = "doc_ids array<bigint>, train array<boolean>, sizes array<bigint>, n_words bigint, word binary, pair binary"


def _attach_counts(blocks: DataFrame, counted: DataFrame) -> DataFrame:
    """Per block, the corpus count of each word and of each word pair, in text order."""
    def attach(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block = _Block(row)
        parts = sorted(right.select(["range", "totals", "n"]).to_pylist(), key=lambda p: p["range"])
        totals = np.concatenate([_unpack(p["totals"], np.int64, p["n"]) for p in parts])
        return pa.table({**{c: left.column(c) for c in ("doc_ids", "train", "sizes", "n_words")},
                         "word": pa.array([_pack(totals[block.word])], pa.binary()),
                         "pair": pa.array([_pack(totals[block.pair])], pa.binary())})

    return cut_lineage(blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(attach, _COUNTED), "counted-words")


def _counts_of(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each word, of the word before it and of the pair.

    Where a document starts, the word before is an end token, which stands last in the block too.
    """
    word, pair = (_unpack(row[c], np.int64, row["n_words"]).astype(float) for c in ("word", "pair"))
    return word, np.roll(word, 1), pair


def frequency_bucket(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, then one bucket for each doubling of its count."""
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def learn_mixture(cells: np.ndarray, uniform: float, steps: int = 50) -> np.ndarray:
    """Weights (pair, word, uniform) per bucket from rows (bucket, pair bin, word bin, n); a bin of -1 means never seen."""
    mixture = np.full((64, 3), 1 / 3)
    mixture[0] = 0, 0.5, 0.5  # nothing follows an unseen word
    if not len(cells):
        return mixture
    bucket, pair, word, n = cells.T
    value = lambda x: np.where(x < 0, 0.0, 2.0 ** (-x / BINS))
    shares = np.stack([value(pair), value(word), np.full(len(n), uniform)], 1)
    for _ in range(steps):
        joint = mixture[bucket] * shares
        joint *= (n / joint.sum(1))[:, None]
        # One pseudo-observation each keeps weights of thin buckets above zero.
        total = np.stack([np.bincount(bucket, joint[:, k], 64) for k in range(3)], 1) + 1
        total[0, 0] = 0
        mixture = total / total.sum(1, keepdims=True)
    return mixture


def score_texts(docs: DataFrame, train: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: (doc_id, train, n_tokens, n_known, train_tokens, base_score, score).

    ``train`` marks the rows to learn from (null: no).  Tokens are lower-cased
    words and one end token.  ``score`` is the log10 probability of the whole
    text; ``base_score`` is that of single words with add-one smoothing.  A null
    text counts as empty.  Without training rows, every token is as likely.
    """
    blocks = _write_blocks(docs, text, doc_id, train)
    words = blocks.agg(F.sum("n_words")).first()[0] or 0
    counted = _count_ranges(blocks, max(1, -(-words // RANGE_WORDS)))
    known = counted.agg(F.sum("known")).first()[0] or 0
    n_train = blocks.select(F.explode(F.arrays_zip("train", "sizes")).alias("d")).filter("d.train").agg(F.sum("d.sizes")).first()[0] or 0
    rows = _attach_counts(blocks, counted)
    uniform = 1 / (known + 1)

    def hold_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_ = lambda part, whole: np.where(part > 0, np.rint(-BINS * np.log2(np.maximum(part, 1) / np.maximum(whole, 1))), -1)
        for row in _rows(batches):
            word, context, pair = _counts_of(row)
            learn = np.repeat(np.asarray(row["train"], bool), row["sizes"])
            word, context, pair = word[learn] - 1, context[learn] - 1, pair[learn] - 1
            # One number holds a cell: bucket, pair bin and word bin, the bins from 0.
            cell = (frequency_bucket(context) << 24) + ((bin_(pair, context) + 1).astype(np.int64) << 12)
            at, cells = pd.factorize(cell + (bin_(word, n_train - 1) + 1).astype(np.int64))
            parts = (cells >> 24, (cells >> 12 & 4095) - 1, (cells & 4095) - 1, np.bincount(at, minlength=len(cells)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in parts], ["bucket", "pair", "word", "n"])

    # Bins bound the number of cells, whatever the size of the corpus.
    cells = (rows.mapInArrow(hold_out, "bucket bigint, pair bigint, word bigint, n bigint")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).collect())
    mixture = learn_mixture(np.array([tuple(r) for r in cells], np.int64).reshape(-1, 4), uniform)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            word, context, pair = _counts_of(row)
            weight = mixture[frequency_bucket(context)]
            p = (weight[:, 0] * pair / np.maximum(context, 1) + weight[:, 1] * word / max(n_train, 1)
                 + weight[:, 2] * uniform)
            starts = np.concatenate([[0], np.cumsum(row["sizes"])[:-1]]).astype(np.int64)
            total = lambda x: np.add.reduceat(x, starts)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["train"], pa.bool_()), pa.array(row["sizes"], pa.int64()),
                pa.array(total((word > 0).astype(np.int64))), pa.array([n_train] * len(starts), pa.int64()),
                pa.array(total(np.log10((word + 1) / (n_train + known + 1)))), pa.array(total(np.log10(p)))],
                ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return rows.mapInArrow(score, "doc_id bigint, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                  "base_score double, score double")
