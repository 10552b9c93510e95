"""Passages that documents repeat after others, found in a distributed suffix order.

A passage is a string of ``length`` bytes.  Each one has an anchor: the short
string inside it whose hash is least.  Equal passages have equal anchors at equal
places, so all passages with one anchor meet in one shard, and anchors that only
one document holds are set aside before any text is sent.

A shard sorts its suffixes by induction, from the ends of the texts around anchors
one byte to the left at a time: a queue takes each suffix with the byte before it
and its common prefix with the one ahead of it, and gives the longer suffixes back
in order.  Texts, queues and groups of equal passages go to disk when they grow, so a
shard may be far larger than memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.packing import pack, pack_sorted, pack_text, unpack, unpack_sorted, unpack_text
from tidemark.llm.words import gram_hashes, hash_spans, mix
from tidemark.session import cut_lineage

LENGTH = 50
ANCHOR = 20
BLOCK_BYTES = 1 << 22
STEP = 1 << 19  # bytes whose passages are looked at together
RANGE_BYTES = 1 << 24  # bytes of text for each hash range of anchors
QUEUE_BYTES = 1 << 25  # suffixes that a queue holds in memory
BATCH = 1 << 17

_PLACE = np.uint64(STEP * 2 - 1)


_BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                    ("bytes", pa.int64()), ("texts", pa.binary())])


def _write_blocks(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Some megabytes of whole texts per row."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, made = [], [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"block": (TaskContext.get().partitionId() << 32) + made, "doc_ids": ids, "bytes": held,
                                                "sizes": [len(t) for t in texts], "texts": pack_text(b"".join(texts))}], _BLOCK)

        for batch in batches:
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                texts.append(value.as_py())
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    ids, texts, held, made = [], [], 0, made + 1
        if ids:
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return cut_lineage(rows.mapInArrow(gather, "block bigint, doc_ids array<bigint>, sizes array<bigint>, bytes bigint, texts binary"),
                       "text-blocks")


class _Passages:
    """The passages of a block, in runs of neighbours with one anchor."""

    def __init__(self, row: dict, length: int) -> None:
        self.length = length
        self.data = data = unpack_text(row["texts"], row["bytes"])
        self.sizes = np.array(row["sizes"], np.int64)
        ends = np.cumsum(self.sizes)
        # Passages don't cross the end of a document, and rows without an id have none.
        blocked = np.zeros(len(data) + 1, np.int32)
        has_id = np.array([i is not None for i in row["doc_ids"]], bool)
        np.add.at(blocked, np.where(has_id, np.maximum(ends - self.sizes, ends - length + 1), ends - self.sizes), 1)
        np.add.at(blocked, ends, -1)
        free = np.cumsum(blocked[:-1]) == 0
        found = [self._runs(at, free) for at in range(0, max(0, len(data) - length + 1), STEP)]
        self.start, self.stop, self.anchor, self.key = (
            np.concatenate([f[k] for f in found]) if found else np.empty(0, np.uint64 if k == 3 else np.int64) for k in range(4))
        ids = np.array([0 if i is None else i for i in row["doc_ids"]], np.int64)
        self.doc_id = ids[np.searchsorted(ends, self.start, "right")]

    def _runs(self, at: int, free: np.ndarray) -> tuple[np.ndarray, ...]:
        data = self.data[at : at + STEP + self.length - 1]
        grams = gram_hashes(data, ANCHOR)
        least, width, wanted = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), 1, self.length - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & _PLACE).astype(np.int64)
        free = free[at : at + len(anchor)]
        edge = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (free[1:] != free[:-1]), [True]])
        turn = np.flatnonzero(edge)
        start, stop = turn[:-1], turn[1:]
        start, stop = start[free[start]], stop[free[start]]
        # Anchors have low hashes; mixed again, they spread evenly over ranges and shards.
        return start + at, stop + at, anchor[start] + at, mix(grams[anchor[start]])

    def distinct(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first of each set of equal runs among the chosen ones, and each chosen run's place among these."""
        start, stop = self.start[chosen], self.stop[chosen]
        text = hash_spans(self.data, start, stop + self.length - 1)
        _, first, place = np.unique(text + (self.anchor[chosen] - start).astype(np.uint64), return_index=True, return_inverse=True)
        return first, place


def _shared_anchors(blocks: DataFrame, ranges: int, length: int) -> DataFrame:
    """For each block and range of hashes, which of its anchors more than one document holds."""
    schema = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("n", pa.int64()), ("several", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                keys, several = _distinct_keys(_Passages(row, length))
                where = (keys >> np.uint64(64 - ranges)).astype(np.int64)
                cuts = np.searchsorted(where, np.arange((1 << ranges) + 1))
                parts = [(r, a, b) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                short = (keys >> np.uint64(32 - ranges)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r for r, _, _ in parts], pa.int64()), pa.array([row["block"]] * len(parts), pa.int64()),
                    pa.array([pack_sorted(short[a:b]) for _, a, b in parts], pa.binary()), pa.array([b - a for _, a, b in parts], pa.int64()),
                    pa.array([np.packbits(several[a:b]).tobytes() for _, a, b in parts], pa.binary())], schema=schema)

    def compare(table: pa.Table) -> pa.Table:
        keys = [unpack_sorted(k, n, np.uint32) for k, n in zip(table.column("keys").to_pylist(), table.column("n").to_pylist())]
        several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)) for s, k in zip(table.column("several").to_pylist(), keys)]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        holders = np.bincount(place, 1 + np.concatenate(several), len(distinct))
        shared = np.split(holders[place] > 1, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": table.column("block"), "range": table.column("range"),
                         "n": table.column("n"),
                         "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})

    sent = blocks.mapInArrow(send, "range bigint, block bigint, keys binary, n bigint, several binary")
    return cut_lineage(sent.groupBy("range").applyInArrow(compare, "block bigint, range bigint, n bigint, shared binary"), "shared-anchors")


def _distinct_keys(passages: _Passages) -> tuple[np.ndarray, np.ndarray]:
    """A block's anchor hashes in order, and whether several of its documents hold each."""
    order = np.argsort(passages.key, kind="stable")
    keys, docs = passages.key[order], passages.doc_id[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    if not len(first):
        return keys, np.empty(0, bool)
    return keys[first], np.minimum.reduceat(docs, first) < np.maximum.reduceat(docs, first)


def _chosen_runs(row: dict, shared: pa.Table, length: int) -> tuple[_Passages, np.ndarray]:
    """A block's passages and the runs whose anchors more than one document holds."""
    passages = _Passages(row, length)
    keys, _ = _distinct_keys(passages)
    parts = sorted(shared.select(["range", "n", "shared"]).to_pylist(), key=lambda p: p["range"])
    flags = [np.unpackbits(np.frombuffer(p["shared"], np.uint8), count=p["n"]) for p in parts]
    common = keys[np.concatenate(flags) > 0] if flags else keys[:0]
    return passages, np.flatnonzero(np.isin(passages.key, common))


def _joined(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The given spans of the data, one behind the other."""
    return data[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


_PARTS = {"after": np.uint8, "before": np.uint8, "nearest": np.uint8, "run": np.int32, "low": np.int64, "high": np.int64}
_SENT = "shard bigint, block bigint, n bigint, size bigint, text binary, " + ", ".join(f"{name} binary" for name in _PARTS)


def _anchor_runs(blocks: DataFrame, shared: DataFrame, length: int, shards: int) -> DataFrame:
    """The distinct runs of each block with a shared anchor, packed in one row for each block and shard.

    A run's text has ``before`` bytes ahead of the anchor and ``after`` from there
    on.  Its passages start ``nearest`` to ``before`` bytes ahead of the anchor, in
    documents with ids from ``low`` to ``high``.
    """
    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        passages, chosen = _chosen_runs(row, right, length)
        first, place = passages.distinct(chosen)
        docs = passages.doc_id[chosen]
        low, high = np.full(len(first), np.iinfo(np.int64).max), np.full(len(first), np.iinfo(np.int64).min)
        np.minimum.at(low, place, docs)
        np.maximum.at(high, place, docs)
        chosen = chosen[first]
        start, stop, anchor = passages.start[chosen], passages.stop[chosen], passages.anchor[chosen]
        shard = (passages.key[chosen] >> np.uint64(64 - shards)).astype(np.int64)
        run = np.argsort(shard, kind="stable")
        out = []
        for part in np.split(run, np.flatnonzero(np.diff(shard[run])) + 1) if len(run) else ():
            end = stop[part] + length - 1
            text = _joined(passages.data, start[part], end - start[part])
            fields = {"after": (end - anchor[part]), "before": anchor[part] - start[part], "nearest": anchor[part] - stop[part] + 1,
                      "run": part, "low": low[part], "high": high[part]}
            out.append({"shard": int(shard[part[0]]), "block": row["block"], "n": len(part), "size": len(text), "text": pack_text(text),
                        **{name: pack(fields[name].astype(dtype)) for name, dtype in _PARTS.items()}})
        return pa.Table.from_pylist(out, pa.schema([(name, pa.int64()) for name in ("shard", "block", "n", "size")]
                                                   + [(name, pa.binary()) for name in ("text", *_PARTS)]))

    return (blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send, _SENT).repartition(1 << shards, "shard"))


class _Runs:
    """Arrays of suffixes in order of arrival, on disk once they pass a size.

    The file has no name, belongs to the running task and ends with it; a task
    that is run again starts its own.
    """

    def __init__(self, limit: int) -> None:
        self.limit, self.held, self.size = limit, [], 0
        self.file, self.stored = None, []

    def add(self, part: np.ndarray) -> int:
        """Keep an array; returns its place."""
        self.held.append(part)
        self.size += part.nbytes
        place = len(self.stored) + len(self.held) - 1
        if self.size > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            for kept in self.held:
                self.stored.append((self.file.seek(0, 2), len(kept), kept.dtype))
                self.file.write(kept.tobytes())
            self.held, self.size = [], 0
        return place

    def get(self, place: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """A kept array, or a part of it."""
        if place >= len(self.stored):
            return self.held[place - len(self.stored)][first:last]
        at, n, dtype = self.stored[place]
        self.file.seek(at + first * dtype.itemsize)
        return np.frombuffer(self.file.read(((n if last is None else last) - first) * dtype.itemsize), dtype)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.get(k) for k in range(len(self.stored) + len(self.held)))


class _SuffixQueue:
    """Takes suffixes in order with the byte before each, and gives the longer suffixes back in order.

    Suffixes with equal first bytes keep their order of arrival, so one list for
    each byte is a priority queue; texts that don't reach this far come first.
    ``common`` is each suffix's common prefix with the one ahead of it: one more
    than the least since that byte's last suffix.
    """

    def __init__(self, limit: int) -> None:
        self.runs = _Runs(limit)
        self.places: list[list[tuple[int, int, int]]] = [[] for _ in range(257)]
        self.least = np.full(257, -1, np.int16)  # over all suffixes since each byte's last one; -1: none yet

    def push(self, suffixes: np.ndarray, byte: np.ndarray, goes_on: np.ndarray | None) -> None:
        """Add the suffixes that go on (all by default); ``byte`` is one more than the byte before each, or 0 where its text hasn't begun."""
        common = suffixes["common"].astype(np.int16)
        if goes_on is None:
            order = np.argsort(byte, kind="stable")
        else:
            picked = np.flatnonzero(goes_on)
            order = picked[np.argsort(byte[picked], kind="stable")]
        longer = suffixes[order]
        bytes_ = byte[order]
        first = np.flatnonzero(np.concatenate([[True], bytes_[1:] != bytes_[:-1]])[: len(order)])
        # The least common prefix from just behind the last suffix with the same byte to this one.
        behind = np.concatenate([[0], order[:-1] + 1])[: len(order)]
        behind[first] = 0
        least = _range_minimum(common, behind, order)
        least[first] = np.minimum(least[first], self.least[bytes_[first]])
        longer["common"] = np.where(bytes_ > 0, least + 1, 0)
        whole = int(common.min())
        last = np.concatenate([first[1:] - 1, [len(order) - 1]])[: len(first)]
        self.least = np.minimum(self.least, whole)
        tail = np.minimum.accumulate(common[::-1])[::-1]
        after = order[last] + 1
        self.least[bytes_[first]] = np.where(after < len(common), tail[np.minimum(after, len(common) - 1)], np.iinfo(np.int16).max - 1)
        if len(order):
            place = self.runs.add(longer)
            for value, a, b in zip(bytes_[first].tolist(), first.tolist(), (last + 1).tolist()):
                self.places[value].append((place, a, b))

    def __iter__(self) -> Iterator[np.ndarray]:
        held, size = [], 0
        for places in self.places:
            for place, a, b in places:
                held.append(self.runs.get(place, a, b))
                size += b - a
                if size >= BATCH:
                    yield np.concatenate(held)
                    held, size = [], 0
        if held:
            yield np.concatenate(held)


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from each ``first`` to each ``last`` place, both included."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        step = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), values.dtype)
    for k, table in enumerate(levels):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[first[at]], table[last[at] - (1 << k) + 1])
    return out


_FOUND = {"run": np.int32, "distance": np.uint8, "earliest": np.int64}
_REPEAT = np.dtype([("block", np.int64), *_FOUND.items()])
_SUFFIX = np.dtype([("row", np.int32), ("common", np.uint8)])


class _Shard:
    """The runs of a shard by column, and their texts by place, from the last byte to the first."""

    def __init__(self, batches: Iterator[pa.RecordBatch], length: int, limit: int) -> None:
        rows = _Runs(limit)
        for part in _open_runs(batches, length):
            rows.add(part)
        size = sum(len(part) for part in rows)
        width = 2 * length - ANCHOR
        if size * width > limit:
            self.text = np.memmap(tempfile.TemporaryFile(), np.uint8, "w+", shape=(width, size)) if size else None
        else:
            self.text = np.empty((width, size), np.uint8)
        self.column = {name: np.empty(size, dtype) for name, dtype in (("block", np.int64), *_PARTS.items())}
        at = 0
        for part in rows:
            self.text[:, at : at + len(part)] = part["text"].T
            for name, values in self.column.items():
                values[at : at + len(part)] = part[name]
            at += len(part)

    def suffixes(self) -> Iterator[np.ndarray]:
        """An empty suffix at the end of each text."""
        size = len(self.column["run"])
        for at in range(0, size, BATCH):
            out = np.zeros(min(BATCH, size - at), _SUFFIX)
            out["row"] = np.arange(at, at + len(out))
            yield out


class _Groups:
    """Groups of equal passages in a stream of suffixes, and what follows for their documents."""

    def __init__(self, shard: _Shard, distance: int, length: int, limit: int) -> None:
        self.column, self.distance, self.length, self.limit = shard.column, distance, length, limit
        self.open, self.earliest = _Runs(limit), np.iinfo(np.int64).max

    def _repeats(self, rows: np.ndarray, earliest: np.ndarray | int) -> np.ndarray:
        at = np.flatnonzero(earliest < self.column["high"][rows])
        rows = rows[at]
        is_passage = (self.column["nearest"][rows] <= self.distance) & (self.column["before"][rows] >= self.distance)
        out = np.empty(int(is_passage.sum()), _REPEAT)
        for name in ("block", "run"):
            out[name] = self.column[name][rows[is_passage]]
        out["distance"] = self.distance
        out["earliest"] = earliest[at[is_passage]] if isinstance(earliest, np.ndarray) else earliest
        return out

    def close(self) -> Iterator[np.ndarray]:
        for rows in self.open:
            yield self._repeats(rows, self.earliest)
        self.open, self.earliest = _Runs(self.limit), np.iinfo(np.int64).max

    def add(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        rows = np.ascontiguousarray(suffixes["row"])
        starts = np.flatnonzero(suffixes["common"] < self.length)
        cut = starts[0] if len(starts) else len(rows)
        if cut:
            self._keep(rows[:cut])
        if len(starts):
            yield from self.close()
            whole = rows[cut : starts[-1]]
            if len(whole):
                earliest = np.minimum.reduceat(self.column["low"][whole], starts[:-1] - cut)
                yield self._repeats(whole, np.repeat(earliest, np.diff(starts)))
            self._keep(rows[starts[-1] :])

    def _keep(self, rows: np.ndarray) -> None:
        self.open.add(rows)
        self.earliest = min(self.earliest, int(self.column["low"][rows].min()))


def _induce(shard: _Shard, length: int, limit: int) -> Iterator[np.ndarray]:
    """Repeats among the passages of a shard."""
    stream = shard.suffixes()
    for step in range(2 * length - ANCHOR + 1):
        distance = step - length  # from the anchor to the left
        groups, queue = _Groups(shard, distance, length, limit), _SuffixQueue(limit)
        for suffixes in stream:
            if distance >= 0:
                yield from groups.add(suffixes)
            if distance < length - ANCHOR:
                rows = suffixes["row"]
                byte = shard.text[step][rows].astype(np.uint16) + 1
                if distance < 0:
                    byte[shard.column["after"][rows] < -distance] = 0
                queue.push(suffixes, byte, None if distance < 0 else shard.column["before"][rows] > distance)
        yield from groups.close()
        stream = queue


def _open_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    """The packed runs of each block, with their texts from the last byte to the first."""
    width = 2 * length - ANCHOR
    run = np.dtype([("text", "u1", (width,)), ("block", np.int64), *_PARTS.items()])
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            out = np.zeros(row["n"], run)
            out["block"] = row["block"]
            for name, dtype in _PARTS.items():
                out[name] = unpack(row[name], row["n"], dtype)
            column = np.arange(width)
            is_text = (column >= length - out["after"][:, None].astype(int)) & (column < length + out["before"][:, None].astype(int))
            # Both the bytes and the runs are turned round here, so that they meet in the same order.
            out["text"][::-1][is_text[::-1]] = unpack_text(row["text"], row["size"])[::-1]
            yield out


def _find_repeats(runs: DataFrame, length: int, limit: int) -> DataFrame:
    """(block, n, run, distance, earliest): passages of a block's runs that a document with a smaller id holds too."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            found = np.concatenate(held)
            found = found[np.argsort(found["block"], kind="stable")]
            parts = np.split(found, np.flatnonzero(np.diff(found["block"])) + 1)
            return pa.RecordBatch.from_arrays([
                pa.array([int(p["block"][0]) for p in parts], pa.int64()), pa.array([len(p) for p in parts], pa.int64()),
                *[pa.array([pack(np.ascontiguousarray(p[c])) for p in parts], pa.binary()) for c in _FOUND]], ["block", "n", *_FOUND])

        for found in _induce(_Shard(batches, length, limit), length, limit):
            if len(found):
                held.append(found)
                size += len(found)
            if size >= BATCH * 8:
                yield packed()
                held, size = [], 0
        if held:
            yield packed()

    return cut_lineage(runs.mapInArrow(find, "block bigint, n bigint, run binary, distance binary, earliest binary"), "repeats")


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH,
                   queue_bytes: int = QUEUE_BYTES) -> DataFrame:
    """One row per input row: (doc_id, n_bytes, n_removed, n_spans, kept).

    A byte is removed when a string of ``length`` bytes (``ANCHOR`` to 130) covers
    it that also stands in a document with a smaller id.  Texts are taken as
    UTF-8; strings don't cross documents and are judged on the whole texts.
    ``kept`` holds the other bytes, which may start or end inside a character;
    ``n_spans`` counts the runs of removed bytes.  Null texts count as empty.
    Rows with one and the same id don't remove from each other, and rows
    without an id keep everything and remove nothing.
    """
    blocks = _write_blocks(docs, text, doc_id)
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    ranges = min(31, max(1, (total // RANGE_BYTES).bit_length()))
    shared = _shared_anchors(blocks, ranges, length)
    repeats = _find_repeats(_anchor_runs(blocks, shared, length, ranges), length, queue_bytes)
    return _apply(blocks, shared, repeats, length)


def _apply(blocks: DataFrame, shared: DataFrame, repeats: DataFrame, length: int) -> DataFrame:
    """Remove the found passages from the texts of each block."""
    facts = shared.unionByName(repeats, allowMissingColumns=True)

    def remove(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        is_repeat = pc.is_valid(right.column("run"))
        passages, chosen = _chosen_runs(row, right.filter(pc.invert(is_repeat)), length)
        _, place = passages.distinct(chosen)
        members = chosen[np.argsort(place, kind="stable")]
        sizes = np.bincount(place)
        offset = np.cumsum(sizes) - sizes
        starts = np.zeros(len(passages.data) + 1, np.int32)
        for part in right.filter(is_repeat).select(["n", *_FOUND]).to_pylist():
            n = part["n"]
            run, distance, earliest = (unpack(part[name], n, dtype) for name, dtype in _FOUND.items())
            each = np.repeat(np.arange(n), sizes[run])
            at = members[np.arange(len(each)) - np.repeat(np.cumsum(sizes[run]) - sizes[run] - offset[run], sizes[run])]
            later = passages.doc_id[at] > earliest[each]
            starts[passages.anchor[at[later]] - distance[each[later]]] = 1
        seen = np.cumsum(starts)[:-1]
        gone = seen > np.concatenate([np.zeros(min(length, len(seen)), seen.dtype), seen[:-length]])
        ends = np.cumsum(passages.sizes)
        begin = ends - passages.sizes
        rises = gone.copy()
        rises[1:] &= ~gone[:-1]
        inner = begin[passages.sizes > 0]
        rises[inner] = gone[inner]
        count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[np.concatenate([[0], ends])])
        removed = count(gone)
        offsets = np.concatenate([[0], np.cumsum(passages.sizes - removed)]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(passages.data[~gone])])
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_bytes": pa.array(passages.sizes),
                         "n_removed": pa.array(removed.astype(np.int64)), "n_spans": pa.array(count(rises).astype(np.int64)),
                         "kept": kept})

    return (blocks.groupBy("block").cogroup(facts.groupBy("block"))
            .applyInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
