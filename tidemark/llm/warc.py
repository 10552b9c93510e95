"""WARC archives: a writer with revisit records and a reader that splits large files.

Each record is a gzip member of its own.  A reading task gets a byte range,
looks for the first gzip magic in it whose member decodes to a WARC header,
and owns every record that starts inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from tidemark.session import cut_lineage, shared_dir

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 16
SPLIT_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
                 "payload_bytes bigint, payload binary")
_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload", pa.binary())])


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it; Hadoop writes local URIs with one slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _clean(value: str) -> str:
    """A header value without line breaks or other control characters."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def encode_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names the first copy."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:record:{_clean(record_id)}>",
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "X-Payload-Length": str(len(payload)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = _clean(url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:record:{_clean(refers_to)}>", "WARC-Profile": PROFILE}
    body = http + (payload if refers_to is None else b"")
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"Content-Length: {len(body)}\r\n\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode("utf-8", "surrogatepass") + body + b"\r\n\r\n") + pack.flush()


def decode_record(data: bytes) -> dict | None:
    """The fields of an uncompressed record, or None if it isn't one or has no valid length."""
    head, found, body = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        return None
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    get = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}.get
    bare = lambda v: v and re.sub("^<(urn:record:)?|>$", "", v)
    kind = get("warc-type", "")
    length, full = get("content-length", "0"), get("x-payload-length", "")
    if not length.isdecimal():
        return None
    body = body[: int(length)]
    payload = body.partition(b"\r\n\r\n")[2] if "application/http" in get("content-type", "") else body
    return {"record_id": bare(get("warc-record-id")), "record_type": kind, "url": get("warc-target-uri"),
            "refers_to": bare(get("warc-refers-to")),
            "payload_digest": (get("warc-payload-digest") or f"sha1:{payload_digest(payload)}").removeprefix("sha1:"),
            "payload_bytes": int(full) if full.isdecimal() else len(payload),
            "payload": None if kind == "revisit" else payload}


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write rows (record_id, url, payload, refers_to) as one archive per task; return (path, bytes, records).

    File names are new for every attempt, and only the files of tasks that
    succeeded are in the returned list, so a task that runs twice adds nothing.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        store.create_dir(root, recursive=True)
        path, size, count = f"part-{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(f"{root}/{path}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    size += out.write(encode_record(row["record_id"] or "", row["url"], row["payload"] or b"",
                                                    row["refers_to"], date))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "bytes": [size], "records": [count]})

    return cut_lineage(records.select("record_id", "url", "payload", "refers_to")
                       .mapInArrow(write, "path string, bytes bigint, records bigint"), "warc-files")


class _Window:
    """Bytes of a file from some offset on, read block by block."""

    def __init__(self, source, at: int) -> None:
        self.source, self.at, self.data = source, at, b""

    def more(self) -> bool:
        self.source.seek(self.at + len(self.data))
        block = self.source.read(BLOCK)
        self.data += block
        return bool(block)

    def skip(self, n: int) -> None:
        self.data = self.data[n:]
        self.at += n


def _member(window: _Window) -> tuple[bytes, int] | None:
    """The content and length of the gzip member at the window's start, if it holds a WARC record."""
    unpack, parts, used, checked = zlib.decompressobj(31), [], 0, False
    while True:
        if used == len(window.data) and not window.more():
            return None
        try:
            parts.append(unpack.decompress(window.data[used:]))
        except zlib.error:
            return None
        used = len(window.data) - len(unpack.unused_data)
        if not checked:
            head = b"".join(parts)[:7]
            if head != b"WARC/1."[: len(head)]:
                return None
            checked = len(head) == 7
        if unpack.eof:
            return (b"".join(parts), used) if checked else None


def read_range(source, start: int, end: int) -> Iterator[dict]:
    """Every record whose gzip member starts in [start, end)."""
    window = _Window(source, start)
    while window.at < end:
        found = window.data.find(MAGIC)
        if found < 0:
            window.skip(max(0, len(window.data) - len(MAGIC) + 1))
            if not window.more():
                return
            continue
        window.skip(found)
        if window.at >= end:
            return
        member = _member(window)
        if member is None:  # chance bytes inside another member
            window.skip(1)
            continue
        record = decode_record(member[0])
        if record:
            yield record
        window.skip(member[1])


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in ``files`` (path, bytes), with tasks of ``split_bytes`` each.

    Works for any gzip-compressed WARC file with one member per record.  Bytes
    that belong to no valid record are passed over.
    """
    ranges = files.filter("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open_store(row["path"])
                held, size = [], 0
                with store.open_input_file(path) as source:
                    for record in read_range(source, row["start"], row["start"] + split_bytes):
                        held.append(record)
                        size += len(record["payload"] or b"")
                        if size > BATCH_BYTES or len(held) == 1000:
                            yield pa.RecordBatch.from_pylist(held, _ARROW)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, _ARROW)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                  min_revisit_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write every page as a WARC record and return (path, bytes, records) of the archives.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id holds the payload and the others revisit it.  A null
    page counts as empty.  Rows that repeat that smallest id are full records
    too, and so are rows without an id.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    shared = (rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    marked = rows.join(shared, "digest", "left").select(
        F.col("id").cast("string").alias("record_id"), "url", "payload",
        F.when(F.col("id") > F.col("first"), F.col("first").cast("string")).alias("refers_to"))
    return write_archives(marked, folder or shared_dir(pages.sparkSession, "warc"))
