"""Secret scan: candidates from patterns, judged by how widely each one is copied.

A credential that appears under one owner looks live.  One that many owners
or repositories share is an example out of documentation.  Every candidate is
hashed, and the hashes are counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.session import cut_lineage

# Kind, pattern, group that holds the value, least length of that value.
BASE_PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
MORE_PATTERNS = (
    # Up to the END line; a key that is cut off ends where the next one begins or the text ends.
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\S]*?"
                               r"(?:-----END [A-Z ]*PRIVATE KEY-----|(?=-----BEGIN )|\Z)"), 0, 40),
    ("bearer", re.compile(r"[Bb]earer\x20+([A-Za-z0-9._~+/=-]+)"), 1, 20),
    ("url_login", re.compile(r"[a-z][a-z0-9+.-]{1,15}://[^\s:/@]{1,64}:([^\s:/@]+)@"), 1, 6),
)

_SPAN = "struct<kind:string,start:bigint,end:bigint,hash:string>"
_SCHEMA = f"doc_id bigint, owner string, repository string, spans array<{_SPAN}>"


def find_spans(text: str, patterns: tuple = BASE_PATTERNS) -> list[dict]:
    """Leftmost non-overlapping matches of each pattern, by start and then in pattern order.

    Starts and ends count code points.  A match whose value is too short is
    dropped, and the search goes on behind it.
    """
    found = []
    for order, (kind, pattern, group, least) in enumerate(patterns):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                value = m[group].encode("utf-8", "surrogatepass")
                found.append((m.start(), order, {"kind": kind, "start": m.start(), "end": m.end(),
                                                 "hash": hashlib.sha256(value).hexdigest()}))
    return [span for _, _, span in sorted(found, key=lambda x: x[:2])]


def find_candidates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", owner: str = "source",
                    repository: str | None = None) -> DataFrame:
    """Every row with the spans of its whole text that match a pattern; a null text has none."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(t or "", BASE_PATTERNS + MORE_PATTERNS) for t in batch.column(3).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                       ("hash", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, kind)],
                                             ["doc_id", "owner", "repository", "spans"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(owner).cast("string").alias("owner"),
                       (F.lit(None) if repository is None else F.col(repository)).cast("string").alias("repository"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, _SCHEMA)


def count_owners(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each candidate hash, over the whole corpus.

    Copies are reduced to distinct (hash, owner, repository) before anything
    meets on the hash alone, so that a much-copied example stays spread out.
    """
    seen = candidates.select("owner", "repository", F.explode("spans.hash").alias("hash")).distinct()
    return seen.groupBy("hash").agg(F.count_distinct("owner").alias("owners"),
                                    F.count("repository").alias("repositories"))


def scan_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", owner: str = "source",
                 repository: str | None = None, max_owners: int = 1, max_repositories: int = 2) -> DataFrame:
    """One row per input row: its spans, each with owner counts and whether it looks live.

    A candidate looks live when at most ``max_owners`` owners and
    ``max_repositories`` repositories hold it.  Without a column of repositories
    only owners count, however many documents of theirs hold it.  Null owners
    and repositories count as none.
    Rows without candidates, empty and null texts get an empty array, and
    repeated rows stay repeated.
    """
    rows = cut_lineage(find_candidates(docs, text, doc_id, owner, repository)
                       .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    span = F.col("span")
    judged = (rows.select("row", F.posexplode("spans").alias("at", "span"))
              .join(count_owners(rows).withColumnRenamed("hash", "found"), span.getField("hash") == F.col("found"))
              .select("row", F.struct("at", span.getField("kind").alias("kind"), span.getField("start").alias("start"),
                                      span.getField("end").alias("end"), span.getField("hash").alias("hash"),
                                      "owners", "repositories",
                                      ((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
                                      .alias("live")).alias("span"))
              .groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("judged")))
    none = judged.schema["judged"].dataType
    return (rows.drop("spans").join(judged, "row", "left").drop("row")
            .withColumn("spans", F.coalesce("judged", F.array().cast(none))).drop("judged"))
