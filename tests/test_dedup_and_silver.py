"""Hashing, exact and near-duplicate removal, and the Silver job's per-date semantics."""

from __future__ import annotations

import random
from itertools import combinations

from tidemark.operators import quality
from tidemark.schemas import BRONZE_SCHEMA


def bronze_rows(spark, rows):
    """Bronze rows from dicts; unspecified fields are null."""
    names = [f.name for f in BRONZE_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], BRONZE_SCHEMA)


def news_row(ext, headline, date="2024-01-01", ingest="2025-01-06", ticker="KRX", at="t1"):
    return {"feed": "crypto_news", "ingest_date": ingest, "source": "cdd_krx",
            "source_type": "crypto_news", "external_id": ext, "ticker": ticker, "date": date,
            "headline": headline, "ingested_at": at}


def test_hash_is_deterministic_and_sensitive(spark):
    base = {"source": "s", "external_id": "e", "ingested_at": "t"}
    rows = [base, dict(base), {**base, "source": "x"}, {**base, "external_id": "x"},
            {**base, "ingested_at": "x"}, {"source": None, "external_id": "e", "ingested_at": "t"}]
    got = [r["dedup_hash"] for r in quality.record_hash(bronze_rows(spark, rows)).collect()]
    assert all(len(h) == 64 and h == h.lower() for h in got)
    assert got[0] == got[1] and len(set(got[1:])) == 5


def shingle_sets(spark, sets):
    return spark.createDataFrame([(k, sorted(str(x) for x in v)) for k, v in sets.items()],
                                 "external_id string, shingles array<string>")


def brute_pairs(sets, threshold=0.8):
    out = {}
    for a, b in combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if sa and sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= threshold:
                out[(a, b)] = round(j, 9)
    return out


def spark_xxhash64(i: int, text: str) -> int:
    """Spark's ``xxhash64(i, text)``: the int hashed with seed 42, that hash seeding the text."""
    import struct

    import xxhash
    seed = xxhash.xxh64_intdigest(struct.pack("<i", i), seed=42)
    value = xxhash.xxh64_intdigest(text.encode("utf-8"), seed=seed)
    return value - (1 << 64) if value >= 1 << 63 else value
