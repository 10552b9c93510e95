"""What the lake's jobs shuffle and write on the way: no hash before the last step, no copy that nothing needs."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib

from tests.test_dedup_and_silver import bronze_rows, news_row
from tidemark.plans import gold
from tidemark.sources import lake

STAMP = "2025-03-31T00:00:00"


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def copies(spark, name: str) -> set[str]:
    return set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/{name}-*"))


def test_landed_files_can_be_compressed(spark, scratch):
    rows = bronze_rows(spark, [news_row("a", "one"), news_row("b", "two")])
    lake.write_bronze(rows, scratch, "crypto_news", "2025-01-06", gzipped=True)
    assert all(f.endswith(".json.gz") for f in glob.glob(f"{scratch}/bronze/crypto_news/2025-01-06/part-*"))
    assert sorted(r["headline"] for r in lake.read_bronze(spark, scratch).collect()) == ["one", "two"]


def test_a_contract_is_checked_in_one_pass(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(day, "A", 1.0), (day, "A", None), (None, "B", 1e9), (None, "B", 2.0), (day, None, 3.0)],
                                 "date date, ticker string, return_pct double")
    found = gold.check_contract(rows, "daily_returns")
    assert [tuple(r) for r in found.collect()] == [("daily_returns", 5, 2, 4, 1)]
    assert [tuple(r) for r in gold.check_contract(rows.limit(0), "daily_returns").collect()] == [("daily_returns", 0, 0, 0, 0)]
    assert "Join" not in optimized(found)
