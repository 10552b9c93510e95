"""Lake round trips, the Gold refresh, streaming Silver, run metrics, and plan shapes."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import metrics
from tidemark.plans import gold
from tidemark.sources import lake
from tidemark.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd_bronze(spark):
    return read_table(spark, data_dir("odd"), "bronze_records")


def test_bronze_lands_one_json_line_per_record_and_reruns_replace(spark, scratch, odd_bronze):
    ten = odd_bronze.filter(F.col("feed") == "stocks").limit(10).drop("feed", "ingest_date").cache()
    assert lake.write_bronze(ten, scratch, "stocks", "2026-07-30") == 10
    folder = lake.bronze_path(scratch, "stocks", "2026-07-30")
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{folder}/*.json"))
    assert len(text.splitlines()) == 10
    assert lake.write_bronze(ten.limit(4), scratch, "stocks", "2026-07-30") == 4
    back = lake.read_bronze(spark, scratch)
    assert back.count() == 4 and {r["feed"] for r in back.collect()} == {"stocks"}
    with pytest.raises(ValueError):
        lake.read_bronze(spark, scratch, "1999-01-01")


def test_contract_check_counts_each_violation(spark):
    daily = spark.createDataFrame(
        [(dt.date(2021, 1, 1), "T", "s", 1.0, 1.0, 1.0, 1.0, None),
         (dt.date(2021, 1, 1), "T", "s", 1.0, 1.0, 1.0, 2.0, None),
         (dt.date(2021, 1, 2), None, "s", 1.0, 1.0, 1.0, None, None),
         (dt.date(2021, 1, 3), "T", "s", 1e12, 1.0, 1.0, 1.0, None)],
        "date date, ticker string, source string, open double, high double, low double, "
        "close double, volume bigint")
    row = gold.check_contract(daily, "daily_prices").first()
    assert (row["rows"], row["duplicate_keys"], row["null_violations"], row["overflows"]) == (4, 1, 1, 1)


def test_layer_metrics_use_the_latest_push(spark):
    def t(h: int) -> dt.datetime:
        return dt.datetime(2025, 1, 1, h)
    m = spark.createDataFrame(
        [(1, "bronze", "bronze_rows_total", "source=stocks", 10.0, t(1)),
         (2, "bronze", "bronze_rows_total", "source=stocks", 12.0, t(2)),
         (2, "bronze", "bronze_rows_total", "source=news_rss", None, t(2)),
         (3, "bronze", "bronze_duration_seconds", "source=stocks", 5.0, t(2)),
         (3, "silver", "silver_rows_out", "", 9.0, t(3)),
         (3, "silver", "silver_exact_duplicates", "", 1.0, t(3)),
         (3, "silver", "layer_duration_seconds", "layer=silver", 30.0, t(3)),
         (4, "gold", "gold_rows", "table=daily_prices", 7.0, t(4))],
        "run_id long, job string, metric string, labels string, value double, pushed_at timestamp")
    got = {(r["layer"], r["item"], r["measure"]): r["value"] for r in metrics.layer_metrics(m).collect()}
    assert got == {("bronze", "stocks", "rows"): 12.0, ("bronze", "stocks", "seconds"): 5.0,
                   ("bronze", "total", "rows"): 12.0, ("bronze", "total", "seconds"): 5.0,
                   ("silver", None, "rows_out"): 9.0, ("silver", None, "duplicates"): 1.0,
                   ("silver", "total", "rows"): 9.0, ("silver", "total", "seconds"): 30.0,
                   ("gold", "daily_prices", "rows"): 7.0, ("gold", "total", "rows"): 7.0}


def test_lake_inventory_rolls_up(spark):
    files = spark.createDataFrame(
        [("bronze/stocks/2025-01-06/a.json", 10), ("bronze/stocks/2025-01-06/b.json", 0),
         ("silver/source_type=news/partition_date=2025-01-06/c.parquet", 5),
         ("scratch/x.tmp", 3), ("bronze/stocks/2025-01-06/deep/d.json", 1)],
        "path string, bytes long")
    got = {(r["layer"], r["group"], r["ingest_date"]): (r["files"], r["bytes"])
           for r in lake.lake_inventory(files).collect()}
    assert got == {("bronze", "stocks", "2025-01-06"): (2, 10), ("bronze", "stocks", None): (2, 10),
                   ("bronze", None, None): (2, 10), ("silver", "news", "2025-01-06"): (1, 5),
                   ("silver", "news", None): (1, 5), ("silver", None, None): (1, 5),
                   (None, None, None): (3, 15)}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preview_keeps_broken_lines_as_text(spark, scratch):
    folder = os.path.join(scratch, "bronze", "stocks", "2025-01-06")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as f:
        f.write('{"source": "s1", "ticker": "AAA", "close": 1.5}\n\n')
        # A truncated record, made up for this test.
        f.write('{"source": "s2", "ticker": "BB\n')
        f.write('{"source": "s3", "ticker": "CCC", "close": 2.0}\n')
    rows = lake.preview_records(spark, folder, 2).collect()
    assert [(r["line"], r["ticker"], r["_raw"]) for r in rows] == [
        (1, "AAA", None), (2, None, '{"source": "s2", "ticker": "BB')]
    assert len(lake.preview_records(spark, folder, 1000).collect()) == 3
