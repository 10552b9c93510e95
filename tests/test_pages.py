"""Dashboard bundles and Gold table paging over the small test tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import gold, jobs, pages
from tidemark.sources import lake
from tests.conftest import data_dir

ROOT_SCALE = "sf0.001"


def sections(df) -> dict[str, list[dict]]:
    out: dict[str, list[dict]] = {}
    for r in df.collect():
        out.setdefault(r["section"], []).append(json.loads(r["record"]))
    return out


def test_compare_bundle_has_every_section(spark):
    root = data_dir(ROOT_SCALE)
    names = jobs.default_compare_tickers(spark, root)
    got = sections(jobs.compare_tickers(spark, root, names))
    assert set(got) >= {"metrics", "recent_returns", "terms", "correlations", "bubbles", "radar"}
    assert [m["ticker"] for m in sorted(got["metrics"], key=lambda m: m["position"])] == names
    assert len(got["correlations"]) == len(names) ** 2
    assert all(0.0 <= v <= 1.0 for r in got["radar"] for k, v in r.items() if k.endswith("_score"))


def test_compare_needs_two_to_six_tickers():
    with pytest.raises(ValueError):
        pages.validate_compare_tickers(["krx"])
    with pytest.raises(ValueError):
        pages.validate_compare_tickers([f"T{i}" for i in range(7)])
    assert pages.validate_compare_tickers([" krx", "KRX", "abc"]) == ["KRX", "ABC"]


def test_symbol_bundle_is_about_one_ticker(spark):
    root = data_dir(ROOT_SCALE)
    ticker = jobs.default_compare_tickers(spark, root, 1)[0]
    got = sections(jobs.symbol_detail(spark, root, ticker))
    assert "bars" in got and "stats" in got
    assert {r["ticker"] for rows in got.values() for r in rows if "ticker" in r} == {ticker}


def test_table_page_filters_orders_and_counts(spark):
    table = jobs.daily_prices(spark, data_dir(ROOT_SCALE))
    everything = table.filter(F.col("ticker").cast("string").ilike("%K%")).count()
    page = gold.table_page(table, "daily_prices", limit=5, offset=2, column="ticker", text="K").collect()
    assert len(page) == min(5, max(0, everything - 2))
    assert {r["filtered_total"] for r in page} == {everything}
    dates = [r["date"] for r in page]
    assert dates == sorted(dates, reverse=True)
    unknown = gold.table_page(table, "daily_prices", column="nope", text="x", start="31/12/2020")
    assert unknown.first()["filtered_total"] == table.count()
    with pytest.raises(ValueError):
        gold.table_page(table, "not_a_table")


def test_pages_by_position_join_without_gaps(spark):
    days = [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = [(days[i % 3], [None, "A", "B"][i % 5 % 3], i % 2 * 0.5 if i % 4 else None) for i in range(40)]  # many are equal
    table = spark.createDataFrame(rows + [rows[1]] * 9, "date date, ticker string, return_pct double").repartition(3)
    expected = [tuple(r) for r in table.orderBy(*gold.page_order(table, "daily_returns")).collect()]
    walked, last = [], None
    while page := gold.table_page_after(table, "daily_returns", last, limit=7).collect():
        walked += page
        last = page[-1]
    assert [tuple(r)[:-1] for r in walked] == expected
    assert len(set(walked)) == len(expected)


def test_late_pages_skip_files_by_their_statistics(spark, scratch):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(i % 50), f"T{i:04}", 1.0) for i in range(2000)]
    lake.write_gold(spark.createDataFrame(rows, "date date, ticker string, return_pct double"), "daily_returns", scratch, "2024-03-01")
    table = spark.read.parquet(lake.gold_path(scratch, "daily_returns"))
    after = table.orderBy(*gold.page_order(table, "daily_returns")).withColumn("copy", F.lit(1)).tail(3)[0]
    late = gold.table_page_after(table, "daily_returns", after)
    assert late.count() == 2
    assert "LessThanOrEqual(date,2024-01-01)" in late._jdf.queryExecution().executedPlan().toString()
