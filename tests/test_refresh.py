"""The whole way from raw inputs to Gold, and queries that build on returns, volume and tone."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pytest

from tests.conftest import data_dir, rows_of
from tidemark.operators import metrics, news, sentiment
from tidemark.plans import jobs, refresh
from tidemark.sources import lake
from tidemark.sources.tables import read_table

STAMP = "2025-03-31T00:00:00"


def test_full_refresh_counts_every_layer_and_repeats_itself(spark, scratch):
    inputs = {name: read_table(spark, data_dir("sf0.001"), name) for name in refresh.INPUTS}
    run = lambda **more: refresh.full_refresh(spark, inputs, scratch, "2025-03-31", STAMP, **more)
    found = run()
    value = {(r["metric"], r["labels"]): r["value"] for r in found.collect()}
    landed = sum(v for (metric, _), v in value.items() if metric == "bronze_rows_total")
    assert landed == value["silver_rows_in", ""] == lake.read_bronze(spark, scratch).count() > 0
    assert landed == sum(value[f"silver_{c}", ""] for c in ("exact_duplicates", "near_duplicates", "invalid_rows", "rows_out"))
    assert lake.read_silver(spark, scratch).count() == value["silver_rows_out", ""]
    assert spark.read.parquet(lake.gold_path(scratch, "daily_prices")).count() == value["gold_rows", "table=daily_prices"]
    stored = metrics.layer_metrics(spark.read.parquet(refresh.metrics_path(scratch)))
    shown = {(r["layer"], r["item"], r["measure"]): r["value"] for r in stored.collect()}
    assert shown["bronze", "total", "rows"] == landed and shown["silver", "total", "seconds"] > 0

    def broken(metrics_, root):
        raise OSError("no space")

    assert rows_of(run(store=broken)) == rows_of(found)
    assert lake.read_bronze(spark, scratch).count() == landed


def test_full_refresh_without_inputs_gives_zeros(spark, scratch):
    inputs = {name: read_table(spark, data_dir("sf0.001"), name).limit(0) for name in refresh.INPUTS}
    found = refresh.full_refresh(spark, inputs, scratch, "2025-03-31", STAMP).collect()
    assert len(found) == 20 and all(r["value"] == 0 for r in found)


def test_ingested_records_are_landed_and_replaced(spark, scratch):
    records = jobs.ingest_news_feeds(spark, data_dir("sf0.001"))
    refresh.land(records, scratch, "news_rss", "2025-03-31")
    again = refresh.land(records, scratch, "news_rss", "2025-03-31")
    assert rows_of(again) == rows_of(records)
    assert os.listdir(os.path.join(scratch, "bronze", "news_rss")) == ["2025-03-31"]


def test_a_filter_on_tone_does_not_score_again(spark):
    rows = spark.createDataFrame([("not a good day, but a great win",), ("crash",), ("",), (None,)], "headline string")
    scored = sentiment.score_sentiment(rows)
    assert [r["headline"] for r in scored.filter("sentiment < 0").collect()] == ["crash"]
    plan = news.filter_headlines(jobs.headlines_table(spark, data_dir("sf0.001")), tone="positive")
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("split(") <= 2
