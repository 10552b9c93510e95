"""Small exact cases for the Gold price and news operators."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import catalog, news
from tidemark.schemas import UNIFIED_SCHEMA
from tidemark.sources.records import unified


def silver(spark, rows):
    """Silver-like rows from (source_type, ticker, source, date, close, headline) tuples."""
    df = spark.createDataFrame(
        rows, "source_type string, ticker string, source string, date string, close double, "
              "headline string")
    df = df.withColumn("external_id", F.concat_ws("|", "ticker", "date", "source"))
    out = unified(df, source=F.col("source"), source_type=F.col("source_type"),
                  external_id=F.col("external_id"), ticker=F.col("ticker"), date=F.col("date"),
                  open=F.col("close"), high=F.col("close"), low=F.col("close"),
                  close=F.col("close"), headline=F.col("headline"),
                  ingested_at=F.lit("2021-05-05T00:00:00"))
    return out.withColumn("date", F.to_date("date"))


# Made up for the tests: a share that jumps about and a coin that stands still for a day.
CLOSES = {("stock_ohlcv", "QLM"): [80.0, 100.0, 90.0, 99.0], ("crypto_ohlcv", "LUM"): [4.0, 5.0, 5.0, 6.0]}


def test_sentiment_labels_at_the_bounds(spark):
    rows = spark.createDataFrame([(0.15,), (-0.15,), (0.1501,), (-0.1501,), (None,)], "s double")
    from tidemark.functions.scalars import sentiment_label
    got = [r[0] for r in rows.select(sentiment_label("s")).collect()]
    assert got == ["neutral", "neutral", "positive", "negative", "neutral"]


def test_sentiment_scores_are_bounded_and_rule_driven(spark):
    from tidemark.operators.sentiment import score_sentiment
    df = spark.createDataFrame(
        [("Strong gains",), ("Not strong gains",), ("Strong gains!!!",), ("plain words only",),
         ("",), ("   ",), (None,), ("STRONG gains",), ("Weak start but strong finish",)],
        "headline string")
    got = [r["sentiment"] for r in score_sentiment(df).collect()]
    base, negated, loud, none, empty, blank, null, caps, but = got
    assert base > 0 and negated < 0 and loud > base and none == 0.0
    assert empty is None and null is None and blank == 0.0
    assert caps > base and but > 0
    assert all(-1 <= s <= 1 for s in got if s is not None)


def test_lead_pairs_use_the_next_news_day(spark):
    daily = spark.createDataFrame(
        [(dt.date(2021, 1, 1), "T", 0.5, 1.0), (dt.date(2021, 1, 5), "T", -0.2, None),
         (dt.date(2021, 1, 9), "T", None, 3.0), (dt.date(2021, 1, 10), "T", 0.1, 4.0)],
        "date date, ticker string, avg_sentiment double, return_pct double")
    pairs = news.sentiment_lead_pairs(daily).orderBy("date").collect()
    assert [(r["date"].day, r["sentiment"], r["next_return"]) for r in pairs] == [(5, -0.2, 3.0)]


def test_sentiment_impact_guards_constant_tone(spark):
    pairs = spark.createDataFrame([("T", 0.5, float(i)) for i in range(4)],
                                  "ticker string, sentiment double, next_return double")
    row = news.sentiment_impact(pairs).first()
    assert (row["pairs"], row["r"], row["slope"], row["strength"]) == (4, 0.0, 0.0, "none")


def test_headline_terms_skip_stop_words_and_short_pieces(spark):
    heads = spark.createDataFrame(
        [("T", "The token's rally: token rally, it's up!"), ("U", "Token RALLY for the fans")],
        "ticker string, headline string")
    got = [(r["term"], r["count"]) for r in news.headline_terms(heads, n=3).collect()]
    assert got == [("rally", 3), ("token", 2), ("fans", 1)]


def test_latest_close_breaks_date_ties_by_greatest_source(spark):
    daily = spark.createDataFrame(
        [(dt.date(2021, 1, 2), "T", "a", 1.0), (dt.date(2021, 1, 2), "T", "b", 2.0),
         (dt.date(2021, 1, 1), "T", "c", 3.0)],
        "date date, ticker string, source string, close double")
    row = catalog.latest_close(daily).first()
    assert (row["source"], row["close"]) == ("b", 2.0)


def test_unified_schema_names_and_types():
    assert [f.name for f in UNIFIED_SCHEMA.fields] == [
        "source", "source_type", "external_id", "ticker", "date", "ts", "interval", "open",
        "high", "low", "close", "volume", "headline", "url", "publisher", "ingested_at"]
    assert {f.dataType.simpleString() for f in UNIFIED_SCHEMA.fields} == {"string", "double",
                                                                          "bigint"}
