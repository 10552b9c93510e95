"""Values of the tone queries under a small lexicon table, price gaps, and returns around news."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tidemark.operators import  gaps, lexicon, news

GOOD = round(2 / math.sqrt(19), 4)  # the score of a headline with one word of valence 2
DAY = [dt.date(2019, 3, d) for d in range(11, 20)]


def test_impact_of_tone_on_a_line(spark):
    pairs = spark.createDataFrame([("QLM", x, 1 + 2 * x) for x in (0.0, 1.0, 2.0)] + [("LUM", 0.0, 0.0)],
                                  "ticker string, sentiment double, next_return double")
    (row,) = news.sentiment_impact(pairs).collect()
    assert (row["ticker"], row["pairs"], row["mean_return"], row["strength"]) == ("QLM", 3, 3.0, "moderate")
    assert (row["r"], row["slope"]) == (pytest.approx(1), pytest.approx(2))


def test_gaps_skip_holidays_and_stray_rows(spark):
    # Days 2 and 3 are a weekend: only C has a stray row there.  B lacks days 4 and 5, C days 1 and 4.
    held = {"A": [0, 1, 4, 5, 6], "B": [0, 1, 6], "C": [0, 2, 5, 6], "D": [0, 1, 4, 5, 6], "coin": [0, 3, 4]}
    rows = [(DAY[d], t, "cdd_stock" if t != "coin" else "live") for t, days in held.items() for d in days for _ in range(2)]
    daily = spark.createDataFrame([*rows, (DAY[8], None, "cdd_stock")], "date date, ticker string, source string")
    got = {(r["ticker"], r["first_missing"], r["last_missing"], r["missing_days"]) for r in gaps.find_price_gaps(daily).collect()}
    assert got == {("B", DAY[4], DAY[5], 2), ("C", DAY[1], DAY[4], 2), ("coin", DAY[1], DAY[2], 2)}
    assert gaps.find_price_gaps(daily.limit(0)).count() == 0
