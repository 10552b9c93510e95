"""Trading days that a ticker's daily prices lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.operators.prices import PRICES_CTES

EXCHANGE_SOURCES = "_(stock|etf)$"


def find_price_gaps(daily: DataFrame) -> DataFrame:
    """(ticker, first_missing, last_missing, missing_days) for each run of trading days without a price.

    A coin trades on every calendar day.  Exchanges trade on the dates for which
    at least half of their tickers have a price, of those whose span from first
    to last price includes the date; so holidays and stray weekend rows are no
    gaps.  Rows without a ticker are left out.

    Trading days are numbered once, and a gap shows as a jump of that number
    between two rows of a ticker.  No list of tickers by days is built.
    """
    days = (daily.filter(F.col("ticker").isNotNull()).groupBy("ticker", "date")
            .agg(F.max(F.col("source").rlike(EXCHANGE_SOURCES)).alias("listed")))
    spans = days.groupBy("ticker").agg(F.max("listed").alias("listed"), F.min("date").alias("first"), F.max("date").alias("last"))
    rows = days.drop("listed").join(spans, "ticker")

    stocks = spans.filter("listed")
    changes = (stocks.select(F.col("first").alias("date"), F.lit(1).alias("change"), F.lit(0).alias("held"))
               .unionByName(stocks.select(F.date_add("last", 1).alias("date"), F.lit(-1).alias("change"), F.lit(0).alias("held")))
               .unionByName(rows.filter("listed").select("date", F.lit(0).alias("change"), F.lit(1).alias("held")))
               .groupBy("date").agg(F.sum("change").alias("change"), F.sum("held").alias("held")))
    # One row per calendar date is left, so these two windows stay small whatever the number of tickers.
    in_order = Window.orderBy("date")
    calendar = (changes.withColumn("open", (F.col("held") > 0) & (2 * F.col("held") >= F.sum("change").over(in_order)))
                .select("date", "open", F.sum(F.col("open").cast("int")).over(in_order).alias("day")))

    by_ticker = Window.partitionBy("ticker").orderBy("date")

    def jumps(numbered: DataFrame) -> DataFrame:
        """Rows (ticker, date, before, day, open) behind which trading days are missing."""
        return (numbered.withColumns({"before": F.lag("day").over(by_ticker), "after": F.lag("date").over(by_ticker)})
                .withColumn("upto", F.col("day") - F.col("open").cast("int")).filter("upto > before"))

    coins = jumps(rows.filter("not listed").select("ticker", "date", F.lit(True).alias("open"), F.unix_date("date").alias("day")))
    # A stray row outside trading days doesn't end a gap, but it may begin or end the span.
    listed = jumps(rows.filter("listed").join(calendar, "date").filter("open or date = first or date = last"))
    dates = calendar.filter("open").select("day", "date")
    return (coins.select("ticker", F.date_add("after", 1).alias("first_missing"), F.date_sub("date", 1).alias("last_missing"),
                         (F.col("upto") - F.col("before")).cast("long").alias("missing_days"))
            .unionByName(listed.select("ticker", (F.col("before") + 1).alias("from"), "upto", (F.col("upto") - F.col("before")).alias("missing_days"))
                         .join(dates.toDF("from", "first_missing"), "from").join(dates.toDF("upto", "last_missing"), "upto")
                         .select("ticker", "first_missing", "last_missing", "missing_days")))


# DuckDB form: every ticker meets every trading day of its span, and runs are numbered by islands.
PRICE_GAPS_SQL = f"""WITH {PRICES_CTES},
held AS (SELECT DISTINCT ticker, CAST(date AS DATE) AS date FROM daily_prices WHERE ticker IS NOT NULL),
spans AS (
  SELECT ticker, bool_or(regexp_matches(source, '_(stock|etf)$')) AS listed,
         min(CAST(date AS DATE)) AS lo, max(CAST(date AS DATE)) AS hi
  FROM daily_prices WHERE ticker IS NOT NULL GROUP BY ticker),
days AS (SELECT CAST(unnest(range(min(lo), max(hi) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM spans),
exchange_days AS (
  SELECT d.date FROM days d JOIN spans s ON s.listed AND d.date BETWEEN s.lo AND s.hi
  LEFT JOIN held h ON h.ticker = s.ticker AND h.date = d.date
  GROUP BY d.date HAVING 2 * count(h.ticker) >= count(*)),
expected AS (
  SELECT s.ticker, d.date FROM spans s JOIN days d ON NOT s.listed AND d.date BETWEEN s.lo AND s.hi
  UNION ALL
  SELECT s.ticker, d.date FROM spans s JOIN exchange_days d ON s.listed AND d.date BETWEEN s.lo AND s.hi),
islands AS (
  SELECT e.ticker, e.date, h.ticker IS NULL AS missing,
         count(h.ticker) OVER (PARTITION BY e.ticker ORDER BY e.date) AS island
  FROM expected e LEFT JOIN held h ON h.ticker = e.ticker AND h.date = e.date)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days
FROM islands WHERE missing GROUP BY ticker, island"""
