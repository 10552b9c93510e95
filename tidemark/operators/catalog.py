"""Symbol catalogue, coverage and warehouse summaries over the Gold price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.scalars import asset_kind
from tidemark.operators.prices import INTRADAY_PRICES_CTE, PRICES_CTES
from tidemark.session import allow_group_limit


def _ranked_top(df: DataFrame, order: list, n: int, cols: list[str]) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order`` with a rank from 1 (a global top-k)."""
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so ranking them in one window is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def latest_close(prices: DataFrame) -> DataFrame:
    """Per ticker: date, source and close of its latest bar; ties to the greatest source."""
    latest = F.max_by(F.struct("date", "source", "close"), F.struct("date", "source"))
    return (prices.groupBy("ticker").agg(latest.alias("_l"))
            .select("ticker", "_l.date", "_l.source", "_l.close"))


def list_symbols(prices: DataFrame, news_volume: DataFrame) -> DataFrame:
    """Per (ticker, source): bar count, first and last date, latest close, the ticker's news total."""
    spans = (prices.groupBy("ticker", "source")
             .agg(F.count(F.lit(1)).alias("price_rows"), F.min("date").alias("first_date"),
                  F.max("date").alias("last_date"), F.max_by("close", "date").alias("latest_close")))
    news = news_volume.groupBy("ticker").agg(F.sum("headline_count").alias("news_rows"))
    return (spans.join(news, "ticker", "left")
            .select("ticker", "source", "price_rows", "first_date", "last_date", "latest_close",
                    F.coalesce("news_rows", F.lit(0)).cast("bigint").alias("news_rows")))


def merge_symbol_sources(symbols: DataFrame) -> DataFrame:
    """The catalogue folded to one row per ticker, with the asset kind of its first source."""
    first = F.min_by(F.struct("source", "latest_close"), "source")
    merged = (symbols.groupBy("ticker")
              .agg(F.sum("price_rows").alias("price_rows"), F.max("news_rows").alias("news_rows"),
                   F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                   first.alias("_f")))
    return merged.select("ticker", F.col("_f.source").alias("source"),
                         asset_kind("_f.source").alias("kind"),
                         F.col("price_rows").cast("bigint").alias("price_rows"),
                         F.col("news_rows").cast("bigint").alias("news_rows"),
                         "first_date", "last_date", F.col("_f.latest_close").alias("latest_close"))


def search_symbols(merged: DataFrame, text: str, n: int = 60) -> DataFrame:
    """First ``n`` tickers containing the trimmed, upper-cased text, with the total match count."""
    needle = text.strip().upper()
    matches = merged.filter(F.contains("ticker", F.lit(needle))).select("ticker")
    total = matches.agg(F.count(F.lit(1)).alias("match_count"))
    return matches.orderBy("ticker").limit(n).crossJoin(F.broadcast(total))


def most_newsworthy(merged: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` tickers with most headlines, ties by ticker."""
    return _ranked_top(merged, [F.desc("news_rows"), F.asc("ticker")], n, ["ticker", "news_rows"])


def best_covered_tickers(prices: DataFrame, n: int) -> DataFrame:
    """The ``n`` tickers with most daily bars over all sources, ties by ticker."""
    counts = (prices.filter(F.col("ticker").isNotNull()).groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("price_rows")))
    return _ranked_top(counts, [F.desc("price_rows"), F.asc("ticker")], n, ["ticker", "price_rows"])


def warehouse_overview(prices: DataFrame) -> DataFrame:
    """Distinct tickers and dates, first and last date, in one row."""
    return prices.agg(F.count_distinct("ticker").alias("tickers"),
                      F.count_distinct("date").alias("dates"),
                      F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def source_mix(prices: DataFrame, n: int = 12) -> DataFrame:
    """Bars and tickers of the ``n`` largest sources, with each one's share among them."""
    per = (prices.groupBy("source")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers")))
    top = per.orderBy(F.desc("rows"), F.asc("source")).limit(n)
    return top.select("source", "rows", "tickers",
                      (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


CHART_INTERVALS = ["1m", "5m", "15m", "1h"]


def available_intervals(intraday: DataFrame) -> DataFrame:
    """Per ticker with bars: the intervals among 1m, 5m, 15m, 1h with more than one bar."""
    counts = intraday.groupBy("ticker").agg(
        *[F.count_if(F.col("interval") == i).alias(f"_n{k}") for k, i in enumerate(CHART_INTERVALS)])
    listed = F.array_compact(F.array(*[F.when(F.col(f"_n{k}") > 1, F.lit(i))
                                       for k, i in enumerate(CHART_INTERVALS)]))
    return counts.select("ticker", listed.alias("intervals"))


def symbol_stats(prices: DataFrame, headlines: DataFrame, tickers: list[str] | None = None,
                 bars: int = 8000, headline_cap: int = 200) -> DataFrame:
    """Per ticker: last close, total return, span and sources of its newest bars, and tone.

    Over the newest ``bars`` bars (all sources mixed) and newest
    ``headline_cap`` headlines of each ticker.
    """
    allow_group_limit(prices.sparkSession, bars)
    if tickers is not None:
        names = [t.upper() for t in tickers]
        prices = prices.filter(F.col("ticker").isin(names))
        headlines = headlines.filter(F.col("ticker").isin(names))
    w = Window.partitionBy("ticker").orderBy(F.desc("date"), F.asc("source"))
    taken = prices.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= bars)
    first_close = F.max_by("close", "_rank")
    last_close = F.min_by("close", "_rank")
    bar_stats = (taken.groupBy("ticker")
                 .agg(last_close.alias("last_close"), first_close.alias("_first"),
                      F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"),
                      F.max("date").alias("last_date"),
                      F.array_sort(F.collect_set("source")).alias("sources")))
    hw = Window.partitionBy("ticker").orderBy(F.desc("date"), F.asc("headline"))
    head_stats = (headlines.withColumn("_rank", F.row_number().over(hw))
                  .filter(F.col("_rank") <= headline_cap)
                  .groupBy("ticker")
                  .agg(F.count(F.lit(1)).alias("headlines"),
                       F.avg("sentiment").alias("avg_sentiment")))
    total_return = F.when(F.col("_first") != 0,
                          ((F.col("last_close") - F.col("_first")) / F.col("_first")) * 100)
    return (bar_stats.join(head_stats, "ticker", "left")
            .select("ticker", "last_close", total_return.alias("total_return_pct"), "bars",
                    "first_date", "last_date", "sources",
                    F.coalesce("headlines", F.lit(0)).cast("bigint").alias("headlines"),
                    "avg_sentiment"))


# DuckDB forms over ``bronze_records``, built on the daily price CTEs.
NEWS_VOLUME_CTE = """news_volume AS (
  SELECT date, ticker, count(*) AS headline_count FROM silver_rows
  WHERE source_type IN ('crypto_news', 'news') AND ticker IS NOT NULL GROUP BY date, ticker
)"""

LATEST_CLOSE_CTE = """latest_close AS (
  SELECT ticker, date, source, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, source DESC) AS rn
    FROM daily_prices) WHERE rn = 1
)"""

LIST_SYMBOLS_CTE = """list_symbols AS (
  SELECT s.ticker, s.source, s.price_rows, s.first_date, s.last_date, s.latest_close,
         CAST(coalesce(n.news_rows, 0) AS BIGINT) AS news_rows
  FROM (SELECT ticker, source, count(*) AS price_rows, min(date) AS first_date,
               max(date) AS last_date, arg_max(close, date) AS latest_close
        FROM daily_prices GROUP BY ticker, source) s
  LEFT JOIN (SELECT ticker, sum(headline_count) AS news_rows FROM news_volume GROUP BY ticker) n
    ON s.ticker = n.ticker
)"""

MERGED_SYMBOLS_CTE = """merged_symbols AS (
  SELECT ticker, min(source) AS source,
         CASE WHEN min(source) LIKE '%\\_etf' ESCAPE '\\' THEN 'ETF'
              WHEN min(source) LIKE '%\\_stock' ESCAPE '\\' THEN 'Stock' ELSE 'Crypto' END AS kind,
         CAST(sum(price_rows) AS BIGINT) AS price_rows, CAST(max(news_rows) AS BIGINT) AS news_rows,
         min(first_date) AS first_date, max(last_date) AS last_date,
         arg_min(latest_close, source) AS latest_close
  FROM list_symbols GROUP BY ticker
)"""

CATALOG_CTES = f"{PRICES_CTES},\n{NEWS_VOLUME_CTE},\n{LIST_SYMBOLS_CTE},\n{MERGED_SYMBOLS_CTE}"

NEWS_VOLUME_SQL = f"WITH {PRICES_CTES},\n{NEWS_VOLUME_CTE} SELECT * FROM news_volume"
LATEST_CLOSE_SQL = f"WITH {PRICES_CTES},\n{LATEST_CLOSE_CTE} SELECT * FROM latest_close"
LIST_SYMBOLS_SQL = f"WITH {CATALOG_CTES} SELECT * FROM list_symbols"
MERGE_SYMBOL_SOURCES_SQL = f"WITH {CATALOG_CTES} SELECT * FROM merged_symbols"

SEARCH_SYMBOLS_SQL = f"""WITH {CATALOG_CTES},
matches AS (SELECT ticker FROM merged_symbols WHERE contains(ticker, 'K'))
SELECT ticker, (SELECT count(*) FROM matches) AS match_count FROM matches ORDER BY ticker LIMIT 60"""

MOST_NEWSWORTHY_SQL = f"""WITH {CATALOG_CTES}
SELECT CAST(row_number() OVER (ORDER BY news_rows DESC, ticker ASC NULLS FIRST) AS INTEGER) AS rank,
       ticker, news_rows
FROM merged_symbols ORDER BY news_rows DESC, ticker ASC NULLS FIRST LIMIT 3"""

BEST_COVERED_TICKERS_SQL = f"""WITH {PRICES_CTES}
SELECT CAST(row_number() OVER (ORDER BY price_rows DESC, ticker) AS INTEGER) AS rank, ticker, price_rows
FROM (SELECT ticker, count(*) AS price_rows FROM daily_prices WHERE ticker IS NOT NULL GROUP BY ticker)
ORDER BY price_rows DESC, ticker LIMIT 25"""

WAREHOUSE_OVERVIEW_SQL = f"""WITH {PRICES_CTES}
SELECT count(DISTINCT ticker) AS tickers, count(DISTINCT date) AS dates,
       min(date) AS first_date, max(date) AS last_date FROM daily_prices"""

SOURCE_MIX_SQL = f"""WITH {PRICES_CTES}
SELECT source, rows, tickers, rows / sum(rows) OVER () AS share FROM (
  SELECT source, count(*) AS rows, count(DISTINCT ticker) AS tickers FROM daily_prices
  GROUP BY source ORDER BY rows DESC, source LIMIT 12)"""

AVAILABLE_INTERVALS_SQL = f"""WITH {PRICES_CTES},\n{INTRADAY_PRICES_CTE}
SELECT ticker, list_filter([CASE WHEN n1 > 1 THEN '1m' END, CASE WHEN n5 > 1 THEN '5m' END,
                            CASE WHEN n15 > 1 THEN '15m' END, CASE WHEN n60 > 1 THEN '1h' END],
                           lambda x: x IS NOT NULL) AS intervals
FROM (SELECT ticker, count(*) FILTER (WHERE "interval" = '1m') AS n1,
             count(*) FILTER (WHERE "interval" = '5m') AS n5,
             count(*) FILTER (WHERE "interval" = '15m') AS n15,
             count(*) FILTER (WHERE "interval" = '1h') AS n60
      FROM intraday_prices GROUP BY ticker)"""
