"""Price moves around days with good or bad news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.operators.lexicon import LEXICON_SCORES_SQL
from tidemark.operators.prices import RETURNS_CTES
from tidemark.schemas import NEWS_TYPES


def news_event_study(returns: DataFrame, silver: DataFrame, scores: DataFrame, days: int = 5) -> DataFrame:
    """Mean abnormal return for each tone of news and each row from ``days`` before to ``days`` after it.

    ``scores`` holds one row per headline with its ``sentiment_label``.  A
    headline counts for its ticker's first return on or after its date; one
    from before the ticker's first return counts for none.  The abnormal
    return is what goes beyond the mean of all tickers on that date.  Returns
    that aren't finite and rows without a ticker are left out.
    """
    finite = returns.filter(F.col("ticker").isNotNull() & (F.abs("return_pct") < float("inf")))
    market = finite.groupBy("date").agg(F.avg("return_pct").alias("market"))
    by_ticker = Window.partitionBy("ticker").orderBy("date")
    bars = finite.join(market, "date").select(
        "ticker", "date", (F.col("return_pct") - F.col("market")).alias("abnormal"), F.row_number().over(by_ticker).alias("place"))

    heads = (silver.filter(F.col("source_type").isin(NEWS_TYPES) & F.col("ticker").isNotNull() & (F.col("headline") != ""))
             .select("ticker", "date", "headline").distinct())
    lean = F.when(F.col("sentiment_label") == "positive", 1).when(F.col("sentiment_label") == "negative", -1).otherwise(0)
    news = heads.join(scores, "headline").groupBy("ticker", "date").agg(F.sum(lean).alias("lean"))
    # Days without a return pass their headlines on to the next row that has one.
    ahead = by_ticker.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    events = (bars.join(news, ["ticker", "date"], "full")
              .withColumns({"event": F.min("place").over(ahead), "started": F.max("place").over(by_ticker)})
              .filter("started is not null and event is not null and lean is not null")
              .groupBy("ticker", "event").agg(F.sum("lean").alias("lean")))
    tone = F.when(F.col("lean") > 0, "positive").when(F.col("lean") < 0, "negative").otherwise("neutral")
    around = (events.select("ticker", "event", tone.alias("tone"), F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day_offset"))
              .withColumn("place", F.col("event") + F.col("day_offset")))
    return (around.join(bars, ["ticker", "place"]).groupBy("tone", "day_offset")
            .agg(F.count(F.lit(1)).alias("events"), F.round(F.avg("abnormal"), 6).alias("mean_abnormal_return"),
                 F.round(F.stddev_samp("abnormal"), 6).alias("sd")))


# DuckDB form: each headline looks up its return row.
NEWS_EVENT_STUDY_SQL = f"""WITH {RETURNS_CTES},
finite AS (SELECT * FROM daily_returns WHERE ticker IS NOT NULL AND isfinite(return_pct)),
bars AS (
  SELECT ticker, date, return_pct - avg(return_pct) OVER (PARTITION BY date) AS abnormal,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS place FROM finite),
labelled AS ({LEXICON_SCORES_SQL}),
heads AS (
  SELECT DISTINCT ticker, date, headline FROM silver_rows
  WHERE source_type IN ('crypto_news', 'news') AND ticker IS NOT NULL AND headline <> ''),
placed AS (
  SELECT h.ticker, l.sentiment_label, (SELECT min(b.place) FROM bars b WHERE b.ticker = h.ticker AND b.date >= h.date) AS event
  FROM heads h JOIN labelled l USING (headline)
  WHERE h.date >= (SELECT min(b.date) FROM bars b WHERE b.ticker = h.ticker)),
events AS (
  SELECT ticker, event, count(*) FILTER (sentiment_label = 'positive') - count(*) FILTER (sentiment_label = 'negative') AS lean
  FROM placed WHERE event IS NOT NULL GROUP BY ticker, event)
SELECT CASE WHEN lean > 0 THEN 'positive' WHEN lean < 0 THEN 'negative' ELSE 'neutral' END AS tone,
       CAST(b.place - e.event AS INTEGER) AS day_offset, count(*) AS events,
       round(avg(abnormal), 6) AS mean_abnormal_return, round(stddev_samp(abnormal), 6) AS sd
FROM events e JOIN bars b ON b.ticker = e.ticker AND b.place BETWEEN e.event - 5 AND e.event + 5
GROUP BY 1, 2"""
