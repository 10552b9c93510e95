"""Headline counts, scored headline feeds, daily tone and tone-versus-return statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.scalars import NEGATIVE_BOUND, POSITIVE_BOUND, sentiment_label
from tidemark.operators.lexicon import score_headlines
from tidemark.operators.quality import SILVER_ROWS_CTE, route_records
from tidemark.operators.sentiment import score_sentiment
from tidemark.session import allow_group_limit

HEADLINE_COLUMNS = ["date", "ticker", "headline", "url", "source", "sentiment", "sentiment_label"]

# Words left out of the headline word cloud, as the dashboard lists them.
STOP_WORDS = (
    "the and for that with this from you your are was were has have had not but all can its "
    "it's will would could should about into over after before more most other some such only "
    "than then they them their there these those what when where which who whom why how out off "
    "don't doesn't new now says said say get gets got one two per via amid top says-it"
).split()


def _tickers_filter(df: DataFrame, tickers: list[str] | None) -> DataFrame:
    return df if tickers is None else df.filter(F.col("ticker").isin([t.upper() for t in tickers]))


def _clamp(n: int, lo: int, hi: int) -> int:
    return max(lo, min(hi, int(n)))


def news_volume(silver: DataFrame) -> DataFrame:
    """News records per (date, ticker), uncapped; null or blank headlines and repeats count."""
    return (route_records(silver, "news").filter(F.col("ticker").isNotNull())
            .groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("headline_count")))


def news_headlines(silver: DataFrame, per_ticker: int = 2000,
                   lexicon: dict[str, float] | DataFrame | None = None) -> DataFrame:
    """Each ticker's newest ``per_ticker`` headlines, then scored and labelled.

    The cap is applied before scoring (a partial per-ticker limit runs before
    the shuffle), so only kept headlines are scored.  ``lexicon`` gives the
    words' valences; a table (token, valence) of any size gives the scores of
    ``lexicon_scores``, each distinct headline scored once.
    """
    allow_group_limit(silver.sparkSession, per_ticker)
    news = route_records(silver, "news").filter(
        F.col("headline").isNotNull() & F.col("ticker").isNotNull())
    # Rows equal in date, id and ingest time are interchangeable; the rest of
    # the columns only make the pick repeatable.
    w = Window.partitionBy("ticker").orderBy(
        F.desc("date"), F.asc("external_id"), F.asc("ingested_at"),
        F.asc("headline"), F.asc("url"), F.asc("source"))
    kept = (news.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= per_ticker)
            .select("date", "ticker", "headline", "url", "source"))
    if isinstance(lexicon, DataFrame):
        scores = score_headlines(kept, lexicon)
        return kept.join(scores, "headline").select(*HEADLINE_COLUMNS)
    return (score_sentiment(kept, "headline", "sentiment", lexicon)
            .withColumn("sentiment_label", sentiment_label("sentiment"))
            .select(*HEADLINE_COLUMNS))


def news_sentiment_daily(headlines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per (date, ticker) of the headlines: mean tone, counts by tone, and that day's return."""
    daily = (headlines.groupBy("date", "ticker")
             .agg(F.avg("sentiment").alias("avg_sentiment"),
                  F.count(F.lit(1)).alias("headline_count"),
                  F.count_if(F.col("sentiment") > POSITIVE_BOUND).alias("positive_count"),
                  F.count_if(F.col("sentiment") < NEGATIVE_BOUND).alias("negative_count")))
    return (daily.join(returns.select("date", "ticker", "return_pct"), ["date", "ticker"], "left")
            .select("date", "ticker", "avg_sentiment", "headline_count", "positive_count",
                    "negative_count", "return_pct"))


def sentiment_lead_pairs(sentiment_daily: DataFrame, last_rows: int = 2000) -> DataFrame:
    """Each news day's tone with the return of the ticker's next news day.

    Over each ticker's last ``last_rows`` news days; pairs with a null side are
    dropped after pairing.
    """
    allow_group_limit(sentiment_daily.sparkSession, last_rows)
    newest = Window.partitionBy("ticker").orderBy(F.desc("date"))
    by_date = Window.partitionBy("ticker").orderBy("date")
    recent = (sentiment_daily.withColumn("_rank", F.row_number().over(newest))
              .filter(F.col("_rank") <= last_rows))
    return (recent.select("ticker", "date", F.col("avg_sentiment").alias("sentiment"),
                          F.lead("return_pct").over(by_date).alias("next_return"))
            .filter(F.col("sentiment").isNotNull() & F.col("next_return").isNotNull()))


def _guarded_r(x: str, y: str):
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    return F.when((sx == 0) | (sy == 0), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.covar_pop(x, y), sx * sy), F.lit(0.0)))


def sentiment_impact(pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Per ticker with at least ``min_pairs`` pairs: Pearson r and slope of next return on tone."""
    var_x = F.var_pop("sentiment")
    stats = (pairs.groupBy("ticker")
             .agg(F.count(F.lit(1)).alias("pairs"),
                  F.avg("sentiment").alias("mean_sentiment"),
                  F.avg("next_return").alias("mean_return"),
                  _guarded_r("sentiment", "next_return").alias("r"),
                  F.when(var_x == 0, F.lit(0.0)).otherwise(
                      F.coalesce(F.try_divide(F.covar_pop("sentiment", "next_return"), var_x),
                                 F.lit(0.0))).alias("slope"))
             .filter(F.col("pairs") >= min_pairs))
    strength = (F.when(F.abs("r") < 0.1, "none").when(F.abs("r") < 0.3, "weak")
                .otherwise("moderate"))
    return stats.withColumn("strength", strength)


def tone_counts(headlines: DataFrame) -> DataFrame:
    """Positive, neutral and negative headline counts per ticker, zeros included."""
    label = F.col("sentiment_label")
    return (headlines.groupBy("ticker")
            .agg(F.count_if(label == "positive").alias("positive"),
                 F.count_if(label == "neutral").alias("neutral"),
                 F.count_if(label == "negative").alias("negative")))


def filter_headlines(headlines: DataFrame, tone: str | None = None, text: str | None = None,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Headlines of one tone, containing a text (literal, case-insensitive), in a date range."""
    out = headlines
    if tone is not None:
        effective = F.coalesce(F.col("sentiment_label"), sentiment_label("sentiment"))
        out = out.filter(effective == tone)
    if text is not None and text.strip():
        out = out.filter(F.contains(F.lower("headline"), F.lit(text.strip().lower())))
    if start is not None:
        out = out.filter(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.filter(F.col("date") <= F.to_date(F.lit(end)))
    return out


def headline_terms(headlines: DataFrame, tickers: list[str] | None = None, n: int = 60,
                   stop_words: list[str] | None = None) -> DataFrame:
    """The ``n`` most frequent words of the tickers' headlines, pooled, for a word cloud."""
    stop = stop_words if stop_words is not None else STOP_WORDS
    words = (_tickers_filter(headlines, tickers)
             .select(F.explode(F.split(F.lower("headline"), "[^a-z']+")).alias("term"))
             .filter((F.length("term") >= 3) & ~F.col("term").isin(stop)))
    top = (words.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
           .orderBy(F.desc("count"), F.asc("term")).limit(n))
    # At most n rows remain, so the ranking window is small.
    return top.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc("term")))
                      .cast("int").alias("rank"), "term", "count")


def headline_feed(headlines: DataFrame, tickers: list[str] | None = None, n: int = 50,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Each ticker's newest ``n`` (1..500) headlines within an inclusive date range."""
    n = _clamp(n, 1, 500)
    rows = filter_headlines(_tickers_filter(headlines, tickers), start=start, end=end)
    w = Window.partitionBy("ticker").orderBy(
        F.desc("date"), F.asc("headline"), F.asc("url"), F.asc("source"),
        F.asc("sentiment"), F.asc("sentiment_label"))
    return (rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
            .withColumn("source", F.coalesce("source", F.lit("")))
            .select(*HEADLINE_COLUMNS))


def news_markers(headlines: DataFrame, prices: DataFrame) -> DataFrame:
    """News per (ticker, date) on days with a price bar: count, mean tone, tone and label."""
    bar_days = prices.select("ticker", "date").distinct()
    days = (headlines.join(bar_days, ["ticker", "date"], "left_semi")
            .groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("news_count"),
                 F.avg("sentiment").alias("avg_sentiment"),
                 F.max("headline").alias("_headline")))
    avg = F.col("avg_sentiment")
    tone = (F.when(avg.isNull(), "unscored").when(avg > POSITIVE_BOUND, "positive")
            .when(avg < NEGATIVE_BOUND, "negative").otherwise("neutral"))
    label = F.when(F.col("news_count") > 1, F.concat(F.col("news_count").cast("string"),
                                                     F.lit(" news"))).otherwise(
        F.substring("_headline", 1, 40))
    return days.select("ticker", "date", "news_count", "avg_sentiment", tone.alias("tone"),
                       label.alias("label"))


def sentiment_series(sentiment_daily: DataFrame, tickers: list[str] | None = None,
                     n: int = 365) -> DataFrame:
    """Each ticker's newest ``n`` (1..2,000) daily tone rows; null counts read as 0."""
    n = _clamp(n, 1, 2000)
    allow_group_limit(sentiment_daily.sparkSession, n)
    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    rows = (_tickers_filter(sentiment_daily, tickers)
            .withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n))
    return rows.select("date", "ticker", "avg_sentiment",
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                         for c in ("headline_count", "positive_count", "negative_count")],
                       "return_pct")


# DuckDB form of the word counts: they depend on which headlines are kept,
# not on their scores.
KEPT_HEADLINES_CTE = """kept_headlines AS (
  SELECT date, ticker, headline, url, source FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, external_id NULLS FIRST,
             ingested_at NULLS FIRST, headline NULLS FIRST, url NULLS FIRST, source NULLS FIRST) AS rn
    FROM silver_rows
    WHERE source_type IN ('crypto_news', 'news') AND headline IS NOT NULL AND ticker IS NOT NULL)
  WHERE rn <= 2000
)"""

HEADLINE_TERMS_SQL = f"""WITH {SILVER_ROWS_CTE},\n{KEPT_HEADLINES_CTE},
terms AS (SELECT unnest(regexp_split_to_array(lower(headline), '[^a-z'']+')) AS term FROM kept_headlines)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, term) AS INTEGER) AS rank, term, count(*) AS count
FROM terms
WHERE length(term) >= 3 AND term NOT IN ({", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS)})
GROUP BY term ORDER BY count(*) DESC, term LIMIT 60"""
