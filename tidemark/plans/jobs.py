"""Each query as a job over a folder of the lake's source tables.

Every function takes a session and the folder holding ``{table}.parquet``
files (``bronze_records``, ``stock_lines``, ...) and returns a lazy
DataFrame; nothing is collected.  Queries over Silver rows read
``bronze_records`` and apply ``drop_invalid`` on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import catalog, compare, dedup, events, gaps, intervals, lexicon, metrics, news, prices
from tidemark.operators import quality, sentiment, series
from tidemark.plans import gold, pages, refresh, silver
from tidemark.sources import archives, charts, crypto, feeds, lake
from tidemark.schemas import SILVER_COLUMNS
from tidemark.session import cut_lineage, shared_dir
from tidemark.sources.tables import read_table


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_records")


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows that pass ``drop_invalid``, repeats included."""
    return quality.drop_invalid(bronze(spark, root))


def daily_prices_table(spark: SparkSession, root: str) -> DataFrame:
    return prices.daily_prices(silver_rows(spark, root))


def daily_returns_table(spark: SparkSession, root: str) -> DataFrame:
    return prices.daily_returns(prices.primary_source(daily_prices_table(spark, root)))


# Bronze profiling, hashing and cleaning.

def record_hash(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_hash(bronze(spark, root))


def drop_invalid(spark: SparkSession, root: str) -> DataFrame:
    return silver_rows(spark, root)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts(bronze(spark, root))


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_exact(quality.record_hash(bronze(spark, root)))


def latest_ingest_records(spark: SparkSession, root: str) -> DataFrame:
    return dedup.latest_ingest_records(silver_rows(spark, root))


def word_shingles(spark: SparkSession, root: str) -> DataFrame:
    return dedup.word_shingles(bronze(spark, root))


def minhash_signatures(spark: SparkSession, root: str) -> DataFrame:
    return dedup.minhash_signatures(dedup.word_shingles(bronze(spark, root)))


def near_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    shingles = cut_lineage(dedup.word_shingles(bronze(spark, root)), "shingles")
    return dedup.near_duplicate_pairs(shingles)


def dedup_near(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_near(bronze(spark, root))


# Gold price tables.

def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return daily_prices_table(spark, root)


def primary_source(spark: SparkSession, root: str) -> DataFrame:
    return prices.primary_source(daily_prices_table(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns_table(spark, root)


def unusual_moves(spark: SparkSession, root: str) -> DataFrame:
    """Abnormal daily returns, and whether an abnormal amount of news came with them."""
    return prices.unusual_moves(daily_returns_table(spark, root), news_volume_table(spark, root))


def find_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of trading days without a price, to be fetched again."""
    return gaps.find_price_gaps(daily_prices_table(spark, root))


def news_event_study(spark: SparkSession, root: str) -> DataFrame:
    """How prices move around good and bad news, beyond the market's own move."""
    return events.news_event_study(daily_returns_table(spark, root), silver_rows(spark, root), lexicon_scores(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return prices.rolling_volatility(daily_returns_table(spark, root))


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    return prices.top_movers(daily_returns_table(spark, root))


def intraday_prices(spark: SparkSession, root: str) -> DataFrame:
    return prices.intraday_prices(silver_rows(spark, root))


def silver_sample(spark: SparkSession, root: str) -> DataFrame:
    return prices.silver_sample(silver_rows(spark, root))


# Shared Gold inputs of the serving queries.

def news_volume_table(spark: SparkSession, root: str) -> DataFrame:
    return news.news_volume(silver_rows(spark, root))


def headlines_table(spark: SparkSession, root: str) -> DataFrame:
    return news.news_headlines(silver_rows(spark, root))


def sentiment_daily_table(spark: SparkSession, root: str) -> DataFrame:
    return news.news_sentiment_daily(headlines_table(spark, root), daily_returns_table(spark, root))


def intraday_table(spark: SparkSession, root: str) -> DataFrame:
    return prices.intraday_prices(silver_rows(spark, root))


def symbols_table(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_symbols(daily_prices_table(spark, root), news_volume_table(spark, root))


def merged_symbols_table(spark: SparkSession, root: str) -> DataFrame:
    return catalog.merge_symbol_sources(symbols_table(spark, root))


def recent_returns_table(spark: SparkSession, root: str) -> DataFrame:
    return series.recent_rows(daily_returns_table(spark, root))


def metrics_table(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_prices_table(spark, root)
    return compare.comparison_metrics(daily_returns_table(spark, root), catalog.latest_close(daily),
                                      news_volume_table(spark, root), compare.all_tickers(daily))


# News and tone.

def news_volume(spark: SparkSession, root: str) -> DataFrame:
    return news_volume_table(spark, root)


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Tone of every news row with a headline."""
    rows = quality.route_records(silver_rows(spark, root), "news").filter(
        F.col("headline").isNotNull())
    return sentiment.score_sentiment(
        rows.select("external_id", "ticker", "date", "source", "headline"))


def news_headlines(spark: SparkSession, root: str) -> DataFrame:
    return headlines_table(spark, root)


def news_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_daily_table(spark, root)


def sentiment_lead_pairs(spark: SparkSession, root: str) -> DataFrame:
    return news.sentiment_lead_pairs(sentiment_daily_table(spark, root))


def sentiment_impact(spark: SparkSession, root: str) -> DataFrame:
    return news.sentiment_impact(news.sentiment_lead_pairs(sentiment_daily_table(spark, root)))


def tone_counts(spark: SparkSession, root: str) -> DataFrame:
    return news.tone_counts(headlines_table(spark, root))


def filter_headlines(spark: SparkSession, root: str) -> DataFrame:
    return news.filter_headlines(headlines_table(spark, root))


def headline_terms(spark: SparkSession, root: str) -> DataFrame:
    return news.headline_terms(headlines_table(spark, root))


def headline_feed(spark: SparkSession, root: str) -> DataFrame:
    return news.headline_feed(headlines_table(spark, root))


def news_markers(spark: SparkSession, root: str) -> DataFrame:
    return news.news_markers(headlines_table(spark, root), daily_prices_table(spark, root))


def sentiment_series(spark: SparkSession, root: str) -> DataFrame:
    return news.sentiment_series(sentiment_daily_table(spark, root))


# Catalogue and coverage.

def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    return symbols_table(spark, root)


def merge_symbol_sources(spark: SparkSession, root: str) -> DataFrame:
    return merged_symbols_table(spark, root)


def search_symbols(spark: SparkSession, root: str, text: str = "K") -> DataFrame:
    return catalog.search_symbols(merged_symbols_table(spark, root), text)


def most_newsworthy(spark: SparkSession, root: str) -> DataFrame:
    return catalog.most_newsworthy(merged_symbols_table(spark, root))


def best_covered_tickers(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    return catalog.best_covered_tickers(daily_prices_table(spark, root), n)


def latest_close(spark: SparkSession, root: str) -> DataFrame:
    return catalog.latest_close(daily_prices_table(spark, root))


def warehouse_overview(spark: SparkSession, root: str) -> DataFrame:
    return catalog.warehouse_overview(daily_prices_table(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    return catalog.source_mix(daily_prices_table(spark, root))


def available_intervals(spark: SparkSession, root: str) -> DataFrame:
    return catalog.available_intervals(intraday_table(spark, root))


def symbol_stats(spark: SparkSession, root: str) -> DataFrame:
    return catalog.symbol_stats(daily_prices_table(spark, root), headlines_table(spark, root))


# Chart series.

def recent_rows(spark: SparkSession, root: str) -> DataFrame:
    return recent_returns_table(spark, root)


def ohlcv_series(spark: SparkSession, root: str) -> DataFrame:
    return series.ohlcv_series(daily_prices_table(spark, root))


def intraday_series(spark: SparkSession, root: str, interval: str = "5m") -> DataFrame:
    return series.intraday_series(intraday_table(spark, root), interval)


def trailing_range(spark: SparkSession, root: str, range_: str = "3M") -> DataFrame:
    return series.trailing_range(daily_prices_table(spark, root), range_)


def range_stats(spark: SparkSession, root: str, range_: str = "3M") -> DataFrame:
    return series.range_stats(series.trailing_range(daily_prices_table(spark, root), range_))


# Comparison.

def comparison_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics_table(spark, root)


def radar_scores(spark: SparkSession, root: str) -> DataFrame:
    return compare.radar_scores(metrics_table(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return compare.correlation_matrix(recent_returns_table(spark, root))


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return compare.return_histogram(recent_returns_table(spark, root))


def return_density(spark: SparkSession, root: str) -> DataFrame:
    return compare.return_density(recent_returns_table(spark, root))


def returns_with_prices(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_prices_table(spark, root)
    return compare.returns_with_prices(daily_returns_table(spark, root), prices.primary_source(daily))


# Ingest: raw feeds into unified records.  One run stamps one ingest date
# and one ingest time on every record it lands.
RUN_INGEST_DATE = "2025-03-31"
RUN_INGESTED_AT = "2025-03-31T00:00:00"


def land(spark: SparkSession, records: DataFrame, feed: str) -> DataFrame:
    """Land records in a new lake folder; returns what lies there."""
    return refresh.land(records, shared_dir(spark, "lake"), feed, RUN_INGEST_DATE)


def ingest_stock_archive(spark: SparkSession, root: str) -> DataFrame:
    return land(spark, archives.ingest_stock_archive(read_table(spark, root, "stock_lines"), RUN_INGESTED_AT), "stocks")


def ingest_recent_stock_files(spark: SparkSession, root: str, records: int = 1_000_000) -> DataFrame:
    return land(spark, archives.ingest_recent_stock_files(read_table(spark, root, "stock_lines"),
                                                          RUN_INGESTED_AT, records=records), "stocks")


def explode_articles(spark: SparkSession, root: str) -> DataFrame:
    return crypto.explode_articles(read_table(spark, root, "crypto_csv_rows"))


def ingest_crypto_archive(spark: SparkSession, root: str) -> DataFrame:
    records = crypto.ingest_crypto_archive(read_table(spark, root, "crypto_csv_rows"), RUN_INGESTED_AT)
    parts = [land(spark, part, feed) for feed, part in refresh.crypto_feeds(records).items()]
    return parts[0].unionByName(parts[1])


def ingest_crypto_candles(spark: SparkSession, root: str) -> DataFrame:
    return land(spark, crypto.ingest_crypto_candles(read_table(spark, root, "candle_payloads"),
                                                    read_table(spark, root, "coins"), RUN_INGESTED_AT), "crypto_live")


def ingest_intraday_charts(spark: SparkSession, root: str) -> DataFrame:
    return land(spark, charts.ingest_intraday_charts(read_table(spark, root, "chart_payloads"), RUN_INGESTED_AT), "intraday")


def parse_feed_items(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_feed_items(read_table(spark, root, "feed_documents"))


def match_tickers(spark: SparkSession, root: str) -> DataFrame:
    items = feeds.parse_feed_items(read_table(spark, root, "feed_documents"))
    return feeds.match_tickers(items.filter(F.col("ticker").isNull()),
                               feeds.coin_aliases(read_table(spark, root, "coins")),
                               feeds.equity_tickers(read_table(spark, root, "stock_lines")))


def ingest_news_feeds(spark: SparkSession, root: str) -> DataFrame:
    return land(spark, feeds.ingest_news_feeds(read_table(spark, root, "feed_documents"),
                                               read_table(spark, root, "coins"),
                                               read_table(spark, root, "stock_lines"),
                                               RUN_INGEST_DATE, RUN_INGESTED_AT), "news_rss")


def feed_request_plan(spark: SparkSession, root: str) -> DataFrame:
    best = catalog.best_covered_tickers(daily_prices_table(spark, root), 25)
    return feeds.feed_request_plan(best, read_table(spark, root, "coins"))


# Silver and Gold.

def silver_table(spark: SparkSession, root: str) -> DataFrame:
    """Silver of every ingest date, as the Silver job builds it from Bronze."""
    return silver.build_silver(bronze(spark, root))


def query_gold_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine tables as the individual queries define them, over the Silver rows."""
    return gold.gold_tables(silver_rows(spark, root))


def build_silver(spark: SparkSession, root: str, ingest_date: str | None = None) -> DataFrame:
    """Clean one or all ingest dates into a new lake's Silver layer; returns its rows."""
    folder = shared_dir(spark, "lake")
    silver.write_clean(bronze(spark, root), folder, ingest_date)
    return lake.read_silver(spark, folder).select(*SILVER_COLUMNS)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Fill a new lake from all raw inputs, Bronze to Gold; returns the run's metrics."""
    inputs = {name: read_table(spark, root, name) for name in refresh.INPUTS}
    return refresh.full_refresh(spark, inputs, shared_dir(spark, "lake"), RUN_INGEST_DATE, RUN_INGESTED_AT)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return silver.quality_report(bronze(spark, root))


def cleaned_records(spark: SparkSession, root: str) -> DataFrame:
    """Silver of every ingest date, written once with the columns that Gold reads."""
    return cut_lineage(silver_table(spark, root).select(*gold.INPUT_COLUMNS), "silver")


def gold_input(spark: SparkSession, root: str) -> DataFrame:
    """Current Silver (latest ingest per record), materialised as the Gold jobs' input."""
    return cut_lineage(gold.current_silver(cleaned_records(spark, root)), "current-silver")


def gold_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new Gold layer from the cleaned records; rows written and rejected per table, by reason."""
    return gold.refresh_gold(spark, cleaned_records(spark, root), shared_dir(spark, "lake"), RUN_INGESTED_AT)


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new Gold layer from the cleaned records; rows written to each table."""
    return gold.build_gold(spark, cleaned_records(spark, root), shared_dir(spark, "lake"), RUN_INGESTED_AT)


def check_gold_contract(spark: SparkSession, root: str) -> DataFrame:
    """The contract of all nine tables; those that others are built from are written once, not built for each."""
    shared = ("daily_prices", "daily_returns", "news_headlines")
    tables = gold.gold_tables(gold_input(spark, root), each=lambda name, table: cut_lineage(table, name) if name in shared else table)
    return gold.check_gold_contract(tables)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.table_counts(query_gold_tables(spark, root))


def table_page(spark: SparkSession, root: str, name: str = "daily_prices", limit: int = 50,
               offset: int = 0, column: str | None = "ticker", text: str | None = "K",
               start: str | None = None, end: str | None = None) -> DataFrame:
    table = query_gold_tables(spark, root)[name]
    return gold.table_page(table, name, limit, offset, column, text, start, end)


def table_page_after(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """The second page of daily prices, found by the last row of the first one in a written Gold table."""
    folder = shared_dir(spark, "lake")
    lake.write_gold(daily_prices(spark, root), "daily_prices", folder, RUN_INGESTED_AT)
    table = spark.read.parquet(lake.gold_path(folder, "daily_prices")).drop("updated_at")
    first = gold.table_page_after(table, "daily_prices", limit=limit).tail(1)
    return gold.table_page_after(table, "daily_prices", first[0] if first else None, limit)


def lexicon_scores(spark: SparkSession, root: str) -> DataFrame:
    """Tone of every news headline by the lexicon table."""
    return lexicon.lexicon_scores(bronze(spark, root), read_table(spark, root, "sentiment_lexicon"))


def fill_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intraday bars with missing 5-minute, 15-minute and hourly ones built from finer bars."""
    return intervals.fill_intervals(intraday_table(spark, root))


# Operations.

def layer_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.layer_metrics(read_table(spark, root, "run_metrics"))


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    return lake.lake_inventory(read_table(spark, root, "lake_files"))


# Page bundles.

def default_compare_tickers(spark: SparkSession, root: str, n: int = 3) -> list[str]:
    """The ``n`` tickers with most headlines: the comparison page's default request."""
    top = catalog.most_newsworthy(merged_symbols_table(spark, root), n)
    return [r["ticker"] for r in top.orderBy("rank").collect() if r["ticker"] is not None]


def compare_tickers(spark: SparkSession, root: str, tickers: list[str] | None = None) -> DataFrame:
    tickers = tickers or default_compare_tickers(spark, root)
    daily = daily_prices_table(spark, root)
    return pages.compare_tickers(daily, daily_returns_table(spark, root),
                                 prices.primary_source(daily), news_volume_table(spark, root),
                                 headlines_table(spark, root), tickers)


def symbol_detail(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    ticker = ticker or default_compare_tickers(spark, root, 1)[0]
    return pages.symbol_detail(daily_prices_table(spark, root), headlines_table(spark, root),
                               sentiment_daily_table(spark, root), intraday_table(spark, root),
                               ticker)
