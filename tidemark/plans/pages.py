"""Page bundles: every query behind one dashboard request, as one long result.

A bundle returns rows of ``(section, record)``, ``record`` being the JSON of
one row of that section, so sections of different shapes travel together
without collecting anything on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tidemark.operators import catalog, compare, news, series
from tidemark.operators.metrics import table_counts

BUNDLE_COLUMNS = ["section", "record"]


def bundle(sections: dict[str, DataFrame]) -> DataFrame:
    """Union of the sections, each row as JSON under its section name."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("record"))
        for name, df in sections.items()])


def validate_compare_tickers(tickers: list[str]) -> list[str]:
    """Two to six distinct tickers, upper-cased."""
    names = list(dict.fromkeys(t.strip().upper() for t in tickers if t and t.strip()))
    if not 2 <= len(names) <= 6:
        raise ValueError(f"compare needs 2 to 6 distinct tickers, got {names}")
    return names


def compare_tickers(prices: DataFrame, returns: DataFrame, primary: DataFrame,
                    news_volume: DataFrame, headlines: DataFrame, tickers: list[str]) -> DataFrame:
    """The comparison page for 2–6 tickers: metrics, recent returns, terms, correlations,
    bubbles, radar, histogram and density."""
    names = validate_compare_tickers(tickers)
    spark = prices.sparkSession
    recent = series.recent_rows(returns, names)
    metrics = compare.comparison_metrics(returns, catalog.latest_close(prices), news_volume,
                                         compare.ticker_list(spark, names))
    return bundle({
        "metrics": metrics,
        "recent_returns": recent,
        "terms": news.headline_terms(headlines, names),
        "correlations": compare.correlation_matrix(recent, names),
        "bubbles": compare.returns_with_prices(returns, primary, names),
        "radar": compare.radar_scores(metrics),
        "histogram": compare.return_histogram(recent, names),
        "density": compare.return_density(recent, names),
    })


def symbol_detail(prices: DataFrame, headlines: DataFrame, sentiment_daily: DataFrame,
                  intraday: DataFrame, ticker: str, range_: str = "1Y") -> DataFrame:
    """The symbol page for one ticker: bars, headlines, tone series, intervals, stats,
    range stats, markers and tone-versus-return impact."""
    name = ticker.strip().upper()
    bars = prices.filter(F.col("ticker") == name)
    heads = headlines.filter(F.col("ticker") == name)
    tone = sentiment_daily.filter(F.col("ticker") == name)
    return bundle({
        "bars": series.ohlcv_series(bars),
        "headlines": news.headline_feed(heads),
        "tone_series": news.sentiment_series(tone),
        "tone_counts": news.tone_counts(heads),
        "intervals": catalog.available_intervals(intraday.filter(F.col("ticker") == name)),
        "stats": catalog.symbol_stats(bars, heads),
        "range_stats": series.range_stats(series.trailing_range(bars, range_)),
        "markers": news.news_markers(heads, bars),
        "impact": news.sentiment_impact(news.sentiment_lead_pairs(tone)),
    })


def lake_overview(inventory: DataFrame, gold_tables: dict[str, DataFrame], prices: DataFrame,
                  preview: DataFrame | None = None) -> DataFrame:
    """The lake page: file inventory, Gold table counts, warehouse totals, source mix, preview."""
    sections = {
        "inventory": inventory,
        "table_counts": table_counts(gold_tables),
        "warehouse": catalog.warehouse_overview(prices),
        "source_mix": catalog.source_mix(prices),
    }
    if preview is not None:
        sections["preview"] = preview
    return bundle(sections)
