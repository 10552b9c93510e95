"""Record shapes of every layer and the Gold table registry."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The one record shape every feed is normalised to, in field order.
UNIFIED_FIELDS: list[tuple[str, T.DataType]] = [
    ("source", T.StringType()),
    ("source_type", T.StringType()),
    ("external_id", T.StringType()),
    ("ticker", T.StringType()),
    ("date", T.StringType()),
    ("ts", T.StringType()),
    ("interval", T.StringType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("close", T.DoubleType()),
    ("volume", T.LongType()),
    ("headline", T.StringType()),
    ("url", T.StringType()),
    ("publisher", T.StringType()),
    ("ingested_at", T.StringType()),
]
UNIFIED_COLUMNS = [name for name, _ in UNIFIED_FIELDS]
UNIFIED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in UNIFIED_FIELDS])

# Bronze rows as read back from the lake: where a record landed, then the record.
LANDING_COLUMNS = ["feed", "ingest_date"]
BRONZE_COLUMNS = LANDING_COLUMNS + UNIFIED_COLUMNS
BRONZE_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType(), True), T.StructField("ingest_date", T.StringType(), True)]
    + list(UNIFIED_SCHEMA.fields))

# Silver: the unified record with a parsed date, its hash and its ingest partition.
SILVER_COLUMNS = UNIFIED_COLUMNS + ["dedup_hash", "partition_date"]

# Bronze landing folders, one per feed, and the record kind each carries.
FEEDS = ["stocks", "crypto_bulk", "crypto_live", "crypto_news", "news_rss", "intraday"]

NEWS_TYPES = ["crypto_news", "news"]
INTRADAY_TYPE = "intraday"


@dataclass(frozen=True)
class GoldTable:
    """Declared shape of one Gold table: key, required columns, decimal sizes."""

    name: str
    columns: list[str]
    key: list[str] = field(default_factory=list)
    required: list[str] = field(default_factory=list)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    order: list[str] = field(default_factory=list)

    def sort_columns(self, columns: list[str]) -> list[tuple[str, bool]]:
        """A total order of rows with ``columns``: each column and whether it falls, the declared order first."""
        declared = {c: way == "desc" for c, _, way in (key.partition(" ") for key in self.order)}
        return list(declared.items()) + [(c, False) for c in columns if c not in declared]


PRICE = (18, 8)

GOLD_TABLES: dict[str, GoldTable] = {t.name: t for t in [
    GoldTable("daily_prices",
              ["date", "ticker", "source", "open", "high", "low", "close", "volume"],
              key=["date", "ticker", "source"], required=["close"],
              decimals={"open": PRICE, "high": PRICE, "low": PRICE, "close": PRICE},
              order=["date desc", "ticker"]),
    GoldTable("daily_returns", ["date", "ticker", "return_pct"],
              key=["date", "ticker"], required=["return_pct"],
              decimals={"return_pct": (10, 6)}, order=["date desc", "ticker"]),
    GoldTable("top_movers", ["date", "direction", "rank", "ticker", "return_pct"],
              key=["date", "direction", "rank"], required=["ticker", "return_pct"],
              decimals={"return_pct": (10, 6)}, order=["date desc", "direction", "rank"]),
    GoldTable("rolling_volatility_7d", ["date", "ticker", "volatility", "sample_size"],
              key=["date", "ticker"], decimals={"volatility": (12, 8)},
              order=["date desc", "ticker"]),
    GoldTable("news_volume_per_coin", ["date", "ticker", "headline_count"],
              key=["date", "ticker"], required=["headline_count"],
              order=["date desc", "ticker"]),
    GoldTable("news_headlines",
              ["date", "ticker", "headline", "url", "source", "sentiment", "sentiment_label"],
              required=["date", "ticker", "headline"], decimals={"sentiment": (6, 4)},
              order=["date desc", "ticker"]),
    GoldTable("news_sentiment_daily",
              ["date", "ticker", "avg_sentiment", "headline_count", "positive_count",
               "negative_count", "return_pct"],
              key=["date", "ticker"], required=["headline_count"],
              decimals={"avg_sentiment": (6, 4), "return_pct": (12, 6)},
              order=["date desc", "ticker"]),
    GoldTable("intraday_prices",
              ["ticker", "ts", "interval", "date", "open", "high", "low", "close", "volume"],
              key=["ticker", "ts", "interval"], required=["close"],
              decimals={"open": PRICE, "high": PRICE, "low": PRICE, "close": PRICE},
              order=["date desc", "ticker"]),
    GoldTable("silver_sample",
              ["source_type", "source", "external_id", "ticker", "date", "open", "high", "low",
               "close", "volume", "headline", "ingested_at"],
              required=["source_type"],
              decimals={"open": PRICE, "high": PRICE, "low": PRICE, "close": PRICE},
              order=["source_type", "date desc"]),
]}
GOLD_TABLE_NAMES = list(GOLD_TABLES)
