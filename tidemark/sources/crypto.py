"""Per-coin daily CSV rows with stringified headline lists, and landed coin candle payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.scalars import epoch_day, external_id, lenient_double, strip_space
from tidemark.sources.records import unified

# One Python string literal in single or double quotes, with backslash escapes.
# Written unrolled with possessive loops so that matching long items does not recurse.
STRING_ITEM = r"""'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+\""""
# A whole Python list of such literals, with an optional trailing comma.
STRING_LIST = (rf"^\s*+\[\s*+(?:(?:{STRING_ITEM})\s*+(?:,\s*+(?:{STRING_ITEM})\s*+)*+,?\s*+)?\]\s*+$")
# Pieces of a literal's body: escapes, then runs of plain characters.
SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
ESCAPE_PIECE = SURROGATE_PAIR + r"|\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\[\s\S]|[^\\]++"
# When the value is not a list: quoted runs of at least 20 non-quote characters.
FALLBACK_ITEM = r"'([^']{20,})'"

# Single-character escapes and what they stand for.
SIMPLE_ESCAPES = {"\\n": "\n", "\\t": "\t", "\\r": "\r", "\\\\": "\\", "\\'": "'", '\\"': '"'}


def _unescape(body: Column) -> Column:
    """Decode backslash escapes of a Python string literal's body."""
    def piece(p: Column) -> Column:
        out = F.when(p.startswith("\\x"), F.decode(F.unhex(F.substring(p, 3, 2)), "ISO-8859-1"))
        # A character beyond 16 bits is written as two escapes; half of one stands for nothing.
        out = out.when(p.rlike(SURROGATE_PAIR), F.decode(F.unhex(F.concat(
            F.substring(p, 3, 4), F.substring(p, 9, 4))), "UTF-16BE"))
        out = out.when(p.rlike(r"^\\u[dD][89a-fA-F]"), F.lit("\ufffd"))
        out = out.when(p.startswith("\\u"), F.decode(F.unhex(F.substring(p, 3, 4)), "UTF-16BE"))
        for esc, value in SIMPLE_ESCAPES.items():
            out = out.when(p == esc, F.lit(value))
        return out.otherwise(p)
    return F.array_join(F.transform(F.regexp_extract_all(body, F.lit(ESCAPE_PIECE), 0), piece), "")


def article_list(articles: Column) -> Column:
    """The headlines of a stringified list: trimmed, blanks dropped; fallback for non-lists."""
    items = F.regexp_extract_all(articles, F.lit(STRING_ITEM), 0)
    decoded = F.transform(items, lambda s: strip_space(_unescape(
        F.substring(s, F.lit(2), F.length(s) - 2))))
    listed = F.filter(decoded, lambda s: s != "")
    fallback = F.regexp_extract_all(articles, F.lit(FALLBACK_ITEM), 1)
    return (F.when(articles.isNull(), F.array().cast("array<string>"))
            .when(articles.rlike(STRING_LIST), listed)
            .otherwise(fallback))


def explode_articles(rows: DataFrame) -> DataFrame:
    """One row per kept headline of each CSV row, numbered from 0 within the row."""
    return rows.select("file_name", "row_index", "begins_at",
                       F.posexplode(article_list(F.col("articles"))).alias("position", "headline")
                       ).select("file_name", "row_index", F.col("position").cast("int"),
                                "begins_at", "headline")


def _coin_stem() -> Column:
    return F.regexp_extract("file_name", r"^(.*)\.csv$", 1)


def crypto_files(rows: DataFrame) -> DataFrame:
    """Rows of files named ``XYZ.csv`` whose stem is upper case and at most 6 characters."""
    stem = _coin_stem()
    return rows.filter((stem != "") & (F.upper(stem) == stem) & (F.lower(stem) != stem)
                       & (F.length(stem) <= 6))


def ingest_crypto_archive(rows: DataFrame, ingested_at: str) -> DataFrame:
    """Per-coin CSV rows as ``crypto_ohlcv`` records plus one ``crypto_news`` record per headline."""
    kept = crypto_files(rows).withColumn("_ticker", _coin_stem())
    source = F.concat(F.lit("cryptodatadownload_"), F.lower("_ticker"))
    kept = kept.withColumn("_source", source)
    bars = unified(
        kept, source=F.col("_source"), source_type=F.lit("crypto_ohlcv"),
        external_id=external_id("_ticker", "begins_at", "_source"), ticker=F.col("_ticker"),
        date=F.col("begins_at"), open=lenient_double("open_price"),
        high=lenient_double("high_price"), low=lenient_double("low_price"),
        close=lenient_double("close_price"), ingested_at=F.lit(ingested_at))
    heads = kept.select("_ticker", "_source", "begins_at",
                        F.explode(article_list(F.col("articles"))).alias("_headline"))
    news = unified(
        heads, source=F.col("_source"), source_type=F.lit("crypto_news"),
        external_id=external_id("_ticker", "begins_at", F.substring("_headline", 1, 60), "_source"),
        ticker=F.col("_ticker"), date=F.col("begins_at"), headline=F.col("_headline"),
        publisher=F.col("_source"), ingested_at=F.lit(ingested_at))
    return bars.unionByName(news)


# A JSON number, and a candle array whose first five entries are numbers.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
CANDLE = (rf"^\[\s*({JSON_NUMBER})\s*,\s*({JSON_NUMBER})\s*,\s*({JSON_NUMBER})\s*,"
          rf"\s*({JSON_NUMBER})\s*,\s*({JSON_NUMBER})\s*(?:,[\s\S]*)?\]$")
CANDLE_SOURCE = "coingecko"


def candle_rows(payloads: DataFrame) -> DataFrame:
    """Each well-formed candle of each payload; bad bodies yield nothing and never fail."""
    inner = F.explode(F.coalesce(F.from_json("body", "array<string>"), F.array().cast("array<string>")))
    candles = payloads.select("payload_id", "coin_id", "body", inner.alias("_c")).filter(
        F.col("_c").rlike(CANDLE)
        # A string that reads like a candle isn't one.
        & ~F.contains("body", F.concat(F.lit('"'), F.col("_c"))))
    def part(i: int) -> Column:
        return F.regexp_extract("_c", CANDLE, i).cast("double")
    return candles.select("payload_id", "coin_id", part(1).alias("epoch_ms"),
                          part(2).alias("open"), part(3).alias("high"), part(4).alias("low"),
                          part(5).alias("close"))


def ingest_crypto_candles(payloads: DataFrame, coins: DataFrame, ingested_at: str) -> DataFrame:
    """Landed candle responses as daily ``crypto_ohlcv`` records dated in UTC.

    The coin registry is a fixed small lookup and is broadcast; unknown coin
    ids fall back to the upper-cased id.  Overlapping payloads repeat candles.
    """
    lookup = F.broadcast(coins.select("coin_id", F.col("ticker").alias("_known")))
    rows = candle_rows(payloads).join(lookup, "coin_id", "left")
    ticker = F.coalesce(F.col("_known"), F.upper("coin_id"))
    date = epoch_day(F.col("epoch_ms") / 1000).cast("string")
    return unified(rows, source=F.lit(CANDLE_SOURCE), source_type=F.lit("crypto_ohlcv"),
                   external_id=external_id(ticker, date, F.lit(CANDLE_SOURCE)), ticker=ticker,
                   date=date, open=F.col("open"), high=F.col("high"), low=F.col("low"),
                   close=F.col("close"), ingested_at=F.lit(ingested_at))


def candle_payload_report(payloads: DataFrame) -> DataFrame:
    """Payloads in, payloads with no usable candle (skipped), and candles out."""
    per = (payloads.select("payload_id").join(
        candle_rows(payloads).groupBy("payload_id").agg(F.count(F.lit(1)).alias("_n")),
        "payload_id", "left"))
    return per.agg(F.count(F.lit(1)).alias("payloads"),
                   F.count_if(F.col("_n").isNull()).alias("skipped"),
                   F.coalesce(F.sum("_n"), F.lit(0)).alias("candles"))


# DuckDB form over ``candle_payloads`` and ``coins``, with the registered run's ingest time.
INGEST_CRYPTO_CANDLES_SQL = f"""
WITH candles AS (
  SELECT payload_id, coin_id, c FROM (
    SELECT payload_id, coin_id, unnest(from_json(body, '["JSON"]')::VARCHAR[]) AS c
    FROM candle_payloads WHERE json_valid(body) AND json_type(body) = 'ARRAY')
  WHERE regexp_full_match(c, '{CANDLE[1:-1]}')),
parts AS (
  SELECT coin_id, CAST(regexp_extract(c, '{CANDLE[1:-1]}', 1) AS DOUBLE) AS ms,
         CAST(regexp_extract(c, '{CANDLE[1:-1]}', 2) AS DOUBLE) AS open,
         CAST(regexp_extract(c, '{CANDLE[1:-1]}', 3) AS DOUBLE) AS high,
         CAST(regexp_extract(c, '{CANDLE[1:-1]}', 4) AS DOUBLE) AS low,
         CAST(regexp_extract(c, '{CANDLE[1:-1]}', 5) AS DOUBLE) AS close
  FROM candles),
named AS (
  SELECT p.*, coalesce(k.ticker, upper(p.coin_id)) AS ticker,
         CAST(DATE '1970-01-01' + CAST(floor(p.ms / 1000 / 86400) AS INTEGER) AS VARCHAR) AS date
  FROM parts p LEFT JOIN coins k ON k.coin_id = p.coin_id)
SELECT '{CANDLE_SOURCE}' AS source, 'crypto_ohlcv' AS source_type,
       ticker || '|' || date || '|{CANDLE_SOURCE}' AS external_id, ticker, date,
       CAST(NULL AS VARCHAR) AS ts, CAST(NULL AS VARCHAR) AS "interval", open, high, low, close,
       CAST(NULL AS BIGINT) AS volume, CAST(NULL AS VARCHAR) AS headline,
       CAST(NULL AS VARCHAR) AS url, CAST(NULL AS VARCHAR) AS publisher,
       '2025-03-31T00:00:00' AS ingested_at
FROM named"""
