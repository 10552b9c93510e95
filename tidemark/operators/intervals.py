"""Coarser intraday bars built from finer ones where a feed has none."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.prices import INTRADAY_PRICES_CTE
from tidemark.operators.quality import SILVER_ROWS_CTE

SECONDS = {"1m": 60, "5m": 300, "15m": 900, "1h": 3600}
TARGETS = ("5m", "15m", "1h")


def fill_intervals(bars: DataFrame) -> DataFrame:
    """All intraday bars, plus one for each empty slot of a coarser interval that finer bars touch.

    Each bar is summed into its slot of every target at least as long as
    itself.  A slot that holds a bar of the target interval is dropped; of the
    others, the shortest interval present makes the new bar (``built_from``).
    """
    known = F.create_map(*[F.lit(x) for pair in SECONDS.items() for x in pair])
    length = F.try_element_at(known, "interval")
    targets = F.array(*[F.struct(F.lit(t).alias("target"), F.lit(SECONDS[t]).alias("seconds")) for t in TARGETS])
    dealt = (bars.withColumn("length", length).withColumn("t", F.explode(F.filter(targets, lambda t: t.seconds >= F.col("length"))))
             .withColumn("slot", F.floor(F.unix_seconds("ts") / F.col("t.seconds")) * F.col("t.seconds")))
    by_interval = dealt.groupBy("ticker", "t", "slot", "length", "interval").agg(
        F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"))
    bar = F.struct("length", "interval", "open", "high", "low", "close", "volume")
    built = (by_interval.groupBy("ticker", "t", "slot").agg(F.min(bar).alias("bar"), F.max("length").alias("longest"))
             .filter(F.col("longest") < F.col("t.seconds"))
             .select("ticker", F.timestamp_seconds("slot").alias("ts"), F.col("t.target").alias("interval"),
                     F.date_from_unix_date(F.floor(F.col("slot") / 86400).cast("int")).alias("date"),
                     "bar.open", "bar.high", "bar.low", "bar.close", "bar.volume", F.col("bar.interval").alias("built_from")))
    return bars.withColumn("built_from", F.lit(None).cast("string")).select(built.columns).unionByName(built)


# DuckDB form: bars are looked up per target, with an anti-join for slots that have one.
FILL_INTERVALS_SQL = f"""WITH {SILVER_ROWS_CTE},
{INTRADAY_PRICES_CTE},
sizes(name, seconds) AS (VALUES ('1m', 60), ('5m', 300), ('15m', 900), ('1h', 3600)),
dealt AS (
  SELECT b.*, s.seconds AS length, t.name AS target, t.seconds, floor(epoch(b.ts) / t.seconds) * t.seconds AS slot
  FROM intraday_prices b JOIN sizes s ON s.name = b."interval" JOIN sizes t ON t.seconds >= s.seconds AND t.name <> '1m'),
chosen AS (
  SELECT *, min(length) OVER w AS shortest, max(length) OVER w AS longest FROM dealt
  WINDOW w AS (PARTITION BY ticker, target, slot))
SELECT ticker, ts, "interval", CAST(date AS DATE) AS date, open, high, low, close, volume, NULL AS built_from FROM intraday_prices
UNION ALL
SELECT ticker, to_timestamp(slot), target, CAST(to_timestamp(slot) AT TIME ZONE 'UTC' AS DATE), list(open ORDER BY ts)[1], max(high), min(low),
       list(close ORDER BY ts DESC)[1], CAST(sum(volume) AS BIGINT), min("interval")
FROM chosen WHERE length = shortest AND longest < seconds GROUP BY ticker, target, slot"""
