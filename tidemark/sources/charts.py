"""Landed intraday chart responses: parallel arrays zipped into bar records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.scalars import epoch_day, external_id, utc_iso_time
from tidemark.sources.records import unified

CHART_SCHEMA = (
    "chart struct<result: array<struct<timestamp: array<double>, indicators: struct<"
    "quote: array<struct<open: array<double>, high: array<double>, low: array<double>, "
    "close: array<double>, volume: array<double>>>>>>>")
QUOTE_FIELDS = ["open", "high", "low", "close", "volume"]


def chart_slots(payloads: DataFrame) -> DataFrame:
    """One row per slot of the first result: time with the quote values at that index.

    ``arrays_zip`` pads shorter arrays with null; a missing array reads as an
    empty one.  Unparseable bodies, null results and empty quote lists give
    no slots, and never fail the job.
    """
    parsed = payloads.withColumn("_p", F.from_json("body", CHART_SCHEMA))
    result = F.get(F.col("_p.chart.result"), 0)
    quote = F.get(result.getField("indicators").getField("quote"), 0)
    empty = F.array().cast("array<double>")
    arrays = [F.coalesce(result.getField("timestamp"), empty).alias("t")] + [
        F.coalesce(quote.getField(f), empty).alias(f) for f in QUOTE_FIELDS]
    usable = parsed.filter(quote.isNotNull())
    return (usable.select("payload_id", "ticker", "interval", F.inline(F.arrays_zip(*arrays)))
            .filter(F.col("t").isNotNull() & F.col("close").isNotNull()))


def ingest_intraday_charts(payloads: DataFrame, ingested_at: str) -> DataFrame:
    """Chart responses as ``intraday`` bar records; a volume of 0 or null is null."""
    slots = chart_slots(payloads)
    ticker = F.upper("ticker")
    ts = utc_iso_time(F.col("t"))
    volume = F.col("volume").try_cast("bigint")
    return unified(
        slots, source=F.concat(F.lit("yahoo_"), F.col("interval")), source_type=F.lit("intraday"),
        external_id=external_id(ticker, ts, F.col("interval")), ticker=ticker,
        date=epoch_day(F.col("t")).cast("string"), ts=ts, interval=F.col("interval"),
        open=F.col("open"), high=F.col("high"), low=F.col("low"), close=F.col("close"),
        volume=F.when(volume != 0, volume), ingested_at=F.lit(ingested_at))
