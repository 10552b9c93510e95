"""Raw inputs to Gold in one run: land every feed, clean it, rebuild Gold and keep the run's metrics.

Every count is taken while its layer is written, so nothing is computed again
to be counted.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.plans import gold, silver
from tidemark.schemas import GOLD_TABLE_NAMES, UNIFIED_COLUMNS, UNIFIED_SCHEMA
from tidemark.sources import archives, charts, crypto, feeds, lake

METRICS_SCHEMA = "run_id bigint, job string, metric string, labels string, value double, pushed_at timestamp"
INPUTS = ("stock_lines", "crypto_csv_rows", "candle_payloads", "chart_payloads", "feed_documents", "coins")


def land(records: DataFrame, lake_root: str, feed: str, ingest_date: str) -> DataFrame:
    """Land records as one feed's Bronze files of a date, in place of earlier ones, and read them back."""
    lake.write_bronze(records, lake_root, feed, ingest_date)
    return records.sparkSession.read.schema(UNIFIED_SCHEMA).json(lake.bronze_path(lake_root, feed, ingest_date)).select(*UNIFIED_COLUMNS)


def crypto_feeds(records: DataFrame) -> dict[str, DataFrame]:
    """Records of the per-coin archive by the feed they land in: prices apart from headlines."""
    is_news = F.col("source_type") == "crypto_news"
    return {"crypto_bulk": records.filter(~is_news), "crypto_news": records.filter(is_news)}


def feed_records(inputs: dict[str, DataFrame], ingest_date: str, ingested_at: str) -> dict[str, DataFrame]:
    """The records that the raw ``inputs`` give, by feed."""
    return {
        "stocks": archives.ingest_stock_archive(inputs["stock_lines"], ingested_at),
        **crypto_feeds(crypto.ingest_crypto_archive(inputs["crypto_csv_rows"], ingested_at)),
        "crypto_live": crypto.ingest_crypto_candles(inputs["candle_payloads"], inputs["coins"], ingested_at),
        "intraday": charts.ingest_intraday_charts(inputs["chart_payloads"], ingested_at),
        "news_rss": feeds.ingest_news_feeds(inputs["feed_documents"], inputs["coins"], inputs["stock_lines"], ingest_date, ingested_at),
    }


def metrics_path(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/run_metrics"


def append_metrics(metrics: DataFrame, lake_root: str) -> None:
    """Add a run's metrics to the lake's ``run_metrics`` table, which ``layer_metrics`` reads."""
    metrics.write.mode("append").parquet(metrics_path(lake_root))


def full_refresh(spark: SparkSession, inputs: dict[str, DataFrame], lake_root: str, ingest_date: str, ingested_at: str,
                 store: Callable[[DataFrame, str], None] = append_metrics) -> DataFrame:
    """Fill the lake from all raw ``inputs`` (see ``INPUTS``); returns (job, metric, labels, value).

    One row counts the records of each feed, the steps of Silver and the rows of
    each Gold table, zeros included.  A rerun replaces the same ingest date and
    returns the same rows.  ``store`` also gets the seconds that each feed and
    layer took; if it fails, the run goes on with a warning.
    """
    counts: list[tuple[str, str, str, float]] = []
    seconds: list[tuple[str, str, str, float]] = []

    def timed(job: str, metric: str, labels: str, work: Callable[[], object]) -> object:
        begin = time.monotonic()
        result = work()
        seconds.append((job, metric, labels, time.monotonic() - begin))
        return result

    for feed, records in feed_records(inputs, ingest_date, ingested_at).items():
        landed = timed("bronze", "bronze_duration_seconds", f"source={feed}",
                       lambda: lake.write_bronze(records, lake_root, feed, ingest_date, gzipped=True))
        counts.append(("bronze", "bronze_rows_total", f"source={feed}", float(landed)))
    cleaned = {"rows_in": 0, "exact_duplicates": 0, "near_duplicates": 0, "invalid": 0, "rows_out": 0}
    if sum(value for *_, value in counts):
        bronze = lake.read_bronze(spark, lake_root, ingest_date)
        cleaned = timed("silver", "layer_duration_seconds", "layer=silver", lambda: silver.write_clean(bronze, lake_root))
    counts += [("silver", f"silver_{'invalid_rows' if name == 'invalid' else name}", "", float(n)) for name, n in cleaned.items()]
    written: dict[str, int] = {}
    if cleaned["rows_out"]:
        report = timed("gold", "layer_duration_seconds", "layer=gold", lambda: gold.build_gold(
            spark, lake.read_silver(spark, lake_root), lake_root, ingested_at).collect())
        written = {r["table_name"]: r["rows"] for r in report}
    counts += [("gold", "gold_rows", f"table={name}", float(written.get(name, 0))) for name in GOLD_TABLE_NAMES]

    rows = spark.createDataFrame(counts, "job string, metric string, labels string, value double")
    try:
        run = spark.createDataFrame(counts + seconds, rows.schema).select(
            F.lit(time.time_ns() // 1_000_000).alias("run_id"), "*", F.current_timestamp().alias("pushed_at"))
        store(run, lake_root)
    except Exception:  # metrics only describe the run, whose tables are complete
        logging.getLogger(__name__).warning("the run's metrics could not be stored", exc_info=True)
    return rows
