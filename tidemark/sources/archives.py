"""Daily stock and ETF archive lines (``Date,Open,High,Low,Close,Volume,OpenInt``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.scalars import (
    DECIMAL_PATTERN, STRIP_CHARS, external_id, lenient_double, lenient_long, strip_space,
    ticker_from_file,
)
from tidemark.sources.records import unified

ARCHIVE_SUFFIX = ".us.txt"
STOCK_SOURCE = "cryptodatadownload_stock"
ETF_SOURCE = "cryptodatadownload_etf"


def archive_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``*.us.txt`` files only (backups and other files are skipped)."""
    return lines.filter(F.substring_index("file_path", "/", -1).endswith(ARCHIVE_SUFFIX))


def stock_records(lines: DataFrame, ingested_at: str) -> DataFrame:
    """One ``stock_ohlcv`` record per archive line; repeated lines give repeated records."""
    ticker = ticker_from_file("file_path")
    source = F.when(F.lower("file_path").contains("etf"), ETF_SOURCE).otherwise(STOCK_SOURCE)
    date = strip_space("date")
    return unified(
        lines, source=source, source_type=F.lit("stock_ohlcv"),
        external_id=external_id(ticker, date, source), ticker=ticker, date=date,
        open=lenient_double("open"), high=lenient_double("high"), low=lenient_double("low"),
        close=lenient_double("close"), volume=lenient_long("volume"),
        ingested_at=F.lit(ingested_at))


def ingest_stock_archive(lines: DataFrame, ingested_at: str,
                         tickers: list[str] | None = None) -> DataFrame:
    """Archive lines of every ``*.us.txt`` file (or an allow-list of tickers) as records."""
    kept = archive_lines(lines)
    if tickers is not None:
        kept = kept.filter(ticker_from_file("file_path").isin([t.upper() for t in tickers]))
    return stock_records(kept, ingested_at)


def ingest_recent_stock_files(lines: DataFrame, ingested_at: str, records: int = 1_000_000,
                              files: int | None = None) -> DataFrame:
    """Records of the most recently modified files first, stopping at ``records`` lines.

    Of the newest ``files`` files (default ``max(50, records // 3000)``), whole
    files are taken while the total stays within ``records``; the next file
    contributes its lowest-numbered lines up to exactly ``records``.  The file
    list is bounded by ``files``, so it is broadcast to pick the lines.
    """
    files = files if files is not None else max(50, records // 3000)
    eligible = archive_lines(lines)
    per_file = (eligible.groupBy("file_path")
                .agg(F.max("file_modified").alias("_modified"), F.count(F.lit(1)).alias("_lines")))
    order = [F.desc("_modified"), F.asc("file_path")]
    before = F.coalesce(F.sum("_lines").over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = (per_file.orderBy(*order).limit(files)
              .withColumn("_before", before)
              .filter(F.col("_before") < records)
              .withColumn("_take", F.least(F.col("_lines"), F.lit(records) - F.col("_before")))
              .select("file_path", "_lines", "_take"))
    picked = eligible.join(F.broadcast(chosen), "file_path")
    whole = picked.filter(F.col("_take") == F.col("_lines"))
    partial = (picked.filter(F.col("_take") < F.col("_lines"))
               .withColumn("_n", F.row_number().over(
                   Window.partitionBy("file_path").orderBy("line_no")))
               .filter(F.col("_n") <= F.col("_take")).drop("_n"))
    return stock_records(whole.unionByName(partial), ingested_at)


# DuckDB forms over ``stock_lines``, with the ingest time of the registered run.
def _stock_records_sql(lines: str, ingested_at: str) -> str:
    strip = f"'^{STRIP_CHARS}+|{STRIP_CHARS}+$'"

    def num(c: str) -> str:
        trimmed = f"regexp_replace({c}, {strip}, '', 'g')"
        return (f"CASE WHEN regexp_full_match({trimmed}, '{DECIMAL_PATTERN[1:-1]}') "
                f"THEN CAST({trimmed} AS DOUBLE) END")

    return f"""SELECT source, 'stock_ohlcv' AS source_type,
       ticker || '|' || coalesce(d, 'None') || '|' || source AS external_id, ticker, d AS date,
       CAST(NULL AS VARCHAR) AS ts, CAST(NULL AS VARCHAR) AS "interval",
       {num('open')} AS open, {num('high')} AS high, {num('low')} AS low, {num('close')} AS close,
       TRY_CAST(trunc({num('volume')}) AS BIGINT) AS volume,
       CAST(NULL AS VARCHAR) AS headline, CAST(NULL AS VARCHAR) AS url,
       CAST(NULL AS VARCHAR) AS publisher, '{ingested_at}' AS ingested_at
FROM (SELECT *, upper(split_part(regexp_extract(file_path, '[^/]+$'), '.', 1)) AS ticker,
             CASE WHEN contains(lower(file_path), 'etf') THEN '{ETF_SOURCE}'
                  ELSE '{STOCK_SOURCE}' END AS source,
             regexp_replace(date, {strip}, '', 'g') AS d
      FROM {lines})"""


ARCHIVE_LINES_SQL = "(SELECT * FROM stock_lines WHERE regexp_extract(file_path, '[^/]+$') LIKE '%.us.txt')"
INGEST_STOCK_ARCHIVE_SQL = _stock_records_sql(ARCHIVE_LINES_SQL, "2025-03-31T00:00:00")

INGEST_RECENT_STOCK_FILES_SQL = _stock_records_sql(f"""(
  WITH eligible AS {ARCHIVE_LINES_SQL},
  chosen AS (
    SELECT file_path, n, coalesce(sum(n) OVER (ORDER BY m DESC, file_path
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM (SELECT file_path, max(file_modified) AS m, count(*) AS n FROM eligible
          GROUP BY file_path ORDER BY m DESC, file_path LIMIT 333)),
  numbered AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.file_path ORDER BY e.line_no) AS rn,
           least(c.n, 1000000 - c.before) AS take
    FROM eligible e JOIN chosen c ON e.file_path = c.file_path WHERE c.before < 1000000)
  SELECT * EXCLUDE (rn, take) FROM numbered WHERE rn <= take)""", "2025-03-31T00:00:00")
