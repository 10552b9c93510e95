"""Record hashing, validation, routing and null profiling of Bronze rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.scalars import ISO_DATE_PATTERN, parse_business_date
from tidemark.schemas import INTRADAY_TYPE, NEWS_TYPES

PROFILED_COLUMNS = ["source", "source_type", "ticker", "date", "close", "volume", "headline"]


def hashed_text() -> Column:
    """The text behind a record's hash: ``source|external_id|ingested_at``, nulls as ''."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ("source", "external_id", "ingested_at")])


def record_hash(records: DataFrame) -> DataFrame:
    """Add ``dedup_hash``: SHA-256 hex of ``source|external_id|ingested_at``, nulls as ''."""
    return records.withColumn("dedup_hash", F.sha2(hashed_text(), 256))


def drop_invalid(records: DataFrame) -> DataFrame:
    """Keep rows with a source, type, natural key and a valid ``YYYY-MM-DD`` date.

    The date column comes out parsed as a ``date``.  A null ticker, price or
    headline passes; repeats are kept.
    """
    parsed = parse_business_date("date")
    return (records
            .filter(F.col("source").isNotNull() & F.col("source_type").isNotNull()
                    & F.col("external_id").isNotNull() & parsed.isNotNull())
            .withColumn("date", parsed))


def route_records(silver: DataFrame, kind: str) -> DataFrame:
    """Rows of one record kind: ``news``, ``intraday``, or ``price`` (every other type)."""
    st = F.col("source_type")
    if kind == "news":
        return silver.filter(st.isin(NEWS_TYPES))
    if kind == "intraday":
        return silver.filter(st == INTRADAY_TYPE)
    if kind == "price":
        return silver.filter(~st.isin(NEWS_TYPES + [INTRADAY_TYPE]))
    raise ValueError(f"unknown record kind {kind!r}")


def null_counts(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count per column in one scan; blank strings are not null, empty input gives 0."""
    columns = columns or PROFILED_COLUMNS
    counts = records.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


# DuckDB form of the Silver rows: Bronze rows that pass drop_invalid, date parsed.
SILVER_ROWS_CTE = f"""silver_rows AS (
  SELECT feed, ingest_date, source, source_type, external_id, ticker,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, ts, "interval",
         open, high, low, close, volume, headline, url, publisher, ingested_at
  FROM bronze_records
  WHERE source IS NOT NULL AND source_type IS NOT NULL AND external_id IS NOT NULL
    AND regexp_full_match(date, '{ISO_DATE_PATTERN[1:-1]}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
)"""

DROP_INVALID_SQL = f"WITH {SILVER_ROWS_CTE} SELECT * FROM silver_rows"

RECORD_HASH_SQL = """
SELECT *, sha256(coalesce(source, '') || '|' || coalesce(external_id, '') || '|'
                 || coalesce(ingested_at, '')) AS dedup_hash
FROM bronze_records
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
    f"FROM bronze_records" for c in PROFILED_COLUMNS)
