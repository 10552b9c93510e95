"""Silver → Gold: the nine tables, their contract check, the refresh job and table paging."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from tidemark.functions.scalars import ISO_DATE_PATTERN
from tidemark.operators import news, prices
from tidemark.operators.dedup import latest_ingest_records
from tidemark.operators.prices import DAILY_PRICES_SQL
from tidemark.schemas import GOLD_TABLE_NAMES, GOLD_TABLES, UNIFIED_COLUMNS
from tidemark.session import cut_lineage
from tidemark.sources.lake import write_gold


# What the tables are built from; Silver's hash alone would double the size of a copy.
INPUT_COLUMNS = [c for c in UNIFIED_COLUMNS if c != "publisher"] + ["partition_date"]


def gold_tables(silver: DataFrame, per_ticker: int = 2000, per_source: int = 300, lexicon=None,
                each: Callable[[str, DataFrame], DataFrame] = lambda name, table: table) -> dict[str, DataFrame]:
    """The nine Gold tables from one Silver input.

    ``each`` gets every table as it is built; what it returns takes the
    table's place, also as the input of the tables derived from it.
    """
    daily = each("daily_prices", prices.daily_prices(silver))
    returns = each("daily_returns", prices.daily_returns(prices.primary_source(daily)))
    headlines = each("news_headlines", news.news_headlines(silver, per_ticker, lexicon))
    derived = {
        "top_movers": prices.top_movers(returns),
        "rolling_volatility_7d": prices.rolling_volatility(returns),
        "news_volume_per_coin": news.news_volume(silver),
        "news_sentiment_daily": news.news_sentiment_daily(headlines, returns),
        "intraday_prices": prices.intraday_prices(silver),
        "silver_sample": prices.silver_sample(silver, per_source),
    }
    return {"daily_prices": daily, "daily_returns": returns, "news_headlines": headlines,
            **{name: each(name, table) for name, table in derived.items()}}


def current_silver(silver: DataFrame) -> DataFrame:
    """Silver rows of each record's latest ingest only, so re-ingested copies count once.

    The input is read twice (for the latest date per record and for the
    rows), so it should be a scan of written Silver, not a long plan.
    """
    return latest_ingest_records(silver, "partition_date")


def _overflow(c: str, precision: int, scale: int) -> F.Column:
    """A value that, rounded to ``scale``, does not fit ``decimal(precision, scale)``."""
    return F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({precision},{scale})").isNull()


def check_contract(df: DataFrame, table: str) -> DataFrame:
    """One row for ``table``: rows, duplicate keys, null violations and decimal overflows."""
    spec = GOLD_TABLES[table]
    must = spec.key + spec.required
    null_hit = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in must], F.lit(False))
    over_hit = reduce(lambda a, b: a | b,
                      [_overflow(c, p, s) for c, (p, s) in spec.decimals.items()], F.lit(False))
    # One pass: rows are counted by key first, so that the keys needn't be found in a second one.
    counts = (df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_hit).alias("null_violations"),
                                        F.count_if(over_hit).alias("overflows")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    duplicates = total("rows") - F.count(F.lit(1)) if spec.key else F.lit(0).cast("bigint")
    return counts.agg(F.lit(table).alias("table_name"), total("rows").alias("rows"), duplicates.alias("duplicate_keys"),
                      total("null_violations").alias("null_violations"), total("overflows").alias("overflows"))


def check_gold_contract(tables: dict[str, DataFrame]) -> DataFrame:
    """The declared keys, required columns and decimal sizes checked for every table."""
    return reduce(DataFrame.unionByName, [check_contract(tables[t], t) for t in GOLD_TABLE_NAMES])


def contract_outcome(table: str) -> F.Column:
    """``written``, or the first rule that a row of ``table`` breaks: ``null COLUMN`` or ``overflow COLUMN``."""
    spec = GOLD_TABLES[table]
    broken = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in spec.key + spec.required]
    broken += [F.when(_overflow(c, p, s), F.lit(f"overflow {c}")) for c, (p, s) in spec.decimals.items()]
    return F.coalesce(*broken, F.lit("written"))


def refresh_gold(spark: SparkSession, silver: DataFrame, gold_root: str, updated_at: str,
                 **options) -> DataFrame:
    """Rebuild all nine Gold tables from Silver; returns (table_name, outcome, rows).

    Silver is first reduced to each record's latest ingest.  Every table is
    built and checked before the first one is replaced.  Rows that break its
    contract are not written to it but kept under ``gold_rejected``, with the
    table's name, the reason and the row as JSON; tables built from theirs
    still see them.  A rerun on the same input rewrites the same rows with a
    new ``updated_at``.  Empty Silver writes nothing and returns no rows.
    """
    if silver.isEmpty():
        return spark.createDataFrame([], "table_name string, outcome string, rows bigint")
    checked: dict[str, DataFrame] = {}

    def check(name: str, table: DataFrame) -> DataFrame:
        checked[name] = cut_lineage(table.withColumn("outcome", contract_outcome(name)), name)
        return checked[name].drop("outcome")

    gold_tables(cut_lineage(current_silver(silver.select(*INPUT_COLUMNS)), "current-silver"), each=check, **options)
    good = F.col("outcome") == "written"
    for name, table in checked.items():
        write_gold(table.filter(good), name, gold_root, updated_at)
    rejected = [table.filter(~good).select(F.lit(name).alias("table_name"), F.col("outcome").alias("reason"),
                                           F.to_json(F.struct(*GOLD_TABLES[name].columns)).alias("row"))
                for name, table in checked.items()]
    reduce(DataFrame.unionByName, rejected).write.mode("overwrite").parquet(f"{gold_root.rstrip('/')}/gold_rejected")
    none_yet = spark.createDataFrame([(name, "written", 0) for name in checked], "table_name string, outcome string, rows bigint")
    counts = [table.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows")
              for name, table in checked.items()]
    return (reduce(DataFrame.unionByName, counts, none_yet)
            .groupBy("table_name", "outcome").agg(F.sum("rows").alias("rows")))


def build_gold(spark: SparkSession, silver: DataFrame, gold_root: str, updated_at: str,
               **options) -> DataFrame:
    """Refresh Gold and return the rows written to each table (see ``refresh_gold``)."""
    report = refresh_gold(spark, silver, gold_root, updated_at, **options)
    return report.filter(F.col("outcome") == "written").select("table_name", "rows")


def table_page(table: DataFrame, name: str, limit: int = 50, offset: int = 0,
               column: str | None = None, text: str | None = None, start: str | None = None,
               end: str | None = None) -> DataFrame:
    """One page of an allow-listed Gold table, with the filtered row total on every row.

    ``text`` is matched as ``ILIKE '%text%'`` on ``column`` cast to text (its
    wildcards stay live); an unknown column or a non-ISO date is ignored.
    """
    limit = max(1, min(500, int(limit)))
    offset = max(0, int(offset))
    order = page_order(table, name)
    rows = filter_page(table, column, text, start, end)
    total = rows.agg(F.count(F.lit(1)).alias("filtered_total"))
    page = rows.orderBy(*order).offset(offset).limit(limit)
    return page.crossJoin(F.broadcast(total))


def page_order(table: DataFrame, name: str) -> list[F.Column]:
    """The order of an allow-listed Gold table's rows: its declared order, ties by all columns."""
    if name not in GOLD_TABLES:
        raise ValueError(f"{name!r} is not a Gold table")
    return [F.desc(c) if down else F.asc(c) for c, down in GOLD_TABLES[name].sort_columns(table.columns)]


def filter_page(table: DataFrame, column: str | None, text: str | None, start: str | None, end: str | None) -> DataFrame:
    """The rows that a page's filters keep (see ``table_page``)."""
    rows = table
    if column and text and column in table.columns:
        rows = rows.filter(F.col(column).cast("string").ilike(f"%{text}%"))
    if "date" in table.columns:
        if start and re.match(ISO_DATE_PATTERN, start):
            rows = rows.filter(F.col("date") >= F.to_date(F.lit(start)))
        if end and re.match(ISO_DATE_PATTERN, end):
            rows = rows.filter(F.col("date") <= F.to_date(F.lit(end)))
    return rows


def table_page_after(table: DataFrame, name: str, after: Row | None = None, limit: int = 50, column: str | None = None,
                     text: str | None = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """The page that follows row ``after`` of an earlier page (None: the first page), with the filters of ``table_page``.

    Unlike an offset, the position is a condition on the leading sort column,
    which Parquet statistics of Gold files answer, so a late page reads only
    the files behind it.  ``copy`` numbers equal rows from 1, so that pages
    join without gaps or repeats also where a page ends among equal rows.
    """
    order = page_order(table, name)
    columns = GOLD_TABLES[name].sort_columns(table.columns)
    rows = filter_page(table, column, text, start, end)
    seen, same = 0, F.lit(False)
    if after is not None:
        seen = after["copy"]
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(after[c])) for c, _ in columns])
        reached = F.lit(True)  # equal rows stay; those already seen are skipped below
        for c, down in reversed(columns):
            reached = _behind(c, after[c], down) | (F.col(c).eqNullSafe(F.lit(after[c])) & reached)
        first, down = columns[0]
        if after[first] is not None:
            bound = F.col(first) <= F.lit(after[first]) if down else F.col(first) >= F.lit(after[first])
            rows = rows.filter(bound | F.col(first).isNull() if down else bound)
        rows = rows.filter(reached)
    page = rows.orderBy(*order).offset(seen).limit(max(1, min(500, int(limit))))
    copies = F.row_number().over(Window.partitionBy(*table.columns).orderBy(F.lit(1)))
    return page.withColumn("copy", copies + F.when(same, F.lit(seen)).otherwise(0)).orderBy(*order, "copy")


def _behind(column: str, value: object, down: bool) -> F.Column:
    """Rows that sort strictly behind ``value``; nulls come first in rising and last in falling order."""
    if value is None:
        return F.lit(False) if down else F.col(column).isNotNull()
    return (F.col(column) < F.lit(value)) | F.col(column).isNull() if down else F.col(column) > F.lit(value)


def _table_counts_sql() -> str:
    from tidemark.operators.catalog import NEWS_VOLUME_CTE
    from tidemark.operators.news import KEPT_HEADLINES_CTE
    from tidemark.operators.prices import (
        INTRADAY_PRICES_CTE, RETURNS_CTES, ROLLING_VOLATILITY_BODY, SILVER_SAMPLE_BODY,
        TOP_MOVERS_CTE)
    volatility, sample = ROLLING_VOLATILITY_BODY, SILVER_SAMPLE_BODY
    counts = {
        "daily_prices": "SELECT count(*) FROM daily_prices",
        "daily_returns": "SELECT count(*) FROM daily_returns",
        "top_movers": "SELECT count(*) FROM top_movers",
        "rolling_volatility_7d": f"SELECT count(*) FROM ({volatility})",
        "news_volume_per_coin": "SELECT count(*) FROM news_volume",
        "news_headlines": "SELECT count(*) FROM kept_headlines",
        "news_sentiment_daily": "SELECT count(*) FROM (SELECT DISTINCT date, ticker FROM kept_headlines)",
        "intraday_prices": "SELECT count(*) FROM intraday_prices",
        "silver_sample": f"SELECT count(*) FROM ({sample})",
    }
    body = "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, CAST(({q}) AS BIGINT) AS rows"
                               for name, q in counts.items())
    return f"""WITH {RETURNS_CTES},
{TOP_MOVERS_CTE},
{NEWS_VOLUME_CTE},
{KEPT_HEADLINES_CTE},
{INTRADAY_PRICES_CTE},
counts AS ({body})
SELECT * FROM counts
UNION ALL SELECT 'total', CAST(sum(rows) AS BIGINT) FROM counts"""


TABLE_COUNTS_SQL = _table_counts_sql()

# The second page of 50 daily prices; their key is unique, so no row has copies.
TABLE_PAGE_AFTER_SQL = f"""SELECT *, 1 AS copy FROM ({DAILY_PRICES_SQL})
ORDER BY date DESC NULLS LAST, ticker NULLS FIRST, source NULLS FIRST LIMIT 50 OFFSET 50"""


def _gold_from_silver_sql(select: str) -> str:
    """DuckDB statement over ``bronze_records``: current Silver, the nine tables, then ``select``."""
    from tidemark.operators.catalog import NEWS_VOLUME_CTE
    from tidemark.operators.news import KEPT_HEADLINES_CTE
    from tidemark.operators.prices import (
        DAILY_PRICES_CTE, DAILY_RETURNS_CTE, INTRADAY_PRICES_CTE, PRIMARY_SOURCE_CTE,
        ROLLING_VOLATILITY_BODY, SILVER_SAMPLE_BODY, TOP_MOVERS_CTE)
    from tidemark.plans.silver import BUILD_SILVER_CTE, SILVER_STAGES_CTE
    current = """silver_rows AS (
  SELECT CAST(NULL AS VARCHAR) AS feed, CAST(partition_date AS VARCHAR) AS ingest_date, source,
         source_type, external_id, ticker, date, ts, "interval", open, high, low, close, volume,
         headline, url, publisher, ingested_at
  FROM (SELECT *, max(partition_date) OVER (PARTITION BY source, external_id) AS latest FROM silver)
  WHERE partition_date = latest)"""
    return f"""WITH {SILVER_STAGES_CTE},
{BUILD_SILVER_CTE},
{current},
{DAILY_PRICES_CTE},
{PRIMARY_SOURCE_CTE},
{DAILY_RETURNS_CTE},
{TOP_MOVERS_CTE},
{NEWS_VOLUME_CTE},
{KEPT_HEADLINES_CTE},
{INTRADAY_PRICES_CTE},
rolling_volatility_7d AS ({ROLLING_VOLATILITY_BODY}),
silver_sample AS ({SILVER_SAMPLE_BODY}),
news_sentiment_daily AS (
  SELECT d.date, d.ticker, d.headline_count, r.return_pct
  FROM (SELECT date, ticker, count(*) AS headline_count FROM kept_headlines GROUP BY date, ticker) d
  LEFT JOIN daily_returns r ON r.date = d.date AND r.ticker = d.ticker)
{select}"""


def _refresh_sql() -> str:
    sources = {"news_volume_per_coin": "news_volume", "news_headlines": "kept_headlines"}
    parts = []
    for name, spec in GOLD_TABLES.items():
        # Tone scores lie between -1 and 1, so they fit their decimal; the statement has no scores.
        sizes = {c: size for c, size in spec.decimals.items() if c not in ("sentiment", "avg_sentiment")}
        rules = [f"WHEN \"{c}\" IS NULL THEN 'null {c}'" for c in spec.key + spec.required]
        rules += [f"WHEN \"{c}\" IS NOT NULL AND TRY_CAST(\"{c}\" AS DECIMAL({p},{s})) IS NULL THEN 'overflow {c}'"
                  for c, (p, s) in sizes.items()]
        parts.append(f"SELECT '{name}' AS table_name, CASE {' '.join(rules)} ELSE 'written' END AS outcome, 1 AS n "
                     f"FROM {sources.get(name, name)}\nUNION ALL SELECT '{name}', 'written', 0")
    return _gold_from_silver_sql("SELECT table_name, outcome, CAST(sum(n) AS BIGINT) AS rows FROM ("
                                 + "\nUNION ALL ".join(parts) + ") GROUP BY table_name, outcome")


GOLD_REFRESH_REPORT_SQL = _refresh_sql()
BUILD_GOLD_SQL = f"SELECT table_name, rows FROM ({GOLD_REFRESH_REPORT_SQL}) WHERE outcome = 'written'"


def _contract_sql() -> str:
    sources = {"news_volume_per_coin": "news_volume", "news_headlines": "kept_headlines"}
    parts = []
    for name in GOLD_TABLE_NAMES:
        spec = GOLD_TABLES[name]
        source = sources.get(name, name)
        must = spec.key + spec.required
        nulls = " OR ".join(f'"{c}" IS NULL' for c in must) or "false"
        over = " OR ".join(f'("{c}" IS NOT NULL AND TRY_CAST("{c}" AS DECIMAL({p},{s})) IS NULL)'
                           for c, (p, s) in spec.decimals.items()
                           if not (name == "news_headlines" and c == "sentiment")
                           and not (name == "news_sentiment_daily" and c == "avg_sentiment")) or "false"
        keys = ", ".join(f'"{c}"' for c in spec.key)
        dup = (f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {source}))"
               if spec.key else "0")
        parts.append(f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
                     f"CAST({dup} AS BIGINT) AS duplicate_keys, "
                     f"CAST(count(*) FILTER (WHERE {nulls}) AS BIGINT) AS null_violations, "
                     f"CAST(count(*) FILTER (WHERE {over}) AS BIGINT) AS overflows FROM {source}")
    return _gold_from_silver_sql("\nUNION ALL ".join(parts))


CHECK_GOLD_CONTRACT_SQL = _contract_sql()
