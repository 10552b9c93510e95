"""Run metrics per layer, and row counts of the Gold tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """The latest push of each (metric, labels): by push time, ties to the greatest run id.

    ``item`` is the value of the first ``name=value`` label (null when there is none).
    """
    latest = F.max_by("value", F.struct("pushed_at", "run_id"))
    return (metrics.groupBy("metric", "labels").agg(latest.alias("value"))
            .withColumn("item", F.when(F.col("labels").contains("="),
                                       F.regexp_extract("labels", r"^[^=,]*=([^,]*)", 1))))


def layer_metrics(metrics: DataFrame) -> DataFrame:
    """(layer, item, measure, value) rows: per source, per table, and per-layer totals.

    Every row is a sum of contributions that skips nulls; a row whose
    contributions are all missing is left out.
    """
    m = latest_metrics(metrics)

    def part(metric: str, layer: str, item, measure: str) -> DataFrame:
        return m.filter(F.col("metric") == metric).select(
            F.lit(layer).alias("layer"), item.cast("string").alias("item"),
            F.lit(measure).alias("measure"), "value")

    item, none, total = F.col("item"), F.lit(None), F.lit("total")
    layer_seconds = m.filter(F.col("metric") == "layer_duration_seconds")
    parts = [
        part("bronze_rows_total", "bronze", item, "rows"),
        part("bronze_duration_seconds", "bronze", item, "seconds"),
        part("silver_rows_out", "silver", none, "rows_out"),
        part("silver_exact_duplicates", "silver", none, "duplicates"),
        part("silver_near_duplicates", "silver", none, "duplicates"),
        part("gold_rows", "gold", item, "rows"),
        part("bronze_rows_total", "bronze", total, "rows"),
        part("bronze_duration_seconds", "bronze", total, "seconds"),
        part("silver_rows_out", "silver", total, "rows"),
        part("gold_rows", "gold", total, "rows"),
        layer_seconds.filter(F.col("item").isin("silver", "gold")).select(
            F.col("item").alias("layer"), total.alias("item"), F.lit("seconds").alias("measure"),
            "value"),
    ]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("layer", "item", "measure").agg(F.sum("value").alias("value"))
            .filter(F.col("value").isNotNull()))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table (0 when empty) and a ``total`` row with their sum."""
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()])
    total = counts.agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("total").alias("table_name"), "rows")
    return counts.unionByName(total)


# DuckDB form over ``run_metrics``.
LAYER_METRICS_SQL = """
WITH latest AS (
  SELECT metric, value,
         CASE WHEN contains(labels, '=') THEN regexp_extract(labels, '^[^=,]*=([^,]*)', 1) END AS item
  FROM (SELECT *, row_number() OVER (PARTITION BY metric, labels
                                     ORDER BY pushed_at DESC, run_id DESC) AS rn FROM run_metrics)
  WHERE rn = 1),
parts AS (
  SELECT 'bronze' AS layer, item, 'rows' AS measure, value FROM latest WHERE metric = 'bronze_rows_total'
  UNION ALL SELECT 'bronze', item, 'seconds', value FROM latest WHERE metric = 'bronze_duration_seconds'
  UNION ALL SELECT 'silver', NULL, 'rows_out', value FROM latest WHERE metric = 'silver_rows_out'
  UNION ALL SELECT 'silver', NULL, 'duplicates', value FROM latest
            WHERE metric IN ('silver_exact_duplicates', 'silver_near_duplicates')
  UNION ALL SELECT 'gold', item, 'rows', value FROM latest WHERE metric = 'gold_rows'
  UNION ALL SELECT 'bronze', 'total', 'rows', value FROM latest WHERE metric = 'bronze_rows_total'
  UNION ALL SELECT 'bronze', 'total', 'seconds', value FROM latest WHERE metric = 'bronze_duration_seconds'
  UNION ALL SELECT 'silver', 'total', 'rows', value FROM latest WHERE metric = 'silver_rows_out'
  UNION ALL SELECT 'gold', 'total', 'rows', value FROM latest WHERE metric = 'gold_rows'
  UNION ALL SELECT item, 'total', 'seconds', value FROM latest
            WHERE metric = 'layer_duration_seconds' AND item IN ('silver', 'gold'))
SELECT layer, item, measure, sum(value) AS value FROM parts
GROUP BY layer, item, measure HAVING sum(value) IS NOT NULL"""
