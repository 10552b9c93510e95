"""Reading and writing the lake's layers: Bronze JSON lines, Silver and Gold Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F
from pyspark.sql import types as T

from tidemark.functions.scalars import STRIP_CHARS
from tidemark.schemas import FEEDS, GOLD_TABLES, UNIFIED_COLUMNS, UNIFIED_SCHEMA
from tidemark.session import path_exists

# Bronze files live at bronze/{feed}/{ingest date}/part-*.json (or .json.gz); folders written
# with partitionBy (feed=.../ingest_date=...) are read the same way.
BRONZE_PATH = r"/bronze/(?:feed=)?([^/]+)/(?:ingest_date=)?([^/]+)/[^/]+$"
# Gzip can't be split by readers, so a large file ends after a number of records.
GZIPPED = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}


def bronze_path(root: str, feed: str, ingest_date: str) -> str:
    return f"{root.rstrip('/')}/bronze/{feed}/{ingest_date}"


def write_bronze(records: DataFrame, root: str, feed: str, ingest_date: str, gzipped: bool = False) -> int:
    """Land records as UTF-8 JSON lines of one feed and ingest date; returns the count.

    A rerun replaces that feed and date only.  The count is observed during
    the write, so the records are computed once.
    """
    seen = Observation(f"bronze_{feed}")
    (records.select(*UNIFIED_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("encoding", "UTF-8").options(**GZIPPED if gzipped else {}).json(bronze_path(root, feed, ingest_date)))
    return int(seen.get["rows"])


def land_bronze(records: DataFrame, root: str, gzipped: bool = False) -> None:
    """Land Bronze rows of many feeds and ingest dates in one write, one folder per pair."""
    (records.select("feed", "ingest_date", *UNIFIED_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("encoding", "UTF-8").options(**GZIPPED if gzipped else {})
     .partitionBy("feed", "ingest_date").json(f"{root.rstrip('/')}/bronze"))


def with_landing(df: DataFrame) -> DataFrame:
    """Add ``feed`` and ``ingest_date`` from each row's Bronze file path."""
    path = F.col("_metadata.file_path")
    return df.select(F.regexp_extract(path, BRONZE_PATH, 1).alias("feed"),
                     F.regexp_extract(path, BRONZE_PATH, 2).alias("ingest_date"),
                     *UNIFIED_COLUMNS)


def read_bronze(spark: SparkSession, root: str, ingest_date: str | list[str] | None = None,
                require_rows: bool = True) -> DataFrame:
    """Every feed's Bronze records (of one or several ingest dates, or all) with the fixed schema.

    Only the folders of the chosen dates are listed and read.  Missing feed
    or date folders are skipped; with ``require_rows`` an empty selection
    fails the job.
    """
    base = f"{root.rstrip('/')}/bronze"
    dates = [ingest_date] if isinstance(ingest_date, str) else ingest_date
    paths = []
    for feed in FEEDS:
        for folder, prefix in ((f"{base}/{feed}", ""), (f"{base}/feed={feed}", "ingest_date=")):
            for date in (dates if dates is not None else ["*"]):
                path = f"{folder}/{prefix}{date}" if date != "*" else f"{folder}/*"
                if path_exists(spark, path):
                    paths.append(path)
    if not paths:
        if require_rows:
            raise ValueError(f"no Bronze rows for ingest date {ingest_date or 'any'} under {root}")
        return spark.createDataFrame([], UNIFIED_SCHEMA).select(
            F.lit(None).cast("string").alias("feed"), F.lit(None).cast("string").alias("ingest_date"),
            *UNIFIED_COLUMNS)
    df = with_landing(spark.read.schema(UNIFIED_SCHEMA).option("encoding", "UTF-8")
                      .option("ignoreMissingFiles", "true").json(paths))
    if require_rows and df.isEmpty():
        raise ValueError(f"no Bronze rows for ingest date {ingest_date or 'any'} under {root}")
    return df


def write_silver(silver: DataFrame, root: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Parquet partitioned by record type and ingest date; replaces only the partitions written.

    Rows are sorted by ticker and date within each file, so Parquet min/max
    statistics skip row groups for ticker and date filters.  ``finish`` adds
    columns that follow from the others, once the rows are where they are written.
    """
    # Rows of one partition meet in few tasks, so that a run writes few files; large partitions are split again.
    laid = silver.hint("rebalance", "source_type", "partition_date").sortWithinPartitions("source_type", "partition_date", "ticker", "date")
    (finish(laid).write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_type", "partition_date").parquet(f"{root.rstrip('/')}/silver"))


def empty_silver(spark: SparkSession, root: str, source_type: str, partition_date: str) -> None:
    """Replace one Silver partition by one without rows."""
    folder = f"{root.rstrip('/')}/silver"
    rows = spark.read.parquet(folder).drop("source_type", "partition_date").limit(0)
    rows.write.mode("overwrite").parquet(f"{folder}/source_type={source_type}/partition_date={partition_date}")


def read_silver(spark: SparkSession, root: str, ingest_date: str | None = None) -> DataFrame:
    """Silver rows, optionally of one ingest date (pruned to that partition)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/silver")
    if ingest_date is not None:
        df = df.filter(F.col("partition_date") == F.to_date(F.lit(ingest_date)))
    return df


def gold_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/gold/{table}"


def write_gold(df: DataFrame, table: str, root: str, updated_at: str) -> None:
    """Full refresh of one Gold table in its declared shape, stamped with ``updated_at``.

    Declared decimals are applied on the way out; the caller checks the
    table's constraints first.  Files follow the table's order, so that their
    statistics lead a page or a date filter to the few files that it needs.
    """
    spec = GOLD_TABLES[table]
    cols = []
    for c in spec.columns:
        if c in spec.decimals:
            precision, scale = spec.decimals[c]
            cols.append(F.col(c).cast(f"decimal({precision},{scale})").alias(c))
        else:
            cols.append(F.col(c))
    out = df.select(*cols, F.to_timestamp(F.lit(updated_at)).alias("updated_at"))
    order = [F.desc(c) if down else F.asc(c) for c, down in spec.sort_columns(spec.columns)]
    out.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(gold_path(root, table))


def write_gold_jdbc(df: DataFrame, table: str, url: str, properties: dict[str, str]) -> None:
    """Full refresh of a Gold table over JDBC that keeps the table's DDL (truncate, then insert)."""
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties))


def lake_inventory(files: DataFrame) -> DataFrame:
    """Files and bytes per (layer, group, ingest date), with layer subtotals and a grand total.

    Only paths of exactly four parts count.  Subtotal rows carry null in the
    rolled-up columns.
    """
    parts = F.split("path", "/")
    rows = (files.filter(F.size(parts) == 4)
            .select(F.get(parts, 0).alias("layer"),
                    F.regexp_replace(F.get(parts, 1), "^source_type=", "").alias("group"),
                    F.regexp_replace(F.get(parts, 2), "^partition_date=", "").alias("ingest_date"),
                    "bytes"))
    return (rows.rollup("layer", "group", "ingest_date")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").cast("bigint").alias("bytes")))


def preview_records(spark: SparkSession, path: str, n: int = 25) -> DataFrame:
    """The first ``n`` (1..500) non-blank lines of a Bronze file, parsed; bad lines kept as text.

    Lines are numbered in file order; a line that is not a JSON record keeps
    its text in ``_raw`` and nulls elsewhere.
    """
    n = max(1, min(500, int(n)))
    lines = (spark.read.text(path).withColumn("_line", F.monotonically_increasing_id())
             .filter(F.regexp_replace("value", rf"{STRIP_CHARS}+", "") != ""))
    first = lines.orderBy("_line").limit(n)
    # A malformed line parses to all-null fields, with its text in the corrupt-record field.
    schema = T.StructType(list(UNIFIED_SCHEMA.fields) + [T.StructField("_corrupt", T.StringType())])
    parsed = first.withColumn("_r", F.from_json("value", schema,
                                                 {"columnNameOfCorruptRecord": "_corrupt"}))
    good = (F.col("value").rlike(r"^\s*\{") & F.col("_r").isNotNull()
            & F.col("_r._corrupt").isNull())
    # At most n rows remain, so numbering them in one window is cheap.
    return parsed.select(F.row_number().over(Window.orderBy("_line")).alias("line"),
                         *[F.when(good, F.col(f"_r.{c}")).alias(c) for c in UNIFIED_COLUMNS],
                         F.when(~good, F.col("value")).alias("_raw"))


# DuckDB form over ``lake_files``.
LAKE_INVENTORY_SQL = """
SELECT layer, "group", ingest_date, count(*) AS files, CAST(sum(bytes) AS BIGINT) AS bytes
FROM (SELECT p[1] AS layer, regexp_replace(p[2], '^source_type=', '') AS "group",
             regexp_replace(p[3], '^partition_date=', '') AS ingest_date, bytes
      FROM (SELECT string_split(path, '/') AS p, bytes FROM lake_files) WHERE len(p) = 4)
GROUP BY ROLLUP (layer, "group", ingest_date)"""
