"""Readers of raw files as landed on disk: archive text files, coin CSV files, file listings.

They produce the same rows as the landed tables the ingest operators take
(``stock_lines``, ``crypto_csv_rows``, ``lake_files``), so a job can start
from either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

ARCHIVE_FIELDS = ["date", "open", "high", "low", "close", "volume", "openint"]
CRYPTO_FIELDS = ["row_index", "begins_at", "open_price", "close_price", "high_price",
                 "low_price", "symbol", "articles"]


def _strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_stock_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of ``*.us.txt`` archive files (``Date,Open,High,Low,Close,Volume,OpenInt``).

    Every field is read as text; the ingest operators parse them.  Missing
    folders are skipped.  ``line_no`` increases in file order within each
    read split; exact line numbers come with a landed line table.
    """
    df = (spark.read.schema(_strings(ARCHIVE_FIELDS)).option("header", "true")
          .option("pathGlobFilter", "*.us.txt").option("recursiveFileLookup", "true")
          .option("ignoreMissingFiles", "true").csv(paths))
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("file_modified"),
                     (F.monotonically_increasing_id() + 2).alias("line_no"), *ARCHIVE_FIELDS)


def read_crypto_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of per-coin CSV files: unnamed index, dates, prices, symbol, article list text.

    Quoted fields may span lines and escape quotes by doubling them.
    """
    df = (spark.read.schema(_strings(CRYPTO_FIELDS)).option("header", "true")
          .option("multiLine", "true").option("escape", '"').option("pathGlobFilter", "*.csv")
          .option("recursiveFileLookup", "true").csv(paths))
    return df.select(F.col("_metadata.file_name").alias("file_name"), *CRYPTO_FIELDS)


def list_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """(path relative to ``root``, bytes, modified) of every file under the lake root.

    The binary-file source lists files without reading their content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    base = F.regexp_replace(F.col("path"), r"^.*?" + root.rstrip("/").split("://")[-1] + "/", "")
    return files.select(base.alias("path"), F.col("length").alias("bytes"),
                        F.col("modificationTime").alias("modified"))
