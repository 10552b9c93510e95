"""Session settings the jobs are designed for, and helpers for shared paths."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Per-group limits above this size still get a partial top-k before the
# shuffle; Spark's default threshold is 1,000 rows.
GROUP_LIMIT_THRESHOLD = 20_000


def build_session(app: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    AQE coalesces shuffle partitions and splits skewed join partitions at run
    time, so nothing here hard-codes a shuffle width for a given data size.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.optimizer.windowGroupLimitThreshold": str(GROUP_LIMIT_THRESHOLD),
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def allow_group_limit(spark: SparkSession, rows: int) -> None:
    """Let Catalyst push a per-group top-``rows`` below the shuffle.

    Spark inserts a partial ``WindowGroupLimit`` only for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``; raise it when a job
    keeps more rows per group than that.
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    try:
        current = int(spark.conf.get(key))
    except Exception:
        current = 1000
    if rows > current:
        spark.conf.set(key, str(rows))


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  When neither is set, a local session gets one
    under the system temp folder; on a cluster, whose machines don't share
    that folder, this raises.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` (which may hold glob patterns) matches anything, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(jpath)
    return matches is not None and len(matches) > 0


_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def cut_lineage(df: DataFrame, name: str = "lineage", replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint directory and read it back.

    Computing the plan once and continuing from files survives the loss of
    executors and keeps later plans short.  (``DataFrame.checkpoint`` would
    compute an unpersisted plan twice: once to count, once to save.)  Once the
    new table is complete, the files behind ``replaces`` go if an earlier call
    wrote them; nothing may read that table any more.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.parquet(path)
    _written[table] = path
    if replaces is not None:
        drop_written(replaces)
    return table


def drop_written(table: DataFrame) -> None:
    """Remove the files of a table that ``cut_lineage`` returned; other tables stay as they are."""
    path = _written.pop(table, None)
    if path:
        jpath = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
