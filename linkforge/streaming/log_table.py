"""An append-only table of micro-batch outputs, safe to replay after a restart.

Each micro-batch writes into ``<table>/batch_id=<n>/attempt=<uuid>/`` and is
committed by Spark's ``_SUCCESS`` marker.  A replayed batch whose earlier
attempt committed is skipped; an attempt that died half-way is ignored by
readers.  Nothing is ever deleted or overwritten, so a restart can neither lose
nor double a batch.  Readers see, per batch, the first committed attempt; for
upsert tables the newest batch's row wins per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _committed_attempts(spark: SparkSession, table: str) -> dict[int, str]:
    """``batch_id -> path`` of the first committed attempt of each batch (metadata listing only)."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return {}
    out: dict[int, str] = {}
    for batch_dir in fs.listStatus(root):
        name = batch_dir.getPath().getName()
        if not batch_dir.isDirectory() or not name.startswith("batch_id="):
            continue
        batch_id = int(name.split("=", 1)[1])
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(batch_dir.getPath())
            if a.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            out[batch_id] = attempts[0]
    return out


def append_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows, unless that batch already committed."""
    spark = df.sparkSession
    fs, attempts = _fs(spark, f"{table.rstrip('/')}/batch_id={batch_id}/*/_SUCCESS")
    if fs.globStatus(attempts):  # looks at this batch's folder only
        return
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{table.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def newest_batch(spark: SparkSession, table: str) -> int | None:
    """The number of the newest committed batch, or null if there is none."""
    return max(_committed_attempts(spark, table), default=None)


def read_all(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed rows with a ``batch_id`` column."""
    attempts = _committed_attempts(spark, table)
    if not attempts:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint")).limit(0)
    paths = [path for _, path in sorted(attempts.items())]
    # Below the table's folder, Spark reads the batch and the attempt off the folder names.
    rows = spark.read.option("basePath", table).schema(schema).parquet(*paths)
    return rows.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("bigint"))


def read_latest(spark: SparkSession, table: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Upsert view: per key, the row of the newest committed batch."""
    rows = read_all(spark, table, schema)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select(*keys, "r.*")

