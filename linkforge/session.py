"""Session helpers: a sensible local session and reliable checkpointing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "linkforge", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting covers hub targets; UTC keeps feed timestamps
    stable; the web UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be on storage every executor can reach (HDFS,
    S3, a shared mount) and must be configured; the job stops otherwise.  A
    local-mode session without the setting, where driver and executors share
    one machine, gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder so iterative "
                "and numbering jobs can cut lineage reliably"
            )
        import tempfile

        configured = tempfile.mkdtemp(prefix="linkforge-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one,
    and keeps the output partitioning so later joins on the same keys do not
    shuffle again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables under the shared checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linkforge-work/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "state") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used for the per-round state of iterative jobs.  Besides cutting lineage,
    reading the files back gives the optimiser statistics from real file sizes;
    a checkpointed plan would carry its estimated statistics into the next
    round, and join estimates multiply from round to round.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.parquet(path)
    out._linkforge_path = path
    return out


def release(df: DataFrame) -> None:
    """Delete the folder behind a DataFrame made by :func:`materialize` in this run.

    Iterative jobs call it on a round's state once the next round is stored,
    so the checkpoint folder holds about two rounds at a time.  DataFrames not
    made by :func:`materialize` are left alone.
    """
    path = getattr(df, "_linkforge_path", None)
    if not path:
        return
    sc = df.sparkSession.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(jpath, True)
    df._linkforge_path = None
