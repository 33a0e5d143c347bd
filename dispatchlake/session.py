"""Session helpers: recommended settings and a shared scratch location for jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans shuffles at run time,
# splits skewed join partitions and coalesces small ones; no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "dispatchlake", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line use and tests).

    With ``master`` None the master comes from the launcher (spark-submit or cluster
    defaults).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def runs_on_one_machine(master: str) -> bool:
    """Whether the driver and all executors share one file system (``local``, ``local[n]``)."""
    return master.split("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``.

    Without that setting a single-machine session gets a fresh temporary folder. A cluster
    has no folder that is safe to guess, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not runs_on_one_machine(sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dispatchlake-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For a narrow intermediate that several branches of one plan consume: each branch
    reads the checkpoint instead of re-running the scan and parse upstream of it, and a
    lost executor does not force the upstream work to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_once(df, name: str):
    """``df`` written as a Parquet table in the scratch folder and read back.

    Spark then knows the table's true size: it broadcasts a small summary instead of
    shuffling the large table that the summary came from, and it can split a hot key.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "dispatchlake", f"{name}-{uuid.uuid4().hex[:12]}")
