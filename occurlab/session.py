"""Spark session defaults and the shared work folder used for checkpoints and job outputs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution (runtime broadcast choice, skew-join
# splitting, partition coalescing), UTC so dates never shift, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "occurlab", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset and pass ``spark.checkpoint.dir`` (a shared folder)
    in ``extra_conf`` or the cluster defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written outputs.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
    fresh temporary folder, because there the local disk is the whole cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="occurlab-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """A folder no other run uses, under the work root, for one job's written outputs."""
    return f"{work_root(spark)}/runs/{job_name}-{uuid.uuid4().hex[:12]}"


def state_folder(spark: SparkSession, job_name: str, data_dir: str) -> str:
    """The folder in which a job keeps its progress on the exports in ``data_dir``. Every call gives
    the same one, in later sessions too, so a job that was stopped goes on where it was."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/state/{job_name}-{source}"


def materialize(df):
    """Cut a long lineage by writing ``df`` as a Parquet table in the shared work folder and
    reading it back.

    Used after stages that several later branches read: the stage is computed once (an eager
    ``checkpoint()`` of an unpersisted plan computes it twice), a lost executor recomputes from
    the written table rather than from the raw exports, and later reads prune columns.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
