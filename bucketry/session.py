"""Spark session defaults and durable scratch space.

Jobs that change a bucket must not recompute their side effects, so their listings and ledgers
are frozen: written once as Parquet into the folder the cluster names in
``spark.checkpoint.dir`` (a shared filesystem on a real cluster). That folder is read from the
session and never invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "bucketry", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE is on so that shuffle partition counts follow the data; the session time zone is UTC
    because every timestamp in the estate is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session.

    On a cluster this must be the shared folder named in ``spark.checkpoint.dir``; if none is
    named the call raises, because a machine-local folder would lose frozen ledgers with their
    executor. Only a single-machine (``local``) session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder to freeze their "
                "listings and ledgers"
            )
        configured = tempfile.mkdtemp(prefix="bucketry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint folder for tables a job writes."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/bucketry-{name}-{uuid.uuid4().hex}"


def freeze(df: DataFrame, name: str = "frozen") -> DataFrame:
    """Materialize ``df`` once, durably, and return a DataFrame that reads the stored result.

    The rows are written as Parquet to a fresh folder under the checkpoint folder: compressed,
    columnar (later steps read only the columns they use) and on shared storage, so losing an
    executor loses nothing. Executor side effects inside ``df`` (writes, deletes) run once per
    successful task; later actions on the returned DataFrame read the stored rows instead.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
