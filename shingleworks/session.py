"""Session helpers shared by the jobs.

Jobs never create their own session; they receive one.  These helpers only read
settings from it and adapt a plan to the parallelism it offers.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_local_session(app_name: str = "shingleworks", cores: int | str = "*") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the context).  When neither exists, a local
    session gets a fresh temporary folder, and a cluster's raises an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="shingleworks-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-repartition ``df`` when it has fewer partitions than the cluster has cores.

    A large input already arrives in many splits and is left alone, so no
    extra shuffle is added at scale; a small file stored as one row group would
    otherwise put all the hashing work on one core.  Apply it to scan-level
    inputs only: reading the partition count of a plan with exchanges makes
    adaptive execution run those exchanges.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys) if keys else df.repartition(parallelism)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a table folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
