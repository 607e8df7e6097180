"""Session helpers: where jobs keep what must outlive a task."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which the whole cluster must share.

    A session that runs on this machine only (a ``local`` master) gets a new
    temporary folder if none is set; on a cluster a missing one is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder named ``name`` inside the session's checkpoint folder.

    Marts, quarantined rows and stream state written there survive the loss of
    any executor.
    """
    return f"{checkpoint_folder(spark)}/{name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A shared folder that no other call uses, so results read from it stay valid."""
    return shared_folder(spark, f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and read it from there.

    Used where one intermediate feeds several branches of a plan: Spark would
    otherwise recompute it per branch, because column pruning makes each
    branch's copy different. The checkpoint also cuts the lineage, so a lost
    executor re-reads these files instead of replaying the scan and shuffles.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet into a new shared folder and read it from there.

    For loops that make each table from the last one by joins. Spark estimates
    a checkpoint's size from the joins before it, so over many rounds the
    estimates multiply into numbers too long for the driver to hold; the size
    of a stored table comes from its files.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
