"""Sinks and read-back of the marts.

A mart is a Parquet folder replaced in full on every run. Writes use Spark's
static overwrite, which clears the whole folder (stale partitions and files
left by a stopped run included) before the new files are committed, so a
second run over the same output ends exactly as a clean one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because its folder does not exist, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_mart(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the mart folder at ``path`` with ``df``, optionally partitioned.

    For a partitioned mart the rows are first rebalanced by the partition
    columns: Spark gives each value as many tasks as its volume needs. An empty
    partitioned mart gets one file without rows, which keeps its columns.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if not partition_by:
        writer.parquet(path)
        return
    writer.partitionBy(*partition_by).parquet(path)
    spark = df.sparkSession
    if spark.read.schema(df.schema).parquet(path).isEmpty():
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)


def read_mart(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a written mart back; partition columns are recovered from folder names.

    With ``schema`` the declared types are applied, so partition columns come
    back with their declared type rather than an inferred one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
