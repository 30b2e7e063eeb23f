"""Sinks: snapshot writes under the shared work folder, read back for checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.session import fresh_path


def write_snapshot(spark: SparkSession, df: DataFrame, kind: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot (never over an input) and
    return the table read back from it."""
    path = fresh_path(spark, kind)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)
