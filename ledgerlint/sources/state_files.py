"""Import and export of the saved lookup cache and alert-state files.

The registry lookup cache can arrive as a JSON object keyed by NIP (each
value holding Nip, Status, Regon, Krs, Name, CheckedAt, ErrorMessage); it
is read into the cache table schema. The cache is kept as Parquet snapshots.
Alert state arrives as one ``states.csv`` text file per fleet; it is read
back into the (fleet, file_name, line_no, line) layout that the state
parser takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators.registry import CACHE_COLUMNS
from ledgerlint.sources.tables import SCHEMAS

_CACHE_ENTRY = ("map<string,struct<Nip:string,Status:string,Regon:string,Krs:string,Name:string,"
                "CheckedAt:string,ErrorMessage:string>>")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def empty_cache(spark: SparkSession) -> DataFrame:
    schema = SCHEMAS["registry_cache"]
    return spark.createDataFrame([], schema).select(*CACHE_COLUMNS)


def load_registry_cache_json(spark: SparkSession, path: str) -> DataFrame:
    """The cache from JSON map files keyed by NIP; no file means an empty cache.

    Each file is one JSON document (one task per file); the map is exploded
    into one row per NIP. ``CheckedAt`` is an ISO-8601 timestamp.
    """
    if not _exists(spark, path):
        return empty_cache(spark)
    docs = spark.read.text(path, wholetext=True)
    entries = docs.select(F.explode(F.from_json("value", _CACHE_ENTRY)).alias("key", "e"))
    return entries.select(
        F.coalesce(F.nullif(F.col("e.Nip"), F.lit("")), F.col("key")).alias("nip"),
        F.col("e.Status").alias("status"), F.col("e.Regon").alias("regon"), F.col("e.Krs").alias("krs"),
        F.col("e.Name").alias("name"), F.to_timestamp(F.col("e.CheckedAt")).alias("checked_at"),
        F.col("e.ErrorMessage").alias("error_message"))


def load_registry_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache from a Parquet snapshot; no snapshot means an empty cache."""
    if not _exists(spark, path):
        return empty_cache(spark)
    return spark.read.parquet(path).select(*CACHE_COLUMNS)


def save_registry_cache(cache: DataFrame, path: str) -> None:
    """Write the cache as a new Parquet snapshot (never over an existing one)."""
    cache.select(*CACHE_COLUMNS).write.mode("errorifexists").parquet(path)


def load_state_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved ``states.csv`` files under ``path`` (one folder ``fleet=<id>`` per
    fleet) as (fleet, file_name, line_no, line) rows, line numbers from 1."""
    if not _exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["watcher_files"])
    files = spark.read.text(path, wholetext=True)
    lines = files.select("fleet", F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "line"))
    return lines.where(F.col("line") != "").select(
        F.col("fleet").cast("string"), F.lit("states.csv").alias("file_name"),
        (F.col("pos") + 1).cast("int").alias("line_no"), "line")
