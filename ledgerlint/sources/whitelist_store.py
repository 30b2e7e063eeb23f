"""Published whitelist days: parsed once, replaceable, and switched in one step.

A day's documents are parsed into three tables: the digests of listed taxpayers,
the number of hash rounds and the ordered masks. Every publication writes the days
that are new or have changed into a run folder of its own, which nothing alters
later. After that it writes a commit: the full list of days, each with the run
that holds it. Readers follow the newest finished commit, so all days of a
publication become visible together and a reader never sees a mix. Days whose
documents are as before keep their stored data.

The driver handles one small row for each day of the archive, and never a digest.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators import whitelist as op

INDEX_SCHEMA = "snapshot_date date, hash string"
DAY_SCHEMA = "snapshot_date date, documents int, rounds int, masks array<string>"
COMMIT_SCHEMA = "snapshot_date date, version string, run string, digests long"


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that were written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().getParent().toString() for f in found or []]


class WhitelistStore:
    """The published days under a folder, as of its newest commit or a given one."""

    def __init__(self, spark: SparkSession, path: str, commit: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        numbers = [int(f.rsplit("=", 1)[-1]) for f in _finished(spark, f"{self.path}/commits/commit=*")]
        self.commit = max(numbers, default=0) if commit is None else commit
        self.days: dict[dt.date, Row] = {}
        if self.commit:
            rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits/commit={self.commit}").collect()
            self.days = {r.snapshot_date: r for r in rows}

    def publish(self, docs: DataFrame) -> WhitelistStore:
        """The store with the days of ``docs`` brought up to date.

        A day is parsed only if its set of documents (file number and exact text)
        differs from the published one. Days that ``docs`` lack stay published.
        Of two publications at the same time one fails and can be repeated.
        """
        document = F.concat_ws(":", F.col("file_no").cast("string"), F.sha2("body", 256))
        versions = docs.groupBy("snapshot_date").agg(
            F.sha2(F.array_join(F.array_sort(F.collect_set(document)), ","), 256).alias("version")).collect()
        changed = {r.snapshot_date: r.version for r in versions
                   if r.snapshot_date not in self.days or self.days[r.snapshot_date].version != r.version}
        if not changed:
            return self
        run = f"run-{uuid.uuid4().hex}"
        fresh = docs.where(F.col("snapshot_date").isin(list(changed)))
        op.whitelist_index(fresh).withColumn("day", F.col("snapshot_date").cast("string")) \
          .repartition("day", F.substring("hash", 1, 2)).write.partitionBy("day").parquet(f"{self.path}/{run}/index")
        op.read_whitelist(fresh).write.parquet(f"{self.path}/{run}/days")
        written = self.spark.read.schema(f"{INDEX_SCHEMA}, day string").parquet(f"{self.path}/{run}/index")
        digests = {r[0]: r[1] for r in written.groupBy("snapshot_date").count().collect()}
        rows = [tuple(r) for day, r in self.days.items() if day not in changed]
        rows += [(day, version, run, digests.get(day, 0)) for day, version in changed.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists") \
            .parquet(f"{self.path}/commits/commit={self.commit + 1}")
        return WhitelistStore(self.spark, self.path, self.commit + 1)

    def index(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """(snapshot_date, hash) of the given days, or of all; only their files are read."""
        wanted = [r for day, r in self.days.items() if r.digests and (days is None or day in days)]
        if not wanted:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(
            *[f"{self.path}/{r.run}/index/day={r.snapshot_date.isoformat()}" for r in wanted])

    def read_whitelist(self) -> DataFrame:
        """Documents, rounds and ordered masks of each day."""
        runs: dict[str, list[dt.date]] = {}
        for day, r in self.days.items():
            runs.setdefault(r.run, []).append(day)
        found = self.spark.createDataFrame([], DAY_SCHEMA)
        if runs:
            current = self.spark.createDataFrame([(d, run) for run, days in runs.items() for d in days],
                                                 "snapshot_date date, run string")
            stored = self.spark.read.schema(DAY_SCHEMA).parquet(*[f"{self.path}/{run}/days" for run in runs])
            # a run may hold a day that a later one has replaced
            stored = stored.withColumn("run", F.regexp_extract(F.input_file_name(), "(run-[0-9a-f]+)/days/", 1))
            found = stored.join(current, ["snapshot_date", "run"], "left_semi").drop("run")
        return found

    def masks(self) -> DataFrame:
        """(snapshot_date, mask_pos, mask) in the order of the documents."""
        return self.read_whitelist().select("snapshot_date", F.posexplode("masks").alias("pos", "mask")).select(
            "snapshot_date", (F.col("pos") + 1).alias("mask_pos"), "mask")


def compare_publications(before: WhitelistStore, after: WhitelistStore) -> DataFrame:
    """What a publication did to each day that ``after`` holds.

    ``outcome`` is NEW, REPLACED or KEPT; ``digests`` counts the day's digests
    now, ``added`` and ``removed`` those that only one of the two holds. Only
    replaced days are compared digest by digest.
    """
    spark = after.spark
    replaced = [d for d, r in after.days.items() if d in before.days and before.days[d].version != r.version]
    rows = [(d, "REPLACED" if d in replaced else "KEPT" if d in before.days else "NEW", r.digests) for d, r in after.days.items()]
    days = spark.createDataFrame(rows, "snapshot_date date, outcome string, digests long")
    both = after.index(replaced).withColumn("side", F.lit(1)).unionByName(before.index(replaced).withColumn("side", F.lit(-1)))
    differ = both.groupBy("snapshot_date", "hash").agg(F.sum("side").alias("side")).groupBy("snapshot_date").agg(
        F.count_if(F.col("side") > 0).alias("added"), F.count_if(F.col("side") < 0).alias("removed"))
    is_new = F.col("outcome") == "NEW"
    return days.join(differ, "snapshot_date", "left").select(
        "snapshot_date", "outcome", "digests", F.when(is_new, F.col("digests")).otherwise(F.coalesce("added", F.lit(0))).alias("added"),
        F.coalesce("removed", F.lit(0)).alias("removed"))
