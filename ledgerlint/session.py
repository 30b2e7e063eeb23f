"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from measured stage sizes
# (a shuffle side that turns out small becomes a broadcast, a skewed partition
# is split), so no job forces a broadcast of data that grows.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app: str = "ledgerlint",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for materialised tables and streaming checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset the
    session's warehouse folder (the cluster's shared table store) is used and
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        conf_dir = jdir.get() if jdir.isDefined() else None
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf_dir = warehouse.rstrip("/") + "/_ledgerlint_work"
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, never reused path under the work folder for one run's output."""
    base = work_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, kind, uuid.uuid4().hex)


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where one intermediate result feeds several consumers (so it is
    computed once) or where lineage grows long. The frame is persisted while
    the checkpoint is written, so it is not computed twice, then released.
    """
    work_dir(df.sparkSession)
    kept = df.persist()
    done = kept.checkpoint(eager=True)
    kept.unpersist()
    return done
