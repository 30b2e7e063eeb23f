"""Streaming sensor alerts: debounce and latch per device, with restartable state.

Plan: read sensor replies as a stream with a declared schema and drop repeated
deliveries of a reading_id (a state store on disk). Each micro-batch is then handled as a
table in ``foreachBatch``: match rules with a join, set late readings apart and
replay the alert rule with the chunked windows of ``operators.sensors``. No task
is given all readings of a device, so a batch may be a whole backlog. The replay
starts from the state that earlier batches reached: per device the last value,
retry count, open flag and the position of the last accepted reading, saved next
to the stream's own checkpoint, one folder per batch.

Each micro-batch's outputs go into folders named by batch id with overwrite,
so a batch replayed after a failure replaces its own output instead of adding
rows: fired alerts, the outbox of delivered fault records (debug fleets
excluded) and the quarantine of unusable readings, and the latest state of each
device touched by the batch (from which the per-fleet ``states.csv`` files are
written).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.operators import sensors as ops
from ledgerlint.session import materialize, session_time_zone
from ledgerlint.sources.tables import SCHEMAS

# Memory of an executor for the ids of seen readings, whatever their number.
STATE_MEMORY_MB = 256

REACHED_SCHEMA = T.StructType([
    T.StructField("fleet", T.StringType()), T.StructField("state_key", T.StringType()),
    T.StructField("last_value", T.StringType()), T.StructField("retry_qty", T.IntegerType()),
    T.StructField("alert_open", T.IntegerType()), T.StructField("last_polled", T.TimestampType()),
    T.StructField("last_id", T.LongType())])


def step(state: tuple, value_text: str, abnormal: bool, n: int) -> tuple[tuple, bool]:
    """One reading through the debounce-and-latch rule: (new state, fired).

    The rule in plain form, for single readings; batches are replayed by
    ``operators.sensors.alert_history``.
    """
    last, retry, is_open = state
    if not abnormal:
        return (value_text, 0, 0), False
    if value_text != last:
        retry = 1
    elif retry < n:
        retry += 1
    fired = retry == n and is_open == 0
    return (value_text, retry, 1 if fired else is_open), fired


def reject_late(readings: DataFrame, reached: DataFrame, chunk_seconds: int = ops.CHUNK_SECONDS) -> DataFrame:
    """Parsed readings with the reason LATE where a usable reading of the device
    with a higher (polled_at, reading_id) landed before, in this batch or an earlier one.

    The highest position so far is a running maximum per device and stretch of
    landing time, and one over the small table of stretches.
    """
    device = ["fleet", "object_id", "name"]
    stretch = F.coalesce(F.floor(F.unix_micros("landed_at") / F.lit(chunk_seconds * 1_000_000)), F.lit((1 << 63) - 1))
    rows = readings.withColumn("_device", F.struct(*device)).withColumn("_stretch", stretch).withColumn(
        "_at", F.when(F.col("reject_reason").isNull(), F.struct("polled_at", "reading_id")))
    earlier = Window.partitionBy("_device").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (rows.groupBy("_device", "_stretch").agg(F.max("_at").alias("_most"))
                 .select("_device", "_stretch", F.max("_most").over(earlier).alias("_earlier")))
    before = (Window.partitionBy("_device", "_stretch").orderBy(F.col("landed_at").asc_nulls_last(), "reading_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    last = reached.select("fleet", "state_key", F.struct(F.col("last_polled").alias("polled_at"),
                                                         F.col("last_id").alias("reading_id")).alias("_reached"))
    rows = (rows.withColumn("_before", F.max("_at").over(before))
            .join(stretches, ["_device", "_stretch"], "left").join(F.broadcast(last), ops.DEVICE, "left"))
    late = F.lit(False)
    for most in ("_before", "_earlier", "_reached"):
        late = late | F.coalesce(F.col("_at") <= F.col(most), F.lit(False))
    return rows.withColumn("reject_reason", F.when(late, F.lit("LATE")).otherwise(F.col("reject_reason"))) \
               .select(*readings.columns)


def starting_state(start: DataFrame, reached: DataFrame) -> DataFrame:
    """State of each device before a batch: the one it reached, else its first."""
    state = ["last_value", "retry_qty", "alert_open"]
    first = start.groupBy(*ops.DEVICE).agg(F.min_by(F.struct(*state), "rule_order").alias("s"))
    joined = first.join(reached.select(*ops.DEVICE, F.struct(*state).alias("r")), ops.DEVICE, "left")
    return joined.select(*ops.DEVICE, *[F.when(F.col("r").isNotNull(), F.col(f"r.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                                        for c in state])


@contextmanager
def _ids_on_disk(spark: SparkSession) -> Iterator[None]:
    """Settings of a stream that keeps its seen ids in RocksDB: they lie on disk,
    and the memory for them is the same after any number of batches."""
    store = "spark.sql.streaming.stateStore"
    settings = {f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                f"{store}.rocksdb.boundedMemoryUsage": "true", f"{store}.rocksdb.maxMemoryUsageMB": str(STATE_MEMORY_MB),
                f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
                # a count of the ids would cost one more lookup for each
                f"{store}.rocksdb.trackTotalNumberOfRows": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sink(spark: SparkSession, out_dir: str, checkpoint: str, rules: DataFrame, settings: DataFrame, start: DataFrame):
    tz = session_time_zone(spark)

    def write_batch(replies: DataFrame, batch_id: int) -> None:
        reached = (spark.read.schema(REACHED_SCHEMA).parquet(f"{checkpoint}/devices/batch={batch_id - 1}") if batch_id
                   else spark.createDataFrame([], REACHED_SCHEMA))
        # the rows feed several plans, but the state store may be asked only once per batch
        parsed = materialize(ops.parse_readings(replies, rules))
        readings = reject_late(parsed, reached).persist()
        # one row per configured device; a shuffled join would bring all readings of a device to one task
        history = ops.alert_history(readings, F.broadcast(starting_state(start, reached)), F.broadcast(settings)).persist()
        reports = ops.fault_reports(history.where("fired"), rules, settings, tz).select(*ops.REPORT_COLUMNS)
        reports.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        written = spark.read.parquet(f"{out_dir}/alerts/batch={batch_id}")
        written.where("delivered").drop("delivered") \
               .write.mode("overwrite").parquet(f"{out_dir}/outbox/batch={batch_id}")
        touched = history.where("ends_chunk").groupBy(*ops.DEVICE).agg(
            F.max_by(F.struct(F.col("value_text").alias("last_value"), "retry_qty", "alert_open",
                              F.col("polled_at").alias("last_polled"), F.col("reading_id").alias("last_id")),
                     F.struct("polled_at", "reading_id")).alias("s")).select(*ops.DEVICE, "s.*")
        reached.join(touched, ops.DEVICE, "left_anti").unionByName(touched) \
               .write.mode("overwrite").parquet(f"{checkpoint}/devices/batch={batch_id}")
        touched.select(*ops.DEVICE, "last_value", "retry_qty", "alert_open", F.lit(batch_id).cast("long").alias("batch_id")) \
               .write.mode("overwrite").parquet(f"{out_dir}/state/batch={batch_id}")
        readings.where(F.col("reject_reason").isNotNull()).select(
            "reading_id", "fleet", "object_id", "name", "polled_at", "landed_at", "body",
            F.col("reject_reason").alias("reason")) \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        history.unpersist()
        readings.unpersist()
    return write_batch


def run_alert_stream(spark: SparkSession, source: str, files: DataFrame, out_dir: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Run the alert stream over the replies landed in table ``source``, a
    folder of Parquet files or a single one, until all available input is processed (``availableNow``); rerunning with the
    same checkpoint resumes where the last run stopped."""
    rules = ops.read_device_rules(files)
    settings = ops.watcher_settings(files)
    start = ops.resolve_alert_state(rules, ops.read_alert_state(files))
    reader = spark.readStream.schema(SCHEMAS["sensor_responses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a stream reads folders only: a table that is one file is picked out of its folder
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        reader, source = reader.option("pathGlobFilter", path.getName()), path.getParent().toString()
    replies = reader.parquet(source).dropDuplicates(["reading_id"])
    with _ids_on_disk(spark):
        query = (replies.writeStream.foreachBatch(_sink(spark, out_dir, checkpoint, rules, settings, start))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def final_state(spark: SparkSession, out_dir: str, start: DataFrame, saved: DataFrame) -> DataFrame:
    """Alert state of every key after the stream: the latest state each
    device reached (by batch id), else its starting state, plus saved rows
    no device used."""
    states = read_output(spark, out_dir, "state")
    latest = states.groupBy("fleet", "state_key").agg(
        F.max_by(F.struct("last_value", "retry_qty", "alert_open"), "batch_id").alias("s"))
    devices = start.join(latest, ["fleet", "state_key"], "left").select(
        "fleet", "state_key", F.col("rule_order"), F.col("origin"),
        F.when(F.col("s").isNotNull(), F.col("s.last_value")).otherwise(F.col("last_value")).alias("last_value"),
        F.coalesce(F.col("s.retry_qty"), F.col("retry_qty")).alias("retry_qty"),
        F.coalesce(F.col("s.alert_open"), F.col("alert_open")).alias("alert_open"))
    as_history = devices.select("fleet", "state_key", F.col("last_value").alias("value_text"), "retry_qty",
                                "alert_open", F.lit(None).cast("timestamp").alias("polled_at"),
                                F.lit(None).cast("long").alias("reading_id"))
    return ops.final_alert_state(start, as_history, saved)


def write_states_files(state: DataFrame, path: str) -> None:
    """One ``states.csv`` text per fleet under ``path`` (folders ``fleet=<id>``)."""
    ops.states_file_lines(state).repartition("fleet").sortWithinPartitions("fleet", "line_no") \
       .select("fleet", "line").write.partitionBy("fleet").text(path)


def read_output(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """All micro-batch outputs of one kind (alerts, outbox or quarantine)."""
    return spark.read.parquet(f"{out_dir}/{kind}").drop("batch")
