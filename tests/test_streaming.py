"""Streaming alerts: micro-batch splits and a restart give the one-shot result."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlint.sources.tables import read_table
from ledgerlint.streaming.alerts import read_output, run_alert_stream, step


def test_step_rule():
    state, fired = (None, 0, 0), []
    for v, ab in [("60", False), ("70", True), ("70", True), ("70", True), ("70", True), ("50", False)]:
        state, f = step(state, v, ab, 3)
        fired.append(f)
    assert fired == [False, False, False, True, False, False] and state == ("50", 0, 0)


def _split_input(spark, tables, folder, parts):
    """Write the replies as ``parts`` files in landing order, each a separate micro-batch."""
    replies = spark.read.parquet(f"{tables}/sensor_responses.parquet")
    ranked = replies.withColumn("_part", F.ntile(parts).over(Window.orderBy("landed_at", "reading_id")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/batch_{p}")
        src = [f for f in os.listdir(f"{folder}/batch_{p}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/batch_{p}/{src}", f"{folder}/sensor_responses_{p:03d}.parquet")


def _outputs(spark, out):
    return {kind: sorted(map(tuple, read_output(spark, out, kind).collect()), key=str)
            for kind in ("alerts", "outbox", "quarantine")}


def test_a_table_written_by_spark_is_read_whole(spark, sf_small):
    files = read_table(spark, sf_small, "watcher_files")
    folder = tempfile.mkdtemp(prefix="stream-table-")
    spark.read.parquet(f"{sf_small}/sensor_responses.parquet").repartition(3).write.parquet(f"{folder}/sensor_responses.parquet")
    run_alert_stream(spark, f"{folder}/sensor_responses.parquet", files, f"{folder}/table", f"{folder}/ckpt-1")
    run_alert_stream(spark, f"{sf_small}/sensor_responses.parquet", files, f"{folder}/file", f"{folder}/ckpt-2")
    assert _outputs(spark, f"{folder}/table") == _outputs(spark, f"{folder}/file")


def test_a_backlog_of_one_device_is_replayed_in_pieces(spark):
    """Made-up replies of one device in two batches, some of them late, against the plain rule."""
    pick = random.Random(4)
    folder = tempfile.mkdtemp(prefix="stream-backlog-")
    lines = ["retry_qty_then_alert=3", "[devices]", "Temp,OVEN,S1,http://oven,THRESHOLD:UP,50,"]
    files = spark.createDataFrame([("F1", "watcher.conf", k, line) for k, line in enumerate(lines)],
                                  "fleet string, file_name string, line_no int, line string")
    replies, state, last, fired, late = [], (None, 0, 0), (-1, -1), [], []
    for k in range(600):
        polled = k * 400 - (5000 if pick.random() < 0.1 else 0)
        value = pick.choice(["40", "60", "60", "60", "60", "60", "70"])
        replies.append((k, "F1", "OVEN", "Temp", polled, k * 400, 200, value))
        if (polled, k) <= last:
            late.append(k)
            continue
        last = (polled, k)
        state, alert = step(state, value, int(value) > 50, 3)
        fired += [k] * alert
    assert fired and late
    for part in (0, 1):
        rows = spark.createDataFrame(replies[part * 300:part * 300 + 300],
                                     "reading_id long, fleet string, object_id string, name string, polled long, "
                                     "landed long, status_code int, body string")
        rows.select("reading_id", "fleet", "object_id", "name", F.timestamp_seconds("polled").alias("polled_at"),
                    F.timestamp_seconds("landed").alias("landed_at"), "status_code", "body") \
            .write.mode("append").parquet(f"{folder}/in")
        run_alert_stream(spark, f"{folder}/in", files, f"{folder}/out", f"{folder}/ckpt")
    read = lambda kind: sorted(r.reading_id for r in read_output(spark, f"{folder}/out", kind).collect())
    assert read("alerts") == fired and read("quarantine") == late
    # the stream itself keeps seen ids only: no operator is given all readings of a device
    assert [n for n in os.listdir(f"{folder}/ckpt/state") if n.isdigit()] == ["0"]
