"""Streaming sensor jobs: each runs the alert stream over the landed replies
to the end of the available input and returns one of its sink tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators import sensors as ops
from ledgerlint.session import fresh_path
from ledgerlint.sources.tables import read_table, table_path
from ledgerlint.streaming.alerts import final_state, read_output, run_alert_stream, write_states_files


def _run(spark: SparkSession, tables_dir: str) -> str:
    """Run the stream to the end of the landed replies, then save the
    per-fleet state files next to its sinks."""
    out_dir = fresh_path(spark, "alert_stream")
    files = read_table(spark, tables_dir, "watcher_files")
    run_alert_stream(spark, table_path(tables_dir, "sensor_responses"), files, out_dir, checkpoint=f"{out_dir}/_checkpoint")
    rules = ops.read_device_rules(files)
    saved = ops.read_alert_state(files)
    start = ops.resolve_alert_state(rules, saved)
    write_states_files(final_state(spark, out_dir, start, saved), f"{out_dir}/states")
    return out_dir


def sensor_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fault record per firing of the streamed alert rule."""
    return read_output(spark, _run(spark, tables_dir), "alerts").select(*ops.REPORT_COLUMNS)


def fault_report_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbox after the stream: delivered fault records, exactly once."""
    return read_output(spark, _run(spark, tables_dir), "outbox").select(*ops.REPORT_COLUMNS[:-1])


def sensor_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the stream could not use, with the reason."""
    return read_output(spark, _run(spark, tables_dir), "quarantine").select(
        "reading_id", "fleet", "object_id", "name", "polled_at", "landed_at", "body", "reason")
