"""Exchange-rate jobs over the archive of central-bank replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators import fx as op
from ledgerlint.session import fresh_path
from ledgerlint.sources.tables import read_table

# Currencies exported per table; an empty list keeps every currency.
EXPORT_SELECTION = {"A": ["EUR", "USD", "JPY"], "B": [], "C": []}
CSV_COLUMNS = ["currency_code", "valid_from", "currency_rate", "conv_factor"]


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_docs")


def read_fx_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.read_fx_tables(_docs(spark, tables_dir))


def fx_rejected_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.fx_rejected_docs(_docs(spark, tables_dir))


def fx_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.fx_rate_history(op.read_fx_tables(_docs(spark, tables_dir)))


def fx_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rate per currency and calendar day, the last published one carried on."""
    return op.fx_daily_rates(fx_rate_history(spark, tables_dir))


def fx_rate_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.fx_rate_revisions(op.read_fx_tables(_docs(spark, tables_dir)))


def fx_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    entries = op.read_fx_tables(docs)
    return op.fx_run_summary(docs, op.fx_rejected_docs(docs), entries, op.fx_rate_history(entries))


def write_fx_csv(spark: SparkSession, rates: DataFrame, path: str) -> DataFrame:
    """One headed CSV folder per rate table (``rate_table=A`` ...); returns
    the rows read back from the files."""
    rates.select("rate_table", *CSV_COLUMNS).write.partitionBy("rate_table") \
         .option("header", True).mode("errorifexists").csv(path)
    schema = f"currency_code string, valid_from date, currency_rate {op.RATE}, conv_factor int, rate_table string"
    back = spark.read.schema(schema).option("header", True).csv(path)
    return back.select("rate_table", *CSV_COLUMNS)


def fx_rates_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest rate table A, B and C as CSV, read back from the written files."""
    history = fx_rate_history(spark, tables_dir)
    latest = op.latest_fx_rates(history, EXPORT_SELECTION)
    return write_fx_csv(spark, latest, fresh_path(spark, "fx_export"))
