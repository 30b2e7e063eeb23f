"""Purchasing jobs over a folder of business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators import purchasing as op
from ledgerlint.sources.tables import read_table

ALLOWED_STATES = ("Confirmed", "Released")
ORDER_MAIL = "ORDERS"
DEFAULT_RECIPIENT = "missing.supplier.address@example.com"
# Language, subject and body of the mail that carries an order.
MAIL_TEMPLATES = [
    ("pl", "Zamówienie zakupu {orderNo}", "<html><body>Dzień dobry, w załączeniu zamówienie.</body></html>"),
    ("en", "Purchase Order {orderNo}", "<html><body>Hello, the purchase order is attached.</body></html>"),
]


def eligible_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that may be sent, with the language and attachment name of their mail."""
    return op.eligible_orders(read_table(spark, tables_dir, "purchase_order"), ALLOWED_STATES)


def supplier_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that the mail of each eligible order goes to."""
    contacts = read_table(spark, tables_dir, "comm_method").where(F.trim("identity") != "")
    return op.supplier_recipients(eligible_orders(spark, tables_dir), contacts, ORDER_MAIL, DEFAULT_RECIPIENT)


def _run_tags(archive: DataFrame) -> DataFrame:
    """Run tags as the archive's parameters; a blank tag marks no run."""
    return archive.where(F.col("run_id") != "").select(
        "result_key", F.lit(op.RUN_TAG_PARAMETER).alias("parameter_name"), F.col("run_id").alias("parameter_value"))


def documents_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived document of each eligible order's print run."""
    archive = read_table(spark, tables_dir, "pdf_archive")
    documents = archive.select("result_key", F.lit(None).cast("binary").alias("pdf"),
                               F.regexp_replace("pdf", r"\s+", "").alias("pdf_base64"))
    return op.documents_by_tag(documents, _run_tags(archive), eligible_orders(spark, tables_dir))


def print_jobs_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The print job of each eligible order's print run."""
    archive = read_table(spark, tables_dir, "pdf_archive")
    jobs = archive.where(F.col("print_job_id").isNotNull()).select("result_key", "print_job_id")
    return op.print_jobs_by_tag(jobs, _run_tags(archive), eligible_orders(spark, tables_dir))


def purchase_order_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mail with its attachment for every eligible order that has a document."""
    templates = spark.createDataFrame(MAIL_TEMPLATES, "lang string, subject string, body string")
    return op.order_outbox(eligible_orders(spark, tables_dir), supplier_recipients(spark, tables_dir),
                           documents_by_tag(spark, tables_dir), templates)


def order_dispatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the mail of every purchase order can go out and, if not, why."""
    read = lambda name: read_table(spark, tables_dir, name)
    return op.order_dispatch_report(read("purchase_order"), read("comm_method"), read("pdf_archive"), ALLOWED_STATES, ORDER_MAIL)
