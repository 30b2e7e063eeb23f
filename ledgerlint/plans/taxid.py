"""Tax ID audit jobs over a folder of business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators import taxid as op
from ledgerlint.sources.tables import read_table


def _parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = read_table(spark, tables_dir, "customer_info", blank_as_null=True)
    suppliers = read_table(spark, tables_dir, "supplier_info", blank_as_null=True)
    return op.unify_parties(customers, suppliers)


def validate_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer and supplier tax ID with status, detail and attention flag."""
    return op.validate_tax_ids(_parties(spark, tables_dir)).select(*op.VALIDATE_COLUMNS)


def tax_id_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties of the supported countries whose tax ID is malformed or fails its checksum."""
    return op.tax_id_exceptions(op.validate_tax_ids(_parties(spark, tables_dir)))


def pl_nip_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.pl_nip_exceptions(_parties(spark, tables_dir))


def uk_vat_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.uk_vat_exceptions(_parties(spark, tables_dir))


def tax_id_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.tax_id_status_summary(op.validate_tax_ids(_parties(spark, tables_dir)))


def shared_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.shared_tax_ids(op.validate_tax_ids(_parties(spark, tables_dir)))
