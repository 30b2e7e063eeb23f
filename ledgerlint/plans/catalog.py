"""Catalogue description clean-up jobs over a folder of business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators import catalog as op
from ledgerlint.sources.store import write_snapshot
from ledgerlint.sources.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_part")


def find_dirty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.find_dirty_text(_catalog(spark, tables_dir)).select("contract", "catalog_no", "catalog_desc")


def mark_dirty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.mark_dirty_text(op.find_dirty_text(_catalog(spark, tables_dir))) \
             .select("contract", "catalog_no", "catalog_desc", "ctrl_marked", "marked")


def catalog_desc_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change set of cleaned descriptions for every dirty catalogue row."""
    return op.clean_text(op.find_dirty_text(_catalog(spark, tables_dir)))


def catalog_change_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.change_payloads(catalog_desc_cleanup(spark, tables_dir))


def apply_catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole catalogue with the cleaning applied, written as a new snapshot."""
    catalog = _catalog(spark, tables_dir)
    updated, _ = op.apply_catalog_changes(catalog, op.clean_text(op.find_dirty_text(catalog)))
    return write_snapshot(spark, updated.select("contract", "catalog_no", "catalog_desc", "objid", "objversion"),
                          "catalog_snapshot")


def dirty_text_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.dirty_text_summary(_catalog(spark, tables_dir))
