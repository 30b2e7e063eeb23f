"""Hidden-character hygiene for catalogue descriptions.

All selection, marking and cleaning is row-local; only the apply step joins
the change set back to the catalogue by key, and the per-site summary
aggregates (with partial aggregation before its shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions import text
from ledgerlint.operators import changes

KEYS = ("contract", "catalog_no")


def find_dirty_text(df: DataFrame, col: str = "catalog_desc") -> DataFrame:
    """Rows whose ``col`` holds edge whitespace, non-space whitespace,
    no-break or zero-width characters. Quotes or inner double spaces alone
    do not select a row."""
    return df.where(text.is_dirty(F.col(col)))


def mark_dirty_text(dirty: DataFrame, col: str = "catalog_desc") -> DataFrame:
    """Review report: ``ctrl_marked`` and ``marked`` show the hidden characters."""
    return dirty.withColumn("ctrl_marked", text.mark_controls(F.col(col))) \
                .withColumn("marked", text.mark_hidden(F.col(col)))


def clean_text(dirty: DataFrame, col: str = "catalog_desc",
               keys: Sequence[str] = KEYS) -> DataFrame:
    """Change set: ``old_desc`` and cleaned ``new_desc`` for each selected row."""
    return dirty.select(*keys, "objid", "objversion", F.col(col).alias("old_desc"),
                        text.clean_text(F.col(col)).alias("new_desc"))


def change_payloads(change_set: DataFrame) -> DataFrame:
    return changes.export_change_payloads(change_set, ["objid", "objversion"],
                                          [("CATALOG_DESC", "new_desc")])


def apply_catalog_changes(catalog: DataFrame, change_set: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New catalogue with cleaned descriptions, plus an outcome per change.

    A change computed from an older ``objversion`` is reported as CONFLICT
    and not applied.
    """
    ch = change_set.select(*KEYS, F.col("new_desc").alias("catalog_desc"), "objversion")
    return changes.apply_changes(catalog, ch, KEYS, ["catalog_desc"], version_col="objversion")


def dry_run_outcomes(catalog: DataFrame, change_set: DataFrame) -> DataFrame:
    """What applying the changes to ``catalog`` would do, with nothing written.

    MISSING: no such row any more; CONFLICT: the row has changed since; else
    UPDATED. These are the outcomes that ``apply_catalog_changes`` reports.
    """
    _, outcomes = apply_catalog_changes(catalog, change_set)
    outcome = F.when(F.col("status") == "APPLIED", F.lit("UPDATED")).otherwise(F.col("status"))
    return change_set.select(*KEYS, "objid").join(outcomes, list(KEYS)).select(*KEYS, "objid", outcome.alias("outcome"))


def dirty_text_summary(catalog: DataFrame) -> DataFrame:
    """Per site: rows, selected rows, rows by kind of hidden character and
    rows the cleaning changes. Row-local flags, then one aggregation."""
    desc = F.col("catalog_desc")
    changed = text.is_dirty(desc) & ~F.equal_null(desc, text.clean_text(desc))
    return catalog.groupBy("contract").agg(
        F.count(F.lit(1)).alias("parts"),
        F.count_if(text.is_dirty(desc)).alias("selected"),
        F.count_if(desc.isNotNull() & text.has_edge_whitespace(desc)).alias("edge_ws"),
        F.count_if(desc.isNotNull() & text.has_any(desc, text.CONTROL)).alias("ctrl"),
        F.count_if(desc.isNotNull() & text.has_any(desc, text.NO_BREAK)).alias("nbsp"),
        F.count_if(desc.isNotNull() & text.has_any(desc, text.ZERO_WIDTH)).alias("zero_width"),
        F.count_if(changed).alias("changed"))
