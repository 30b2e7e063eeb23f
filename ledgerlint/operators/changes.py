"""Change sets: ERP load records, keyed apply with version checks, snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEP = "\u001f"   # between a field name and its value
RECORD_SEP = "\u001e"  # after each name/value pair


def load_record(fields: Sequence[tuple[str, Column]]) -> Column:
    """ERP attribute string: NAME, U+001F, value, U+001E for each field in order.

    A NULL value is written as empty text.
    """
    parts: list[Column] = []
    for name, value in fields:
        parts += [F.lit(name + FIELD_SEP), F.coalesce(value.cast("string"), F.lit("")), F.lit(RECORD_SEP)]
    return F.concat(*parts)


def export_change_payloads(changes: DataFrame, keys: Sequence[str],
                           fields: Sequence[tuple[str, str]]) -> DataFrame:
    """One load record per change: ``keys`` plus ``payload`` built from
    (ERP field name, column) pairs."""
    return changes.select(*keys, load_record([(n, F.col(c)) for n, c in fields]).alias("payload"))


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  values: Sequence[str], version_col: str | None = None,
                  insert: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply keyed updates (and inserts when ``insert``) to ``target``.

    ``changes`` holds ``keys``, the new ``values`` and optionally the row
    version the change was computed from. A change whose version no longer
    matches the target row is not applied and is reported as CONFLICT; one to
    a row that does not exist is inserted, or else reported as MISSING. Nothing
    is written, so the outcomes alone serve as a dry run. The result is (new table, outcome per change with status APPLIED, INSERTED,
    CONFLICT or MISSING). Two changes to one key must not occur; callers
    build change sets with one row per key.
    """
    tcols = target.columns
    ch = changes.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values],
                        *([F.col(version_col).alias("_chg_version")] if version_col else []),
                        F.lit(True).alias("_has_change"))
    joined = target.withColumn("_has_row", F.lit(True)).join(ch, list(keys), "full_outer")
    has_row = F.coalesce(F.col("_has_row"), F.lit(False))
    has_change = F.coalesce(F.col("_has_change"), F.lit(False))
    version_ok = F.lit(True)
    if version_col:
        version_ok = F.col("_chg_version").isNull() | F.col("_chg_version").eqNullSafe(F.col(version_col))
    apply_now = has_change & (version_ok | ~has_row)
    out_cols = []
    for c in tcols:
        if c in values:
            out_cols.append(F.when(apply_now, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    status = (F.when(has_change & ~has_row, F.lit("INSERTED" if insert else "MISSING"))
              .when(has_change & version_ok, F.lit("APPLIED"))
              .when(has_change, F.lit("CONFLICT")))
    staged = joined.withColumn("_status", status)
    new_table = staged.where(has_row | F.lit(insert)).select(*out_cols)
    outcomes = staged.where(has_change).select(*keys, F.col("_status").alias("status"))
    return new_table, outcomes


def run_summary(outcomes: DataFrame, by: Sequence[str], ok: Column) -> DataFrame:
    """Per group: total outcomes, successful ones (``ok`` true) and errors.

    One aggregation with partial aggregation before its shuffle, so a group
    holding most of the outcomes is still counted in parallel.
    """
    return outcomes.groupBy(*by).agg(F.count(F.lit(1)).alias("total"),
                                     F.count_if(ok).alias("ok"),
                                     F.count_if(~F.coalesce(ok, F.lit(False))).alias("errors"))
