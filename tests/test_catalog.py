"""Catalogue hygiene: edge cases, idempotence, apply, and reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlint import sql
from ledgerlint.functions import text
from ledgerlint.operators import catalog as op
from ledgerlint.plans import catalog as plans
from tests.oracle import assert_same

SCHEMA = "contract string, catalog_no string, catalog_desc string, objid string, objversion string"


def _catalog(spark, descs):
    return spark.createDataFrame([("S1", str(i), d, f"o{i}", "v1") for i, d in enumerate(descs)], SCHEMA)


def test_selection_and_cleaning(spark):
    descs = [" a\t\"b\"\u200b", 'a  "b"', "x\fy", "plain", None, "\u00a0", "Zażółć  gęślą"]
    cat = _catalog(spark, descs)
    dirty = {r.catalog_no for r in op.find_dirty_text(cat).collect()}
    assert dirty == {"0", "2", "5"}
    cleaned = {r.catalog_no: r.new_desc for r in op.clean_text(op.find_dirty_text(cat)).collect()}
    assert cleaned == {"0": "a b", "2": "x\fy", "5": None}


def test_cleaning_is_idempotent(spark):
    descs = ["  a \t\r\n b\u202f\u2007c\ufeff\"\"  ", "\u200b\u200c", "x\u00a0\u00a0 y"]
    df = _catalog(spark, descs).select(text.clean_text(F.col("catalog_desc")).alias("once"))
    again = df.select("once", text.clean_text(F.col("once")).alias("twice")).collect()
    assert all(r.once == r.twice for r in again)


def test_markers(spark):
    df = _catalog(spark, [" a\tb\u00a0c\u200b "])
    row = op.mark_dirty_text(df).collect()[0]
    assert row.ctrl_marked == " a⟦TAB⟧b\u00a0c\u200b "
    assert row.marked == "⟦TRIM⟧a b⟦NBSP⟧c⟦ZW⟧⟦TRIM⟧"


def test_apply_twice_is_stable_and_rejects_stale_versions(spark):
    cat = _catalog(spark, [" a ", "b", "c\t"])
    change_set = op.clean_text(op.find_dirty_text(cat))
    once, outcomes = op.apply_catalog_changes(cat, change_set)
    twice, _ = op.apply_catalog_changes(once, change_set)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.status for r in outcomes.collect()} == {"APPLIED"}
    stale = change_set.withColumn("objversion", F.lit("v0"))
    kept, out = op.apply_catalog_changes(cat, stale)
    assert {r.status for r in out.collect()} == {"CONFLICT"}
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, cat.collect()))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_catalog_jobs_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(plans.find_dirty_text(spark, tables), tables, sql.reference_sql("find_dirty_text"))
    assert_same(plans.catalog_desc_cleanup(spark, tables), tables, sql.reference_sql("catalog_desc_cleanup"))
    assert_same(plans.dirty_text_summary(spark, tables), tables, sql.dirty_text_summary_sql())


def test_apply_job_returns_whole_table(spark, sf_mid):
    got = plans.apply_catalog_changes(spark, sf_mid)
    assert got.count() == plans._catalog(spark, sf_mid).count()
