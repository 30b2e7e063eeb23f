"""Inventory of custom artifacts and numbering of enumerations from the extract of definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators import artifacts as op
from ledgerlint.plans import artifacts as plans
from ledgerlint.sources.tables import read_table


@pytest.fixture(params=["sf_mid", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_inventory_is_distinct_and_covers_every_kind(spark, sf_mid):
    found = plans.artifact_inventory(spark, sf_mid)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert {r.type for r in found.select("type").distinct().collect()} == {
        "CUSTOM_FIELD", "CUSTOM_LU", "CUSTOM_LU_ATTRIBUTE", "INFORMATION_CARD", "CUSTOM_ENUMERATION", "CUSTOM_MENU",
        "CUSTOM_EVENT", "CUSTOM_EVENT_ACTION", "QUICK_REPORT"}


def test_inventory_and_list_differ_by_the_reported_gaps(spark, sf_mid):
    # menus are left out: the inventory has only those with a title in its language
    named = lambda df: df.where("type <> 'CUSTOM_MENU'").select(
        "type", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("application_object", "name")])
    keys = lambda df: {tuple(r) for r in named(df).collect()}
    gaps = plans.artifact_list_gaps(spark, sf_mid)
    defined, listed = keys(plans.artifact_inventory(spark, sf_mid)), keys(plans.best_artifact_inventory(spark, sf_mid))
    assert keys(gaps.where("found_in = 'DEFINITIONS'")) == defined - listed
    assert keys(gaps.where("found_in = 'OBJECT_LIST'")) == listed - defined


def test_one_line_per_listed_artifact(spark, tables):
    rows = plans.best_artifact_inventory(spark, tables).collect()
    clean = lambda c, v: "" if v is None else v.replace("\n", " ").replace("\r", "").replace("\t", "").replace(";", ",") if c == "info" else v
    want = sorted("\n".join(";".join(clean(c, r[c]) for c in op.ARTIFACT_COLUMNS) for r in rows).splitlines())
    assert sorted(r.line for r in plans.export_artifact_lines(spark, tables).collect()) == want


def test_enumerations_are_numbered_by_value(spark, tables):
    values: dict = {}
    for r in read_table(spark, tables, "custom_definitions").where("source = 'custom_enum_values'").collect():
        values.setdefault(r.lu, []).append(r)
    want = []
    for lu, own in values.items():
        own.sort(key=lambda r: (r.client_value is None, (r.client_value or "").encode(), r.rowkey or ""))
        want += [(lu, r.rowkey, r.client_value, r.seq_no, n, r.client_value is not None) for n, r in enumerate(own, 1)]
    got = [tuple(r) for r in plans.resequence_enums(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_line_sanitising(spark):
    rows = spark.createDataFrame([("n", "a\nb\rc\td;e", None, "T", None, "TRUE", "TRUE", None, None)],
                                 ", ".join(f"{c} string" for c in op.ARTIFACT_COLUMNS))
    assert op.artifact_lines(rows).first().line == "n;a bcd,e;;T;;TRUE;TRUE;;"


def test_best_source_by_the_tables_at_hand(spark, sf_mid):
    defined = plans.definition_tables(spark, sf_mid)
    every = defined | plans._tables(spark, sf_mid, plans.LIST_COLUMNS)
    packages = lambda t: op.best_artifact_inventory(t, "en").where("package IS NOT NULL").count()
    assert packages(every) > 0
    assert packages({k: v for k, v in every.items() if k != "config_package_items"}) == 0
    kinds = lambda t: {r.type for r in op.best_artifact_inventory(t, "en").select("type").distinct().collect()}
    assert len(kinds(defined)) == 9
    few = {k: v for k, v in defined.items() if k != "custom_fields_tab"}
    assert kinds(few) == {"CUSTOM_MENU", "CUSTOM_EVENT", "CUSTOM_EVENT_ACTION", "QUICK_REPORT"}
    assert op.best_artifact_inventory(few, "en").where("type = 'CUSTOM_MENU' AND po_id IS NOT NULL").count() == 0


def test_repeated_definitions_count_once(spark, sf_mid):
    tables = plans.definition_tables(spark, sf_mid)
    doubled = tables | {"quick_report": tables["quick_report"].unionByName(tables["quick_report"])}
    assert op.artifact_inventory(doubled, "en").count() == op.artifact_inventory(tables, "en").count()
