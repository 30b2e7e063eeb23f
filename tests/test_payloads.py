"""Exact layout of the ERP load records built by the change-set jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlint.operators import registry, whitelist
from ledgerlint.operators.changes import load_record

US, RS = "\u001f", "\u001e"


def test_load_record_layout(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    got = df.select(load_record([("X", F.col("x")), ("Y", F.col("y"))]).alias("p")).first().p
    assert got == f"X{US}a{RS}Y{US}{RS}"


def test_whitelist_stamp_payload(spark):
    v = spark.createDataFrame([("O1", "V1", "2026-09-01|abc", "FIGURUJE")],
                              "objid string, objversion string, bialalistadata string, bialalistaodp string")
    row = whitelist.whitelist_stamps(v).first()
    assert row.payload == f"CF$_BIALALISTADATA{US}2026-09-01|abc{RS}CF$_BIALALISTAODP{US}FIGURUJE{RS}"


def test_registry_insert_payload(spark):
    ins = spark.createDataFrame([("CO10", "1001", "SUPPLIER", "REGON", "012345678")],
                                "company string, identity string, party_type string, code string, value string")
    row = registry.insert_payloads(ins).first()
    assert row.payload == (f"COMPANY{US}CO10{RS}IDENTITY{US}1001{RS}PARTY_TYPE{US}SUPPLIER{RS}"
                           f"CODE{US}REGON{RS}VALUE{US}012345678{RS}")
