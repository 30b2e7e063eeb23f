"""Exchange rates: parsing edge cases, derivation rules, CSV round trip, reference SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlint import sql
from ledgerlint.operators import fx as op
from ledgerlint.plans import fx as plans
from tests.oracle import assert_same

SCHEMA = "doc_id long, rate_table string, fetched_at timestamp, body string"


def test_quotes_and_derived_rates(spark):
    body = ('[{"table":"A","effectiveDate":"2025-01-02","rates":['
            '{"code":"EUR","mid":4.25},{"code":"USD","bid":3.9,"ask":4.1},{"code":"CHF","bid":4.4},'
            '{"code":"JPY","mid":0.026},{"code":"GBP","mid":"5.1"},{"code":"SEK","mid":-1},'
            '{"code":"eur","mid":1},{"code":"EURX","mid":1}]},{"table":"A","rates":[]}]')
    docs = spark.createDataFrame([(1, "A", None, body), (2, "A", None, "  "), (3, "A", None, '[{"table":'),
                                  (4, "A", None, '{"rates":[]}')], SCHEMA)
    entries = op.read_fx_tables(docs)
    got = {r.currency_code: (r.mid, r.bid, r.ask) for r in entries.collect()}
    assert set(got) == {"EUR", "USD", "CHF", "JPY", "GBP", "SEK"}
    assert got["GBP"][0] is None and got["SEK"][0] is None
    hist = {r.currency_code: (r.currency_rate, r.conv_factor) for r in op.fx_rate_history(entries).collect()}
    assert hist["EUR"] == (Decimal("4.250000000"), 1)
    assert hist["USD"] == (Decimal("4.000000000"), 1)
    assert hist["CHF"] == (Decimal("2.200000000"), 1)
    assert hist["JPY"] == (Decimal("0.026000000"), 100)
    assert hist["GBP"] == (Decimal("0E-9"), 1)
    rejected = {(r.doc_id, r.table_no, r.reason) for r in op.fx_rejected_docs(docs).collect()}
    assert rejected == {(1, 2, "NO_RATES"), (2, None, "EMPTY_BODY"), (3, None, "BAD_JSON"), (4, None, "BAD_JSON")}


def test_newest_reply_wins(spark):
    day = '[{"table":"A","effectiveDate":"2025-01-02","rates":[{"code":"EUR","mid":%s}]}]'
    docs = spark.createDataFrame([(1, "A", None, day % "4.1"), (2, "A", None, day % "4.2")], SCHEMA) \
        .selectExpr("doc_id", "rate_table", "timestamp'2025-01-02 10:00:00' + make_interval(0,0,0,0,0,doc_id) AS fetched_at", "body")
    hist = op.fx_rate_history(op.read_fx_tables(docs)).collect()
    assert [(r.doc_id, r.currency_rate) for r in hist] == [(2, Decimal("4.200000000"))]
    rev = op.fx_rate_revisions(op.read_fx_tables(docs)).collect()
    assert [(r.documents, r.versions) for r in rev] == [(2, 2)]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_fx_jobs_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(plans.read_fx_tables(spark, tables), tables, sql.reference_sql("read_fx_tables"))
    assert_same(plans.fx_rate_history(spark, tables), tables, sql.fx_rate_history_sql())


def test_csv_round_trip(spark, sf_mid):
    exported = plans.fx_rates_export(spark, sf_mid)
    history = plans.fx_rate_history(spark, sf_mid)
    from ledgerlint.operators.fx import latest_fx_rates
    want = latest_fx_rates(history, plans.EXPORT_SELECTION).select("rate_table", *plans.CSV_COLUMNS)
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, want.collect()))
