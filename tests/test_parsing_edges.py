"""Odd input to the parsers: quotes inside CSV fields, white space around JSON, very small limits."""

import datetime as dt

import pytest

from ledgerlint.operators.fx import fx_rejected_docs


def test_white_space_and_junk_around_rate_tables(spark):
    # invented replies
    table = '[{"table":"A","no":"1","effectiveDate":"2026-01-02","rates":[{"currency":"euro","code":"EUR","mid":4.2}]}]'
    rows = [(1, "\n\t"), (2, "\n" + table), (3, table + " junk")]
    docs = spark.createDataFrame([(i, "A", dt.datetime(2026, 1, 2), b) for i, b in rows],
                                 "doc_id long, rate_table string, fetched_at timestamp, body string")
    found = {r.doc_id: r.reason for r in fx_rejected_docs(docs).collect()}
    assert found == {1: "EMPTY_BODY", 3: "BAD_JSON"}
