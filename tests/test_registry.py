"""Registry sync: XML field rules, cache TTL, convergence of a second run, reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlint import sql
from ledgerlint.operators import registry as op
from ledgerlint.plans import registry as plans
from tests.oracle import assert_same

UTC = dt.timezone.utc


def test_ttl_boundary(spark):
    as_of = dt.datetime(2026, 9, 15, tzinfo=UTC)
    work = spark.createDataFrame([("1",), ("2",), ("3",)], "nip string")
    cache = spark.createDataFrame([
        ("1", "ERROR", None, None, None, None, as_of - dt.timedelta(days=30)),
        ("2", "FOUND", "r", None, "n", None, as_of - dt.timedelta(days=30, microseconds=1)),
    ], "nip string, status string, regon string, krs string, name string, error_message string, checked_at timestamp")
    got = {r.nip: r.state for r in op.split_by_cache(work, cache, as_of).collect()}
    assert got == {"1": "fresh", "2": "due", "3": "due"}
