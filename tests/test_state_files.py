"""Cache and state file import/export round trips."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from ledgerlint.operators.changes import run_summary
from ledgerlint.sources import state_files


def test_cache_json_import_and_snapshot_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="cache-")
    doc = {"1234563218": {"Nip": "1234563218", "Status": "FOUND", "Regon": "012345678", "Krs": None,
                          "Name": "A", "CheckedAt": "2026-09-01T10:00:00", "ErrorMessage": None},
           "5260001246": {"Nip": "", "Status": "ERROR", "Regon": None, "Krs": None, "Name": None,
                          "CheckedAt": "2026-08-01T00:00:00", "ErrorMessage": "timeout"}}
    with open(os.path.join(folder, "cache.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    cache = state_files.load_registry_cache_json(spark, folder)
    rows = {r.nip: r for r in cache.collect()}
    assert rows["1234563218"].regon == "012345678" and rows["5260001246"].status == "ERROR"
    assert rows["1234563218"].checked_at == dt.datetime(2026, 9, 1, 10, 0)
    assert state_files.load_registry_cache_json(spark, os.path.join(folder, "missing")).count() == 0
    out = os.path.join(folder, "snapshot")
    state_files.save_registry_cache(cache, out)
    back = state_files.load_registry_cache(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cache.collect()))


def test_run_summary(spark):
    outcomes = spark.createDataFrame([("p1", "OK"), ("p1", "ERR"), ("p2", "OK"), ("p2", None)], "proposal string, status string")
    got = {r.proposal: (r.total, r.ok, r.errors) for r in run_summary(outcomes, ["proposal"], F.col("status") == "OK").collect()}
    assert got == {"p1": (2, 1, 1), "p2": (2, 1, 1)}
