"""Values of the whole registry sync against a plain model that handles one record at a time."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from ledgerlint.operators import registry as op
from ledgerlint.plans import registry as plans

RANK = ["BIR11OsPrawna", "BIR11OsFizycznaDzialalnoscCeidg", "BIR11OsFizycznaDzialalnoscPozostala", "BIR11OsFizycznaRolnicza",
        "BIR11JednLokalnaOsPrawnej", "BIR11JednLokalnaOsFizycznej"]
STATUS = ["ERROR", "NOT_FOUND", "FOUND"]


def low(*values):
    """Sort key in which None is lowest."""
    return tuple((v is not None, v if v is not None else 0) for v in values)


def valid_nip(nip):
    if not nip or not re.fullmatch("[0-9]{10}", nip):
        return False
    return sum(w * int(d) for w, d in zip((6, 5, 7, 2, 3, 4, 5, 6, 7), nip)) % 11 == int(nip[9])


def test_ties_of_an_answer(spark):
    at = dt.datetime(2026, 9, 14)
    schema = "nip string, status string, regon string, krs string, checked_at timestamp"
    cache = spark.createDataFrame([
        ("new wins", "FOUND", "9", "9", at), ("later wins", "ERROR", None, None, at + dt.timedelta(seconds=1)),
        ("found wins", "NOT_FOUND", None, None, at), ("found wins", "FOUND", "1", None, at), ("found wins", "ERROR", "9", None, at),
        ("regon", "FOUND", "2", None, at), ("regon", "FOUND", "1", "9", at), ("regon", "FOUND", None, "9", at),
        ("krs", "FOUND", "2", None, at), ("krs", "FOUND", "2", "1", at)], schema)
    lookups = spark.createDataFrame([("new wins", "ERROR", None, None, at), ("later wins", "FOUND", "1", "1", at)], schema)
    got = {r.nip: tuple(r)[1:] for r in op.newest_answers(cache, lookups).collect()}
    assert got == {"new wins": ("ERROR", None, None), "later wins": ("ERROR", None, None), "found wins": ("FOUND", "1", None),
                   "regon": ("FOUND", "2", None), "krs": ("FOUND", "2", "1")}
