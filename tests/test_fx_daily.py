"""Rates carried over calendar days, and invoices recalculated at the last rate before them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlint.operators import fx as op
from ledgerlint.plans import fx as plans

HISTORY = "rate_table string, valid_from date, currency_code string, currency_rate decimal(19,9), conv_factor int, doc_id long"


def daily_plainly(history):
    latest, own = {}, {}
    for r in history:
        if r.currency_rate:
            latest[r.rate_table] = max(latest.get(r.rate_table, r.valid_from), r.valid_from)
            own.setdefault((r.rate_table, r.currency_code), {})[r.valid_from] = r
    out = set()
    for (table, code), rates in own.items():
        day = min(rates)
        while day <= latest[table]:
            last = rates.get(day) or last
            out.add((table, code, day, last.valid_from, last.currency_rate, last.conv_factor))
            day += dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_every_day_has_the_last_published_rate(spark, request, which):
    tables = request.getfixturevalue(which)
    found = plans.fx_daily_rates(spark, tables).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == daily_plainly(plans.fx_rate_history(spark, tables).collect())


def test_invoices_take_the_last_rate_before_their_date(spark):
    d = lambda n: dt.date(2026, 3, n)
    rates = [("A", d(2), "EUR", "4.5", 1), ("B", d(2), "EUR", "9", 1), ("B", d(5), "EUR", "4.25", 1), ("C", d(6), "EUR", "7", 1),
             ("A", d(7), "EUR", "0", 1), ("A", d(9), "JPY", "0.025", 100)]
    history = spark.createDataFrame([(t, day, c, Decimal(r), f, 1) for t, day, c, r, f in rates], HISTORY)
    invoices = [(1, "EUR", d(2), 100), (2, "EUR", d(3), 101), (3, "EUR", d(5), -101), (4, "EUR", d(6), 2), (5, "EUR", d(30), None),
                (6, "JPY", dt.date(2030, 1, 1), 100), (7, "AFN", d(9), 100), (8, "EUR", None, 100)]
    frame = spark.createDataFrame([(*i, 4 * i[3] if i[3] else None) for i in invoices],
                                  "invoice_id long, currency string, invoice_date date, amount long, booked_amount long")
    got = {r.invoice_id: tuple(r)[2:] for r in op.invoice_rate_audit(frame, history).collect()}
    rate = lambda x: Decimal(x).quantize(Decimal("1e-9"))
    assert got == {1: (None,) * 4, 2: (d(2), rate("4.5"), 455, -51), 3: (d(2), rate("4.5"), -455, 51), 4: (d(5), rate("4.25"), 9, -1),
                   5: (d(5), rate("4.25"), None, None), 6: (d(9), rate("0.025"), 3, 397), 7: (None,) * 4, 8: (None,) * 4}
    assert op.invoice_rate_audit(frame, history.limit(0)).where("rate_date is null").count() == 8
