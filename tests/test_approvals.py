"""Approvals carried back into the authorisations: outcomes, the tables written, a second run."""

from __future__ import annotations

from datetime import datetime

import pytest

from ledgerlint.operators import approvals as op

EARLY, LATE = datetime(2026, 9, 1), datetime(2026, 9, 2)


@pytest.fixture()
def tables(spark):
    invoices = spark.createDataFrame([(1, True, 7), (2, False, 7), (3, True, 8), (4, True, None), (5, True, 7), (6, None, 7)],
                                     "invoice_id long, awaiting boolean, recipient long")
    authorisations = spark.createDataFrame(
        [(1, 7, True), (1, 9, True), (2, 7, True), (3, 8, False), (3, 9, True), (5, 7, True), (6, 7, True), (99, 7, True)],
        "invoice_id long, authorizer long, open boolean")
    replies = spark.createDataFrame(
        [(1, EARLY, False), (1, LATE, True), (1, LATE, False), (1, LATE, True), (2, EARLY, True), (3, EARLY, True), (4, EARLY, True),
         (5, EARLY, True), (5, LATE, False), (6, EARLY, True), (99, EARLY, True), (5, None, True), (5, LATE, None), (None, None, None)],
        "invoice_id long, replied_at timestamp, accepted boolean")
    return invoices, authorisations, replies


def test_only_the_awaited_recipient_is_closed(tables):
    invoices, authorisations, replies = tables
    changed, unusable, outcomes = op.carry_back_approvals(*tables)
    assert {tuple(r) for r in outcomes.collect()} == {
        (1, "APPLIED", 1), (2, "NOT_AWAITING", 1), (3, "NOT_AWAITING", 1), (4, "NOT_AWAITING", 0), (6, "NOT_AWAITING", 1),
        (99, "UNKNOWN_INVOICE", 0)}
    before = {tuple(r) for r in authorisations.collect()}
    assert {tuple(r) for r in changed.collect()} == before - {(1, 7, True)} | {(1, 7, False)}
    assert sorted(r.reason for r in unusable.collect()) == ["NO_DECISION", "NO_TIME", "NO_TIME"]


def test_second_run_applies_nothing(tables):
    invoices, _, replies = tables
    changed, _, _ = op.carry_back_approvals(*tables)
    again, _, outcomes = op.carry_back_approvals(invoices, changed, replies)
    assert outcomes.where("outcome = 'APPLIED'").count() == 0
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, changed.collect()))


def test_no_replies(tables):
    invoices, authorisations, replies = tables
    changed, unusable, outcomes = op.carry_back_approvals(invoices, authorisations, replies.limit(0))
    assert outcomes.count() == unusable.count() == 0 and changed.count() == authorisations.count()
